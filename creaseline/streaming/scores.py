"""Live scores and leaderboards that account for corrections.

Match totals are recomputed from the latest event for each delivery, which retracts the earlier contribution of any
corrected or voided delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.rates import ratio
from creaseline.operators.ranking import top_n_per_group
from creaseline.operators.reshape import explode_rows
from creaseline.plans.cleaning import standardize_calendar
from creaseline.plans.feed import EVENT_VERSION, current_events, standing_balls
from creaseline.plans.summaries import match_seasons
from creaseline.schemas import BALL_KEY
from creaseline.sources.inputs import InputFolder
from creaseline.sources.ledger import Ledger, KeyFilter
from creaseline.sources.store import DraftRelease, Store
from creaseline.streaming.live_table import (
    MATCH_LEDGER,
    LiveTable,
    net_total,
    with_sign,
)

BALL_VERSION_KEY = [*BALL_KEY, *EVENT_VERSION, "is_void"]
PLAYER_KEY = ["season", "board", "player"]
LEADERS_TABLE = "leaders"


def _player_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*PLAYER_KEY).agg(net_total("amount"), net_total("matches"))


SEASON_TOTALS_LEDGER = Ledger(
    "season_totals", "player", lambda df: _player_totals(with_sign(df))
)


class Scoreboard(LiveTable):
    """Maintains the score of every innings with at least one non-voided delivery."""

    def entries(self, events: DataFrame) -> DataFrame:
        is_legal = cricket.is_legal_ball().alias("is_legal")
        return events.select(
            *BALL_VERSION_KEY,
            "bowled_at",
            "total_runs",
            "extra_runs",
            "is_wicket",
            is_legal,
        )

    def condense(self, entries: DataFrame) -> DataFrame:
        return current_events(entries)

    def by_match(self, ledger_df: DataFrame) -> DataFrame:
        return (
            standing_balls(ledger_df)
            .groupBy("match_id", F.col("inning").cast("bigint").alias("inning"))
            .agg(
                F.count("*").alias("recorded_deliveries"),
                F.count_if("is_legal").alias("legal_balls"),
                F.sum("total_runs").alias("total_runs"),
                F.sum("extra_runs").alias("extra_runs"),
                F.sum("is_wicket").alias("wickets"),
                ratio(
                    F.sum("total_runs"), F.count_if("is_legal"), cricket.BALLS_PER_OVER
                ).alias("run_rate"),
                F.max("bowled_at").alias("last_bowled_at"),
            )
        )


class SeasonLeaders(LiveTable):
    """Maintains leaderboards of each season's top run scorers and wicket takers.

    Season totals are stored for every player and updated with each batch's deltas. They are fully recomputed when
    the match table in `inputs` changes, so a match whose record arrives after its last delivery is still counted.
    """

    def __init__(self, root_store: Store, inputs: InputFolder, places: int = 10):
        super().__init__(root_store)
        self._inputs = inputs
        self._places = places

    def entries(self, events: DataFrame) -> DataFrame:
        wickets = cricket.is_bowler_wicket().cast("int").alias("bowler_wickets")
        return events.select(
            *BALL_VERSION_KEY, "batter", "bowler", "batsman_runs", wickets
        )

    def condense(self, entries: DataFrame) -> DataFrame:
        return current_events(entries)

    def by_match(self, ledger_df: DataFrame) -> DataFrame:
        player_stats = explode_rows(
            [
                {
                    "board": "runs",
                    "player": F.col("batter"),
                    "amount": F.col("batsman_runs"),
                },
                {
                    "board": "wickets",
                    "player": F.col("bowler"),
                    "amount": F.col("bowler_wickets"),
                },
            ]
        )
        stats_df = (
            standing_balls(ledger_df)
            .select("match_id", player_stats)
            .filter(F.isnotnull("player"))
        )
        by_player = stats_df.groupBy("match_id", "board", "player")
        return by_player.agg(F.sum("amount").alias("amount"), F.lit(1).alias("matches"))

    def roll_up(
        self, draft: DraftRelease, changes: DataFrame, match_filter: KeyFilter | None
    ) -> None:
        if draft.notes.get("match_files") != (
            matches_fingerprint := self._inputs.fingerprint("raw_matches")
        ):
            self._add_up_anew(draft, matches_fingerprint)
            return
        deltas = _player_totals(
            changes.join(match_filter.keep(self._seasons()), "match_id")
        )
        SEASON_TOTALS_LEDGER.append(draft, deltas)
        # Unless a leader's totals decreased, only current leaders and players in this batch need to be ranked.
        leaders = draft.read(LEADERS_TABLE)
        candidate_filter = None
        if (
            deltas.filter(F.least("amount", "matches") < 0)
            .join(leaders, PLAYER_KEY, "left_semi")
            .isEmpty()
        ):
            candidate_filter = KeyFilter(
                changes.select("player").union(leaders.select("player"))
            )
        self._write_boards(draft, SEASON_TOTALS_LEDGER.read(draft, candidate_filter))

    def settle(self) -> None:
        release = self.store.current()
        matches_fingerprint = self._inputs.fingerprint("raw_matches")
        if release.notes.get("match_files", matches_fingerprint) != matches_fingerprint:
            with self.store.draft(release) as draft:
                self._add_up_anew(draft, matches_fingerprint)
                draft.publish()

    def read(self) -> DataFrame:
        return self.store.read(LEADERS_TABLE)

    def _seasons(self) -> DataFrame:
        return match_seasons(standardize_calendar(self._inputs.table("raw_matches")))

    def _add_up_anew(self, draft: DraftRelease, matches_fingerprint: str) -> None:
        draft.notes["match_files"] = matches_fingerprint
        draft.tables.pop(SEASON_TOTALS_LEDGER.name, None)
        SEASON_TOTALS_LEDGER.append(
            draft,
            _player_totals(MATCH_LEDGER.read(draft).join(self._seasons(), "match_id")),
        )
        self._write_boards(draft, SEASON_TOTALS_LEDGER.read(draft))

    def _write_boards(self, draft: DraftRelease, totals: DataFrame) -> None:
        active_players = totals.filter(F.col("matches") > 0)
        leaders = top_n_per_group(
            active_players,
            ["season", "board"],
            [F.desc("amount"), "player"],
            self._places,
        )
        draft.write(
            LEADERS_TABLE,
            leaders.select("season", "board", "place", "player", "amount", "matches"),
        )
