"""Entity resolution for players that the source data identifies only by name.

1. Spellings that differ only in case, periods or whitespace normalize to the same name.
2. Two team labels map to one club if they share enough players, which catches renames that no alias covers.
3. The same name at the same club is one player, even after years elsewhere. A spell is their date range at that club
   within one season.
4. Overlapping spells of one name belong to namesakes. A new arrival at a club is linked to the previous spell if the
   name has no recent namesakes. Otherwise, they are linked to the player whose teammates made the same transfer.

An arrival is resolved using only the seasons up to their first at the club, so later seasons do not change any ID.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.aggregates import label_of_largest
from creaseline.functions.logic import null_as_false, is_one_of
from creaseline.functions.text import name_key
from creaseline.operators.components import connected_components
from creaseline.operators.joins import attach
from creaseline.operators.lookup import Lookup
from creaseline.operators.reshape import explode_rows
from creaseline.schemas import DELIVERY_TEAM_COLUMNS
from creaseline.sources.workspace import materialize, work_table

TEAM_COLUMN_BY_ROLE = {
    "batter": "batting_team_standard",
    "non_striker": "batting_team_standard",
    "player_dismissed": "batting_team_standard",
    "bowler": "bowling_team_standard",
    "fielder": "bowling_team_standard",
}

# Two labels are the same club if they share most of a playing XI and a minimum fraction of the smaller squad.
MIN_SHARED_PLAYERS = 6
MIN_SHARE_OF_SQUAD = 0.2

MAX_YEARS_BETWEEN_CLUBS = 4


def _count_player_appearances(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count mentions per spelling, team and match, flagging rows that are valid evidence of team and season."""
    mentions = deliveries.select(
        "match_id",
        explode_rows(
            {"name": F.col(role), "team": F.col(team_col)}
            for role, team_col in TEAM_COLUMN_BY_ROLE.items()
        ),
    )
    mention_counts = (
        mentions.filter(F.isnotnull("name"))
        .groupBy("match_id", "name", "team")
        .agg(F.count("*").alias("mentions"))
    )
    is_match_team = is_one_of(
        F.col("team"), F.col("team1_standard"), F.col("team2_standard")
    )
    return mention_counts.join(matches, "match_id", "left").select(
        *mention_counts.columns,
        name_key(F.col("name")).alias("name_key"),
        F.col("season_standard").alias("season"),
        F.col("season_start_year").alias("year"),
        F.when(
            (F.year("match_date") - F.col("season_start_year")).between(0, 1),
            F.col("match_date"),
        ).alias("day"),
        (is_match_team & F.isnotnull("season_start_year")).alias("is_evidence"),
    )


def _aggregate_team_seasons(appearances: DataFrame) -> DataFrame:
    """Aggregate match counts and date ranges per name, team and season, ignoring occasional mislabelled deliveries."""
    match_teams = (
        appearances.filter("is_evidence")
        .groupBy("name_key", "match_id", "year", "day")
        .agg(label_of_largest(F.col("team"), F.col("mentions")).alias("team"))
    )
    return match_teams.groupBy("name_key", "team", "year").agg(
        F.count("*").alias("matches"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def _aggregate_stints(team_seasons: DataFrame) -> DataFrame:
    return team_seasons.groupBy("name_key", "team").agg(
        F.sum("matches").alias("matches")
    )


def _find_overlapping_squads(stints: DataFrame) -> DataFrame:
    """Return the (`team`, `other_team`) label pairs that share enough players to be the same club.

    Each name links its other labels only to its most frequent one, so the cost stays linear even for a common name.
    """
    primary_teams = stints.groupBy("name_key").agg(
        label_of_largest(F.col("team"), F.col("matches")).alias("usual")
    )
    team_links = attach(stints, primary_teams, ["name_key"]).filter(
        F.col("team") != F.col("usual")
    )
    pair_cols = ["team", "other_team"]
    overlaps = (
        team_links.groupBy(F.least("team", "usual"), F.greatest("team", "usual"))
        .count()
        .toDF(*pair_cols, "shared_players")
    )
    squad_sizes = stints.groupBy("team").count()
    for team_col in pair_cols:
        overlaps = overlaps.join(
            squad_sizes.toDF(team_col, f"{team_col}_players"), team_col
        )
    min_overlap = F.greatest(
        F.lit(MIN_SHARED_PLAYERS),
        MIN_SHARE_OF_SQUAD * F.least("team_players", "other_team_players"),
    )
    matched_pairs = overlaps.filter(F.col("shared_players") >= min_overlap)
    return matched_pairs.select(
        *pair_cols, "team_players", "other_team_players", "shared_players"
    )


def team_alias_candidates(
    matches: DataFrame, deliveries: DataFrame, team_aliases: Lookup
) -> DataFrame:
    """Return pairs of raw team labels in the clean tables whose shared players suggest they are the same club.

    `is_merged` is true if the aliases already map both labels to one standard name. The remaining pairs need manual
    review, and an alias rule if they are renames.
    """

    def use_raw_labels(df: DataFrame, *col_names: str) -> DataFrame:
        return df.withColumns(
            {f"{name}_standard": F.col(f"{name}_raw") for name in col_names}
        )

    appearances = _count_player_appearances(
        use_raw_labels(matches, "team1", "team2"),
        use_raw_labels(deliveries, *DELIVERY_TEAM_COLUMNS),
    )
    pairs = _find_overlapping_squads(
        work_table(
            _aggregate_stints(_aggregate_team_seasons(appearances)), "stints"
        ).filter(F.col("name_key") != "")
    )
    with_aliases = team_aliases.add(
        pairs, {"alias": "team", "other_alias": "other_team"}
    )
    is_merged = F.coalesce("alias", "team") == F.coalesce("other_alias", "other_team")
    return with_aliases.select(*pairs.columns, is_merged.alias("is_merged"))


def _with_club(df: DataFrame, team_to_club: DataFrame) -> DataFrame:
    return df.join(team_to_club, "team", "left").withColumn(
        "club", F.coalesce("club", "team")
    )


def _build_club_history(team_seasons: DataFrame) -> DataFrame:
    """Build one spell per name, club and season, with the previous spell (`before`) and a flag for recent namesakes."""

    def spell_boundary(day: Column, default: date) -> Column:
        return F.struct("year", F.coalesce(day, F.lit(default)).alias("day"))

    spells = team_seasons.groupBy("name_key", "club", "year").agg(
        F.sum("matches").alias("matches"),
        F.min("team").alias("team"),
        spell_boundary(F.min("first_day"), date(1900, 1, 1)).alias("begins"),
        spell_boundary(F.max("last_day"), date.max).alias("ends"),
    )
    name_window = Window.partitionBy("name_key")
    begins = F.col("begins")
    ends = F.col("ends")
    ordered_window = name_window.orderBy(begins, "club")
    max_previous_end = F.max(ends).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = null_as_false(begins <= max_previous_end) | null_as_false(
        F.lead(begins).over(ordered_window) <= ends
    )
    # Key each stay at a club by its first spell, so the minimum of any linked stays is the player's debut.
    stay_key = F.min(F.struct("name_key", "begins", "team")).over(
        Window.partitionBy("name_key", "club")
    )
    spells = spells.withColumn("overlaps", overlaps).withColumn("stay", stay_key)
    lookback_window = name_window.orderBy("year").rangeBetween(
        -MAX_YEARS_BETWEEN_CLUBS, 0
    )
    previous_spell = F.lag(F.struct("club", "year", "stay")).over(ordered_window)
    return spells.withColumns(
        {
            "before": previous_spell,
            "has_namesakes": F.bool_or(F.col("overlaps")).over(lookback_window),
        }
    )


def _link_transfers(spells: DataFrame) -> DataFrame:
    """Return edges linking each `stay` at a new club to the same player's previous stay."""
    year = F.col("year")
    arrivals = spells.filter(F.col("begins") == F.col("stay.begins"))
    unambiguous = arrivals.filter(
        ~F.col("has_namesakes")
        & (year - F.col("before.year") <= MAX_YEARS_BETWEEN_CLUBS)
    )
    transfer_counts = unambiguous.groupBy(
        "club", "year", F.col("before.club").alias("origin")
    ).agg(F.count("*").alias("team_mates"))

    origin_spells = spells.select("name_key", "club", "stay", "ends").toDF(
        "name_key", "origin", "old_stay", "left"
    )
    candidates = (
        arrivals.filter("has_namesakes")
        .join(transfer_counts, ["club", "year"])
        .join(origin_spells, ["name_key", "origin"])
    )
    departures = candidates.filter(
        F.col("left.year").between(year - MAX_YEARS_BETWEEN_CLUBS, year)
    )
    departures = departures.groupBy("stay", "old_stay", "team_mates").agg(
        F.max("left").alias("left")
    )
    departures_by_stay = departures.filter(
        F.col("left") < F.col("stay.begins")
    ).groupBy("stay")
    return (
        unambiguous.select("stay", "before.stay")
        .toDF("stay", "old_stay")
        .union(
            departures_by_stay.agg(
                label_of_largest(F.col("old_stay"), F.col("team_mates"))
            )
        )
    )


def _resolve_players(team_seasons: DataFrame) -> DataFrame:
    """Return `matches` and the resolved player's `debut_team` for each name and club."""
    spells = work_table(_build_club_history(team_seasons), "spells")
    debuts = connected_components(_link_transfers(spells)).toDF("stay", "debut")
    stays = spells.groupBy("name_key", "club", "stay").agg(
        F.sum("matches").alias("matches")
    )
    debut_team = F.coalesce("debut.team", "stay.team").alias("debut_team")
    return stays.join(debuts, "stay", "left").select(
        "name_key", "club", "matches", debut_team
    )


def _preserve_existing_ids(
    resolved: DataFrame, existing_players: DataFrame
) -> DataFrame:
    """Keep previously assigned IDs and propagate them to the same player's other rows."""
    join_keys = ["name", "team", "season"]
    existing_ids = existing_players.filter(~F.col("is_guess")).select(
        *join_keys, F.col("player_id").alias("issued_id")
    )
    joined = materialize(attach(resolved, existing_ids, join_keys, "left"))
    inherited_ids = joined.groupBy("player_id").agg(
        F.min("issued_id").alias("inherited_id")
    )
    player_id = F.coalesce("issued_id", "inherited_id", "player_id")
    return attach(joined, inherited_ids, ["player_id"]).withColumn(
        "player_id", player_id
    )


def resolve_player_identities(
    matches: DataFrame, deliveries: DataFrame, existing_players: DataFrame | None = None
) -> DataFrame:
    """Assign a `player_id` to each spelling, standard team and season in the clean deliveries.

    The ID is a hash of the name and the player's debut team, so it is stable across later seasons and new spellings.
    `player_name` is the player's most common spelling, and `namesakes` counts other players with that name. If a row
    cannot be resolved by its team, such as a delivery labelled with a team not in the match, it falls back to the
    namesake with the most matches at one club and `is_guess` is true. IDs from a previous result,
    `existing_players`, are preserved even when older records are backfilled.
    """
    appearances = work_table(
        _count_player_appearances(matches, deliveries), "sightings"
    ).filter(F.col("name_key") != "")
    team_seasons = work_table(_aggregate_team_seasons(appearances), "team-seasons")
    stints = _aggregate_stints(team_seasons)
    team_to_club = connected_components(
        _find_overlapping_squads(stints).select("team", "other_team")
    ).toDF("team", "club")
    players = work_table(
        _resolve_players(_with_club(team_seasons, team_to_club)), "people"
    )
    name_stats = players.groupBy("name_key").agg(
        label_of_largest(F.col("debut_team"), F.col("matches")).alias("best_known"),
        (F.count_distinct("debut_team") - 1).alias("namesakes"),
    )

    season_totals = appearances.groupBy("name_key", "name", "team", "season").agg(
        F.count("*").alias("matches"), F.sum("mentions").alias("mentions")
    )
    player_key = F.concat_ws(" ", "name_key", F.coalesce("debut_team", "best_known"))
    with_debut_team = _with_club(season_totals, team_to_club).join(
        players.drop("matches"), ["name_key", "club"], "left"
    )
    resolved = attach(with_debut_team, name_stats, ["name_key"], "left").withColumn(
        "player_id", F.md5(player_key)
    )
    resolved = materialize(
        resolved
        if existing_players is None
        else _preserve_existing_ids(resolved, existing_players)
    )
    spellings = resolved.groupBy("player_id", "name").agg(
        F.sum("mentions").alias("mentions")
    )
    canonical_names = spellings.groupBy("player_id").agg(
        label_of_largest(F.col("name"), F.col("mentions")).alias("player_name")
    )
    return attach(resolved, canonical_names, ["player_id"]).select(
        "name",
        "team",
        "season",
        "player_id",
        "player_name",
        "matches",
        F.coalesce("namesakes", F.lit(0)).alias("namesakes"),
        F.isnull("debut_team").alias("is_guess"),
    )
