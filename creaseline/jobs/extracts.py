"""Build and write all dashboard extracts from the stored summary tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from creaseline.analysis.thresholds import DEFAULTS, Thresholds
from creaseline.dashboard import matches, players, teams
from creaseline.operators.reshape import create_literal_frame
from creaseline.parallel import in_parallel
from creaseline.plans.layers import Summaries
from creaseline.schemas import BIGINT, TEXT, columns
from creaseline.sources.store import Store


def _get_extract_builders(
    tables: Summaries, thresholds: Thresholds
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "dashboard_kpis": partial(matches.dashboard_kpis, tables),
        "dashboard_rankings": partial(matches.dashboard_rankings, tables),
        "match_context_totals": partial(
            matches.match_context_totals, tables.match_summary
        ),
        "toss_outcome_split": partial(matches.toss_outcome_split, tables),
        "match_mix_by_selection": partial(matches.match_mix_by_selection, tables),
        "team_rates_by_selection": partial(teams.team_rates_by_selection, tables),
        "team_metric_ranking": partial(teams.team_metric_ranking, tables),
        "team_charts_by_selection": partial(
            teams.team_charts_by_selection, tables, thresholds
        ),
        "player_kpi_cards": partial(players.player_kpi_cards, tables),
        "player_charts_by_selection": partial(
            players.player_charts_by_selection, tables, thresholds
        ),
        "batter_details_by_selection": partial(
            players.batter_details_by_selection, tables, thresholds
        ),
        "bowler_details_by_selection": partial(
            players.bowler_details_by_selection, tables, thresholds
        ),
    }


def write_extracts(
    tables: Summaries,
    target: Store,
    thresholds: Thresholds = DEFAULTS,
    file_format: str = "parquet",
) -> DataFrame:
    """Replace all extracts atomically so dashboards never mix old and new data, and return their row counts."""
    with target.draft() as draft:

        def write_extract(
            name: str, builder: Callable[[], DataFrame]
        ) -> tuple[str, int]:
            return name, draft.write(name, builder(), file_format).count()

        row_counts = in_parallel(
            target.spark,
            [
                partial(write_extract, *extract)
                for extract in _get_extract_builders(tables, thresholds).items()
            ],
        )
        draft.publish()
    return create_literal_frame(
        target.spark, row_counts, columns(extract=TEXT, row_count=BIGINT)
    )
