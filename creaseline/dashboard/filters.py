"""Dashboard filters, applied to each summary table where its grain supports them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.plans.layers import Summaries, SummaryTables
from creaseline.plans.selections import ALL_SEASONS

# Columns matched by each filter, per table. Player summaries have no team column and season summaries have no venue
# column, so a filter that is not listed for a table is ignored for that table.
FILTERED_COLUMNS = {
    "match_summary": {
        "season": ["season_label"],
        "team": ["team1", "team2"],
        "venue": ["venue"],
        "city": ["city"],
        "stage": ["match_stage"],
        "toss_decision": ["toss_decision"],
    },
    "innings_summary": {"season": ["season"], "team": ["batting_team", "bowling_team"]},
    "team_season_summary": {"season": ["season"], "team": ["team"]},
    "batting_summary": {"season": ["season"], "batter": ["batter"]},
    "bowling_summary": {"season": ["season"], "bowler": ["bowler"]},
}


@dataclass(frozen=True)
class Filters:
    """The selected value for each filter. `All` disables the filter."""

    season: str = ALL_SEASONS
    team: str = ALL_SEASONS
    venue: str = ALL_SEASONS
    city: str = ALL_SEASONS
    stage: str = ALL_SEASONS
    toss_decision: str = ALL_SEASONS
    batter: str = ALL_SEASONS
    bowler: str = ALL_SEASONS

    def _narrow(self, table_name: str, df: DataFrame) -> DataFrame:
        for filter_name, columns in FILTERED_COLUMNS[table_name].items():
            if (value := getattr(self, filter_name)) != ALL_SEASONS:
                predicate = F.lit(False)
                for column in columns:
                    predicate |= F.col(column) == value
                df = df.filter(predicate)
        return df

    def apply(self, tables: Summaries) -> Summaries:
        """Return the filtered summary tables, usable as input to any analysis or dashboard query."""
        return SummaryTables(
            {name: self._narrow(name, df) for name, df in tables.tables().items()}
        )
