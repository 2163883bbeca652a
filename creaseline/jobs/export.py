"""Run user-supplied SQL against the analysis database and export the full result for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.plans.database import Database
from creaseline.sources.store import Store

# Enrich each match with career statistics for its player of the match.
AWARD_WINNER_CAREERS = """
SELECT
    m.match_id, m.season_label, m.match_date, m.venue, m.player_of_match, m.match_decided,
    m.toss_winner_is_match_winner, awards.career_awards, batting.runs AS career_runs, bowling.wickets AS career_wickets
FROM match_summary m
LEFT JOIN (SELECT player_of_match, count(*) AS career_awards FROM match_summary GROUP BY player_of_match) awards
    ON awards.player_of_match = m.player_of_match
LEFT JOIN v_batting_career batting ON batting.batter = m.player_of_match
LEFT JOIN v_bowling_career bowling ON bowling.bowler = m.player_of_match
"""


def booleans_as_numbers(df: DataFrame) -> DataFrame:
    """Cast boolean columns to 1/0 for tools without a boolean type, preserving nulls."""
    boolean_cols = [name for name, data_type in df.dtypes if data_type == "boolean"]
    return df.withColumns(
        {name: F.col(f"`{name}`").cast("int") for name in boolean_cols}
    )


def export_sql_result(
    statement: str,
    database: Database,
    target: Store,
    table_name: str = "sql_result",
    file_format: str = "parquet",
    numeric_booleans: bool = False,
) -> DataFrame:
    """Write the full query result to `table_name` and return the stored table.

    An invalid or non-query statement raises the underlying Spark error and leaves the target unchanged.
    """
    result_df = database.query(statement)
    return target.replace(
        table_name,
        booleans_as_numbers(result_df) if numeric_booleans else result_df,
        file_format,
    )
