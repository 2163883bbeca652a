"""Entry points for running the models on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import forecasts, identities, ratings, styles
from creaseline.plans.layers import Archive
from creaseline.sources.outputs import OutputStores


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a single cross-league scale, adjusted for opponent strength."""
    return ratings.team_strengths(Archive(spark, data_dir).match_outcomes)


def opponent_adjusted_player_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted runs per 100 balls for batters and bowlers."""
    return ratings.opponent_adjusted_rates(Archive(spark, data_dir).raw_deliveries)


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over in the held-out seasons."""
    archive = Archive(spark, data_dir)
    return forecasts.chase_win_probability(
        archive.dated_matches, archive.raw_deliveries
    )


def first_innings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final score of each held-out first innings from its first ten overs."""
    archive = Archive(spark, data_dir)
    return forecasts.first_innings_forecast(
        archive.dated_matches, archive.raw_deliveries
    )


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winner of each held-out match using only pre-match information."""
    return forecasts.match_winner_forecast(Archive(spark, data_dir).match_outcomes)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four playing styles by their shares of scoreless balls, fours and sixes."""
    return styles.batter_style_clusters(Archive(spark, data_dir).raw_deliveries)


def resolve_player_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each player a stable ID, merging spelling variants and separating namesakes. Stored IDs are preserved."""
    archive = Archive(spark, data_dir)
    store = OutputStores(spark, output_dir).maintained("players")
    existing_players = store.read("players") if store.current().tables else None
    resolved = identities.resolve_player_identities(
        archive.fixtures, archive.clean_deliveries, existing_players
    )
    return store.replace("players", resolved)


def team_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw team label pairs whose shared players suggest one club, flagging those already merged by an alias."""
    archive = Archive(spark, data_dir)
    return identities.team_alias_candidates(
        archive.fixtures, archive.clean_deliveries, archive.rules.team_aliases
    )
