"""Schemas for the input, clean and summary tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()

INNINGS_KEY = ["match_id", "inning"]
BALL_KEY = [*INNINGS_KEY, "over", "ball"]
RUN_COLUMNS = ["batsman_runs", "extra_runs", "total_runs"]
MATCH_TEAM_COLUMNS = ["team1", "team2", "toss_winner", "winner"]
DELIVERY_TEAM_COLUMNS = ["batting_team", "bowling_team"]
DELIVERY_PLAYER_COLUMNS = [
    "batter",
    "bowler",
    "non_striker",
    "player_dismissed",
    "fielder",
]


def columns(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of `schemas` into a single schema."""
    return StructType([field for schema in schemas for field in schema])


RAW_MATCHES = columns(
    id=BIGINT,
    season=TEXT,
    city=TEXT,
    date=TEXT,
    match_type=TEXT,
    player_of_match=TEXT,
    venue=TEXT,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    winner=TEXT,
    result=TEXT,
    result_margin=DOUBLE,
    target_runs=DOUBLE,
    target_overs=DOUBLE,
    super_over=TEXT,
    method=TEXT,
    umpire1=TEXT,
    umpire2=TEXT,
)

RAW_DELIVERIES = columns(
    match_id=BIGINT,
    inning=INT,
    batting_team=TEXT,
    bowling_team=TEXT,
    over=INT,
    ball=INT,
    batter=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    batsman_runs=INT,
    extra_runs=INT,
    total_runs=INT,
    extras_type=TEXT,
    is_wicket=INT,
    player_dismissed=TEXT,
    dismissal_kind=TEXT,
    fielder=TEXT,
)

DELIVERY_FEED = merge_schemas(
    columns(
        event_id=BIGINT,
        bowled_at=TIMESTAMP,
        sent_at=TIMESTAMP,
        revision=INT,
        is_void=BOOLEAN,
    ),
    RAW_DELIVERIES,
)

ALIASES = columns(raw_name=TEXT, standard_name=TEXT)

INPUT_TABLES = {
    "raw_matches": RAW_MATCHES,
    "raw_deliveries": RAW_DELIVERIES,
    "delivery_feed": DELIVERY_FEED,
    "match_updates": merge_schemas(
        columns(update_id=BIGINT, issued_at=TIMESTAMP), RAW_MATCHES
    ),
    "source_files": columns(
        file_id=BIGINT,
        dataset=TEXT,
        file_name=TEXT,
        recorded_sha256=TEXT,
        csv_text=TEXT,
    ),
    "team_aliases": ALIASES,
    "venue_aliases": ALIASES,
    "city_aliases": ALIASES,
    "venue_cities": columns(venue=TEXT, city=TEXT),
    "allowed_labels": columns(field_name=TEXT, allowed_label=TEXT),
}

MATCHES_CLEAN = columns(
    match_id=BIGINT,
    season_raw=TEXT,
    season_standard=TEXT,
    season_start_year=BIGINT,
    date_raw=TEXT,
    match_date=DATE,
    match_year=BIGINT,
    match_month=BIGINT,
    match_day=BIGINT,
    match_type=TEXT,
    city_raw=TEXT,
    city_standard=TEXT,
    venue_raw=TEXT,
    venue_standard=TEXT,
    team1_raw=TEXT,
    team1_standard=TEXT,
    team2_raw=TEXT,
    team2_standard=TEXT,
    toss_winner_raw=TEXT,
    toss_winner_standard=TEXT,
    toss_decision=TEXT,
    winner_raw=TEXT,
    winner_standard=TEXT,
    player_of_match=TEXT,
    result=TEXT,
    result_margin=DOUBLE,
    target_runs=DOUBLE,
    target_overs=DOUBLE,
    super_over=TEXT,
    method=TEXT,
    umpire1=TEXT,
    umpire2=TEXT,
)

DELIVERIES_CLEAN = columns(
    match_id=BIGINT,
    inning=BIGINT,
    batting_team_raw=TEXT,
    batting_team_standard=TEXT,
    bowling_team_raw=TEXT,
    bowling_team_standard=TEXT,
    over=BIGINT,
    ball=BIGINT,
    batter=TEXT,
    bowler=TEXT,
    non_striker=TEXT,
    batsman_runs=BIGINT,
    extra_runs=BIGINT,
    total_runs=BIGINT,
    extras_type=TEXT,
    is_wicket=BIGINT,
    player_dismissed=TEXT,
    dismissal_kind=TEXT,
    fielder=TEXT,
    is_legal_delivery=BOOLEAN,
    legal_ball=BIGINT,
)

CLEAN_TABLES = {"matches_clean": MATCHES_CLEAN, "deliveries_clean": DELIVERIES_CLEAN}

MATCH_SUMMARY = columns(
    match_id=BIGINT,
    season_label=TEXT,
    match_date=DATE,
    city=TEXT,
    venue=TEXT,
    team1=TEXT,
    team2=TEXT,
    toss_winner=TEXT,
    toss_decision=TEXT,
    winning_team=TEXT,
    result=TEXT,
    result_margin=DOUBLE,
    player_of_match=TEXT,
    match_type=TEXT,
    super_over=TEXT,
    method=TEXT,
    match_decided=BOOLEAN,
    toss_winner_is_match_winner=BOOLEAN,
    losing_team=TEXT,
    win_margin_type=TEXT,
    match_stage=TEXT,
    innings_count=BIGINT,
    match_recorded_deliveries=BIGINT,
    match_legal_balls=BIGINT,
    match_illegal_deliveries=BIGINT,
    match_total_runs=BIGINT,
    match_batsman_runs=BIGINT,
    match_extra_runs=BIGINT,
    match_wickets=BIGINT,
    match_bowler_wickets=BIGINT,
    match_fours=BIGINT,
    match_sixes=BIGINT,
    match_dot_balls=BIGINT,
)

INNINGS_SUMMARY = columns(
    match_id=BIGINT,
    season=TEXT,
    inning=BIGINT,
    batting_team=TEXT,
    bowling_team=TEXT,
    recorded_deliveries=BIGINT,
    legal_balls=BIGINT,
    illegal_deliveries=BIGINT,
    total_runs=BIGINT,
    batsman_runs=BIGINT,
    extra_runs=BIGINT,
    wickets=BIGINT,
    bowler_wickets=BIGINT,
    fours=BIGINT,
    sixes=BIGINT,
    dot_balls=BIGINT,
    run_rate=DOUBLE,
)

TEAM_SEASON_SUMMARY = columns(
    season=TEXT,
    team=TEXT,
    matches_played=BIGINT,
    decided_matches=BIGINT,
    wins=BIGINT,
    losses=BIGINT,
    ties=BIGINT,
    no_results=BIGINT,
    win_percentage=DOUBLE,
    total_runs_scored=BIGINT,
    total_runs_conceded=BIGINT,
    average_runs_scored=DOUBLE,
    average_runs_conceded=DOUBLE,
    total_wickets_taken=BIGINT,
    total_wickets_lost=BIGINT,
    toss_wins=BIGINT,
    toss_decided_matches=BIGINT,
    toss_match_wins=BIGINT,
    toss_to_match_win_percentage=DOUBLE,
)

BATTING_SUMMARY = columns(
    season=TEXT,
    batter=TEXT,
    matches=BIGINT,
    runs=BIGINT,
    balls_faced=BIGINT,
    fours=BIGINT,
    sixes=BIGINT,
    boundary_runs=BIGINT,
    dot_balls=BIGINT,
    dismissals=BIGINT,
    strike_rate=DOUBLE,
    batting_average=DOUBLE,
    boundary_percentage=DOUBLE,
    dot_ball_percentage=DOUBLE,
)

BOWLING_SUMMARY = columns(
    season=TEXT,
    bowler=TEXT,
    matches=BIGINT,
    legal_balls=BIGINT,
    overs_bowled=DOUBLE,
    runs_conceded=BIGINT,
    wickets=BIGINT,
    economy_rate=DOUBLE,
    dot_balls=BIGINT,
    dot_ball_percentage=DOUBLE,
    wides=BIGINT,
    no_balls=BIGINT,
)

SUMMARY_TABLES = {
    "match_summary": MATCH_SUMMARY,
    "innings_summary": INNINGS_SUMMARY,
    "team_season_summary": TEAM_SEASON_SUMMARY,
    "batting_summary": BATTING_SUMMARY,
    "bowling_summary": BOWLING_SUMMARY,
}
