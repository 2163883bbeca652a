"""Row-level validation rules for clean matches and deliveries."""

from pyspark.sql import functions as F

from creaseline.functions import cricket
from creaseline.functions.aggregates import count_cells
from creaseline.functions.dates import season_covers_year, season_start_year, valid_date
from creaseline.functions.logic import is_one_of
from creaseline.functions.text import trimmed
from creaseline.quality.checks import WARN, Check, row_count_check
from creaseline.schemas import BALL_KEY, RUN_COLUMNS

# Dismissal kinds that require a named fielder, and those that allow one.
FIELDER_REQUIRED = ("caught", "stumped")
FIELDER_ALLOWED = ("caught", "run out", "stumped")


def match_rules() -> dict[str, Check]:
    """Return consistency checks for a match's teams, outcome, margin, date and season."""
    teams = F.col("team1_standard"), F.col("team2_standard")
    winner = F.col("winner_standard")
    result = F.col("result")
    margin = F.col("result_margin")
    season = F.col("season_standard")
    no_result = result.eqNullSafe("no result")
    return {
        "same_teams": row_count_check(teams[0] == teams[1], "A team plays itself."),
        "foreign_toss_winner": row_count_check(
            ~is_one_of(F.col("toss_winner_standard"), *teams),
            "The toss winner is missing or did not play.",
        ),
        "foreign_winner": row_count_check(
            winner.isNotNull() & ~is_one_of(winner, *teams), "The winner did not play."
        ),
        "winner_missing": row_count_check(
            winner.isNull() & ~no_result, "A match with a result has no winner."
        ),
        "winner_on_no_result": row_count_check(
            winner.isNotNull() & no_result, "A match without a result has a winner."
        ),
        "margin_misplaced": row_count_check(
            F.when(margin.isNull(), cricket.is_decided()).otherwise(
                result.isin(*cricket.UNDECIDED_RESULTS)
            ),
            "A win lacks its margin, or an undecided match has one.",
        ),
        "tie_super_over": row_count_check(
            result.eqNullSafe("tie") != F.col("super_over").eqNullSafe("Y"),
            "A tie has no super over, or a super over follows no tie.",
        ),
        "unparsed_dates": row_count_check(
            F.isnull("match_date"), "The date is no real day written as yyyy-MM-dd."
        ),
        "padded_seasons": row_count_check(
            season != F.col("season_raw"), "The season label has white space around it."
        ),
        "season_date_mismatch": row_count_check(
            F.isnotnull("match_date")
            & ~season_covers_year(season, F.year("match_date")),
            "The date lies outside the years of its season.",
        ),
    }


def delivery_rules() -> dict[str, Check]:
    """Return consistency checks for a delivery's runs, wicket details, fielder and teams."""
    is_wicket = F.col("is_wicket")
    kind = F.col("dismissal_kind")
    has_player = F.isnotnull("player_dismissed")
    has_fielder = F.isnotnull("fielder")
    return {
        "negative_runs": Check(
            count_cells(RUN_COLUMNS, lambda runs: runs < 0), "Run cells below zero."
        ),
        "run_arithmetic": row_count_check(
            cricket.has_wrong_total(), "The total is not runs off the bat plus extras."
        ),
        "wicket_flag": row_count_check(
            ~is_one_of(is_wicket, 0, 1), "The wicket flag is neither 0 nor 1."
        ),
        "wicket_without_player": row_count_check(
            (is_wicket == 1) & ~has_player, "A wicket names no player."
        ),
        "wicket_without_kind": row_count_check(
            (is_wicket == 1) & kind.isNull(), "A wicket names no kind of dismissal."
        ),
        "player_without_wicket": row_count_check(
            has_player & ~is_wicket.eqNullSafe(1), "A player is out without a wicket."
        ),
        "details_without_wicket": row_count_check(
            (is_wicket == 0) & (has_player | kind.isNotNull()),
            "A ball without a wicket has dismissal details.",
        ),
        "fielder_missing": row_count_check(
            kind.isin(*FIELDER_REQUIRED) & ~has_fielder,
            "A catch or stumping names no fielder.",
        ),
        "fielder_misplaced": row_count_check(
            has_fielder & ~is_one_of(kind, *FIELDER_ALLOWED),
            "A fielder is named where none takes part.",
        ),
        "run_out_without_fielder": row_count_check(
            (kind == "run out") & ~has_fielder,
            "A run out names no fielder, which scorers may leave open.",
            WARN,
        ),
        "same_teams": row_count_check(
            F.col("batting_team_standard") == F.col("bowling_team_standard"),
            "A team bowls to itself.",
        ),
    }


def derived_match_rules() -> dict[str, Check]:
    """Return checks that derived match columns agree with their source columns and that `match_id` is not null."""
    match_date = F.col("match_date")
    derivations = {
        "season_standard": trimmed(F.col("season_raw")),
        "season_start_year": season_start_year(F.col("season_standard")),
        "match_date": valid_date(F.col("date_raw")),
        "match_year": F.year(match_date),
        "match_month": F.month(match_date),
        "match_day": F.dayofmonth(match_date),
    }
    checks = {
        f"wrong_{name}": row_count_check(
            ~F.col(name).eqNullSafe(expected),
            f"{name} does not follow from its source.",
        )
        for name, expected in derivations.items()
    }
    return checks | {
        "null_match_ids": row_count_check(F.isnull("match_id"), "A match has no id.")
    }


def derived_delivery_rules() -> dict[str, Check]:
    """Return checks that the legal-ball flags agree with the extras type and that no key column is null."""
    is_legal = cricket.is_legal_ball()
    flags_agree = F.col("is_legal_delivery").eqNullSafe(is_legal) & F.col(
        "legal_ball"
    ).eqNullSafe(is_legal.cast("bigint"))
    return {
        "wrong_legal_flags": row_count_check(
            ~flags_agree, "A legal-ball flag does not follow from the extras type."
        ),
        "null_ball_key_cells": Check(
            count_cells(BALL_KEY, F.isnull), "Null cells in the ball key."
        ),
    }
