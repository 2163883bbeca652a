"""Tests that use deliberately corrupted tables to trigger checks that correct cleaning and summaries always pass."""

import pytest
from pyspark.sql import functions as F

from creaseline.jobs.clean import store_clean_layer
from creaseline.jobs.validate import validate_clean_layer
from creaseline.plans.layers import Archive, CleanLayer
from creaseline.sources.store import Store
from tests.records import make_ball


@pytest.fixture(scope="module")
def clean(spark, sound_dir, tmp_path_factory) -> CleanLayer:
    return store_clean_layer(
        Archive(spark, sound_dir).clean_layer,
        Store(spark, str(tmp_path_factory.mktemp("clean"))),
    )


def overwrite_values(df, condition: str, **values):
    updated_cols = {
        name: F.when(F.expr(condition), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return df.withColumns(updated_cols)


def test_validation_detects_corrupted_clean_layer(spark, sound_dir, clean, outputs):
    matches = overwrite_values(
        clean.matches,
        "match_id = 1",
        city_standard="Elsewhere",
        match_day=1,
        season_start_year=7,
    )
    matches = overwrite_values(
        matches, "match_id = 2", venue_standard="Renamed", player_of_match=None
    ).drop("umpire2")
    deliveries = overwrite_values(
        clean.deliveries, "match_id = 3 AND ball = 1", ball=50, legal_ball=5
    )
    corrupted_layer = CleanLayer(matches, deliveries, [])
    report = validate_clean_layer(
        Archive(spark, sound_dir), corrupted_layer, outputs.reports("v")
    ).report
    assert {(finding.category, finding.check_name) for finding in report.failures} == {
        ("schema", "matches_clean"),
        ("labels", "fill_mismatches"),
        ("labels", "mapping_mismatches"),
        ("derived", "wrong_match_day"),
        ("derived", "wrong_season_start_year"),
        ("derived", "wrong_legal_flags"),
        ("data_loss", "null_player_of_match"),
        ("data_loss", "balls_above_six"),
        ("data_loss", "unmatched_ball_keys"),
    }
