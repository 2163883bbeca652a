"""Tests for how data quality gates allow or block publishing job outputs."""

import hashlib
from pathlib import Path

import pytest
from creaseline.jobs import clean
from creaseline.plans.layers import Archive
from creaseline.schemas import SUMMARY_TABLES
from tests.leagues import generate_valid_league
from tests.records import make_ball, make_match, sorted_rows, write_input_folder


@pytest.fixture(scope="module")
def sound(spark, sound_dir) -> Archive:
    return Archive(spark, sound_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> Archive:
    return Archive(spark, awkward_dir)


@pytest.fixture
def partly_faulty(spark, tmp_path) -> Archive:
    matches = [
        make_match(1),
        make_match(2, date="soon"),
        make_match(3),
        make_match(4, season="2015"),
    ]
    balls = [
        make_ball(1, runs=4),
        make_ball(1, 2, batter=None, runs=1),
        make_ball(2),
        make_ball(2),
        make_ball(3, batting_team="Foxes"),
        make_ball(9),
    ]
    return Archive(
        spark,
        write_input_folder(
            tmp_path / "input", raw_matches=matches, raw_deliveries=balls
        ),
    )


def hash_files(folder: str) -> dict[str, str]:
    return {
        path.name: hashlib.sha256(path.read_bytes()).hexdigest()
        for path in Path(folder).iterdir()
    }


def failed_checks(outcome) -> set[str]:
    return {
        f"{finding.category}.{finding.check_name}"
        for finding in outcome.report.failures
    }


def stop(*_, **__):
    raise KeyboardInterrupt


def test_failed_export_writes_report_and_preserves_previous_export(
    sound, awkward, outputs
):
    reports = outputs.reports("clean")
    original_hashes = hash_files(sound.inputs.path)
    successful_run = clean.export_clean_layer(sound, outputs.clean, reports, "csv")
    assert successful_run.published and all(
        row.exported for row in successful_run.result.collect()
    )
    assert {"read_back", "inputs"} <= {
        finding.category for finding in successful_run.report.findings
    }

    failed_run = clean.export_clean_layer(awkward, outputs.clean, reports)
    assert not failed_run.published
    assert (
        reports.read("findings").filter("status = 'FAIL'").count()
        == len(failed_run.report.failures)
        > 0
    )
    assert sorted_rows(outputs.clean.read("matches_clean")) == sorted_rows(
        sound.clean_matches
    )
    assert hash_files(sound.inputs.path) == original_hashes


def test_input_modified_during_run_blocks_export(spark, outputs, tmp_path, monkeypatch):
    input_dir = write_input_folder(tmp_path / "input", **generate_valid_league())

    def touch_alias_table(_):
        Path(input_dir, "city_aliases.parquet").touch()
        return []

    monkeypatch.setattr(clean, "_check_export", touch_alias_table)
    outcome = clean.export_clean_layer(
        Archive(spark, input_dir), outputs.clean, outputs.reports("clean")
    )
    assert failed_checks(outcome) == {"inputs.unchanged"}
    assert not outputs.clean.current().tables
