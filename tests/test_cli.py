import csv
import json

import pytest

from creaseline.cli import main
from creaseline.queries import QUERIES
from tests.records import make_match


@pytest.fixture
def command(spark, tmp_path):
    return lambda *args: main([*args, "--output", str(tmp_path / "output")])


def _write_rows(folder, rows: list[dict]) -> str:
    folder.mkdir()
    for file_name in ("once.csv", "again.csv"):
        with (folder / file_name).open("w", newline="") as file:
            writer = csv.DictWriter(file, list(rows[0]))
            writer.writeheader()
            writer.writerows(rows)
    return str(folder)


def test_failed_check_or_missing_table_returns_exit_code_one(
    command, awkward_dir, capsys
):
    assert command("clean", "--input", awkward_dir) == 1
    assert "FAIL gate.repeated_ball_keys" in capsys.readouterr().out
    assert command("summarize") == 1
    assert (
        command("clean", "--input", awkward_dir, "--unchecked")
        == command("summarize", "--unchecked")
        == 0
    )
    assert command("readiness") == 1


def test_lists_all_queries_and_runs_query_by_name(command, sound_dir, outputs, capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in stdout and query.__doc__
        for name, query in QUERIES.items()
    )
    assert command("run", "season_scoring", "--input", sound_dir) == 0
    assert outputs.results.read("season_scoring").count() == 3


def test_rejects_unknown_threshold_before_running(command, capsys):
    with pytest.raises(SystemExit):
        command("analyze", "--set", "min_luck=3")
    assert "min_balls_faced" in capsys.readouterr().err
