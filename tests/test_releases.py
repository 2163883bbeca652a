"""Test releases built from changed inputs: snapshots, fingerprints, change logs and exports."""

import os
from hashlib import sha256

import duckdb
import pytest

from creaseline.cli import main
from creaseline.duckdb_sql import statement
from creaseline.jobs import queries
from creaseline.sources.inputs import InputFolder
from tests.records import (
    make_ball,
    collect_by_key,
    make_event,
    make_match,
    sorted_rows,
    make_update,
    write_input_folder,
)


def csv_text(*rows: dict) -> str:
    return (
        "\n".join(
            [",".join(rows[0]), *[",".join(map(str, row.values())) for row in rows]]
        )
        + "\n"
    )


def test_fingerprints_ignore_row_order_and_report_changed_matches(
    spark, tmp_path, outputs
):
    def run_fingerprint(balls: list[dict], *options: str) -> int:
        input_dir = write_input_folder(tmp_path / "raw", raw_deliveries=balls)
        return main(
            [
                "fingerprint",
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "output"),
                *options,
            ]
        )

    duplicate_ball = make_ball(1, batter="É")
    balls = [duplicate_ball, duplicate_ball, make_ball(2), make_ball(3)]
    assert run_fingerprint(balls) == run_fingerprint(balls[::-1]) == 0
    serialized_row = "".join(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for _, value in sorted(duplicate_ball.items())
    )
    expected_checksum = (
        2 * int(sha256(serialized_row.encode()).hexdigest()[:15], 16) % 2**60
    )
    assert collect_by_key(outputs.fingerprints.read("baseline"), "match_id")[1][2:] == (
        2,
        expected_checksum,
    )
    updated_balls = [
        duplicate_ball,
        duplicate_ball,
        make_ball(2, batter="a ash"),
        make_ball(4),
    ]
    assert run_fingerprint(updated_balls) == 1
    differences_df = outputs.fingerprints.read("differences").drop("table_name")
    assert sorted_rows(differences_df) == [(2, "changed"), (3, "missing"), (4, "new")]
    assert run_fingerprint(updated_balls, "--accept") == 0


@pytest.mark.parametrize("name", ["refresh_batting_summary"])
def test_rerun_on_changed_raw_tables_matches_fresh_run(spark, tmp_path, name):
    job = getattr(queries, name)
    changes = {
        "match_updates": [make_update(1, make_match())],
        "delivery_feed": [make_event(1, make_ball())],
    }
    for match_ids in ([1], [1, 2]):
        matches = [
            make_match(match_id, season=str(2000 + match_id)) for match_id in match_ids
        ]
        balls = [make_ball(match_id, runs=match_id) for match_id in match_ids]
        input_dir = write_input_folder(
            tmp_path / "raw", raw_matches=matches, raw_deliveries=balls, **changes
        )
        rerun_rows = sorted_rows(job(spark, input_dir, str(tmp_path / "output")))
    assert len(rerun_rows) == 2 and rerun_rows == sorted_rows(job(spark, input_dir))


def test_raw_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    csv_dir = tmp_path / "raw_deliveries.csv"
    csv_dir.mkdir()
    (csv_dir / "a b.csv").write_text(csv_text(make_ball(1, runs=4)))
    (csv_dir / "c.csv").write_text(
        csv_text(dict(reversed(make_ball(2, runs=6).items())))
    )
    inputs = InputFolder(spark, str(tmp_path))
    assert sorted_rows(
        inputs.table("raw_deliveries").select("match_id", "total_runs")
    ) == [(1, 4), (2, 6)]
    (csv_dir / "d.csv").write_text(
        csv_text(
            {
                name: value
                for name, value in make_ball().items()
                if name != "extras_type"
            }
        )
    )
    with pytest.raises(ValueError, match="d.csv lacks the columns extras_type"):
        inputs.table("raw_deliveries")
