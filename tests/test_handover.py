"""Tests for the CSV export of the clean tables."""

import csv
import gzip
from pathlib import Path

from creaseline.jobs import clean
from creaseline.plans.layers import Archive
from creaseline.schemas import DELIVERIES_CLEAN
from tests.records import make_ball, collect_by_key, make_match, write_input_folder


def test_exports_lossless_gzip_csv_readable_by_other_tools(spark, tmp_path, outputs):
    # Synthetic names that CSV writers and readers often corrupt.
    names = [' "A", Ash ', "B\nBirch", "É Elm", "", None] * 100
    balls = [make_ball(1, number, batter=name) for number, name in enumerate(names)]
    archive = Archive(
        spark,
        write_input_folder(
            tmp_path / "input", raw_matches=[make_match(1)], raw_deliveries=balls
        ),
    )
    outcome = clean.export_clean_csv(
        archive.clean_layer, outputs.handover, outputs.reports("handover")
    )
    stats = collect_by_key(outcome.result, "table_name")["deliveries_clean"]
    assert outcome.published and (
        stats.rows_written,
        stats.rows_read,
        stats.rows_changed,
    ) == (500, 500, 0)

    (export_dir,) = outputs.handover.current().locations("deliveries_clean")
    (path,) = Path(export_dir).glob("part-*")
    assert (
        path.name.endswith(".csv.gz")
        and path.stat().st_size < len(gzip.decompress(path.read_bytes())) / 5
    )
    with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
        reader = csv.DictReader(csv_file)
        assert reader.fieldnames == DELIVERIES_CLEAN.names
        assert [record["batter"] for record in reader] == [name or "" for name in names]
