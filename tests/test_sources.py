import hashlib
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from creaseline.operators.reshape import create_literal_frame
from creaseline.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    RAW_DELIVERIES,
    TEXT,
    columns,
)
from creaseline.sources import files, ledger, workspace
from creaseline.sources.fingerprints import file_digests, fingerprint
from creaseline.sources.inputs import InputFolder
from creaseline.sources.store import Store
from tests.records import make_ball, sorted_rows

# Synthetic values that CSV writers and readers often corrupt.
CSV_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    '"a"',
    "\n",
    "\r",
    "a\r\nb",
    "\\",
    '\\"',
    "\x00",
    "NA",
    "null",
    "#x",
    "\t",
    "é\N{CRICKET BAT AND BALL}",
    '",\n"',
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "long " * 10_000,
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_csv_round_trip_is_lossless(spark, store):
    numbers = [None, 0.1 + 0.2, 1e-300, float("nan"), float("-inf")]
    dates = [None, date(2012, 2, 29), date(1500, 1, 1)]
    rows = [
        (
            index,
            text,
            numbers[index % 5],
            dates[index % 3],
            [None, True, False][index % 3],
            text,
        )
        for index, text in enumerate(CSV_EDGE_CASE_TEXTS)
    ]
    df = create_literal_frame(
        spark,
        rows,
        columns(id=BIGINT, text=TEXT, number=DOUBLE, day=DATE, flag=BOOLEAN, last=TEXT),
    )
    loaded_df = store.replace("fragile", df, "csv")
    assert loaded_df.dtypes == df.dtypes
    assert sorted_rows(loaded_df) == sorted_rows(df)


def test_replace_does_not_affect_other_tables_or_existing_readers(spark, store):
    store.replace("other", spark.range(1))
    previous_df = store.replace("table", spark.range(2))
    store.replace("table", spark.range(3))
    assert (
        store.read("other").count(),
        previous_df.count(),
        store.read("table").count(),
    ) == (1, 2, 3)


def test_interrupted_draft_is_rolled_back(spark, store):
    store.replace("table", spark.range(2))
    files_before = set(Path(store.root).rglob("*"))
    with pytest.raises(KeyboardInterrupt), store.draft() as draft:
        draft.write("table", spark.range(5))
        assert store.read("table").count() == 2
        raise KeyboardInterrupt
    assert set(Path(store.root).rglob("*")) == files_before


def test_publish_fails_on_concurrent_write_conflict(spark, store):
    with store.draft() as stale_draft:
        stale_draft.write("table", spark.range(1))
        store.replace("table", spark.range(2))
        with pytest.raises(FileExistsError):
            stale_draft.publish()
    assert store.read("table").count() == 2


def test_partitions_are_overwritten_or_dropped_independently(spark, store):
    partition_key = F.col("id") % 3
    with store.draft() as first_draft:
        first_draft.write_parts("table", spark.range(6), partition_key)
        first_draft.publish()
    with store.draft(store.current()) as second_draft:
        second_draft.write_parts(
            "table", spark.range(10, 11), partition_key, replacing=[1, 2]
        )
        second_draft.publish()
    assert {row.id for row in store.read("table").collect()} == {0, 3, 10}
    assert second_draft.locations("table", [0]) == first_draft.locations("table", [0])
    assert store.current().read("table", [2]).count() == 0


def test_store_is_relocatable_and_accepts_uri(spark, tmp_path):
    Store(spark, (tmp_path / "here").as_uri()).replace("table", spark.range(4))
    (tmp_path / "here").rename(tmp_path / "there")
    assert Store(spark, str(tmp_path / "there")).read("table").count() == 4


def test_raw_csv_resolves_columns_by_name_and_parses_null_tokens(spark, tmp_path):
    row = make_ball(
        7,
        runs=4,
        batter='"Ash, Jr"',
        extras_type="NA",
        fielder="None",
        dismissal_kind="",
        player_dismissed="",
    )
    header = ["note", *reversed(RAW_DELIVERIES.names)]
    (tmp_path / "raw_deliveries.csv").write_text(
        f"{','.join(header)}\n{','.join(str(row.get(name)) for name in header)}\n"
    )
    loaded_df = InputFolder(spark, str(tmp_path)).table("raw_deliveries")
    assert loaded_df.schema == RAW_DELIVERIES
    assert loaded_df.first().asDict() == make_ball(7, runs=4, batter="Ash, Jr")


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "raw_matches.parquet"))
    inputs = InputFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns season, city"):
        inputs.table("raw_matches")
    with pytest.raises(FileNotFoundError, match="raw_deliveries"):
        inputs.table("raw_deliveries")


def test_fingerprint_and_digest_reflect_file_changes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"one")
    original_fingerprint = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == original_fingerprint
    (tmp_path / "a.csv").write_bytes(b"two")
    assert fingerprint(spark, [str(tmp_path)]) != original_fingerprint
    assert file_digests(spark, [str(tmp_path)]).first()[1:] == (
        3,
        hashlib.sha256(b"two").hexdigest(),
    )


def _session_without_checkpoint_folder(master: str, conf: dict):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = _session_without_checkpoint_folder(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(_session_without_checkpoint_folder("yarn", {}))


def test_ledger_limits_read_and_write_amplification_as_it_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLDERS_PER_TIER", 3)
    event_ledger = ledger.Ledger("events", "match_id")
    for batch in range(10):
        with store.draft(store.current()) as draft:
            event_ledger.append(
                draft,
                spark.range(20_000).select(
                    (F.col("id") % 200 * 10 + batch).alias("match_id"), "id"
                ),
            )
            draft.publish()
    rows_written = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(f"{store.root}/data")
        .count()
    )
    assert event_ledger.read(draft).count() == 200_000 and rows_written < 3 * 200_000
    assert len(draft.locations("events")) == 2 and len(store.superseded_folders()) == 8

    keys_df = spark.range(15, 16).toDF("match_id")
    result_df = event_ledger.read(draft, ledger.KeyFilter(keys_df))
    assert len(result_df.collect()) == 100
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2_000
    monkeypatch.setattr(ledger, "PUSHED_KEYS", 0)
    assert sorted_rows(
        event_ledger.read(draft, ledger.KeyFilter(keys_df))
    ) == sorted_rows(result_df)


def test_loop_table_retains_only_last_two_iterations(spark):
    table = workspace.LoopTable("doubling")
    df = spark.range(1, 2)
    for _ in range(4):
        df = table.write(df.select((F.col("id") * 2).alias("id")))
    assert df.first().id == 16
    assert (
        len(files.list_names(spark, workspace.shared_folder(spark), "doubling-*")) == 2
    )
