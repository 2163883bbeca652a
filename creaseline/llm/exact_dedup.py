"""Exact deduplication using Structured Streaming, with keyed state that is stored on disk and never expires.

Texts are duplicates if they are identical after removing all whitespace; null is treated as empty. Two chained
streaming queries, both checkpointed, process a table incrementally as files are added to it:

1. The first reads each text once and writes its hash, id, length and location (file and row) to a ledger.
2. The second aggregates the ledger into one RocksDB entry per hash: the row count, the row to keep, and the location
   of the first row seen (`witness`). Partial aggregation before the shuffle avoids skew from large duplicate groups.

The state holds no text. When a hash recurs, the new rows and the first-seen row are fetched by location and compared
byte by byte. If they differ (a hash collision), the rows with that hash are grouped by content instead.
"""

import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from creaseline.llm.text import text_or_empty, remove_white_space
from creaseline.operators.joins import IdBitmap, attach, salted_left_join
from creaseline.sources import files
from creaseline.sources.workspace import new_work_folder, shared_folder, work_table

KEY_BYTES = 16
ROW_LOCATION_COLUMNS = ["file", "row"]
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each run stops after processing the backlog, so there is no benefit in keeping state stores loaded on executors.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# By default, Spark skips files that are more than a week older than the newest file it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


def _row_location() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _dedup_aggregates() -> list[Column]:
    """Aggregate `group_size` and `keeper`, chosen by longest original text, smallest id (nulls last), then location."""
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        *ROW_LOCATION_COLUMNS,
    )
    return [F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class CopyFinder:
    """Incrementally finds exact duplicates in a Parquet table with `doc_id` and `text` columns.

    The ledger and state are kept in `folder` on shared storage. The table must be append-only: files may be added, but
    not modified or deleted. The state is keyed by the first `key_bytes` bytes of the SHA-256 hash. A shorter key
    reduces the state size and makes collisions more likely, but never changes the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        folder: str | None = None,
        key_bytes: int = KEY_BYTES,
    ):
        self._spark = spark
        self._table = table.rstrip("/")
        self._key_bytes = key_bytes
        self._folder = folder or new_work_folder(spark, "copies")
        self._schema = (
            spark.read.parquet(_escape_glob(self._table))
            .select("doc_id", "text")
            .schema
        )
        self._ledger_schema = (
            self._described(self._read([self._table])).drop("content").schema
        )

    def catch_up(
        self, source_options: Mapping[str, str | int] | None = None
    ) -> "CopyFinder":
        """Process all new files. Options such as `maxBytesPerTrigger` split a backlog into several micro-batches."""
        session = self._spark.newSession()
        for name, value in (self._spark.conf.getAll | STATE_STORE_CONFIG).items():
            if name in STATE_STORE_CONFIG or session.conf.isModifiable(name):
                session.conf.set(name, value)
        options = ALL_FILES_OPTIONS | dict(source_options or {})

        # The file source requires a directory or a glob. A single-name glob also works when the table is one file.
        pattern = re.sub(r"([^/]+)$", r"{\1}", _escape_glob(self._table))
        docs = (
            session.readStream.schema(self._schema).options(**options).parquet(pattern)
        )
        ledger_entries = self._described(docs).drop("content")
        self._run(
            "ledger",
            ledger_entries.writeStream.format("parquet").option(
                "path", f"{self._folder}/ledger"
            ),
        )

        ledger = (
            session.readStream.schema(self._ledger_schema)
            .options(**options)
            .parquet(f"{self._folder}/ledger")
        )
        state = ledger.groupBy("key").agg(
            *_dedup_aggregates(),
            F.min(F.struct("seen_at", *ROW_LOCATION_COLUMNS)).alias("witness"),
        )
        changes = state.unionByName(
            ledger.select("key", *ROW_LOCATION_COLUMNS), allowMissingColumns=True
        )
        self._run(
            "state",
            changes.writeStream.outputMode("update").foreachBatch(self._check_hits),
        )
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `file` and `row` for every processed row.

        Exactly one row per group is kept, even if rows are fully identical. An empty table returns no rows.
        """
        ledger = self._spark.read.schema(self._ledger_schema).parquet(
            f"{self._folder}/ledger"
        )
        duplicate_keys = (
            ledger.groupBy("key")
            .agg(*_dedup_aggregates(), F.lit(False).alias("is_mixed"))
            .limit(0)
        )
        if files.exists(self._spark, f"{self._folder}/hits"):
            duplicate_keys = self._spark.read.schema(duplicate_keys.schema).parquet(
                f"{self._folder}/hits"
            )
        # These values are all monotonic, so the result is the same if a batch was written twice.
        groups = (
            duplicate_keys.groupBy("key")
            .agg(F.max("group_size"), F.min("keeper"), F.max("is_mixed"))
            .toDF(*duplicate_keys.columns)
        )
        grouped = salted_left_join(ledger, groups, ["key"], ROW_LOCATION_COLUMNS)
        if not duplicate_keys.filter("is_mixed").isEmpty():
            collisions = work_table(
                self._fetch(grouped.filter("is_mixed").select(*ROW_LOCATION_COLUMNS)),
                "mixed-digests",
            )
            regrouped = salted_left_join(
                collisions,
                collisions.groupBy("content").agg(*_dedup_aggregates()),
                ["content"],
                ROW_LOCATION_COLUMNS,
            )
            grouped = (
                grouped.filter("is_mixed IS NOT TRUE")
                .drop("is_mixed")
                .unionByName(regrouped.drop("content"))
            )

        canonical = F.col("keeper")
        return grouped.select(
            "doc_id",
            F.when(canonical.isNull(), F.col("doc_id"))
            .otherwise(canonical["doc_id"])
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (
                canonical.isNull()
                | (canonical["file"] == F.col("file"))
                & (canonical["row"] == F.col("row"))
            ).alias("kept"),
            "text_sha256",
            *ROW_LOCATION_COLUMNS,
        )

    def kept_rows(self) -> DataFrame:
        """Return the table with all its columns, excluding known duplicates."""
        rows = self._spark.read.parquet(_escape_glob(self._table)).select(
            F.struct("*").alias("document"), *_row_location()
        )
        return (
            IdBitmap(
                self.decisions().filter(~F.col("kept")).select(*ROW_LOCATION_COLUMNS)
            )
            .remove(rows)
            .select("document.*")
        )

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint_path = f"{self._folder}/progress/{name}"
        writer.option("checkpointLocation", checkpoint_path).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(_escape_glob, paths))

    def _described(
        self, docs: DataFrame, locations: IdBitmap | None = None
    ) -> DataFrame:
        with_location = docs.select("doc_id", "text", *_row_location())
        normalized = (
            locations.keep(with_location) if locations else with_location
        ).select(
            "doc_id",
            *ROW_LOCATION_COLUMNS,
            F.length(text_or_empty()).alias("length"),
            remove_white_space().alias("content"),
        )
        hashed = normalized.withColumns(
            {"text_sha256": F.sha2("content", 256), "seen_at": F.current_timestamp()}
        )
        return hashed.withColumn(
            "key", F.unhex(F.substring("text_sha256", 1, 2 * self._key_bytes))
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Read the rows at the given locations, including `content`. Only files containing those rows are opened."""
        paths = [
            unquote(row["file"])
            for row in locations.select("file").distinct().collect()
        ]
        return self._described(self._read(paths), IdBitmap(locations))

    def _check_hits(self, batch: DataFrame, _batch_id: int) -> None:
        """Record the micro-batch's duplicate keys, flagging hash collisions where the content differs."""
        temp_dir = files.ManagedFolder(self._spark, shared_folder(self._spark), "hits")

        def materialize(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{temp_dir.path}/{name}")
            return self._spark.read.schema(df.schema).parquet(f"{temp_dir.path}/{name}")

        changes = materialize(
            batch.filter(~F.col("group_size").eqNullSafe(1)), "changes"
        )
        duplicate_keys = changes.dropna(subset="group_size")
        new_rows = changes.filter(F.isnull("group_size"))
        if not duplicate_keys.isEmpty():
            matched = salted_left_join(
                new_rows.select("key", *ROW_LOCATION_COLUMNS),
                duplicate_keys.select("key", "group_size"),
                ["key"],
                ROW_LOCATION_COLUMNS,
            )
            locations = materialize(
                matched.dropna()
                .select(*ROW_LOCATION_COLUMNS)
                .union(duplicate_keys.select("witness.file", "witness.row")),
                "places",
            )
            collision_flags = (
                self._fetch(locations)
                .groupBy("key")
                .agg((F.count_distinct("content") > 1).alias("is_mixed"))
            )
            # A plain join would push a null check on the key down to the scan, hashing every text in the opened files.
            checked = attach(
                duplicate_keys.select("key", "group_size", "keeper"),
                collision_flags,
                ["key"],
                "left",
            )
            checked.fillna({"is_mixed": True}).write.mode("append").parquet(
                f"{self._folder}/hits"
            )
        temp_dir.discard()


def find_source_parquet_dir(docs: DataFrame) -> str | None:
    """Return the source directory if the DataFrame is a full, untransformed scan of one Parquet directory, else None."""
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return None
    paths = set(docs.inputFiles())
    folders = {unquote(path.rpartition("/")[0]) for path in paths}
    if len(folders) != 1 or not all(path.endswith(".parquet") for path in paths):
        return None
    folder = folders.pop()
    reader = docs.sparkSession.read.option("recursiveFileLookup", True)
    if (
        set(reader.schema(docs.schema).parquet(_escape_glob(folder)).inputFiles())
        != paths
    ):
        return None
    return (
        folder
        if docs.sparkSession.read.parquet(_escape_glob(folder)).dtypes == docs.dtypes
        else None
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per group of duplicate texts, preserving all columns.

    A plain scan of a Parquet directory is processed in place. Any other DataFrame is first written to Parquet to give
    its rows stable locations, as is one with a column that would shadow Spark's `_metadata`.
    """
    table = (
        None
        if "_metadata" in map(str.lower, docs.columns)
        else find_source_parquet_dir(docs)
    )
    if table is None:
        table = new_work_folder(docs.sparkSession, "documents")
        column_names = [
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs.columns)
        ]
        docs.toDF(*column_names).write.parquet(table)
    return (
        CopyFinder(docs.sparkSession, table).catch_up().kept_rows().toDF(*docs.columns)
    )
