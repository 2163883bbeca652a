"""Versioned output tables with atomic commits and immutable files.

A job stages plain Parquet or CSV directories, validates them, and then commits a release by writing a numbered JSON
manifest. Readers use the latest manifest, so they never see partial output from a failed or interrupted job:

    <root>/data/<table>-<unique suffix>/part-*.parquet
    <root>/releases/000000000001.json

A store supports one writer at a time. Earlier releases remain readable until their owner deletes them.
"""

import json
import posixpath
from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.sources import files
from creaseline.sources.csv_folders import read_lossless_csv, write_lossless_csv

DATA, RELEASES = "data", "releases"
DEFAULT_PART = "whole"

WRITERS_PER_PART = 4

# Large files have too many distinct names for Parquet dictionary encoding. Zstandard compresses them far better
# than Snappy.
CODEC = "zstd"


def _release_file(root: str, version: int) -> str:
    return f"{root}/{RELEASES}/{version:012d}.json"


def repartition_for_write(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Salt and rebalance rows so that a few tasks write each partition. AQE adds tasks for large partitions."""
    salted_df = df.withColumns(
        {"_part": partition_expr, "_salt": F.spark_partition_id() % WRITERS_PER_PART}
    )
    return salted_df.hint("rebalance", "_part", "_salt").drop("_part", "_salt")


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, file format and each partition's directories relative to the store root."""

    schema: dict
    folders: dict[str, list[str]]
    file_format: str = "parquet"


@dataclass
class Release:
    """A consistent snapshot of related tables, with their view names and writer metadata."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def locations(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        if name not in self.tables:
            raise FileNotFoundError(f"{self.root} holds no table {name}")
        folders = self.tables[name].folders
        partition_keys = folders if partition_ids is None else map(str, partition_ids)
        return [
            f"{self.root}/{folder}"
            for key in partition_keys
            for folder in folders.get(key, [])
        ]

    def read(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        locations = self.locations(name, partition_ids)
        schema = StructType.fromJson(self.tables[name].schema)
        if not locations:
            return self.spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        if self.tables[name].file_format == "csv":
            return read_lossless_csv(self.spark, locations, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*locations)
        )

    def columns_in_files(self, name: str) -> list[str]:
        """Return a table's column names from its data files rather than from the manifest."""
        reader = self.spark.read.format(self.tables[name].file_format).option(
            "header", True
        )
        return reader.load(self.locations(name)).columns


class DraftRelease(Release):
    """An uncommitted release, invisible to readers until `publish` is called."""

    def __init__(self, previous: Release, keep_tables: bool):
        super().__init__(previous.spark, previous.root, previous.number + 1)
        if keep_tables:
            self.tables = dict(previous.tables)
            self.views = list(previous.views)
            self.notes = dict(previous.notes)
        self.own_folders: list[files.ManagedFolder] = []
        self.handed_over = False

    def _new_folder(self, name: str) -> str:
        folder = files.ManagedFolder(self.spark, f"{self.root}/{DATA}", name)
        self.own_folders.append(folder)
        return folder.path

    def _relative(self, path: str) -> str:
        return posixpath.relpath(path, self.root)

    def _write_by_part(self, name: str, df: DataFrame) -> dict[str, str]:
        path = self._new_folder(name)
        df.write.partitionBy("part").parquet(path, compression=CODEC)
        partition_dirs = files.list_names(self.spark, path, "part=*")
        return {
            entry.removeprefix("part="): self._relative(f"{path}/{entry}")
            for entry in partition_dirs
        }

    def _folders(self, name: str) -> dict[str, list[str]]:
        return self.tables[name].folders if name in self.tables else {}

    def _record(
        self,
        name: str,
        schema: StructType,
        added: Mapping[str, str],
        dropped: Collection[str] = (),
    ) -> None:
        retained = {
            key: folders
            for key, folders in self._folders(name).items()
            if key not in dropped
        }
        updated = {
            key: [*retained.get(key, []), folder] for key, folder in added.items()
        }
        self.tables[name] = StoredTable(schema.jsonValue(), retained | updated)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        gzip_csv: bool = False,
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame backed by the written files."""
        path = self._new_folder(name)
        if file_format == "csv":
            write_lossless_csv(df, path, gzip_csv)
        elif file_format == "parquet":
            df.write.parquet(path, compression=CODEC)
        else:
            raise ValueError(
                f"The file format must be parquet or csv, not {file_format}"
            )
        self.tables[name] = StoredTable(
            df.schema.jsonValue(), {DEFAULT_PART: [self._relative(path)]}, file_format
        )
        return self.read(name)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Collection[int] = (),
    ) -> None:
        """Append rows partitioned by `partition_expr`, dropping existing rows from the partitions in `replacing`."""
        partitioned_df = repartition_for_write(df, partition_expr).withColumn(
            "part", partition_expr
        )
        self._record(
            name,
            df.schema,
            self._write_by_part(name, partitioned_df),
            {str(key) for key in replacing},
        )

    def write_part(
        self,
        name: str,
        df: DataFrame,
        partition_id: int,
        replacing: Collection[int] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Like `write_parts`, but write a single partition without a shuffle, using the given Parquet `options`."""
        path = self._new_folder(name)
        df.write.options(**options or {}).parquet(path, compression=CODEC)
        self._record(
            name,
            df.schema,
            {str(partition_id): self._relative(path)},
            {str(key) for key in replacing},
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        path = self._new_folder(name)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            path, compression=CODEC
        )
        self._record(
            name,
            df.schema,
            {DEFAULT_PART: self._relative(path)} if observation.get["rows"] else {},
        )

    def append_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by `target_table`, selecting that table's columns.

        `df` is evaluated once per table, so it should be cheap to compute. A single partitioned write would make
        every task sort all its rows first, spilling to disk if they do not fit in memory.
        """
        for name, columns in columns_by_table.items():
            self.append(name, df.filter(target_table == name).select(*columns))

    def adopt(self, source: Release, name: str) -> None:
        """Shallow-clone a table from another store, referencing its files without copying them."""
        source_table = source.tables[name]
        rebased_folders = {
            key: [self._relative(f"{source.root}/{folder}") for folder in folders]
            for key, folders in source_table.folders.items()
        }
        self.tables[name] = replace(source_table, folders=rebased_folders)

    def publish(self, **notes) -> None:
        """Atomically commit this draft as the store's current release."""
        self.notes |= notes
        tables = {name: asdict(self.tables[name]) for name in sorted(self.tables)}
        manifest = json.dumps(
            {"tables": tables, "views": self.views, "notes": self.notes}
        )
        # Disable cleanup first: the commit may become visible to readers even if its acknowledgement is lost.
        self.handed_over = True
        files.create_text_atomically(
            self.spark, _release_file(self.root, self.number), manifest
        )


class RetentionPolicy:
    """Limits storage growth for a writer that publishes repeatedly, such as a streaming query.

    Deletes only directories created by this writer, once none of its last `max_releases` releases references them.
    """

    def __init__(self, max_releases: int):
        self._written: dict[str, files.ManagedFolder] = {}
        self._listed: deque[set[str]] = deque(maxlen=max_releases)

    def clear_after(self, release: DraftRelease) -> None:
        """Track a newly published release and delete directories that fall outside the retention window."""
        self._written |= {folder.path: folder for folder in release.own_folders}
        locations = [
            location for name in release.tables for location in release.locations(name)
        ]
        self._listed.append({*locations, *map(posixpath.dirname, locations)})
        for path in self._written.keys() - set().union(*self._listed):
            self._written.pop(path).discard()


class Store:
    """A storage location holding versioned releases of a set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._newest_seen = 0

    def child(self, name: str) -> "Store":
        """Return an independent store in a subdirectory."""
        return Store(self.spark, f"{self.root}/{name}")

    def _newest_number(self) -> int:
        """Return the latest release number. List the manifests once, then probe forward from the cached number."""
        version = self._newest_seen
        if not version and (
            latest_file := files.get_last_name(
                self.spark, f"{self.root}/{RELEASES}", "*.json"
            )
        ):
            version = int(latest_file.removesuffix(".json"))
        while files.exists(self.spark, _release_file(self.root, version + 1)):
            version += 1
        self._newest_seen = version
        return version

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if none has been published."""
        if not (version := self._newest_number()):
            return Release(self.spark, self.root)
        manifest = json.loads(
            files.read_text(self.spark, _release_file(self.root, version))
        )
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(
            self.spark, self.root, version, tables, manifest["views"], manifest["notes"]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the latest release, for their owner to delete between runs."""
        release = self.current()
        referenced = {
            location for name in release.tables for location in release.locations(name)
        }
        folders = {
            f"{self.root}/{DATA}/{name}"
            for name in files.list_names(self.spark, f"{self.root}/{DATA}")
        }
        return sorted(folders - referenced - set(map(posixpath.dirname, referenced)))

    def foreign_entries(self) -> list[str]:
        """List files and directories in the root that the store does not manage."""
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if name not in (DATA, RELEASES)
        ]

    @contextmanager
    def draft(self, base_release: Release | None = None) -> Iterator[DraftRelease]:
        """Yield a draft of the next release, empty or based on `base_release`. Discard it on exit unless published."""
        draft = DraftRelease(
            base_release or self.current(), keep_tables=base_release is not None
        )
        try:
            yield draft
        finally:
            if not draft.handed_over:
                for folder in draft.own_folders:
                    folder.discard()

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Publish a new version of one table and read it back. Other tables are unchanged."""
        with self.draft(self.current()) as draft:
            stored_df = draft.write(name, df, file_format)
            draft.publish()
        return stored_df
