"""Read the raw tables, live feed and cleaning rules from the input folder."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.reshape import coerce_to_schema
from creaseline.schemas import INPUT_TABLES
from creaseline.sources import files
from creaseline.sources.csv_folders import read_raw_csv
from creaseline.sources.fingerprints import fingerprint


@lru_cache(maxsize=256)
def _read_parquet_columns(
    spark: SparkSession, location: str, _version: tuple[int, int]
) -> list[str]:
    return spark.read.parquet(location).columns


class InputFolder:
    """Reader for tables stored as `<name>.parquet` or `<name>.csv`, each a single file or a folder of files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        for extension in ("parquet", "csv"):
            candidate = f"{self.path}/{name}.{extension}"
            if files.exists(self.spark, candidate):
                return candidate
        raise FileNotFoundError(
            f"{self.path} holds neither {name}.parquet nor {name}.csv"
        )

    def locations(self, name: str) -> list[str]:
        """Return all file or folder paths for a table."""
        return [self.location(name)]

    def fingerprint(self, *names: str) -> str:
        """Return a short fingerprint that changes when any file in the given tables changes."""
        return fingerprint(
            self.spark,
            [location for name in names for location in self.locations(name)],
        )

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, resolving columns by name. Raise an error if a column is missing."""
        location = self.location(name)
        schema = INPUT_TABLES[name]
        if location.endswith(".csv"):
            return read_raw_csv(self.spark, location, schema)
        actual_columns = _read_parquet_columns(
            self.spark, location, files.get_path_version(self.spark, location)
        )
        if missing_columns := [
            column for column in schema.names if column not in actual_columns
        ]:
            raise ValueError(
                f"{location} lacks the columns {', '.join(missing_columns)}"
            )
        return self.spark.read.schema(schema).parquet(location)

    def optional_table(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if the table does not exist."""
        try:
            return self.table(name)
        except FileNotFoundError:
            return coerce_to_schema(self.spark.range(0), INPUT_TABLES[name])

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a Parquet table as a streaming DataFrame, passing `options` to Spark's file source."""
        # The file source requires a folder or a glob pattern. A single-name glob also matches a standalone file.
        pattern = f"{self.path}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .options(**options)
            .parquet(pattern)
        )
