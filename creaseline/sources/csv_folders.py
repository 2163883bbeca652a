"""Read and write folders of well-formed CSV files, matching columns to a schema by name."""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creaseline.operators.reshape import union_by_name

# Strings that upstream sources use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

# With `enforceSchema` disabled, a header mismatch between files fails the read instead of misaligning columns.
CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}

# Multiline CSV files are not splittable (one task reads each file), so limit the size of exported files.
ROWS_PER_EXPORTED_FILE = 1_000_000


def null_if_token(column: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return F.when(~column.isin(*NULL_TOKENS), column)


def _group_files_by_header(
    spark: SparkSession, path: str, schema: StructType
) -> list[list[str]]:
    """Group the files under `path` by header. Raise `ValueError` if one of several files is missing a column."""
    lines = spark.read.text(path)
    file_path = F.col("_metadata.file_path").alias("file")
    if len(lines.inputFiles()) < 2:
        return [[path]]
    is_header = reduce(and_, [F.col("value").contains(name) for name in schema.names])
    first_block_lines = lines.filter(F.col("_metadata.file_block_start") == 0)
    headers = first_block_lines.select(
        file_path, F.when(is_header, F.col("value")).alias("header")
    ).distinct()
    file_headers = headers.groupBy("file").agg(F.min("header").alias("header"))
    files_by_header = dict(
        file_headers.groupBy("header").agg(F.collect_list("file")).collect()
    )
    if None in files_by_header:
        actual_columns = (
            spark.read.options(**CSV_OPTIONS)
            .csv(invalid_path := unquote(min(files_by_header[None])))
            .columns
        )
        raise ValueError(
            f"{invalid_path} lacks the columns {', '.join(name for name in schema.names if name not in actual_columns)}"
        )
    return [[unquote(uri) for uri in uris] for uris in files_by_header.values()] or [
        [path]
    ]


def read_raw_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a raw table from a CSV file or folder, resolving columns from each file's own header.

    Large files are split across tasks, so multiline records are not supported.
    """
    typed_columns = [
        null_if_token(F.col(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST")
    return union_by_name(
        reader.csv(paths).select(*typed_columns)
        for paths in _group_files_by_header(spark, path, schema)
    )


def write_lossless_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV losslessly, preserving whitespace and encoding null as an empty field and the empty string as `""`."""
    df.write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        dateFormat="yyyy-MM-dd",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_EXPORTED_FILE,
        compression="gzip" if gzip else "none",
    ).csv(path)


def read_lossless_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_lossless_csv` and cast the columns to `schema`."""
    # Spark converts every value equal to `nullValue` to null, even when quoted. With a sentinel that never occurs
    # in the data, empty fields are still read as null while `""` remains an empty string.
    raw_df = spark.read.options(
        **CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(list(paths))
    return raw_df.select(
        *[F.col(f"`{field.name}`").cast(field.dataType) for field in schema]
    )
