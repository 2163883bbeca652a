"""Checksums and fingerprints for detecting changes to files and tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_DIGEST_FILE_BYTES = 2**31 - 1024


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def file_digests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `path`, `size_bytes` and `sha256` for each file under `paths`. Spark loads a file as a single value,
    so files over 2 GB are skipped; those tables are verified with `row_digest` and `modular_sum` instead.
    """
    eligible_files = _read_binary_files(spark, paths).filter(
        F.col("length") <= MAX_DIGEST_FILE_BYTES
    )
    return eligible_files.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Hash a row to 60 bits of SHA-256, with columns sorted by name and encoded as `<bytes>:<value>` (`-` for null)."""
    values = [F.col(name).cast("string") for name in sorted(columns)]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    serialized_row = F.concat(
        *[F.coalesce(value, F.lit("-")) for value in length_prefixed]
    )
    return F.conv(F.substring(F.sha2(serialized_row, 256), 1, 15), 16, 10).cast(
        "bigint"
    )


def modular_sum(digest_column: str) -> Column:
    """Sum `row_digest` values modulo 2**60 to checksum any number of rows, regardless of order or partitioning."""
    return (F.sum(F.col(digest_column).cast("decimal(28, 0)")) % 2**60).cast("bigint")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short fingerprint that changes when a file under `paths` is added, removed or rewritten.

    Only file metadata is read, so the cost is independent of file size.
    """
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    count, size, checksum = (
        _read_binary_files(spark, paths)
        .agg(F.count("*"), F.sum("length"), F.hex(F.bit_xor(metadata_hash)))
        .first()
    )
    return f"{count} files, {size or 0} bytes, {checksum or 0}"
