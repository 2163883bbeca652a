"""Helpers for building small document tables. All texts are synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "so"],
    "bb": ["zhu", "wer", "gry", "pst", "vex", "bö"],
    "cc": ["ди", "на", "ро", "ве", "ку"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One Two",
    "ÉA İx ß",
    "a\N{NO-BREAK SPACE}b\x1cc d",
    "日本語の文章です",
    "\N{CRICKET BAT AND BALL} x\x00y z",
    "it's 12345 <|endoftext|>  \n\n end ",
    "x" * 30_000,
    "ka lo " * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "size",
    "rate",
    "copies",
    "fingerprint",
    "key",
    "file",
    "row",
    "document",
    "_row",
    "_metadata",
]


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def add_file(directory: Path, rows) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows), directory / f"{len(list(directory.iterdir()))}.parquet")
    return str(directory)


def evaluate_column(spark: SparkSession, texts, column) -> list:
    """Evaluate a column expression on each text and return the values in input order."""
    rows = make_documents(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
