"""Corpus word frequencies. Text is split on whitespace and ASCII letters are lowercased."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.batches import chunk_slices, sanitize_utf8
from creaseline.llm.words import split_words

COUNT_CHUNK_BYTES = 16 << 20
MAX_FREQUENT_WORD_BYTES = 64


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch[0], COUNT_CHUNK_BYTES):
            words = split_words(pc.ascii_lower(batch[0][chunk]))
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.codes)}
            )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return `word` and `occurrences` for each distinct word. Each task pre-aggregates before the shuffle."""
    partial_counts = docs.select(sanitize_utf8().alias("text")).mapInArrow(
        _count_chunks, "word string, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows of a materialized `word_counts` table, most frequent first.

    Words longer than 64 bytes are excluded, as are all words in a tie that spans the cutoff. The cutoff is computed
    from a histogram of the counts, so only qualifying words are collected to the driver.
    """
    eligible = counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = (
        eligible.groupBy("occurrences")
        .count()
        .orderBy(F.desc("occurrences"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_counts = histogram["occurrences"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    top_words = eligible.filter(
        F.col("occurrences") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("occurrences", "descending"), ("word", "ascending")])
