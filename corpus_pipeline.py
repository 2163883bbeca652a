"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve the input columns. See each operator for its handling of nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.llm.batches import set_default_arrow_batch_size
from creaseline.llm.exact_dedup import drop_exact_duplicates
from creaseline.llm.language_id import filter_by_language, train_language_tagger
from creaseline.llm.mixing import document_sizes
from creaseline.llm.queries import encode_with_digests, read_documents, standard_mixture
from creaseline.llm.simhash import drop_near_duplicates
from creaseline.sources.workspace import work_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language learned from `lang` covers at least half of the words."""
    set_default_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_tagger(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents transitively by SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated rows keep their original id."""
    return standard_mixture(document_sizes(docs)).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and of the decoded bytes."""
    set_default_arrow_batch_size(spark)
    return encode_with_digests(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared work directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), name)
    return docs
