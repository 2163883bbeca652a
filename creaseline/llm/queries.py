"""Queries that run the training data operators. Each takes a SparkSession and an input directory.

`documents.parquet` has `doc_id`, `text`, `lang` and `source`. `labels.parquet` has `doc_id`, `quality` and `toxic`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.bpe import BytePairCodec, token_count
from creaseline.llm.exact_dedup import CopyFinder
from creaseline.llm.language_id import train_language_tagger
from creaseline.llm.language_model import train_language_model
from creaseline.llm.mixing import Mixture, document_sizes, fit_mixture
from creaseline.llm.ranks import read_ranks
from creaseline.llm.secret_scan import SECRET_PATTERNS, SecretScanner, corpus_dictionary
from creaseline.llm.simhash import group_near_duplicates
from creaseline.llm.text import hex_digits
from creaseline.llm.token_counts import PieceCounter
from creaseline.llm.toxicity import train_classifier_chain, with_labels


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def standard_mixture(sizes: DataFrame) -> Mixture:
    """Fit a mixture with weights cycling 3, 1, 2 by source name, a 150% word budget and up to 2 copies per document."""
    return fit_mixture(sizes, weights=(3, 1, 2), budget=1.5, max_copies=2)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode texts as packed `token_ids` in the multilingual vocabulary, with digests of the ids and decoded bytes."""
    encoded = docs.select(
        "doc_id",
        BytePairCodec(read_ranks(folder=tokenizer_dir)).round_trip().alias("coded"),
    )
    return encoded.select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        F.col("coded.ids").alias("token_ids"),
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under the standard mixture, with its source's size and target."""
    sizes = document_sizes(read_documents(spark, data_dir))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    assigned = standard_mixture(sizes).assign(sizes)
    return assigned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 2)."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select(
        "doc_id", hex_digits("fingerprint").alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under hidden Markov and unigram models trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's primary language and monolingual spans with a tagger trained on 4/5 of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    tagger = train_language_tagger(docs.filter(~held_out))
    tagged = docs.select(
        "doc_id", held_out.alias("held_out"), tagger.identify().alias("found")
    )
    return tagged.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each text for secrets, returning counts and a digest of pattern matches, and the spans of all findings."""
    docs = read_documents(spark, data_dir)
    scanned = docs.select(
        "doc_id", SecretScanner(corpus_dictionary(docs)).findings().alias("findings")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        F.array_max("findings.log10_guesses").alias("max_log10_guesses"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's BPE token count, with digests of the token ids and the decoded bytes."""
    return encode_with_digests(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity with a classifier chain over two labels: spam (low quality), then toxic."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels = labels.select("doc_id", (F.col("quality") == 0).alias("spam"), "toxic")
    chain = train_classifier_chain(with_labels(docs, labels), ["spam", "toxic"])
    probability = F.col("categories.toxic")
    return docs.select("doc_id", chain.probabilities().alias("categories")).select(
        "doc_id",
        (probability >= 0.5).alias("toxic"),
        probability.alias("toxic_score"),
        "categories",
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each text's words and word pieces using greedy longest matching against the multilingual vocabulary."""
    counts = PieceCounter(read_ranks(folder=tokenizer_dir)).counts()
    return (
        read_documents(spark, data_dir)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document to keep."""
    return (
        CopyFinder(spark, f"{data_dir}/documents.parquet")
        .catch_up()
        .decisions()
        .drop("file", "row")
    )
