"""Multi-label toxicity classification with a chain of linear models (Read et al., "Classifier Chains", 2011).

Each model uses word and stem features plus the predicted probabilities of the preceding categories. Training uses
out-of-fold predictions for those probabilities, so later models weight them by how well they generalize to unseen
text.

Features are binary (present, repeated) and not normalized by text length, so padding cannot dilute toxic content.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creaseline.llm import batches
from creaseline.llm.logistic import Feature, fit_logistic, sigmoid
from creaseline.llm.sampling import balanced_sample
from creaseline.llm.words import (
    LETTERS,
    CharClassTokenizer,
    SubwordHasher,
    TokenizedTexts,
    find_sorted,
)
from creaseline.operators.joins import MAX_BROADCAST_KEYS, IdBitmap
from creaseline.sources.workspace import work_table

SYMBOLS = r"[\p{P}\p{S}]"
STEM_SIZES = range(4, 11)
# A model uses a feature only if its rate in positive examples exceeds this multiple of its rate in negative examples.
MIN_LIFT = 4.0
# Feature extraction needs about 50 times the text size in memory.
SAMPLE_BYTES_PER_TASK = 4 << 20
LISTED_AT_ONCE = 512 << 10


def _features(
    words: TokenizedTexts, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and feature hashes.

    Each word and stem yields an even hash, plus the next odd value if it repeats in the text. `vocabulary` optionally
    restricts the words and stems to a sorted array of even hashes.
    """
    hasher = SubwordHasher(words.distinct)
    hashes = (
        np.column_stack([hasher.whole(), *map(hasher.prefix, STEM_SIZES)]).view(
            np.int64
        )
        & ~1
    )
    vocabulary = np.unique(hashes) if vocabulary is None else vocabulary
    indices = find_sorted(vocabulary, hashes)
    indices[:, 1:][hashes[:, 1:] == hashes[:, :-1]] = -1
    has_feature = (indices >= 0).any(axis=1)[words.codes]
    rows = batches.lengths_to_segment_ids(words.lengths)[has_feature]
    term_ids = indices[words.codes[has_feature]]
    pairs, counts = np.unique(
        ((rows.astype(np.int64) << 32)[:, None] | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    pairs = np.repeat(pairs, counts.clip(max=2))
    return pairs >> 32, vocabulary[pairs & 0xFFFFFFFF] | (
        np.diff(pairs, prepend=-1) == 0
    )


def _extract_features(texts: pa.Array, splitter: CharClassTokenizer) -> pa.Array:
    rows, features = _features(splitter.split(texts)[0])
    return batches.to_list_array(
        pa.array(features), np.bincount(rows, minlength=len(texts))
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Each category's weights are ordered as `features`, bias, preceding categories."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: list[np.ndarray]
    splitter: CharClassTokenizer

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities. Null or empty text is scored as having no features."""
        schema = StructType(
            [StructField(category, DoubleType()) for category in self.categories]
        )
        return batches.map_chunks(
            batches.sanitize_utf8(text), self.predict_chunk, schema
        )

    def predict_chunk(self, texts: pa.Array) -> pa.Array:
        """Predict per-category probabilities for an Arrow array of texts."""
        rows, features = _features(
            self.splitter.split(texts)[0], np.unique(self.features & ~1)
        )
        feature_ids = find_sorted(self.features, features)
        rows = rows[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        inputs = [np.ones(len(texts))]
        for weights in self.weights:
            text_scores = np.bincount(rows, weights[feature_ids], len(texts))
            inputs.append(
                sigmoid(
                    text_scores
                    + sum(map(np.multiply, weights[len(self.features) :], inputs))
                )
            )
        return pa.StructArray.from_arrays(inputs[1:], self.categories)


def with_labels(
    docs: DataFrame, labels: DataFrame, broadcast_limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Inner-join texts to their labels on `doc_id`, broadcasting `labels` if it has at most `broadcast_limit` rows.
    Otherwise, pre-filter the texts by id so that only labelled ones are shuffled."""
    texts = docs.select("doc_id", "text")
    if labels.count() <= broadcast_limit:
        return texts.join(F.broadcast(labels), "doc_id")
    return IdBitmap(labels.select("doc_id")).keep(texts).join(labels, "doc_id")


def _select_candidate_features(
    examples: DataFrame, labels: Sequence[str], limit: int
) -> DataFrame:
    """Select up to `limit` positively associated features per label, ranked by binomial z-score."""
    count_exprs = [
        F.count_if(F.col(label) == value).alias(f"{label}_{value}")
        for label in labels
        for value in (0, 1)
    ]
    totals = examples.agg(*count_exprs).first()
    counts = (
        examples.select(F.explode("features").alias("feature"), *labels)
        .groupBy("feature")
        .agg(*count_exprs)
    )
    scores = {}
    for label in labels:
        positive = F.col(f"{label}_1")
        negative = F.col(f"{label}_0")
        odds = (totals[f"{label}_1"] + 1) / (totals[f"{label}_0"] + 1)
        # Require only half of MIN_LIFT here, so each fold can run feature selection on its own labels.
        has_min_lift = (positive > 1) & (positive >= negative * odds * MIN_LIFT / 2)
        scores[label] = F.when(
            has_min_lift, (positive - negative * odds) / F.sqrt(positive + negative)
        )
    scored = work_table(
        counts.withColumns(scores)
        .select("feature", *labels)
        .dropna("all", subset=labels),
        "features",
    )
    top_features = [
        scored.dropna(subset=label).orderBy(F.desc(label), "feature").limit(limit)
        for label in labels
    ]
    return (
        reduce(lambda acc, df: acc.union(df), top_features).select("feature").distinct()
    )


def _fit_chain(
    postings: list[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    folds: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Fit one weight vector per column of `labels`, where NaN is missing. `postings` lists the rows per feature."""
    all_rows = np.arange(len(labels))
    rows = np.concatenate([all_rows[:0], *postings])
    lengths = np.array([len(posting) for posting in postings], int)
    inputs, chain = [Feature(all_rows, 1.0, 0.0)], []

    def fit(label: np.ndarray, train_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = np.zeros(len(postings) + len(inputs))
        class_masks = [train_mask & (label == value) for value in (0, 1)]
        if not class_masks[1].any():
            weights[len(postings)] = -np.inf
            return weights, np.zeros(len(label))
        neg_rate, pos_rate = [
            batches.sum_segments(mask[rows], lengths) / max(mask.sum(), 1)
            for mask in class_masks
        ]
        selected = np.flatnonzero(pos_rate > MIN_LIFT * neg_rate)
        features = [*[Feature(postings[i], 1.0, penalty) for i in selected], *inputs]
        coefs, probs = fit_logistic(
            features,
            np.nan_to_num(label),
            sample_weights * (class_masks[0] | class_masks[1]),
        )
        weights[[*selected, *range(len(postings), len(weights))]] = coefs
        return weights, probs

    for position, label in enumerate(labels.T, 1):
        chain.append(fit(label, all_rows >= 0)[0])
        if position < labels.shape[1]:
            out_of_fold_probs = np.zeros(len(labels))
            for fold in np.unique(folds):
                out_of_fold_probs[folds == fold] = fit(label, folds != fold)[1][
                    folds == fold
                ]
            inputs.append(Feature(all_rows, out_of_fold_probs, penalty))
    return chain


def train_classifier_chain(
    labelled_docs: DataFrame,
    categories: Sequence[str],
    sample_rows: int = 24_000,
    sample_bytes: int = 96 << 20,
    features_per_category: int = 4096,
    num_folds: int = 3,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Train a chain over `categories`, in order, from `text` and one 0/1 or boolean column per category.

    Null labels are ignored for their category, and duplicates count once. A category with no positive examples is
    never predicted. Training uses a sample of untruncated texts, capped at `sample_rows` rows and about `sample_bytes`
    bytes, in which rare label combinations are sampled at a higher rate and then down-weighted. Features are counted
    in Spark, and only occurrences of each category's top `features_per_category` are collected to the driver.
    """
    splitter = CharClassTokenizer(LETTERS, SYMBOLS)
    labels = [f"label_{i}" for i in range(len(categories))]
    label_exprs = [
        labelled_docs[category].cast("boolean").cast("int") for category in categories
    ]
    df = (
        labelled_docs.select(batches.sanitize_utf8(), *label_exprs)
        .toDF("text", *labels)
        .dropna("all", subset=labels)
    )
    sample = balanced_sample(df, labels, sample_rows, sample_bytes)
    extract_features = partial(_extract_features, splitter=splitter)
    features = batches.map_chunks(
        F.col("text"), extract_features, "array<bigint>", LISTED_AT_ONCE
    )
    examples = sample.repartition(max(sample_bytes // SAMPLE_BYTES_PER_TASK, 1)).select(
        F.xxhash64("text", F.to_json(F.array(*labels))).alias("example"),
        F.pmod(F.hash("text"), F.lit(num_folds)).alias("fold"),
        "weight",
        *labels,
        features.alias("features"),
    )
    examples = work_table(examples, "examples")

    occurrences = examples.select("example", F.explode("features").alias("feature"))
    selected = occurrences.join(
        F.broadcast(
            _select_candidate_features(examples, labels, features_per_category)
        ),
        "feature",
    ).toArrow()
    selected = selected.sort_by([("feature", "ascending"), ("example", "ascending")])
    metadata = examples.drop("features").toArrow().sort_by("example")
    hashes, starts = np.unique(selected["feature"].to_numpy(), return_index=True)
    postings = np.split(
        np.searchsorted(metadata["example"].to_numpy(), selected["example"].to_numpy()),
        starts,
    )[1:]
    label_matrix = np.column_stack(
        [metadata[label].to_numpy().astype(float) for label in labels]
    )
    sample_weights = metadata["weight"].to_numpy() / metadata["weight"].to_numpy().min(
        initial=np.inf
    )
    chain = _fit_chain(
        postings, label_matrix, sample_weights, metadata["fold"].to_numpy(), penalty
    )

    is_used = np.any([weights[: len(hashes)] != 0 for weights in chain], axis=0)
    chain = [np.delete(weights, np.flatnonzero(~is_used)) for weights in chain]
    return ClassifierChain(tuple(categories), hashes[is_used], chain, splitter)
