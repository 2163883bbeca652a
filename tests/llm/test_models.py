import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.llm import language_model
from creaseline.llm.language_id import filter_by_language, train_language_tagger
from creaseline.llm.logistic import Feature, fit_logistic
from creaseline.llm.markov import Trellis, choose_segment_length
from creaseline.llm.sampling import balanced_sample
from creaseline.llm.toxicity import train_classifier_chain, with_labels
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    evaluate_column,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.records import sorted_rows

LABELLED_DOCS = [
    (i, generate_text(i, 80, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)
]


@pytest.mark.parametrize("piece_length", [None, 1, 2, 3])
def test_forward_backward_matches_sum_over_all_paths(piece_length):
    rng = np.random.default_rng(0)
    sequences = [[0, 1], [], [3, 2, 1, 0], [2], [1, 1, 3, 0, 2]]
    start = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((4, 3))
    totals = []
    posteriors = []
    transition_counts = np.zeros((3, 3))
    for symbols in sequences:
        weights = {
            path: np.prod(
                [
                    *start[list(path[:1])],
                    *emissions[symbols, list(path)],
                    *map(transitions.item, pairwise(path)),
                ]
            )
            for path in product(range(3), repeat=len(symbols))
        }
        totals.append(sum(weights.values()))
        posteriors.append(
            sum(np.eye(3)[list(path)] * weight for path, weight in weights.items())
            / totals[-1]
        )
        for path, weight in weights.items():
            for transition in pairwise(path):
                transition_counts[transition] += weight / totals[-1]
    lengths = np.array([*map(len, sequences)])
    trellis = Trellis(
        np.array(sum(sequences, [])),
        lengths,
        start,
        transitions,
        emissions,
        piece_length,
    )
    assert trellis.log10_weights() == pytest.approx(np.log10(totals))
    actual_posteriors, actual_counts = trellis.smooth()
    assert actual_posteriors == pytest.approx(
        np.concatenate(posteriors)
    ) and actual_counts == pytest.approx(transition_counts)


@pytest.mark.parametrize("sharpness", [0.01, 200])
def test_segmenting_long_sequences_preserves_results_for_flat_and_peaked_emissions(
    sharpness,
):
    rng = np.random.default_rng(1)
    lengths = np.array([3, 5000, 0, 256, 257, 1024])
    emissions = np.exp(-sharpness * rng.random((50, 4)))
    transitions = np.eye(4) + 1e-9
    trellis_args = (
        rng.integers(50, size=lengths.sum()),
        lengths,
        rng.random(4),
        transitions,
        emissions,
    )
    segmented = Trellis(*trellis_args)
    unsegmented = Trellis(*trellis_args, piece_length=lengths.max())
    assert segmented.log10_weights() == pytest.approx(
        unsegmented.log10_weights(), rel=1e-12
    )
    for actual, expected in zip(segmented.smooth(), unsegmented.smooth(), strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)


def test_segments_single_long_sequence_but_not_large_batches_or_state_spaces():
    assert choose_segment_length(np.array([10, 1_000_000]), states=8) == 256
    assert choose_segment_length(np.arange(1000, 1501), states=8) == 1500
    assert choose_segment_length(np.array([1_000_000]), states=100) == 1_000_000


def test_unigram_counts_are_exact_and_hmm_outperforms_baseline_on_unseen_texts(spark):
    training_texts = [*[row[1] for row in LABELLED_DOCS], *EDGE_CASE_TEXTS[:-1]]
    texts = [
        *[generate_text(999, 80, lang) for lang in SYLLABLES],
        "never seen",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents(spark, enumerate(training_texts)))
    model = language_model.train_language_model(docs, words_in_tasks=50)
    scored = model.score(
        make_documents(spark, [*enumerate(texts), (None, "one"), (None, "one")])
    ).collect()
    scored.sort(key=lambda row: len(texts) if row.doc_id is None else row.doc_id)
    for row, expected in zip(
        scored,
        brute_force.unigram_scores(training_texts, [*texts, "one", "one"]),
        strict=True,
    ):
        assert (
            row.n_tokens,
            row.n_known,
            model.tokens,
            row.base_score,
        ) == pytest.approx(expected)
        assert -np.inf < row.score < 0
    assert all(row.score > row.base_score + 0.2 * row.n_tokens for row in scored[:3])

    vocabulary = model.vocabulary.toArrow()
    symbols = model.alphabet.look_up(vocabulary["word"].combine_chunks())[0]
    unseen_mass = model.masses - np.bincount(
        symbols, vocabulary["occurrences"].to_numpy() + 1, language_model.NUM_SYMBOLS
    )
    assert set(unseen_mass[1:]) == {0, 1} and model.chain.emissions.sum(
        axis=0
    ) == pytest.approx(1)
    hmm = model.chain
    symbol = symbols[vocabulary["word"].to_pylist().index("one")]
    expected_prob = (
        hmm.start
        * hmm.emissions[symbol]
        @ hmm.transitions
        @ hmm.emissions[0]
        * 3
        / model.masses[symbol]
    )
    assert scored[-1].score == pytest.approx(np.log10(expected_prob))


def test_models_trained_on_empty_table_return_results(spark):
    empty_df = make_documents(spark, [])
    model = language_model.train_language_model(empty_df, iterations=1)
    row = model.score(make_documents(spark, [(1, "a b")])).first()
    assert (
        row[:4] == (1, 3, 0, 0.0)
        and -np.inf < row.score < 0
        and model.score(empty_df).isEmpty()
    )
    assert evaluate_column(
        spark, ["word"], train_language_tagger(empty_df).identify()
    ) == [("und", 0.0, [])]
    chain = train_classifier_chain(empty_df.withColumn("rude", F.lit(1)), ["rude"])
    assert evaluate_column(spark, ["word"], chain.probabilities()) == [(0.0,)]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *LABELLED_DOCS,
        *LABELLED_DOCS[:3],
        (None, None, "dd"),
        (900, "123", "ee"),
        (901, "unlabelled", None),
    ]
    return train_language_tagger(with_conflicting_columns(make_documents(spark, rows)))


def test_tagger_identifies_languages_and_code_switch_spans_in_unseen_texts(
    spark, tagger
):
    texts = {lang: generate_text(777, 12, lang) for lang in SYLLABLES}
    *monolingual, mixed = evaluate_column(
        spark, [*texts.values(), " ".join(texts.values())], tagger.identify()
    )
    assert [row.lang for row in monolingual] == tagger.languages and all(
        row.score > 0.95 for row in monolingual
    )
    assert {
        span.lang: " ".join(texts.values())[span.start : span.end]
        for span in mixed.spans
    } == texts
    assert (tagger.transitions.argmax(axis=1) == range(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    predictions = evaluate_column(
        spark, ["12 ?! \N{COMBINING ACUTE ACCENT}", *EDGE_CASE_TEXTS], tagger.identify()
    )
    assert predictions[:4] == [("und", 0.0, [])] * 4
    assert all(row.lang in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:])


def test_language_filter_drops_other_languages_and_evenly_mixed_texts(spark, tagger):
    texts = [generate_text(5, 30, lang) for lang in SYLLABLES]
    docs = make_documents(spark, enumerate([*texts, " ".join(texts), None]))
    assert sorted_rows(
        filter_by_language(docs, tagger, languages=["aa", "cc"]).select("doc_id")
    ) == [(0,), (2,)]


def test_sample_is_bounded_and_not_dominated_by_duplicates_or_majority_label(spark):
    rows = [(i, generate_text(i if i % 2 else 0), "common") for i in range(2000)] + [
        (0, "few", "rare"),
        (1, "none", None),
    ]
    sample = (
        balanced_sample(make_documents(spark, rows), ["lang"], 90, 10**6)
        .fillna("null")
        .toPandas()
    )
    label_counts = sample.lang.value_counts()
    assert (
        sample.text.is_unique
        and 20 <= label_counts["common"] <= 30
        and label_counts["rare"] == label_counts["null"] == 1
    )
    assert sample.weight.sum() == pytest.approx(1000, rel=0.15)


def test_oversized_text_is_sampled_only_if_its_label_has_no_other_texts(spark):
    rows = [
        *[(i, generate_text(i, 5), "aa") for i in range(20)],
        (20, "x" * 9000, "aa"),
        (21, "y" * 9000, "bb"),
    ]
    sample = balanced_sample(make_documents(spark, rows), ["lang"], 100, 4000)
    assert sorted_rows(sample.groupBy("lang").count()) == [("aa", 20), ("bb", 1)]


def test_classifier_chain_labels_unseen_texts_and_uses_earlier_labels_as_features(
    spark,
):
    # The abusive words are made up for the test.
    rng = random.Random(3)
    insults = [f"{letter}{letter}grot" for letter in "bcdfghjpqv"]
    rows = []
    for i in range(600):
        is_insult, is_threat = i % 4 == 0, i % 7 == 0
        text = f"{generate_text(i)} {rng.choice(insults) * is_insult} {'Smashface!' * is_threat}"
        rows.append(
            (
                i,
                text,
                None if i % 50 == 1 else str(is_insult),
                str(is_insult or is_threat),
            )
        )
    docs = make_documents(spark, rows)
    labelled_df = with_labels(
        docs,
        docs.select("doc_id", "lang", "source").toDF("doc_id", "insult", "toxic"),
        0,
    )
    chain = train_classifier_chain(
        with_conflicting_columns(labelled_df), ["insult", "toxic"], sample_bytes=8 << 20
    )
    texts = [
        f"{generate_text(1, 5000)} BBGROTS,",
        f"{generate_text(2)} smashface!",
        generate_text(3, 5000),
        *EDGE_CASE_TEXTS,
    ]
    predictions = [
        (row.insult > 0.5, row.toxic > 0.5)
        for row in evaluate_column(spark, texts, chain.probabilities())
    ]
    assert predictions == [
        (True, True),
        (False, True),
        *[(False, False)] * (len(texts) - 2),
    ]
    assert chain.weights[1][-1] > 1


def test_logistic_regression_converges_with_many_informative_features():
    num_features, rows_per_feature = 2000, 4
    all_rows = np.arange(3 * num_features * rows_per_feature)
    labels = (all_rows < num_features * rows_per_feature).astype(float)
    features = [
        Feature(rows, 1.0, 1.0)
        for rows in np.arange(num_features * rows_per_feature).reshape(
            num_features, rows_per_feature
        )
    ]
    weights, probabilities = fit_logistic(
        [*features, Feature(all_rows, 1.0, 0.0)], labels, np.ones(len(labels))
    )
    assert np.count_nonzero(weights[:num_features]) == num_features
    # At the optimum, the residuals of each feature's examples sum to its penalty, and all residuals sum to zero.
    assert probabilities == pytest.approx(
        np.where(labels, 1 - 1 / rows_per_feature, 1 / (2 * rows_per_feature)),
        abs=0.005,
    )
