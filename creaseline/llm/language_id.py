"""Language identification with a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A word is a run of letters. Its features are its affixes, its character n-grams, and its membership in each language's
lexicon of common words. Forward-backward computes each word's language posterior given the whole text, so a text may
switch language at any point. Only document-level labels are available, so the CRF is trained on synthetic
code-switched text spliced from spans of the documents, which also provides the training data for its transitions.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.llm import batches
from creaseline.llm.markov import Trellis
from creaseline.llm.sampling import balanced_sample
from creaseline.llm.words import (
    LETTERS,
    CharClassTokenizer,
    SubwordHasher,
    TokenizedTexts,
    find_sorted,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"
RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)
TAG_CHUNK_BYTES = 2 << 20

NUM_HASHED_FEATURES = 2**18
AFFIX_SIZES = (1, 2, 3, 4)
GRAM_SIZES = (1, 2, 3)
LEXICON_WORDS = 1000

MEAN_STRETCH = 24
SEQUENCE_WORDS = 32
BATCH_WORDS = 4096
LEAST_STEPS = 60
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5


class LanguageTagger:
    """A CRF tagger for a set of languages. New instances are untrained; use `train_language_tagger` to fit one."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.transitions = np.zeros((len(languages), len(languages)))
        self._weights = np.zeros(
            (len(languages), NUM_HASHED_FEATURES + len(languages)), np.float32
        )
        self._lexicons: list[np.ndarray] = []
        self._splitter = CharClassTokenizer(LETTERS)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct column with the `lang` that has the largest expected share of a text's words, that share as
        `score`, and the monolingual `spans` as code point offsets (end exclusive).

        Ties go to the first language in code point order. A text that is null or has no letters gets `und` with score
        0 and no spans, as does every text if the tagger has no languages.
        """
        chunk_bytes = TAG_CHUNK_BYTES // max(len(self.languages), 4)
        return batches.map_chunks(
            batches.sanitize_utf8(text), self.identify_chunk, RESULT_SCHEMA, chunk_bytes
        )

    def identify_chunk(self, texts: pa.Array) -> pa.Array:
        """Compute the result of `identify` for an Arrow array of texts."""
        has_letter = regex.compile(LETTER).search
        texts = [
            text if self.languages and has_letter(text) else ""
            for text in texts.to_pylist()
        ]
        words, starts, ends = self._splitter.split(pa.array(texts, pa.string()))
        posteriors = np.zeros((0, 1))
        if len(words.codes):
            posteriors, _ = self._smooth(words, self._features(words.distinct))
        label_names = pa.array([*self.languages, UNDETERMINED], pa.string())
        shares = (
            batches.sum_segments(posteriors, words.lengths)
            / words.lengths.clip(min=1)[:, None]
        )

        labels = posteriors.argmax(axis=1)
        text_ids = batches.lengths_to_segment_ids(words.lengths)
        first_indices = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1)
        )
        last_indices = np.append(first_indices, len(labels))[1:] - 1
        spans = {
            "start": pa.array(starts[first_indices], pa.int32()),
            "end": pa.array(ends[last_indices], pa.int32()),
            "lang": label_names.take(labels[first_indices]),
        }
        result = {
            "lang": label_names.take(
                np.where(words.lengths > 0, shares.argmax(axis=1), len(self.languages))
            ),
            "score": shares.max(axis=1).clip(max=1),
            "spans": batches.to_list_array(
                pa.record_batch(spans).to_struct_array(),
                np.bincount(text_ids[first_indices], minlength=len(texts)),
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word ids and feature ids."""
        hasher = SubwordHasher(words)
        all_word_ids = np.arange(len(words))
        word_hashes = hasher.whole()
        affixes = [
            affix(size)
            for affix in (hasher.prefix, hasher.suffix)
            for size in AFFIX_SIZES
        ]
        hashed = [(all_word_ids, hashes) for hashes in (word_hashes, *affixes)] + [
            hasher.grams(size) for size in GRAM_SIZES
        ]
        features = [
            (word_ids, (hashes % NUM_HASHED_FEATURES).astype(np.intp))
            for word_ids, hashes in hashed
        ]
        for language, lexicon in enumerate(self._lexicons):
            matched_ids = all_word_ids[find_sorted(lexicon, word_hashes) >= 0]
            features.append(
                (matched_ids, np.full(len(matched_ids), NUM_HASHED_FEATURES + language))
            )
        word_ids, feature_ids = zip(*features)
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def _smooth(
        self, words: TokenizedTexts, features: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        word_ids, feature_ids = features
        scores = np.column_stack(
            [
                np.bincount(word_ids, weights.take(feature_ids))
                for weights in self._weights
            ]
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        start = np.ones(len(self.languages))
        return Trellis(
            words.codes, words.lengths, start, np.exp(self.transitions), potentials
        ).smooth()

    def fit(self, texts: pa.Array, labels: np.ndarray, seed: int) -> None:
        """Maximize the conditional likelihood with Adagrad, in about one epoch over the words of the labelled texts."""
        words, _, _ = self._splitter.split(texts)
        word_labels = np.repeat(labels, words.lengths)
        hashes = SubwordHasher(words.distinct).whole()
        token_streams = [
            words.codes[word_labels == language]
            for language in range(len(self.languages))
        ]
        for counts in map(np.bincount, token_streams):
            top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
            self._lexicons.append(np.sort(hashes[top_words[counts[top_words] > 1]]))

        rng = np.random.default_rng(seed)
        sum_sq_grad = np.ones_like(self._weights)
        transition_sum_sq_grad = np.ones_like(self.transitions)
        for _ in range(max(len(words.codes) // BATCH_WORDS, LEAST_STEPS)):
            active_features, grad, transition_grad = self._gradients(
                words.distinct, *_synthesize_code_switching(token_streams, rng)
            )
            sum_sq_grad[:, active_features] += grad**2
            self._weights[:, active_features] += (
                LEARNING_RATE * grad / np.sqrt(sum_sq_grad[:, active_features])
            )
            transition_sum_sq_grad += transition_grad**2
            self.transitions += (
                TRANSITION_LEARNING_RATE
                * transition_grad
                / np.sqrt(transition_sum_sq_grad)
            )

    def _gradients(
        self, vocabulary: pa.Array, codes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a batch's active features, and the feature and transition gradients (observed - expected counts)."""
        unique_codes, codes = np.unique(codes, return_inverse=True)
        words = TokenizedTexts(
            vocabulary.take(unique_codes),
            codes,
            np.full(BATCH_WORDS // SEQUENCE_WORDS, SEQUENCE_WORDS),
        )
        word_ids, feature_ids = features = self._features(words.distinct)
        posteriors, expected_transitions = self._smooth(words, features)
        residuals = np.eye(len(self.languages))[labels] - posteriors
        active_features, feature_ids = np.unique(feature_ids, return_inverse=True)
        grad = np.stack(
            [
                np.bincount(feature_ids, np.bincount(codes, column)[word_ids])
                for column in residuals.T
            ]
        )

        sequences = labels.reshape(-1, SEQUENCE_WORDS)
        observed_transitions = np.zeros_like(expected_transitions)
        np.add.at(observed_transitions, (sequences[:, :-1], sequences[:, 1:]), 1)
        return active_features, grad, observed_transitions - expected_transitions


def _synthesize_code_switching(
    token_streams: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate code-switched words and labels from spans of random length and offset in each language's words."""
    nonempty_languages = [
        language for language, stream in enumerate(token_streams) if len(stream)
    ]
    span_ids = np.cumsum(rng.random(BATCH_WORDS) < 1 / MEAN_STRETCH)
    labels = rng.choice(nonempty_languages, span_ids[-1] + 1)[span_ids]
    offsets = rng.integers(2**40, size=span_ids[-1] + 1)[span_ids] + np.arange(
        BATCH_WORDS
    )
    codes = np.empty(BATCH_WORDS, np.int32)
    for language in nonempty_languages:
        codes[labels == language] = token_streams[language][
            offsets[labels == language] % len(token_streams[language])
        ]
    return codes, labels


def train_language_tagger(
    docs: DataFrame, sample_rows: int = 4000, sample_bytes: int = 4 << 20, seed: int = 0
) -> LanguageTagger:
    """Train a tagger on `text` and `lang`. Rows with a null label or no letters are ignored; duplicates count once.

    Training uses a sample of whole texts, limited to `sample_rows` rows and about `sample_bytes` bytes, with both
    limits split equally across languages. Increase both when training on more than a few dozen languages.
    """
    labelled = (
        docs.select(batches.sanitize_utf8().alias("text"), "lang")
        .dropna()
        .filter(F.col("text").rlike(LETTER))
    )
    sample = balanced_sample(labelled, ["lang"], sample_rows, sample_bytes).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    labels = sample["lang"].combine_chunks().dictionary_encode()
    tagger = LanguageTagger(labels.dictionary.to_pylist())
    if tagger.languages:
        tagger.fit(sample["text"].combine_chunks(), labels.indices.to_numpy(), seed)
    return tagger


def filter_by_language(
    docs: DataFrame,
    tagger: LanguageTagger,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose detected language is in `languages` with a score of at least `min_score`, with all columns.

    `languages` defaults to all of the tagger's languages. If the tagger has no languages, only texts without letters
    are filtered out.
    """
    if not tagger.languages:
        return docs.filter(batches.sanitize_utf8().rlike(LETTER))
    prediction = tagger.identify()
    allowed_languages = list(tagger.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )
