"""A hidden Markov language model, trained with Baum-Welch on the full corpus and scored with the forward algorithm.

A text is tokenized into ASCII-lowercased words followed by an end token. Each hidden state emits a symbol, and each
symbol emits a word. The end token and the most frequent words have dedicated symbols. All other words are hashed by
suffix into shared symbols, within which a word has probability (count + 1) / mass. Each shared symbol reserves one
pseudocount of its mass for unseen words. This fixes the size of the HMM parameters, while the full vocabulary stays in
a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm import batches
from creaseline.llm.markov import Trellis
from creaseline.llm.vocabulary import frequent_words, word_counts
from creaseline.llm.words import TokenizedTexts, mix64, split_words
from creaseline.sources.workspace import work_table

END_SYMBOL = 0
SUFFIX_SYMBOLS = 4096
WORD_SYMBOLS = 4096
NUM_SYMBOLS = 1 + SUFFIX_SYMBOLS + WORD_SYMBOLS
SUFFIX_BYTES = 3
# Number of frequent words whose counts are shipped with each task. Only rarer words are joined, which avoids hot keys.
MAX_BROADCAST_WORDS = 2**18
# Strength, in tokens, of the prior that smooths each state's emissions towards the corpus-wide distribution.
PRIOR_TOKENS = 1000
TRELLIS_CELLS = 4_000_000
SCORE_CHUNK_BYTES = 8 << 20


class SymbolEncoder:
    """Encodes words as symbols, given the frequent words sorted by descending count."""

    def __init__(self, top_words: pa.Table):
        self._words = top_words["word"].combine_chunks()
        self._counts = np.append(top_words["occurrences"].to_numpy(), 0)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is zero unless the word is one of the frequent words."""
        ranks = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        data, lengths = batches.unpack_binary_array(words)
        ends = np.cumsum(lengths)
        suffixes = np.zeros(len(words), np.uint64)
        for offset in range(1, SUFFIX_BYTES + 1):
            suffixes = (suffixes << 8) | data[ends - lengths.clip(max=offset)]
        suffix_buckets = (mix64(suffixes) % SUFFIX_SYMBOLS).astype(np.int32)
        symbols = 1 + np.where(
            (ranks >= 0) & (ranks < WORD_SYMBOLS),
            SUFFIX_SYMBOLS + ranks,
            suffix_buckets,
        )
        return symbols.astype("<u2"), self._counts[ranks]

    def symbols(self, words: pa.Array) -> pa.Array:
        """Return the symbol for each word."""
        return pa.array(self.look_up(words)[0], pa.int32())

    def spell(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a packed sequence of two-byte symbols."""
        words = split_words(pc.ascii_lower(texts))
        return batches.to_binary_array(
            *_build_symbol_sequences(words, self.look_up(words.distinct)[0])
        )


def _build_symbol_sequences(
    words: TokenizedTexts, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.insert(symbols[words.codes], np.cumsum(words.lengths), END_SYMBOL),
        words.lengths + 1,
    )


@dataclass(frozen=True)
class Chain:
    """HMM parameters: the probabilities `start[state]`, `transitions[state, next]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, masses: np.ndarray) -> "Chain":
        """Run the M-step. `counts` has one column per state, and rows for emission, transition and start counts."""
        emissions = counts[:NUM_SYMBOLS] + PRIOR_TOKENS * masses[:, None] / masses.sum()
        transitions = counts[NUM_SYMBOLS:] + 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[-1], transitions[:-1], emissions / emissions.sum(axis=0))

    @classmethod
    def first_guess(cls, num_states: int, masses: np.ndarray, seed: int) -> "Chain":
        """Initialize with high self-transition probabilities and randomly perturbed symbol frequencies per state."""
        emissions = masses[:, None] * np.random.default_rng(seed).lognormal(
            size=(NUM_SYMBOLS, num_states)
        )
        return cls(
            np.full(num_states, 1 / num_states),
            0.9 * np.eye(num_states) + 0.1 / num_states,
            emissions / emissions.sum(axis=0),
        )

    def _trellises(
        self, sequences: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Trellis]]:
        """Batch sequences by length and yield each batch's row indices, symbols, lengths and forward-pass trellis."""
        sizes = pc.binary_length(sequences).to_numpy() // 2
        length_order = np.argsort(-sizes, kind="stable")
        for batch_slice in batches.slice_by_size(
            sizes[length_order], TRELLIS_CELLS // len(self.start)
        ):
            rows = length_order[batch_slice]
            symbols, lengths = batches.unpack_binary_array(sequences.take(rows), "<u2")
            yield rows, symbols, lengths, Trellis(
                symbols, lengths, self.start, self.transitions, self.emissions
            )

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Return the exact log10 likelihood of each packed symbol sequence."""
        log_likelihoods = np.empty(len(sequences))
        for rows, _, _, trellis in self._trellises(sequences):
            log_likelihoods[rows] = trellis.log10_weights()
        return log_likelihoods

    def expected_counts(
        self, partition: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step on one partition, yielding the nonzero rows of the count matrix used by `from_counts`."""
        counts = np.zeros((NUM_SYMBOLS + len(self.start) + 1, len(self.start)))
        for batch in partition:
            for _, symbols, lengths, trellis in self._trellises(batch[0]):
                posteriors, expected_transitions = trellis.smooth()
                for state, weights in enumerate(posteriors.T):
                    counts[:NUM_SYMBOLS, state] += np.bincount(
                        symbols, weights, NUM_SYMBOLS
                    )
                counts[NUM_SYMBOLS:-1] += expected_transitions
                counts[-1] += posteriors[batches.lengths_to_offsets(lengths)[:-1]].sum(
                    axis=0
                )
        rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"row": rows}
            | {f"state_{i}": column[rows] for i, column in enumerate(counts.T)}
        )


def baum_welch_step(chain: Chain, sequences: DataFrame, masses: np.ndarray) -> Chain:
    """Run one Baum-Welch iteration. Spark sums the per-partition counts, so only one fixed-size table is collected."""
    state_columns = [f"state_{i}" for i in range(len(chain.start))]
    schema = ", ".join(["row bigint", *[f"{name} double" for name in state_columns]])
    totals = (
        sequences.mapInArrow(chain.expected_counts, schema)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
    )
    counts = np.zeros((NUM_SYMBOLS + len(state_columns) + 1, len(state_columns)))
    counts[totals["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return Chain.from_counts(counts, masses)


def _score_chunk(
    texts: pa.Array, alphabet: SymbolEncoder, chain: Chain, masses: np.ndarray
) -> pa.Array:
    """Compute partial scores for each text. The counts of its `rare` words are joined in later."""
    words = split_words(pc.ascii_lower(texts))
    symbols, counts = alphabet.look_up(words.distinct)
    log_likelihoods = chain.log10_likelihoods(
        batches.to_binary_array(*_build_symbol_sequences(words, symbols))
    )
    log_masses = batches.sum_segments(
        np.log10(masses[symbols])[words.codes], words.lengths
    ) + np.log10(masses[END_SYMBOL])
    is_rare = (counts == 0)[words.codes]
    components = {
        "words": words.lengths,
        "per_unit": log_likelihoods - log_masses,
        "log_units": batches.sum_segments(
            np.log10(counts + 1)[words.codes], words.lengths
        ),
        "rare": batches.to_list_array(
            words.distinct.take(words.codes[is_rare]),
            batches.sum_segments(is_rare, words.lengths),
        ),
    }
    return pa.record_batch(components).to_struct_array()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `texts`, `tokens` and `distinct_tokens` are training data counts, including end tokens."""

    vocabulary: DataFrame
    alphabet: SymbolEncoder
    masses: np.ndarray
    chain: Chain
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row, including duplicates.

        `score` is the model's log10 probability of the whole text. `base_score` is the same for a unigram baseline
        with add-one smoothing. A token is known if it occurred in training. A null or empty text consists of only the
        end token.
        """
        score_fn = partial(
            _score_chunk, alphabet=self.alphabet, chain=self.chain, masses=self.masses
        )
        schema = "words bigint, per_unit double, log_units double, rare array<string>"
        components = batches.map_chunks(
            batches.sanitize_utf8(), score_fn, schema, SCORE_CHUNK_BYTES
        )
        # `doc_id` may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
        with_row_id = docs.select("doc_id", components.alias("parts")).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores = work_table(
            with_row_id.select("row", "doc_id", "parts.*"), "partial-scores"
        )

        rare_words = partial_scores.select("row", F.explode("rare").alias("word")).join(
            self.vocabulary.hint("merge"), "word"
        )
        rare_stats = rare_words.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("occurrences") + 1)).alias("rare_units"),
        )
        num_tokens = F.col("words") + 1
        num_known = F.col("frequent") + F.zeroifnull("rare_known") + min(self.texts, 1)
        log_counts = (
            F.col("log_units") + F.zeroifnull("rare_units") + log10(self.texts + 1)
        )
        doc_stats = partial_scores.withColumn(
            "frequent", F.col("words") - F.size("rare")
        ).drop("rare")
        return doc_stats.join(rare_stats, "row", "left").select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            num_known.alias("n_known"),
            (
                log_counts - num_tokens * log10(self.tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (log_counts + F.col("per_unit")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    num_states: int = 8,
    iterations: int = 5,
    seed: int = 0,
    words_in_tasks: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model on the full text of every row. Duplicate rows count each time, and null text is treated as empty.

    The texts are encoded and materialized once, and each iteration makes one pass over them. With no training texts,
    all states and all unseen words are equally likely.
    """
    vocabulary = work_table(word_counts(docs), "vocabulary")
    alphabet = SymbolEncoder(frequent_words(vocabulary, words_in_tasks))
    encoded = batches.map_chunks(
        batches.sanitize_utf8(), alphabet.spell, "binary", SCORE_CHUNK_BYTES
    )
    sequences = work_table(docs.select(encoded.alias("symbols")), "symbols")
    num_texts = sequences.count()

    symbol = batches.map_chunks(F.col("word"), alphabet.symbols, "int")
    symbol_stats = (
        vocabulary.withColumn("symbol", symbol)
        .groupBy("symbol")
        .agg(F.sum("occurrences"), F.count("*"))
    )
    symbols, occurrences, distinct_counts = [
        column.to_numpy() for column in symbol_stats.toArrow().columns
    ]
    masses = np.zeros(NUM_SYMBOLS)
    masses[END_SYMBOL], masses[1 : 1 + SUFFIX_SYMBOLS] = num_texts + 1, 1
    masses[symbols] += occurrences + distinct_counts

    chain = Chain.first_guess(num_states, masses, seed)
    for _ in range(iterations):
        chain = baum_welch_step(chain, sequences, masses)
    num_tokens = int(occurrences.sum()) + num_texts
    num_distinct_tokens = int(distinct_counts.sum()) + min(num_texts, 1)
    return LanguageModel(
        vocabulary, alphabet, masses, chain, num_texts, num_tokens, num_distinct_tokens
    )
