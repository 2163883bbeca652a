"""Single-pass WordPiece token counting with greedy longest-match-first, without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), a trie over the vocabulary. On a mismatch, a
failure link points to the suffix that remains after popping the longest matching tokens off the front. Each link stores
only the number of popped tokens, and no byte of a word is read twice.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from creaseline.llm.batches import map_chunks, sum_segments, sanitize_utf8
from creaseline.llm.words import split_words

WORD_START = b" "
ROOT, NO_LINK = 0, -1
COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"
COUNT_CHUNK_BYTES = 8 << 20


class PieceCounter:
    """Token counter for a byte-level vocabulary, such as a rank file. Word-initial pieces start with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}]
        terminals = {self._insert(piece) for piece in pieces if piece}
        self._links, self._popped = [NO_LINK] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                self._links[node], self._popped[node] = (
                    (ROOT, 1) if node in terminals else self._fall_back(parent, byte)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary, where `prefix` marks continuation pieces."""
        return cls(
            (
                piece.removeprefix(prefix).encode()
                if piece.startswith(prefix)
                else WORD_START + piece.encode()
            )
            for piece in pieces
        )

    def counts(self, text: Column | str = "text") -> Column:
        """Return a struct of `n_words`, `n_tokens` and `n_unknown`, all zero for null or blank text.

        Text is split on ASCII whitespace. A word that greedy matching cannot fully tokenize is one unknown token.
        """
        return map_chunks(
            sanitize_utf8(text), self._count_chunk, COUNTS_SCHEMA, COUNT_CHUNK_BYTES
        )

    def count_word(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, count = ROOT, 0
        for byte in WORD_START + word:
            while (child := children[node].get(byte)) is None:
                count += pop_counts[node]
                if (node := failure_links[node]) == NO_LINK:
                    return 0
            node = child
        while node > ROOT:
            count += pop_counts[node]
            node = failure_links[node]
        return count if node == ROOT else 0

    def _insert(self, piece: bytes) -> int:
        node = ROOT
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fall_back(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link of a non-terminal node and the number of pieces popped by following it."""
        node = self._links[parent]
        count = self._popped[parent]
        while node != NO_LINK and byte not in self._children[node]:
            node, count = self._links[node], count + self._popped[node]
        return (NO_LINK, 0) if node == NO_LINK else (self._children[node][byte], count)

    def _count_chunk(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        n_pieces = np.fromiter(
            map(self.count_word, distinct_words), np.int32, len(distinct_words)
        )[words.codes]
        n_unknown = sum_segments(n_pieces == 0, words.lengths)
        counts = {
            "n_words": words.lengths,
            "n_tokens": sum_segments(n_pieces, words.lengths) + n_unknown,
            "n_unknown": n_unknown,
        }
        return pa.record_batch(counts).to_struct_array()
