"""Tokenization of text chunks within a task. Words are dictionary-encoded so per-word work runs once per chunk."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from creaseline.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)

LETTERS = r"[\p{L}\p{M}]"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, the index of each occurrence, and the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sum_segments(is_word, tokens.value_lengths().to_numpy()),
    )


class CharClassTokenizer:
    """Tokenizes texts into runs of the same regex character class. All other characters are delimiters."""

    def __init__(self, *char_classes: str):
        alphabet = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._class_of = np.zeros(len(alphabet), np.uint8)
        for class_id, pattern in enumerate(char_classes, 1):
            for match in regex.finditer(f"{pattern}+", alphabet):
                self._class_of[match.start() : match.end()] = class_id

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return lowercased UTF-32 tokens and their start and end offsets within each text, in code points."""
        lowercased = pc.utf8_lower(texts).to_pylist()
        text_starts = lengths_to_offsets(
            np.array([len(text) + 1 for text in lowercased])
        )
        code_points = np.frombuffer(
            "\n".join([*lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        class_ids = self._class_of[code_points]
        boundaries = np.flatnonzero(np.diff(class_ids, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(class_ids[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        lengths = np.diff(np.searchsorted(starts, text_starts))
        encoded = to_binary_array(
            code_points[class_ids > 0], ends - starts
        ).dictionary_encode()
        offsets = np.repeat(text_starts[:-1], lengths)
        return (
            TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths),
            starts - offsets,
            ends - offsets,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array `sorted_keys`, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == values, positions, -1)


class SubwordHasher:
    """Computes 64-bit hashes of UTF-32 words and their prefixes, suffixes and n-grams, each kind hashed differently."""

    def __init__(self, words: pa.Array):
        code_points, self.lengths = unpack_binary_array(words, "<u4")
        self.owners = lengths_to_segment_ids(self.lengths)
        self._points = code_points.astype(np.uint64)
        self._bounds = lengths_to_offsets(self.lengths)
        positions = np.arange(len(code_points))
        self._left = self._bounds[1:][self.owners] - positions
        self._from_start = self._running_hash(positions - self._bounds[self.owners])
        self._from_end = self._running_hash(-self._left)

    def _running_hash(self, positions: np.ndarray) -> np.ndarray:
        return np.cumulative_sum(
            mix64(self._points + (positions.astype(np.uint64) << 21)),
            include_initial=True,
        )

    def whole(self) -> np.ndarray:
        """Hash each full word."""
        return mix64(np.diff(self._from_start[self._bounds]))

    def prefix(self, size: int) -> np.ndarray:
        """Hash the first `size` characters of each word."""
        starts = self._bounds[:-1]
        return (
            self._from_start[starts + self.lengths.clip(max=size)]
            - self._from_start[starts]
        )

    def suffix(self, size: int) -> np.ndarray:
        """Hash the last `size` characters of each word."""
        ends = self._bounds[1:]
        return self._from_end[ends] - self._from_end[ends - self.lengths.clip(max=size)]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of every character n-gram of length `size`."""
        starts = np.flatnonzero(self._left >= size)
        hashes = np.full(len(starts), size << 32, np.uint64)
        for offset in range(size):
            hashes = mix64(hashes + self._points[starts + offset])
        return self.owners[starts], hashes
