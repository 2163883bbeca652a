"""Byte-level byte-pair encoding (BPE) and decoding. Produces the same token IDs as tiktoken for the same ranks.

A regex splits text into pre-tokens, each encoded in one of two ways. Those already in the vocabulary are looked up
with a minimal perfect hash. The rest become linked lists of bytes and are merged in rank order using a heap, which
keeps the cost at O(n log n) even for a million-byte pre-token.

Token IDs are packed as little-endian uint32 so that training jobs can memory-map them.
Letter and digit classes follow Unicode 16 to match tiktoken, although the `regex` package supports newer versions.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.llm.batches import (
    to_binary_array,
    unpack_binary_array,
    map_chunks,
    sum_segments,
    sanitize_utf8,
)
from creaseline.llm.perfect_hash import PerfectHash

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. Pre-tokenization treats them as unassigned code points.
NEWER_UNICODE_CHARACTERS = (
    "[՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
NONCHARACTER = "￿"
ID_BYTES = 4
ENCODE_CHUNK_BYTES = 512 << 10
SENTINEL = -1
# Per-task merge cache limits: maximum number of entries and maximum pre-token size in bytes.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 48


def _concat_segments(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate each contiguous segment of binary values into a single value."""
    data, sizes = unpack_binary_array(values)
    return to_binary_array(data, sum_segments(sizes, lengths))


class BytePairCodec:
    """BPE encoder and decoder for a ranked vocabulary containing all 256 bytes. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._pattern = regex.compile(pattern)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

        self._index = PerfectHash(list(ranks))
        self._id_at = np.empty(len(ranks), "<u4")
        self._id_at[self._index.slots(list(ranks))] = list(ranks.values())

        # merges[left][right] is the ID of the merged token. The last entry is reserved for SENTINEL and stays empty.
        self._merges: list[dict[int, int]] = [{} for _ in range(len(self._tokens) + 1)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self._merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as packed token IDs. Null or empty text produces no tokens."""
        return map_chunks(
            sanitize_utf8(text), self.encode_chunk, "binary", ENCODE_CHUNK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token IDs to bytes. Null decodes to empty bytes; out-of-vocabulary IDs raise an error."""
        return map_chunks(F.coalesce(ids, F.lit(b"")), self.decode_chunk, "binary")

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of packed `ids` and `decoded` bytes."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_chunk(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_chunk(ids)], ["ids", "decoded"]
            )

        return map_chunks(
            sanitize_utf8(text),
            encode_and_decode,
            "ids binary, decoded binary",
            ENCODE_CHUNK_BYTES,
        )

    def encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of strings as packed token IDs."""
        has_newer_unicode = pc.match_substring_regex(texts, NEWER_UNICODE_CHARACTERS)
        pre_tokens_by_text = list(
            map(self._pre_tokens, texts.to_pylist(), has_newer_unicode.to_pylist())
        )
        dict_encoded = pa.array(
            list(chain.from_iterable(pre_tokens_by_text)), pa.binary()
        ).dictionary_encode()
        unique_pre_tokens = dict_encoded.dictionary

        ids = self._id_at[
            self._index.slots(unique_pre_tokens.to_numpy(zero_copy_only=False))
        ]
        is_oov = pc.not_equal(self._tokens.take(ids), unique_pre_tokens)
        oov_pre_tokens = unique_pre_tokens.filter(is_oov).to_numpy(zero_copy_only=False)
        cache_get = self._remembered.get
        merged = pa.array(
            [
                cache_get(pre_token) or self._remember(pre_token)
                for pre_token in oov_pre_tokens
            ],
            pa.binary(),
        )
        encoded = pc.replace_with_mask(
            to_binary_array(ids, np.ones(len(ids), int)), is_oov, merged
        )
        return _concat_segments(
            encoded.take(dict_encoded.indices),
            np.array([len(pre_tokens) for pre_tokens in pre_tokens_by_text]),
        )

    def decode_chunk(self, packed_ids: pa.Array) -> pa.Array:
        """Decode an Arrow array of packed token IDs to bytes."""
        ids, lengths = unpack_binary_array(packed_ids, "<u4")
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("Some ids are not in the vocabulary")
        return _concat_segments(tokens, lengths)

    def _pre_tokens(self, text: str, has_newer_unicode: bool) -> list[str]:
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(NEWER_UNICODE_CHARACTERS, NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _remember(self, pre_token: bytes) -> bytes:
        ids = self._merge(pre_token)
        packed_ids = pack(f"<{len(ids)}I", *ids)
        if len(self._remembered) >= REMEMBERED:
            self._remembered.clear()
        if len(pre_token) <= LONGEST_REMEMBERED:
            self._remembered[pre_token] = packed_ids
        return packed_ids

    def _merge(self, pre_token: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no merges remain."""
        merges, size = self._merges, len(pre_token)
        # The trailing sentinel is both the last byte's right neighbour and, at index -1, the first byte's left one.
        ids = [*map(self._byte_ids.__getitem__, pre_token), SENTINEL]
        prev_positions = list(range(-1, size))
        next_positions = list(range(1, size + 1))
        heap = [
            (rank, pos)
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            merged_id, pos = heappop(heap)
            right_pos = next_positions[pos]
            if merges[ids[pos]].get(ids[right_pos]) != merged_id:
                continue
            ids[pos], ids[right_pos] = merged_id, SENTINEL
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            next_positions[pos], prev_positions[next_pos] = next_pos, pos
            if (rank := merges[ids[prev_pos]].get(merged_id)) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := merges[merged_id].get(ids[next_pos])) is not None:
                heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id != SENTINEL]


def token_count(ids: Column | str) -> Column:
    """Return the number of token IDs in a packed binary value."""
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")
