"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

Each shingle is hashed once. The leading bits select a bin, and each bin keeps its minimum hash (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin is filled from the first non-empty bin in its own random probe sequence
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Only the lowest bits of each bin
are stored, and estimates correct for random collisions (Li and König, "b-Bit Minwise Hashing", 2010).

Fingerprinting is a single per-row column expression, so it needs no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.llm.text import hex_digits, words

DIRECT_PROBES = 8


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it in a loop over an array."""
    return F.transform(F.array(value), body)[0]


def _index_range(stop: Column) -> Column:
    return F.sequence(F.lit(0), stop - 1)


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


@dataclass(frozen=True)
class MinHash:
    """Computes fingerprints of `bins * bits` bits from shingles of `shingle_words` lowercased words.

    A text with fewer words forms a single shingle. Null texts and texts without words match only each other.
    With the defaults, a fingerprint is 128 bytes and estimates have a standard error of about 0.035 for long texts.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 16 bits and at least 64 in all"
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the fingerprint packed into an array of 64-bit integers."""
        hashes = _bind_once(words(F.lower(text)), self._shingle_hashes)
        return _bind_once(
            _bind_once(self._bin_minima(hashes), self._densified), self._packed
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = _to_signed_int64(
            sum(1 << shift for shift in range(0, 64, self.bits))
        )

        def add_differing_bins(count: Column, difference: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(difference, shift) for shift in range(self.bits)
            ]
            return count + F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        differences = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        differing_bins = F.aggregate(differences, F.lit(0), add_differing_bins)
        estimate = 1 - differing_bins / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    @property
    def _bin_shift(self) -> int:
        return 64 - self.bins.bit_length()

    def _bin_of(self, value: Column) -> Column:
        return F.shiftright(value, self._bin_shift)

    def _shingle_hashes(self, text_words: Column) -> Column:
        """Compute a 63-bit hash for each shingle."""

        def hash_shingle(start: Column) -> Column:
            shingle = [
                F.get(text_words, start + offset)
                for offset in range(self.shingle_words)
            ]
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        return F.transform(
            _index_range(
                F.greatest(F.size(text_words) - self.shingle_words + 1, F.lit(1))
            ),
            hash_shingle,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. Bin upper bounds act as sentinels to retain empty bins."""
        max_offset = 2**self._bin_shift - 1
        sentinels = F.sequence(
            F.lit(max_offset), F.lit(2**63 - 1), F.lit(max_offset + 1)
        )

        def keep_first_per_bin(values: Column) -> Column:
            return F.filter(
                values,
                lambda value, i: ~self._bin_of(value).eqNullSafe(
                    self._bin_of(F.get(values, i - 1))
                ),
            )

        minima = _bind_once(
            F.sort_array(F.concat(sentinels, hashes)), keep_first_per_bin
        )
        return F.transform(
            minima,
            lambda value: F.when(value.bitwiseAND(max_offset) != max_offset, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins from non-empty donor bins. Each bin uses the same probe sequence for all texts: a few random
        probes, then a random ranking of all bins, which avoids a long search when most bins are empty.
        """

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(minimum: Column, index: Column) -> Column:
                probes = [
                    F.hash(index, F.lit(attempt)).bitwiseAND(self.bins - 1)
                    for attempt in range(DIRECT_PROBES)
                ]
                ranked = F.transform(
                    non_empty,
                    lambda value: F.struct(
                        F.xxhash64(index, self._bin_of(value)), value.alias("value")
                    ),
                )
                donor_hash = F.coalesce(
                    *[minima[probe] for probe in probes], F.array_min(ranked)["value"]
                )
                # Rehash so that bins sharing a donor do not have correlated low-bit collisions.
                return F.coalesce(minimum, F.xxhash64(index, donor_hash))

            return F.transform(minima, fill_bin)

        return _bind_once(
            F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        mask = 2**self.bits - 1

        def pack_word(word_index: Column) -> Column:
            def append_bin(acc: Column, i: Column) -> Column:
                return F.shiftleft(acc, self.bits).bitwiseOR(
                    values[word_index * bins_per_word + i].bitwiseAND(mask)
                )

            return F.aggregate(
                _index_range(F.lit(bins_per_word)), F.lit(0).cast("bigint"), append_bin
            )

        return F.transform(_index_range(F.lit(self.bins // bins_per_word)), pack_word)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.array_join(F.transform(fingerprint, hex_digits), "")
