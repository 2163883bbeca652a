"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid index over per-segment popcounts.

The popcounts of a fingerprint's segments form a point with small integer coordinates. Flipping one bit changes one
coordinate by one, so the Manhattan distance between two points is at most the Hamming distance between their
fingerprints. Two points within the threshold can each reach a common cell in half that distance, and the one with more
set bits only needs to decrement coordinates. An equi-join on neighboring cells therefore acts as a range join with no
false negatives, and the candidate pairs are then verified by exact Hamming distance.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creaseline.llm.batches import map_chunks
from creaseline.llm.text import text_or_empty
from creaseline.operators.components import connected_components
from creaseline.operators.joins import IdBitmap, salted_left_join
from creaseline.sources.workspace import work_table

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Bits per segment, coarsest first. A finer grid has more neighboring cells to probe, but fewer fingerprints per cell.
SEGMENT_WIDTHS = (4, 2)
MAX_CELL_SIZE = 64


def _fingerprint_chunk(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the XXH64 hashes of all shingles, including repeats.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms a single shingle. Null or blank
    text returns zero.
    """
    chunk_fn = partial(_fingerprint_chunk, shingle_words=shingle_words)
    return map_chunks(text_or_empty(text).cast("binary"), chunk_fn, "bigint")


def _extract_segment(bits: Column, shift: Column, width: int) -> Column:
    return F.call_function("shiftrightunsigned", bits, shift).bitwiseAND(2**width - 1)


def _flip_bits(bits: Column, mask: Column, shift: Column) -> Column:
    return bits.bitwiseXOR(F.call_function("shiftleft", mask.cast("bigint"), shift))


def segment_popcounts(bits: Column, width: int) -> Column:
    """Map a fingerprint to its grid cell by replacing each `width`-bit segment with its popcount."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63), F.lit(width)),
        F.lit(0).cast("bigint"),
        lambda acc, shift: _flip_bits(
            acc, F.bit_count(_extract_segment(bits, shift, width)), shift
        ),
    )


def _expand_neighbor_cells(
    fingerprints: DataFrame, width: int, radius: int, only_below: bool = False
) -> DataFrame:
    """Explode each fingerprint into one row per cell within Manhattan distance `radius` of its own cell.

    With `only_below`, coordinates are never incremented.
    """
    cell, move = F.col("cell"), F.col("move")
    cells = fingerprints.select(
        "fingerprint", segment_popcounts(F.col("fingerprint"), width).alias("cell")
    )
    # Move +n increments the nth coordinate and -n decrements it. Move 0 keeps the current cell.
    moves = F.explode(
        F.sequence(F.lit(-64 // width), F.lit(0 if only_below else 64 // width))
    ).alias("move")
    shift = F.greatest(F.abs(move) - 1, F.lit(0)) * width
    old_coord = _extract_segment(cell, shift, width)
    new_coord = old_coord + F.signum(move).cast("bigint")
    for step in range(radius):
        expanded = cells.select("*", moves).filter(new_coord.between(0, width))
        cells = expanded.select(
            "fingerprint",
            _flip_bits(cell, old_coord.bitwiseXOR(new_coord), shift).alias("cell"),
        )
        cells = cells.distinct() if step else cells
    return cells


def _choose_segment_width(fingerprints: DataFrame, max_cell_size: int) -> int:
    """Return the coarsest width with at most `max_cell_size` fingerprints per cell, or 1 (one cell per fingerprint)."""
    for width in SEGMENT_WIDTHS:
        cell_sizes = fingerprints.groupBy(
            segment_popcounts(F.col("fingerprint"), width)
        ).count()
        if (cell_sizes.agg(F.max("count")).first()[0] or 0) <= max_cell_size:
            return width
    return 1


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return all pairs `first` < `second` within Hamming distance `max_distance`.

    `fingerprints` must be materialized and distinct. `max_cell_size` only selects the grid resolution, which bounds
    the work per cell; it does not affect the result.
    """
    width = _choose_segment_width(fingerprints, max_cell_size)
    left = _expand_neighbor_cells(fingerprints, width, (max_distance + 1) // 2).toDF(
        "first", "cell"
    )
    right = _expand_neighbor_cells(
        fingerprints, width, max_distance // 2, only_below=True
    ).toDF("second", "cell")
    first, second = F.col("first"), F.col("second")
    # Force a sort-merge join: Spark estimates an exploded table at its source's size and could wrongly broadcast it.
    candidates = left.join(right.hint("merge"), "cell")
    pairs = candidates.filter(
        F.bit_count(first.bitwiseXOR(second)).between(1, max_distance)
    )
    return pairs.select(
        F.least(first, second).alias("first"), F.greatest(first, second).alias("second")
    ).distinct()


def group_fingerprints(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each row's connected component.

    `docs` must be a materialized table of `doc_id` and `fingerprint`. Documents with identical fingerprints are
    collapsed into a single graph node, however many there are.
    """
    nodes = work_table(
        docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_similar_fingerprint_pairs(nodes, max_distance, max_cell_size)
    )
    members = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = work_table(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = salted_left_join(members, min_ids, ["component"], ["fingerprint"]).select(
        "fingerprint", "component_id"
    )
    return salted_left_join(docs, lookup, ["fingerprint"], ["doc_id"])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`, including duplicate rows.

    Texts without words get fingerprint zero and are matched like any others. Null ids are ignored when labelling a
    component, so `component_id` is null only if all its ids are null. Empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(work_table(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest id in each component and all its columns.

    Rows sharing an id, including null, count as one document: if that id is a `component_id`, one row from that
    component is kept.
    """
    groups = work_table(
        group_near_duplicates(docs, shingle_words, max_distance), "near-copies"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_ids = IdBitmap(
        groups.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    deduplicated = IdBitmap(groups.filter(~is_canonical).select("doc_id")).remove(
        duplicate_ids.remove(docs)
    )
    if not duplicate_ids.blocks:
        return deduplicated

    keys = (
        duplicate_ids.keep(groups)
        .filter(is_canonical)
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    candidates = duplicate_ids.keep(docs).select(
        F.struct(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        ).alias("choice"),
        F.struct("*").alias("document"),
    )
    resolved = candidates.dropDuplicates(["choice"]).join(
        keys.select(F.struct("*").alias("choice")), "choice"
    )
    return deduplicated.union(resolved.select("document.*"))
