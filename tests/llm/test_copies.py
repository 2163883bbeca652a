import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from creaseline.llm import simhash
from creaseline.llm.exact_dedup import (
    CopyFinder,
    drop_exact_duplicates,
    find_source_parquet_dir,
)
from creaseline.llm.minhash import MinHash, as_hex
from creaseline.sources.files import ManagedFolder
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_file,
    evaluate_column,
    make_documents,
    generate_text,
)
from tests.records import collect_by_key, sorted_rows


def test_simhash_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(i % 4, 400)} {generate_text(i, i % 7)}" for i in range(60)],
    ]
    actual = collect_by_key(
        simhash.group_near_duplicates(make_documents(spark, enumerate(texts))), "doc_id"
    )
    expected = dict(enumerate(map(brute_force.simhash, texts)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == expected
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == brute_force.fingerprint_components(expected)


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 64), (1, 64), (2, 64), (2, 2), (2, 0), (3, 64)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, cell_limit):
    rng = random.Random(2)
    fingerprints = {0, 2**64 - 1, 0xA5A5_0F0F_C3C3_9669}
    for _ in range(300):
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ 1 << rng.choice([0, 1, 2, 30, 61, 63, rng.randrange(64)])
        )
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    df = make_documents(spark, [(bits,) for bits in signed]).select(
        F.col("doc_id").alias("fingerprint")
    )
    expected = [
        (a, b)
        for a in signed
        for b in signed
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(
        sorted_rows(simhash.find_similar_fingerprint_pairs(df, distance, cell_limit))
    ) == sorted(expected)


def test_near_dedup_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1).upper()),
        (None, generate_text(2)),
        (None, generate_text(1)),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(make_documents(spark, rows))
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, generate_text(1)),
        (3, None),
        (None, generate_text(2)),
    ]


def test_minhash_jaccard_estimate_is_unbiased_for_long_and_short_texts(spark):
    sizes = [
        (num_shared, num_unique)
        for num_shared in (0, 8, 30, 600)
        for num_unique in (1, 10, 300)
    ] * 5
    pairs = [
        (
            i,
            *[
                f"{generate_text(i, num_shared)} {generate_text(i + offset, num_unique)}"
                for offset in (1000, 2000)
            ],
        )
        for i, (num_shared, num_unique) in enumerate(sizes)
    ]
    for minhash in (MinHash(), MinHash(bins=1024, bits=1)):
        similarity = minhash.similarity(
            minhash.fingerprint("text"), minhash.fingerprint("lang")
        )
        estimates = dict(
            make_documents(spark, pairs).select("doc_id", similarity).collect()
        )
        errors = np.array(
            [
                estimates[i] - brute_force.jaccard(left, right)
                for i, left, right in pairs
            ]
        )
        assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.2


def test_minhash_edge_case_fingerprints_are_full_length_and_equal_only_for_equal_tokens(
    spark,
):
    fingerprints = evaluate_column(
        spark, EDGE_CASE_TEXTS * 2, as_hex(MinHash().fingerprint())
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert evaluate_column(spark, [], MinHash().fingerprint()) == []


def _collect_decisions(finder: CopyFinder) -> dict:
    return {
        doc_id: tuple(row[1:5])
        for doc_id, row in collect_by_key(finder.decisions(), "doc_id").items()
    }


@pytest.mark.parametrize("key_bytes", [16, 1])
def test_exact_dedup_handles_restarts_and_hash_collisions(spark, tmp_path, key_bytes):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[" " * (i % 3) + generate_text(i % 70, 5) for i in range(160)],
                "o n e",
                "ONE",
            ]
        )
    )
    rows = list(texts.items())
    for batch in (rows[60:], rows[:60]):
        source_dir = add_file(tmp_path / "some docs", batch)
        finder = CopyFinder(
            spark, source_dir, str(tmp_path / "state"), key_bytes
        ).catch_up()
    assert _collect_decisions(finder) == brute_force.find_exact_duplicates(texts)
    assert list((tmp_path / "state/progress/state/state").rglob("*.changelog"))


def test_only_untransformed_full_directory_scans_are_streamed_in_place(spark, tmp_path):
    add_file(tmp_path / "some docs", [(1, "a b"), (2, "ab")])
    source_dir = add_file(tmp_path / "some docs", [(3, "c")])
    docs = spark.read.parquet(source_dir)
    deduplicated_df = drop_exact_duplicates(docs)
    assert sorted_rows(deduplicated_df.select("doc_id")) == [(1,), (3,)] and set(
        deduplicated_df.inputFiles()
    ) == set(docs.inputFiles())

    ineligible_dfs = [
        docs.filter("doc_id > 1"),
        docs.withColumn("text", F.upper("text")),
        docs.union(docs),
        spark.read.parquet(f"{source_dir}/0.parquet"),
        spark.read.schema("text string, doc_id bigint").parquet(source_dir),
        make_documents(spark, [(1, "a")]),
    ]
    assert [find_source_parquet_dir(df) for df in ineligible_dfs] == [None] * len(
        ineligible_dfs
    )


def test_batch_replay_is_idempotent_and_keeps_one_row_per_duplicate_group(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(_):
        raise OSError("a failure made up for the test")

    finder = CopyFinder(
        spark,
        add_file(
            tmp_path / "docs", [(5, "a b"), (5, "a b"), (None, "a b"), (None, "c")]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ManagedFolder, "discard", simulate_failure)
        finder.catch_up()
    decisions_df = (
        finder.catch_up().decisions().select("doc_id", "keep_id", "group_size", "kept")
    )
    assert sorted_rows(decisions_df) == [
        (5, 5, 3, False),
        (5, 5, 3, True),
        (None, 5, 3, False),
        (None, None, 1, True),
    ]
