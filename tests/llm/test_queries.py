"""Compare queries with brute force on generated documents plus edge-case texts, null labels and conflicting columns."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from creaseline.llm import queries
from creaseline.llm.ranks import read_ranks
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_documents,
    with_conflicting_columns,
)
from tests.records import collect_by_key

COMPARED_QUERIES = [
    queries.language_model_scores,
    queries.near_copies,
    queries.exact_copies,
    queries.secret_findings,
    queries.encoded_documents,
]


@pytest.fixture(scope="module")
def rows(data_root) -> list[tuple]:
    generated = pq.read_table(
        data_root / "sf0.001/documents.parquet", columns=SCHEMA.names
    ).to_pylist()
    return [
        *[tuple(row.values()) for row in generated],
        *enumerate(EDGE_CASE_TEXTS * 2, -100),
    ]


@pytest.fixture(scope="module")
def texts(rows) -> dict[int, str | None]:
    return {row[0]: row[1] for row in rows}


@pytest.fixture(scope="module")
def result_of(spark, rows, tmp_path_factory):
    """Yield a function that returns a query's rows keyed by doc_id.

    The queries run concurrently because a single query leaves most cores idle on such a small table.
    """
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with ThreadPoolExecutor(len(COMPARED_QUERIES)) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: collect_by_key(query_fn(spark, data_dir), "doc_id"),
                query,
            )
            for query in COMPARED_QUERIES
        }
        yield lambda query: futures[query].result()


def test_language_model_excludes_held_out_texts_from_training(result_of, texts):
    actual = result_of(queries.language_model_scores)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    assert {doc_id: row.held_out for doc_id, row in actual.items()} == held_out
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    for row, expected in zip(
        map(actual.get, texts),
        brute_force.unigram_scores(training_texts, [*texts.values()]),
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected)
    assert (
        sum(row.score - row.base_score for row in actual.values() if row.held_out) > 0
    )


def test_near_duplicate_fingerprints_and_components_match_brute_force(result_of, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.fingerprint_components(
            fingerprints
        ).items()
    }
    assert {
        doc_id: row[1:] for doc_id, row in result_of(queries.near_copies).items()
    } == expected


def test_exact_duplicate_groups_match_brute_force(result_of, texts):
    actual = result_of(queries.exact_copies)
    assert {
        doc_id: row[1:] for doc_id, row in actual.items()
    } == brute_force.find_exact_duplicates(texts)


def test_secret_span_digests_match_reference_regexes(result_of, texts):
    expected = {
        doc_id: brute_force.digest(",".join(brute_force.secret_spans(text)))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: row.base_sha256
        for doc_id, row in result_of(queries.secret_findings).items()
    } == expected


def test_encoding_digests_match_tiktoken_ids_and_original_text(result_of, texts):
    actual = result_of(queries.encoded_documents)
    encode = brute_force.byte_pair_encoder(read_ranks())
    for doc_id, text in texts.items():
        ids = np.array(encode(text or ""), "<u4")
        assert actual[doc_id][1:] == (
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            brute_force.digest(text or ""),
        )
