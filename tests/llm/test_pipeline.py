import zlib

import pandas as pd
import pytest

import corpus_pipeline
from creaseline.llm import queries
from creaseline.sources.workspace import work_table
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    add_file,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark):
    clean_rows = [
        (i, generate_text(i, 100, lang), lang, "ab"[i % 2])
        for i, lang in enumerate(list(SYLLABLES) * 8)
    ]
    dirty_rows = [
        (50, None),
        (51, "1 2 3", "aa"),
        (52, clean_rows[0][1].replace(" ", "", 1)),
        (53, clean_rows[3][1].upper()),
    ]
    docs, ids_by_stage = (
        with_conflicting_columns(
            make_documents(spark, [*clean_rows, clean_rows[1], *dirty_rows])
        ),
        [],
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = work_table(stage(spark, docs, ""), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[:3] == [
        sorted([*range(24), 1, 52, 53]),
        [*range(24), 53],
        [*range(24)],
    ]
    assert ids_by_stage[3] == ids_by_stage[4] == sorted([*range(24), *range(0, 24, 2)])
    assert all(
        row.decoded_sha256 == brute_force.digest(clean_rows[row.doc_id][1])
        for row in docs.collect()
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    add_file(tmp_path / "documents.parquet", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_language_id_is_accurate_on_held_out_documents(spark, data_root):
    predictions = queries.document_languages(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    joined = predictions.merge(pd.read_parquet(data_root / "sf0.01/documents.parquet"))
    assert joined.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in joined.doc_id
    ]
    assert (joined.lang_pred == joined.lang)[joined.held_out].mean() >= 0.98


def test_toxicity_classifier_is_accurate_on_held_out_documents(
    spark, data_root, tmp_path
):
    labels = pd.read_parquet(data_root / "sf0.1/labels.parquet")
    labels[labels.doc_id % 4 > 0].to_parquet(tmp_path / "labels.parquet", index=False)
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    predictions = queries.toxic_documents(spark, str(tmp_path)).toPandas()
    joined = predictions.merge(
        labels[labels.doc_id % 4 == 0], on="doc_id", suffixes=("", "_label")
    )
    positive_rates = joined.groupby("toxic_label").toxic.mean()
    assert positive_rates[0] == pytest.approx(0, abs=0.01) and positive_rates[1] >= 0.85
