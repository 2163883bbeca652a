import math
import random

import pytest

from creaseline.llm.mixing import document_sizes, fit_mixture
from creaseline.llm.queries import standard_mixture
from tests.llm import brute_force
from tests.llm.corpus import make_documents, with_conflicting_columns
from tests.records import sorted_rows


def test_exponentially_tilted_rates_meet_source_targets_regardless_of_query_plan(spark):
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["B", "a", "é", None]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), None, rng.choice(sources))
        for i in range(3000)
    ]
    rows += [
        (3000, None, None, "empty"),
        (3001, "one word", None, "tiny"),
        (None, "no id", None, "a"),
        rows[0],
    ]
    sizes_df = document_sizes(make_documents(spark, rows))
    assigned_df = standard_mixture(sizes_df).assign(sizes_df)
    assigned_pdf = assigned_df.toPandas()
    assert sorted(assigned_pdf["size"]) == sorted(
        len(brute_force.split_words(row[1])) for row in rows
    )

    groups = {
        group.source.iloc[0]: group
        for _, group in assigned_pdf.groupby("source", dropna=False)
    }
    targets = brute_force.target_sizes(
        {source: group["size"].sum() for source, group in groups.items()}
    )
    for source, group in groups.items():
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert (group.rate * group["size"]).sum() == pytest.approx(
            targets[source], rel=1e-5
        )
        assert (group.copies * group["size"]).sum() == pytest.approx(
            targets[source], abs=3
        )
        assert ((group.copies - group.rate).abs() < 1).all() and group.copies.between(
            0, 2
        ).all()
        unclipped = group[(group.rate > 0) & (group.rate < 2)]
        tilts = (unclipped.rate.map(math.log) / unclipped["size"]).tolist()
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    no_broadcast_df = fit_mixture(
        sizes_df.repartition(5), (3, 1, 2), 1.5, broadcast_limit=0
    ).assign(sizes_df)
    assert sorted_rows(no_broadcast_df.select("doc_id", "copies")) == sorted_rows(
        assigned_df.select("doc_id", "copies")
    )


def test_per_source_weights_upsample_and_drop_rows_and_preserve_columns(spark):
    rows = [
        (1, "a b", None, "twice"),
        (2, "c d", None, None),
        (3, "e f", None, "unnamed"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixed_df = fit_mixture(document_sizes(docs), {"twice": 2, None: 1}).apply(docs)
    assert mixed_df.columns == docs.columns
    assert sorted_rows(mixed_df) == [sorted_rows(docs)[i] for i in (0, 0, 1)]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(make_documents(spark, []), [1, -1])
