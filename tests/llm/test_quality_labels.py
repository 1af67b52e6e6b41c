"""Quality scores where labels are missing or all alike."""

from __future__ import annotations

import numpy as np
import pytest

from warestar.llm import quality

TEXTS = [(1, "one two three"), (2, "four"), (3, None), (4, "")]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0)], [(9, 0), (8, 1)], [(1, None), (2, 5)]])
def test_without_both_classes_nothing_is_rejected(spark, scratch, labels):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in quality.rank(docs, quality.fit(docs, known)).collect()} == {(0.5, 1)}
    known.write.parquet(f"{scratch}/labels.parquet")
    assert quality.keep_good(spark, docs, scratch).count() == len(TEXTS)


def test_every_labelled_text_is_learned_from_whole(spark):
    """The only bad text is one of many thousands, and longer than any other."""
    texts = [(i, f"a calm line of words number {i}") for i in range(9000)] + [(9000, "$$$ BUY NOW !!! " * 2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    labels = docs.selectExpr("doc_id", "if(doc_id = 9000, 0, 1) quality")
    scores = {r.doc_id: r.predicted for r in quality.rank(docs, quality.fit(docs, labels)).collect()}
    assert [i for i, kept in scores.items() if not kept] == [9000]


def test_the_cut_has_as_many_texts_below_it_as_are_bad(spark):
    rows = spark.createDataFrame([([float(i)] + [0.0] * (quality.FEATURES - 1),) for i in range(100)], "features array<float>")
    first = np.eye(quality.FEATURES)[0]
    assert 29 < quality.cut_between(rows, 0 * first, 0 * first + 1, first, 30) < 30
