"""Hard negatives against a search that scores every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from warestar.llm import negatives
from warestar.llm.negatives import hard_negatives, summaries, usable_vectors

SCHEMA = "vec_id long, label long, vector array<bigint>"


def by_hand(rows, is_anchor, positives=5, found=10):
    def ranked(own, asked):
        scored = [(sum(a * b for a, b in zip(asked[2], r[2], strict=False)), r) for r in own]
        return sorted(scored, key=lambda x: (-x[0], x[1][0]))

    out = []
    for anchor in filter(lambda r: is_anchor(r[0]), rows):
        others = [r for r in rows if r is not anchor]
        wrong = ranked([r for r in others if r[1] != anchor[1]], anchor)
        for p, positive in ranked([r for r in others if r[1] == anchor[1]], anchor)[:positives]:
            kept = [(n, r) for n, r in wrong if 30 * p <= 100 * n <= 90 * p][:found]
            out += [(anchor[0], positive[0], rank, r[0], p, n) for rank, (n, r) in enumerate(kept, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_vectors", [8192, 150])
def test_equals_scoring_every_pair(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(negatives, "SHARD_VECTORS", shard_vectors)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 40)
    draw = np.random.default_rng(5)
    rows = []
    for i in range(900):
        size = (7, 20, 20, 20)[i % 4]  # some vectors are shorter
        rows.append((i, int(draw.integers(0, 4)), [int(x) for x in draw.integers(-9, 14, size) * (i % 5)]))
    rows += [(1000 + i, i % 3, rows[4][2]) for i in range(60)]  # one vector many times
    rows += [(2000, 7, [1, 2]), (2010, 8, []), (2020, 0, [2 ** 30, 2 ** 30 + 1, 5]), (2021, 0, [2 ** 30, 2 ** 30 + 3]), (2022, 1, [2 ** 29, 2 ** 30 + 3])]
    got = hard_negatives(spark.createDataFrame([*rows, rows[10], rows[0]], SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, lambda i: i % 10 == 0)


def test_summaries_bound_inner_products():
    draw = np.random.default_rng(1)
    x, y = draw.integers(-50, 90, (2, 40, 21))
    for segments in (1, 2, 8):
        (mx, dx), (my, dy) = summaries(x, segments), summaries(y, segments)
        assert (np.abs(x @ y.T - mx @ my.T) <= dx @ dy.T + 1e-6).all()


def test_unusable_and_repeated_rows(spark):
    nan, infinite = float("nan"), float("inf")
    rows = [(0, [1.0], 1), (1, [0.5], 1), (1, [0.25], 1), (2, [0.3], 2), (3, None, 1), (4, [None], 1), (5, [nan], 2), (6, [infinite], 2), (7, [1.0], None), (None, [1.0], 1)]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(r.vec_id for r in vectors.collect()) == [0, 1, 1, 2]
    got = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.negative_id, r.positive_score, r.negative_score) for r in got] == [(1, 2, 256 * 128, 256 * 76)]
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
