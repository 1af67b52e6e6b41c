"""Type 2 loads, replay equivalence and distributed ranking."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from warestar.operators.scd2 import DimensionSpec, DuplicateKeyError, assert_unique_keys, scd2_merge, scd2_replay
from warestar.operators.sequence import ordered_prefix
from warestar.plans.gold import stack_loads

SPEC = DimensionSpec("dimthing", "thingkey", "id", ("name",), "stg_things")
DIM_SCHEMA = "thingkey bigint, id bigint, name string, version int, date_from timestamp_ntz, date_to timestamp_ntz"
T1, T2, T3 = datetime(2016, 5, 29, 2), datetime(2016, 5, 30, 2), datetime(2016, 5, 31, 2)


def stage(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def merge_all(spark, loads):
    dim = spark.createDataFrame([], DIM_SCHEMA)
    counts = []
    for at, rows in loads:
        dim, c = scd2_merge(stage(spark, rows), dim, SPEC, at)
        dim = spark.createDataFrame(dim.collect(), DIM_SCHEMA)
        counts.append(tuple(c.first()))
    return dim, counts


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*SPEC.columns).collect())


def test_unchanged_renamed_gone_new(spark):
    loads = [(T1, [(1, "a"), (2, "b"), (3, "c")]), (T2, [(1, "a"), (2, "B"), (4, "d")])]
    dim, counts = merge_all(spark, loads)
    by = {(r.id, r.version): r for r in dim.collect()}
    assert by[(1, 1)].date_to is None and by[(3, 1)].date_to is None
    assert by[(2, 1)].date_to == T2 and by[(2, 2)].date_from == T2 and by[(2, 2)].date_to is None
    assert by[(4, 1)].version == 1
    assert counts == [(3, 0), (1, 1)]
    keys = [r.thingkey for r in dim.collect()]
    assert len(keys) == len(set(keys))


def test_null_attribute_changes_are_versions(spark):
    loads = [(T1, [(1, None), (2, "x")]), (T2, [(1, "y"), (2, None)]), (T3, [(1, "y"), (2, None)])]
    dim, counts = merge_all(spark, loads)
    assert counts == [(2, 0), (0, 2), (0, 0)]
    assert dim.filter(F.col("date_to").isNull()).count() == 2


def test_replay_equals_sequential_merges(spark):
    rng = random.Random(7)
    loads = []
    names = {}
    for at in (T1, T2, T3):
        rows = []
        for k in range(1, 40):
            if rng.random() < 0.15:
                continue
            if k not in names or rng.random() < 0.2:
                names[k] = rng.choice(["a", "b", " c", None, "d"])
            rows.append((k, names[k]))
        loads.append((at, rows))
    dim, _ = merge_all(spark, loads)
    staged = stack_loads([(n, at, stage(spark, rows)) for n, (at, rows) in enumerate(loads, start=1)])
    replay = scd2_replay(staged, SPEC)
    assert rows_of(replay) == rows_of(dim)


def test_rerun_of_same_load_changes_nothing(spark):
    rows = [(1, "a"), (2, "b")]
    dim, _ = merge_all(spark, [(T1, rows), (T2, rows)])
    assert dim.count() == 2 and dim.filter("version > 1").count() == 0


def test_duplicate_staged_keys_rejected(spark):
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(stage(spark, [(1, "a"), (1, "b")]), ["id"], "stg_things")


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_ordered_prefix_matches_global_window(spark, buckets):
    rng = random.Random(buckets)
    data = [(i, rng.choice([None, 5.0, 1.5, -3.0, 2.0, 2.0, 7.25]), rng.choice(["x", "y", None])) for i in range(200)]
    df = spark.createDataFrame(data, "id int, v double, s string")
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last(), F.col("id").asc()]
    got = ordered_prefix(df, order, sums={"run": F.coalesce("v", F.lit(0.0))}, buckets=buckets)
    w = Window.orderBy(*order)
    expect = df.select("id", F.row_number().over(w).alias("r"),
                       F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("run"))
    a = sorted((r.id, r._rank, round(r.run, 6)) for r in got.collect())
    b = sorted((r.id, r.r, round(r.run, 6)) for r in expect.collect())
    assert a == b


def test_ordered_prefix_with_groups(spark):
    df = spark.createDataFrame([(g, k) for g in (2, 1) for k in (30, 10, 20)], "g int, k long")
    got = ordered_prefix(df, [F.col("g").asc(), F.col("k").asc()], buckets=4)
    assert sorted((r.g, r.k, r._rank) for r in got.collect()) == [
        (1, 10, 1), (1, 20, 2), (1, 30, 3), (2, 10, 4), (2, 20, 5), (2, 30, 6)]


def test_equal_leading_values_spread_over_tasks(spark):
    df = spark.range(20000).select(F.lit(1).alias("v"), "id")
    got = ordered_prefix(df, [F.col("v").asc(), F.col("id").desc()], buckets=10)
    assert got.where("_rank != 20000 - id").count() == 0
    path = got.inputFiles()[0].rsplit("/", 1)[0]
    sizes = [r["count"] for r in spark.read.parquet(path).groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 4000
