"""Snapshot diffs and live rows of change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from warestar.operators.changes import CHANGE_OP, active_snapshot, change_counts, latest_per_key, snapshot_diff, stamp_lineage

SCHEMA = "id bigint, v string, extractedat timestamp_ntz"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)


def diff_rows(d):
    return sorted((r.id, r.v, r._change_op) for r in d.collect())


def test_diff_insert_update_delete(spark):
    prev = frame(spark, [(1, "a"), (2, "b"), (3, "c")])
    new = frame(spark, [(1, "a"), (2, "B"), (4, "d")])
    d = snapshot_diff(new, prev, ["id"])
    assert diff_rows(d) == [(2, "B", "UPDATE"), (3, "c", "DELETE"), (4, "d", "INSERT")]
    c = change_counts(d).first()
    assert (c.rows_inserted, c.rows_updated, c.rows_deleted) == (1, 1, 1)


def test_diff_null_safe_and_moves(spark):
    schema = "id bigint, x string, y string"
    prev = spark.createDataFrame([(1, None, "x"), (2, "a", "b|c"), (3, None, None)], schema)
    new = spark.createDataFrame([(1, "x", None), (2, "a|b", "c"), (3, None, None)], schema)
    d = snapshot_diff(new, prev, ["id"], exclude=())
    assert sorted(r.id for r in d.collect()) == [1, 2]


def test_diff_empty_prev_is_all_insert(spark):
    new = frame(spark, [(1, "a"), (2, "b")])
    assert {r._change_op for r in snapshot_diff(new, None, ["id"]).collect()} == {"INSERT"}


def test_composite_key(spark):
    schema = "a int, b int, v string"
    prev = spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], schema)
    new = spark.createDataFrame([(1, 1, "x"), (1, 2, "z"), (2, 1, "w")], schema)
    d = snapshot_diff(new, prev, ["a", "b"], exclude=())
    assert sorted((r.a, r.b, r._change_op) for r in d.collect()) == [(1, 2, "UPDATE"), (2, 1, "INSERT")]


def _log(spark, loads):
    log = None
    prev = None
    for sid, rows in enumerate(loads, start=1):
        new = frame(spark, rows)
        d = stamp_lineage(snapshot_diff(new, prev, ["id"]), datetime(2016, 1, sid), "t", snapshot_id=sid)
        log = d if log is None else log.unionByName(d)
        prev = active_snapshot(log, ["id"], "state").drop("_snapshot_id", "_loaded_at", "_change_op", "_source")
    return log


def test_active_snapshot_modes_and_reinsert(spark):
    log = _log(spark, [[(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "B"), (4, "d")]])
    assert sorted(r.id for r in active_snapshot(log, ["id"], "state").collect()) == [1, 2, 4]
    assert sorted(r.id for r in active_snapshot(log, ["id"], "latest_batch").collect()) == [2, 4]
    log3 = _log(spark, [[(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "B"), (4, "d")],
                        [(1, "a"), (2, "B"), (3, "c"), (4, "d")]])
    state = {r.id: r.v for r in active_snapshot(log3, ["id"], "state").collect()}
    assert state == {1: "a", 2: "B", 3: "c", 4: "d"}


def test_replaying_diffs_rebuilds_each_snapshot(spark):
    loads = [[(1, "a"), (2, "b"), (5, None)], [(2, "b "), (3, "c"), (5, "e")], [(1, "a"), (3, "c"), (5, None)]]
    for n in range(1, len(loads) + 1):
        log = _log(spark, loads[:n])
        state = sorted((r.id, r.v) for r in active_snapshot(log, ["id"], "state").collect())
        assert state == sorted(loads[n - 1])


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "only", 5)], "k int, v string, t int")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(1, "new", 2), (2, "only", 5)]
    assert latest_per_key(df, ["k"], "t").columns == ["k", "v", "t"]
    assert df.filter(F.col("k") == 1).count() == 2


def test_latest_per_key_moves_only_rows_of_repeated_keys(spark):
    df = spark.createDataFrame([(None, "old", 1), (None, "new", 2), (2, "only", 5), (3, "a", 1), (3, "b", None)], "k int, v string, t int")
    latest = latest_per_key(df, ["k"], "t")
    assert {tuple(r) for r in latest.collect()} == {(None, "new", 2), (2, "only", 5), (3, "a", 1)}
    assert "Join LeftAnti" in latest._jdf.queryExecution().optimizedPlan().toString()


def test_rows_of_unique_keys_are_not_shuffled(spark, capsys):
    rows = spark.range(200000).selectExpr("id % 199990 as k", "id as t", "repeat('x', 50) as v")
    small = {c: "100000" for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    before = {c: spark.conf.get(c) for c in small}
    try:
        for c, value in small.items():
            spark.conf.set(c, value)
        latest = latest_per_key(rows, ["k"], "t")
        latest.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert latest.count() == 199990 and latest.where("t < 10").count() == 0
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_unchanged_rows_of_an_extract_are_not_shuffled_whole(spark, capsys):
    old = spark.range(100000).selectExpr("id as k", "repeat('x', 50) as v", "cast(null as string) as w")
    new = spark.range(1, 100001).selectExpr("id as k", "if(id = 7, null, repeat('x', 50)) as v", "if(id = 7, repeat('x', 50), null) as w")
    small = {c: "100000" for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    before = {c: spark.conf.get(c) for c in small}
    try:
        for c, value in small.items():
            spark.conf.set(c, value)
        diff = snapshot_diff(new, old, ["k"])
        diff.explain()
        plan = capsys.readouterr().out
        assert plan.count("BroadcastHashJoin") == 2 and "LeftSemi" in plan
        assert {(r.k, r[CHANGE_OP]) for r in diff.collect()} == {(0, "DELETE"), (7, "UPDATE"), (100000, "INSERT")}
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_diff_keeps_rows_with_missing_and_repeated_keys(spark):
    old = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "c"), (None, "d")], "k int, v string")
    found = sorted((str(r.k), str(r.v), r[CHANGE_OP]) for r in snapshot_diff(new, old, ["k"]).collect())
    assert found == [("1", "a", "UPDATE"), ("None", "None", "INSERT"), ("None", "d", "INSERT")]
