"""Cleaning, fingerprints, date keys and labels."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from warestar.functions.keys import date_key, row_hash
from warestar.functions.labels import fmt_int, fmt_money
from warestar.functions.text import clean_str


def test_clean_str_strips_unicode_space_and_blanks(spark):
    rows = [("\tAgent ",), ("  ",), (None,), ("Inner  space ",), ("　Wide ",), ("",)]
    out = spark.createDataFrame(rows, "v string").select(clean_str("v").alias("c")).collect()
    assert [r.c for r in out] == ["Agent", None, None, "Inner  space", "Wide", None]


def test_row_hash_null_as_empty_and_moves_change(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, "a"), ("a|b", "c"), ("a", "b|c")], "x string, y string")
    got = [r.h for r in df.select(row_hash(["x", "y"]).alias("h")).collect()]
    expect = [hashlib.md5(s.encode()).hexdigest() for s in ("a|", "a|", "|a", "a|b|c", "a|b|c")]
    assert got == expect
    assert got[0] != got[2]


def test_date_key(spark):
    df = spark.createDataFrame([("2016-05-31",), (None,)], "d string").select(F.to_date("d").alias("d"))
    assert [r.k for r in df.select(date_key("d").alias("k")).collect()] == [20160531, None]


def test_labels(spark):
    df = spark.createDataFrame([(999.0,), (1500.0,), (-2500000.0,), (None,), (1234567.0,)], "v double")
    got = [tuple(r) for r in df.select(fmt_money("v"), fmt_int("v")).collect()]
    assert got == [("$999", "999"), ("$1.5K", "1,500"), ("$-2.50M", "-2,500,000"), ("—", "—"),
                   ("$1.23M", "1,234,567")]
    # The same labels as Python's format specification, on many values.
    values = [0.5, 1.5, 2.5, 999.5, 1049.95, 1250.0, -1050.0, 2345678.125, 1e9 + 0.5]
    py = []
    for v in values:
        if abs(v) >= 1_000_000:
            py.append(f"${v / 1_000_000:,.2f}M")
        elif abs(v) >= 1_000:
            py.append(f"${v / 1_000:,.1f}K")
        else:
            py.append(f"${v:,.0f}")
    sp = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(fmt_money("v")).collect()]
    assert sp == py


def test_run_all_keeps_order_and_raises_after_all_finish():
    import threading

    import pytest

    from warestar.plans.parallel import run_all
    seen = []
    lock = threading.Lock()

    def task(i):
        with lock:
            seen.append(i)
        if i == 2:
            raise ValueError("task 2 failed")
        return i * 10

    assert run_all({f"t{i}": (lambda i=i: task(i)) for i in (0, 1, 3)}) == {"t0": 0, "t1": 10, "t3": 30}
    seen.clear()
    with pytest.raises(ValueError, match="task 2"):
        run_all({f"t{i}": (lambda i=i: task(i)) for i in range(5)})
    assert sorted(seen) == [0, 1, 2, 3, 4]
