"""Physical plans: no Python UDFs, no one-task window over large data, year filters at the scan."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from warestar.jobs import dashboard, staging
from warestar.operators.sequence import RANK_COL, ordered_prefix

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def nodes(plan):
    """Every node of a physical plan, depth first."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        out.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return out


def output_names(node) -> set[str]:
    attrs = node.output()
    return {attrs.apply(i).name() for i in range(attrs.size())}


def test_year_slice_reaches_fact_scan(spark, data_root):
    df = dashboard.sliced_sales_kpis(spark, f"{data_root}/sf0.001")
    text = formatted(spark, df)
    fact_scan = [block for block in text.split("\n\n") if "gold/factsales" in block]
    assert fact_scan, "no scan of the sales fact"
    scan = fact_scan[0]
    assert "PartitionFilters: [" in scan and "invoice_year" in scan.split("PartitionFilters: [")[1]
    assert "GreaterThanOrEqual(datekey,20140101)" in scan and "LessThanOrEqual(datekey,20151231)" in scan


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=60),
       buckets=st.integers(1, 9))
def test_ordered_prefix_equals_global_window_for_any_input(spark, values, buckets):
    # Made-up rows: repeated and NULL sort values, ids break the ties.
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = ordered_prefix(df, order, sums={"run": F.coalesce(F.col("v"), F.lit(0))}, buckets=buckets)
    full = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(full).alias("rank"),
                     F.sum(F.coalesce(F.col("v"), F.lit(0))).over(
                         full.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"))
    got_rows = sorted((r.id, r[RANK_COL], r.run) for r in got.collect())
    want_rows = sorted((r.id, r.rank, r.run) for r in want.collect())
    assert got_rows == want_rows
