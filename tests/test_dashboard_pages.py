"""Refreshing all pages in one run gives each figure as computing it alone does."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from warestar.jobs import dashboard
from warestar.plans.star import Slice


def test_pages_hold_the_values_of_the_single_figures(spark, data_root):
    folder, s = f"{data_root}/odd", Slice(years=(2014, 2015), categories=())
    pages = dashboard.dashboard_pages_refresh(spark, folder, s).collect()
    assert {(r.page, r.figure) for r in pages} == {(page, figure) for page, figure, _, _ in dashboard.PAGES}
    for figure in ("kpis_sales", "kpis_invoices", "revenue_by_month", "top_products", "outstanding_by_territory"):
        got = sorted(r.figures for r in pages if r.figure == figure)
        alone = getattr(dashboard, figure)(spark, folder, s)
        assert got == sorted(r[0] for r in alone.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect())
    assert {json.loads(r.figures)["year"] for r in pages if r.figure == "revenue_by_month"} == {2014, 2015}


def test_slices_without_rows_are_zero_and_empty_lists_do_not_filter(spark, data_root):
    slices = [Slice(), Slice(categories=(), delivery=()), Slice(categories=("No|Such",)), Slice(years=(2030, 2031))]
    rows = [tuple(r)[1:] for r in dashboard.slice_comparison(spark, f"{data_root}/odd", slices).collect()]
    assert rows[0] == rows[1] and rows[0][0] > 0
    assert set(rows[2]) == set(rows[3]) == {0}


def test_monthly_rollup_adds_up_to_revenue_by_month(spark, data_root):
    folder = f"{data_root}/odd"
    rollup = (dashboard.sales_monthly_rollup(spark, folder).groupBy("year", "month")
              .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    by_month = dashboard.revenue_by_month(spark, folder)
    got = {(r.year, r.month): (r.revenue, r.profit) for r in rollup.collect()}
    want = {(r.year, r.month): (r.revenue, r.profit) for r in by_month.collect()}
    assert got == want and got
