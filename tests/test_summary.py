"""The kept monthly sums give the figures of the full star, also after a load that changed one year."""

from __future__ import annotations

from pyspark.sql import functions as F

from warestar.jobs import dashboard
from warestar.plans import analytics as an
from warestar.plans import summary
from warestar.plans.build import ensure_gold
from warestar.plans.facts import year_digests
from warestar.plans.star import Slice
from warestar.plans.warehouse import Warehouse

SLICES = [Slice(), Slice(years=(2014, 2015), territories=("Islands", "Lowlands")), Slice(categories=("No|Such",))]


def test_figures_equal_those_of_the_star(spark, data_root):
    folder = f"{data_root}/odd"
    for s in SLICES:
        star = dashboard._sales(spark, folder, s)
        for figure in ("revenue_by_month", "revenue_by_category_year", "revenue_by_country", "revenue_by_territory"):
            assert getattr(dashboard, figure)(spark, folder, s).collect() == getattr(an, figure)(star).collect(), figure
        exact, near = an.kpis_sales(star).first(), dashboard.approx_kpis_sales(spark, folder, s).first()
        assert (near.revenue, near.profit, near.qty, near.lines) == (exact.revenue, exact.profit, exact.qty, exact.lines)
        for count in ("active_customers", "products_sold"):
            assert abs(near[count] - exact[count]) <= 0.05 * exact[count]


def test_only_years_with_another_digest_are_summed_up_again(spark, scratch, data_root):
    gold = ensure_gold(spark, f"{data_root}/sf0.001")
    wh = Warehouse(spark, scratch)
    for name, rows in {**gold.dims, "dimdate": gold.dimdate}.items():
        wh.publish(rows, "gold", name)
    wh.publish(gold.factsales, "gold", "factsales", partition_by=["invoice_year"])
    digests = year_digests(wh.read("gold", "factsales"))
    assert summary.update_summary(wh, digests) == sorted(digests)
    assert summary.update_summary(wh, digests) == []

    edited = gold.factsales.where("invoice_year = 2014").withColumn("extendedprice", F.lit(1).cast("decimal(10,2)"))
    wh.replace_partitions(edited, "gold", "factsales", ["invoice_year"], ["datekey"])
    assert summary.update_summary(wh, year_digests(wh.read("gold", "factsales"))) == [2014]
    star = dashboard._sales_star(Slice(), wh.read("gold", "factsales"), gold.dimdate, gold.dims)
    assert an.revenue_by_month(wh.read("gold", summary.TABLE)).collect() == an.revenue_by_month(star).collect()

    assert summary.update_summary(wh, {}) == [] and wh.read("gold", summary.TABLE).isEmpty()
