"""Dashboard jobs: each takes a session and a source folder and returns the figures.

The star schema of the source folder is published once per process under
the shared folder (``spark.checkpoint.dir``); every job then reads the
published tables, so year filters prune the facts' partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.jobs import gold as gold_jobs
from warestar.jobs import staging
from warestar.plans import analytics as an
from warestar.plans import comparisons, cube
from warestar.plans import forecast as fc
from warestar.plans.parallel import run_all
from warestar.plans.build import ensure_gold
from warestar.plans.star import FULL_SLICE, SALES_STAR_COLUMNS, Slice
from warestar.plans.star import invoice_star as _invoice_star
from warestar.plans.star import sales_star as _sales_star
from warestar.plans.summary import estimated_kpis, summary_slice
from warestar.plans.warehouse import Warehouse
from warestar.session import new_run_dir

# The slice of the "active filters" view: two years, two categories (plus one
# name containing a pipe, which must match as a whole) and two territories.
ACTIVE_SLICE = Slice(years=(2014, 2015), categories=("Novelty Shop", "Gift Store", "No|Such"),
                     territories=("Islands", "Lowlands"))


def _sales(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    g = ensure_gold(spark, sf_dir)
    return _sales_star(s, g.factsales, g.dimdate, g.dims)


def _invoices(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    g = ensure_gold(spark, sf_dir)
    return _invoice_star(s, g.factinvoices, g.dimdate, g.dims)


def _summary(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    """Monthly sums of the slice: enough for figures by month, category, territory and country."""
    return summary_slice(ensure_gold(spark, sf_dir).summary, s)


def sales_star(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return _sales(spark, sf_dir, s).select(*SALES_STAR_COLUMNS)


def invoice_star(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return _invoices(spark, sf_dir, s)


def invoice_cube(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    """Invoice totals by date, customer, territory and delivery method, with every subtotal."""
    return cube.invoice_cube(_invoices(spark, sf_dir, s))


def kpis_sales(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.kpis_sales(_sales(spark, sf_dir, s))


def sliced_sales_kpis(spark: SparkSession, sf_dir: str, s: Slice = ACTIVE_SLICE) -> DataFrame:
    return an.kpis_sales(_sales(spark, sf_dir, s))


def approx_kpis_sales(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return estimated_kpis(_summary(spark, sf_dir, s))


def kpis_invoices(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.kpis_invoices(_invoices(spark, sf_dir, s))


def gross_margin(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.gross_margin(an.kpis_sales(_sales(spark, sf_dir, s)))


def receivables_ratio(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.receivables_ratio(_invoices(spark, sf_dir, s))


def revenue_by_month(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.revenue_by_month(_summary(spark, sf_dir, s))


def revenue_by_category_year(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.revenue_by_category_year(_summary(spark, sf_dir, s))


def top_products(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.top_products(_sales(spark, sf_dir, s), n=20)


def approx_top_products(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.approx_top_products(_sales(spark, sf_dir, s), share=0.01)


def revenue_by_country(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.revenue_by_country(_summary(spark, sf_dir, s))


def top_countries(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.top_countries(an.revenue_by_country(_summary(spark, sf_dir, s)), top=25)


def revenue_by_territory(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.revenue_by_territory(_summary(spark, sf_dir, s))


def territory_revenue_labels(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.territory_revenue_labels(_sales(spark, sf_dir, s))


def customers_ranking(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.customers_ranking(_sales(spark, sf_dir, s), n=50)


def customer_revenue_pareto(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.customer_revenue_pareto(_sales(spark, sf_dir, s))


def category_brand_mix(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.category_brand_mix(_sales(spark, sf_dir, s))


def category_brand_rollup(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.category_brand_rollup(an.category_brand_mix(_sales(spark, sf_dir, s)))


def salesperson_performance(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.salesperson_performance(_sales(spark, sf_dir, s))


def top_salespersons(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.top_salespersons(an.salesperson_performance(_sales(spark, sf_dir, s)), n=15)


def delivery_vs_delay(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.delivery_vs_delay(_invoices(spark, sf_dir, s))


def delivery_summary(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.delivery_summary(_invoices(spark, sf_dir, s))


def delay_box_stats(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.delay_box_stats(an.delivery_vs_delay(_invoices(spark, sf_dir, s)))


def approx_delay_quartiles(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.approx_delay_quartiles(an.delivery_vs_delay(_invoices(spark, sf_dir, s)))


def outstanding_by_customer(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.outstanding_by_customer(_invoices(spark, sf_dir, s), n=30)


def outstanding_by_territory(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.outstanding_by_territory(_invoices(spark, sf_dir, s))


def payment_delay_distribution(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.payment_delay_distribution(_invoices(spark, sf_dir, s))


def delay_histogram(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.delay_histogram(an.payment_delay_distribution(_invoices(spark, sf_dir, s)), bins=40)


def payments_by_method_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments received per month and payment method, from the payments fact."""
    methods = ensure_gold(spark, sf_dir).dims["dimpaymentmethod"]
    return an.payments_by_method_month(gold_jobs.fact_payments(spark, sf_dir), methods)


def sales_monthly_rollup(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return an.sales_monthly_rollup(_sales(spark, sf_dir, s))


def filter_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = ensure_gold(spark, sf_dir)
    return an.filter_domains(g.factsales, g.dimdate, g.dims)


def monthly_revenue_forecast(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    return fc.monthly_revenue_forecast(an.revenue_by_month(_summary(spark, sf_dir, s)), horizon=12)


# Slices shown side by side when none are given.
COMPARED_SLICES = (
    FULL_SLICE,
    Slice(years=(2014, 2015), categories=("Corporate", "No|Such"), territories=("Islands", "Highlands")),
    Slice(delivery=("Post", "Road Freight")),
    Slice(years=(2016, 2016), categories=("Agent",), delivery=("Courier",)),
    Slice(years=(2020, 2021)),
)


def slice_comparison(spark: SparkSession, sf_dir: str, slices: Sequence[Slice] = COMPARED_SLICES) -> DataFrame:
    """Headline sales and invoice figures of several slices, one row each."""
    span = comparisons.spanning_slice(slices)
    return comparisons.slice_comparison(_sales(spark, sf_dir, span), _invoices(spark, sf_dir, span), slices)


def sales_growth(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    """Revenue against the year before, per customer category and per sales territory."""
    return comparisons.sales_growth(_sales(spark, sf_dir, s))


def history_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue by category, brand and salesperson: as booked and as classified now."""
    return comparisons.history_restatement(staging.stg_fact_sales(spark, sf_dir), ensure_gold(spark, sf_dir).dims)


# Figures of each dashboard page, as (page, figure, star, function of the star).
PAGES = (
    ("home", "kpis_sales", "sales", an.kpis_sales),
    ("home", "kpis_invoices", "invoices", an.kpis_invoices),
    ("sales", "revenue_by_month", "sales", an.revenue_by_month),
    ("sales", "revenue_by_category_year", "sales", an.revenue_by_category_year),
    ("sales", "top_products", "sales", an.top_products),
    ("sales", "revenue_by_territory", "sales", an.revenue_by_territory),
    ("customers", "customers_ranking", "sales", an.customers_ranking),
    ("customers", "category_brand_mix", "sales", an.category_brand_mix),
    ("operations", "salesperson_performance", "sales", an.salesperson_performance),
    ("operations", "delivery_summary", "invoices", an.delivery_summary),
    ("finance", "outstanding_by_customer", "invoices", an.outstanding_by_customer),
    ("finance", "outstanding_by_territory", "invoices", an.outstanding_by_territory),
    ("finance", "delay_histogram", "invoices", lambda star: an.delay_histogram(an.payment_delay_distribution(star))),
)


def dashboard_pages_refresh(spark: SparkSession, sf_dir: str, s: Slice = FULL_SLICE) -> DataFrame:
    """Recompute every page's figures for one slice and store them, one table per figure.

    Returns the stored rows as (page, figure, figures), the last being the row as JSON. Each figure aggregates its
    own columns of the published star, so no line-level data is kept between them.
    """
    stars = {"sales": _sales(spark, sf_dir, s), "invoices": _invoices(spark, sf_dir, s)}
    wh = Warehouse(spark, new_run_dir(spark, "pages"))
    run_all({f"{page}.{figure}": (lambda p=page, f=figure, w=which, fn=fn: wh.publish(fn(stars[w]), p, f))
             for page, figure, which, fn in PAGES})
    parts = [wh.read(page, figure).select(F.lit(page).alias("page"), F.lit(figure).alias("figure"),
                                          F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("figures"))
             for page, figure, _, _ in PAGES]
    return reduce(DataFrame.unionByName, parts)
