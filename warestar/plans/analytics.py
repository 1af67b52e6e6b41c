"""Dashboard figures over the sales and invoice stars.

Every function takes a star (see :mod:`warestar.plans.star`) and returns a
small result frame. Sums of decimal(10,2) money are decimal(20,2). Rankings
group by *names*, so namesakes merge, and break ties on the group columns
with NULLs last, so every run returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warestar.functions.labels import fmt_int, fmt_money
from warestar.operators.distribution import equal_width_histogram, exact_quantiles
from warestar.operators.sequence import RANK_COL, ordered_prefix

MONEY_SUM = "decimal(20,2)"
NO_BRAND = "(no brand)"
NO_METHOD = "(none)"


def _money(col: str) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _round2(total: Column, count: Column) -> Column:
    """An exact mean rounded once to 2 decimals, halves away from zero; NULL for no values.

    Whole cents are divided as integers: a decimal quotient would itself be rounded first.
    """
    cents = (F.abs(total).cast("decimal(28,2)") * 100).cast("decimal(30,0)")
    n = F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    rounded = F.floor((cents * 2 + n - F.pmod(cents * 2 + n, n * 2)) / (n * 2))
    return (F.signum(total).cast("decimal(1,0)") * rounded / 100).cast("decimal(10,2)")


# ---------------------------------------------------------------- headline KPIs

def kpis_sales(star: DataFrame) -> DataFrame:
    """Revenue, profit, quantity, distinct customers and products (by surrogate key), lines."""
    return star.agg(
        F.coalesce(_money("extendedprice"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(_money("lineprofit"), F.lit(0)).cast(MONEY_SUM).alias("profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("qty"),
        F.count_distinct("customerkey").cast("long").alias("active_customers"),
        F.count_distinct("productkey").cast("long").alias("products_sold"),
        F.count(F.lit(1)).cast("long").alias("lines"))


def kpis_invoices(star: DataFrame) -> DataFrame:
    """Invoice count, average invoice, average delay and outstanding total (0 when empty)."""
    return star.agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.coalesce(F.sum("invoiceamount").cast("double") / F.count("invoiceamount"), F.lit(0.0)).alias("avg_invoice"),
        F.coalesce(F.sum("paymentdelay_days").cast("double") / F.count("paymentdelay_days"),
                   F.lit(0.0)).alias("avg_delay"),
        F.coalesce(_money("outstandingbalance"), F.lit(0)).cast(MONEY_SUM).alias("outstanding"))


def gross_margin(kpis: DataFrame) -> DataFrame:
    """Profit over revenue in percent; 0 when revenue is 0."""
    pct = F.coalesce(F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double")) * 100,
                     F.lit(0.0))
    return kpis.select("revenue", "profit", F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(pct)
                       .alias("gross_margin_pct"))


def receivables_ratio(star: DataFrame) -> DataFrame:
    """Outstanding, invoiced and the outstanding share in percent."""
    totals = star.agg(F.coalesce(_money("outstandingbalance"), F.lit(0)).cast(MONEY_SUM).alias("outstanding"),
                      F.coalesce(_money("invoiceamount"), F.lit(0)).cast(MONEY_SUM).alias("invoiced"))
    pct = F.when(F.col("invoiced") == 0, F.lit(0.0)).otherwise(
        F.col("outstanding").cast("double") / F.col("invoiced").cast("double") * 100)
    return totals.select("outstanding", "invoiced", pct.alias("outstanding_pct"))


# ---------------------------------------------------------------- sales breakdowns

def revenue_by_month(star: DataFrame) -> DataFrame:
    return (star.groupBy("year", "month")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"))
                .withColumn("period", F.make_date("year", "month", F.lit(1)))
                .orderBy("period"))


def sales_monthly_rollup(star: DataFrame) -> DataFrame:
    """Sales pre-aggregated per month, customer category, territory and country.

    Its size is bounded by the calendar and the dimensions, not by the number
    of lines, so the monthly, category, territory and country figures can be
    answered from it without rescanning the line-level star.
    """
    return (star.groupBy("year", "month", "category", "salesterritory", "country")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"),
                     F.sum("quantity").cast("long").alias("quantity"),
                     F.count(F.lit(1)).cast("long").alias("lines"))
                .orderBy("year", "month", *_asc("category", "salesterritory", "country")))


def revenue_by_category_year(star: DataFrame) -> DataFrame:
    return (star.groupBy("year", "category").agg(_money("extendedprice").alias("revenue"))
                .orderBy(*_asc("year", "category")))


def top_products(star: DataFrame, n: int = 20) -> DataFrame:
    """The n product name and brand groups with the highest revenue."""
    return (star.groupBy("product", "brand")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"),
                     F.sum("quantity").cast("long").alias("quantity"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("product", "brand"))
                .limit(n))


def approx_top_products(star: DataFrame, share: float = 0.01) -> DataFrame:
    """Product groups whose positive revenue is at least ``share`` of the positive total.

    One scan of the star: positive amounts are summed per group with a
    map-side partial aggregate, and the total comes from those group sums,
    so the estimate equals the exact positive revenue.
    """
    pos = F.when(F.col("extendedprice") > 0, F.col("extendedprice"))
    groups = star.groupBy("product", "brand").agg(F.coalesce(F.sum(pos), F.lit(0)).alias("_pos"))
    total = groups.select(F.sum("_pos")).scalar()
    return (groups.filter(F.col("_pos") >= total * F.lit(share))
                  .select("product", "brand", F.col("_pos").cast("double").alias("revenue_estimate"))
                  .orderBy(F.col("revenue_estimate").desc(), *_asc("product", "brand")))


def revenue_by_country(star: DataFrame) -> DataFrame:
    return (star.groupBy("country", "salesterritory")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("country", "salesterritory")))


def top_countries(by_country: DataFrame, top: int = 25) -> DataFrame:
    return by_country.orderBy(F.col("revenue").desc_nulls_last(), *_asc("country", "salesterritory")).limit(top)


def revenue_by_territory(star: DataFrame) -> DataFrame:
    return (star.groupBy("salesterritory")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("salesterritory")))


def territory_revenue_labels(star: DataFrame) -> DataFrame:
    """Revenue and line count per territory with readable money and count labels."""
    return (star.groupBy("salesterritory")
                .agg(_money("extendedprice").alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines"))
                .select("salesterritory", "revenue", "lines", fmt_money("revenue").alias("revenue_label"),
                        fmt_int("lines").alias("lines_label"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("salesterritory")))


def customers_ranking(star: DataFrame, n: int = 50) -> DataFrame:
    return (star.groupBy("customer", "category")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"),
                     F.count_distinct("invoiceid").cast("long").alias("invoices"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("customer", "category"))
                .limit(n))


def customer_revenue_pareto(star: DataFrame) -> DataFrame:
    """Every customer group by revenue, with its rank and running share of the total.

    The running sum is computed in ordered buckets (see
    :func:`warestar.operators.sequence.ordered_prefix`), never in one task.
    """
    groups = star.groupBy("customer", "category").agg(_money("extendedprice").alias("revenue"))
    total = groups.select(F.sum("revenue")).scalar()
    order = [F.col("revenue").desc_nulls_last(), *_asc("customer", "category")]
    ranked = ordered_prefix(groups, order, sums={"_cum": F.coalesce(F.col("revenue"), F.lit(0))})
    return ranked.select(
        "customer", "category", "revenue", F.col(RANK_COL).alias("rank"),
        (F.col("_cum").cast("double") / total.cast("double") * 100).alias("cum_pct")).orderBy("rank")


def category_brand_mix(star: DataFrame) -> DataFrame:
    return (star.groupBy("category", "brand").agg(_money("extendedprice").alias("revenue"))
                .filter(F.col("revenue") > 0)
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("category", "brand"))
                .select("category", F.coalesce(F.col("brand"), F.lit(NO_BRAND)).alias("brand"), "revenue"))


def category_brand_rollup(mix: DataFrame) -> DataFrame:
    """Mix rows at level 'brand' plus one subtotal row per category at level 'category'."""
    brands = mix.select(F.lit("brand").alias("level"), "category", "brand", "revenue")
    cats = mix.groupBy("category").agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue")).select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("brand"), "revenue")
    return brands.unionByName(cats).orderBy(*_asc("category"), F.col("level").desc(), *_asc("brand"))


def salesperson_performance(star: DataFrame) -> DataFrame:
    return (star.filter(F.col("issalesperson") == 1)
                .groupBy("salesperson")
                .agg(_money("extendedprice").alias("revenue"), _money("lineprofit").alias("profit"),
                     F.count_distinct("invoiceid").cast("long").alias("invoices"),
                     F.sum("quantity").cast("long").alias("quantity"))
                .orderBy(F.col("revenue").desc_nulls_last(), *_asc("salesperson")))


def top_salespersons(performance: DataFrame, n: int = 15) -> DataFrame:
    """The top n by revenue, re-ranked by quantity among those n only."""
    top = performance.orderBy(F.col("revenue").desc_nulls_last(), *_asc("salesperson")).limit(n)
    # At most n rows: a global window over them is bounded.
    by_rev = Window.orderBy(F.col("revenue").desc_nulls_last(), *_asc("salesperson"))
    by_qty = Window.orderBy(F.col("quantity").desc_nulls_last(), *_asc("salesperson"))
    return (top.select("salesperson", "revenue", "quantity",
                       F.row_number().over(by_rev).cast("int").alias("revenue_rank"),
                       F.row_number().over(by_qty).cast("int").alias("quantity_rank"))
               .orderBy("revenue_rank"))


# ---------------------------------------------------------------- invoices and delays

def _method(col: str = "delivery_method") -> Column:
    return F.coalesce(F.col(col), F.lit(NO_METHOD))


def delivery_vs_delay(star: DataFrame) -> DataFrame:
    return (star.filter(F.col("paymentdelay_days").isNotNull())
                .select(_method().alias("delivery_method"), "paymentdelay_days", "invoiceamount"))


def delivery_summary(star: DataFrame) -> DataFrame:
    return (star.groupBy(_method().alias("delivery_method"))
                .agg(F.count(F.lit(1)).cast("long").alias("invoices"),
                     _round2(F.sum("paymentdelay_days"), F.count("paymentdelay_days")).alias("avg_delay_days"),
                     _round2(F.sum("invoiceamount"), F.count("invoiceamount")).alias("avg_invoice"))
                .orderBy(F.col("invoices").desc(), F.col("delivery_method").asc()))


def outstanding_by_customer(star: DataFrame, n: int = 30) -> DataFrame:
    return (star.groupBy("customer", "category", "salesterritory")
                .agg(_money("outstandingbalance").alias("outstanding"), _money("invoiceamount").alias("invoiced"),
                     _round2(F.sum("paymentdelay_days"), F.count("paymentdelay_days")).alias("avg_delay"))
                .filter(F.col("outstanding") > 0)
                .orderBy(F.col("outstanding").desc(), *_asc("customer", "category", "salesterritory"))
                .limit(n))


def outstanding_by_territory(star: DataFrame) -> DataFrame:
    return (star.groupBy("salesterritory")
                .agg(_money("outstandingbalance").alias("outstanding"), _money("invoiceamount").alias("invoiced"))
                .orderBy(F.col("outstanding").desc_nulls_last(), *_asc("salesterritory")))


def payment_delay_distribution(star: DataFrame) -> DataFrame:
    return star.filter(F.col("paymentdelay_days").isNotNull()).select("paymentdelay_days")


def delay_box_stats(scatter: DataFrame) -> DataFrame:
    """Minimum, linear-interpolated quartiles and maximum of the delay per delivery method."""
    stats = exact_quantiles(scatter, ["delivery_method"], "paymentdelay_days",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return stats.select("delivery_method", "n", "min", "q1", "median", "q3", "max").orderBy("delivery_method")


def approx_delay_quartiles(scatter: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per delivery method from mergeable quantile sketches.

    Each value is an observed delay whose rank is within n/accuracy of the
    exact rank; the sketches combine map-side, so a large method costs no
    more than a small one.
    """
    q = F.percentile_approx("paymentdelay_days", [0.25, 0.5, 0.75], accuracy)
    return (scatter.groupBy("delivery_method")
                   .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
                   .select("delivery_method", "n", *[F.col("_q")[i].cast("double").alias(name)
                                                     for i, name in enumerate(("q1", "median", "q3"))])
                   .orderBy("delivery_method"))


def delay_histogram(delays: DataFrame, bins: int = 40) -> DataFrame:
    return equal_width_histogram(delays, "paymentdelay_days", bins)


# ---------------------------------------------------------------- filter domains

def filter_domains(factsales: DataFrame, dimdate: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Values a user may pick: years with sales, categories, territories, delivery methods."""
    years = (dimdate.join(factsales.select("datekey").distinct(), "datekey", "left_semi")
                    .select(F.lit("year").alias("domain"), F.format_string("%04d", F.col("year")).alias("value")))

    def current_values(table: str, col: str, domain: str) -> DataFrame:
        return (dims[table].filter(F.col("date_to").isNull() & F.col(col).isNotNull())
                .select(F.lit(domain).alias("domain"), F.col(col).alias("value")))

    parts = years.unionByName(current_values("dimcustomer", "category", "category")) \
                 .unionByName(current_values("dimlocation", "salesterritory", "territory")) \
                 .unionByName(current_values("dimdeliverymethod", "deliverymethodname", "delivery"))
    return parts.distinct().orderBy("domain", "value")


# ---------------------------------------------------------------- payments

def payments_by_method_month(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Payments and amount received per calendar month and payment method.

    ``payments`` is the payments fact, ``methods`` the payment-method
    dimension; a payment with no known method counts under ``(none)``.
    """
    names = methods.select("paymentmethodkey", F.col("paymentmethodname").alias("payment_method"))
    joined = payments.join(names, "paymentmethodkey", "left")
    return (joined.groupBy((F.col("datekey") / 10000).cast("int").alias("year"),
                           ((F.col("datekey") / 100).cast("int") % 100).alias("month"),
                           _method("payment_method").alias("payment_method"))
                  .agg(F.count(F.lit(1)).cast("long").alias("payments"),
                       _money("amount_paid").alias("amount_paid"))
                  .orderBy("year", "month", "payment_method"))
