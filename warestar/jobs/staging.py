"""Staging jobs: the cleaned silver tables of a source folder, computed lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.keys import row_hash
from warestar.plans import baskets, comparisons, receivables, settlements
from warestar.plans import silver as s
from warestar.plans.build import live_rows
from warestar.sources.tables import Sources


def _live(spark: SparkSession, sf_dir: str) -> tuple[Sources, dict]:
    src = Sources(spark, sf_dir)
    return src, live_rows(src, None)


def stg_employees(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_employees(live["people"])


def stg_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_customers(live["customers"], live["customercategories"])


def stg_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_locations(live["cities"], live["stateprovinces"], live["countries"])


def stg_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_products(live["stockitems"])


def stg_delivery_methods(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_lookup(spark, live.get("deliverymethods"), "deliverymethodid", "deliverymethodname")


def stg_payment_methods(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, live = _live(spark, sf_dir)
    return s.stg_lookup(spark, live.get("paymentmethods"), "paymentmethodid", "paymentmethodname")


def stg_fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    src, live = _live(spark, sf_dir)
    return s.stg_fact_sales(src["invoicelines"], src["invoices"], live["customers"])


def invoice_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return s.invoice_amounts(stg_fact_sales(spark, sf_dir))


def receivables_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open balances per customer in bands of 30 days."""
    return s.receivables_aging(Sources(spark, sf_dir)["customertransactions"], stg_customers(spark, sf_dir))


def payment_method_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much was received by each payment method in each year."""
    return s.payment_method_mix(Sources(spark, sf_dir)["customertransactions"], stg_payment_methods(spark, sf_dir))


def receivables_rollforward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movements of each customer's open balance between the daily ledger extracts."""
    return receivables.receivables_rollforward(Sources(spark, sf_dir)["customertransactionextracts"])


def invoice_ledger_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoices on which the invoice lines and the receivables ledger disagree."""
    src = Sources(spark, sf_dir)
    lines = s.loaded_lines(src["invoicelines"].select("invoicelineid", "invoiceid", "extendedprice", "lasteditedwhen"),
                           src["invoices"])
    return receivables.invoice_ledger_mismatches(src["invoices"], s.invoice_amounts(lines), src["customertransactions"])


def payment_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payments that name no invoice, matched to the invoices they pay."""
    return settlements.payment_allocation(Sources(spark, sf_dir)["customertransactions"])


def collections_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each customer's open balance is likely to be paid within 30, 60 and 90 days."""
    return settlements.collections_forecast(Sources(spark, sf_dir)["customertransactions"])


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of products on the same invoices, compared with chance."""
    src, live = _live(spark, sf_dir)
    lines = s.loaded_lines(src["invoicelines"].select("invoicelineid", "invoiceid", "stockitemid", "quantity", "lasteditedwhen"),
                           src["invoices"])
    return baskets.products_bought_together(lines, s.stg_products(live["stockitems"]))


def delivery_fulfilment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of invoices delivered within any number of days, per delivery method."""
    return comparisons.delivery_fulfilment(Sources(spark, sf_dir)["invoices"], stg_delivery_methods(spark, sf_dir))


def transaction_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    src, _ = _live(spark, sf_dir)
    return s.transaction_rollup(src["customertransactions"])


def stg_fact_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    src, live = _live(spark, sf_dir)
    sales = s.stg_fact_sales(src["invoicelines"], src["invoices"], live["customers"])
    return s.stg_fact_invoices(src["invoices"], live["customers"], sales, live.get("customertransactions"))


def staging_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged sales whose non-NULL customer is not a staged customer."""
    sales = stg_fact_sales(spark, sf_dir)
    customers = stg_customers(spark, sf_dir).select("customerid")
    return (sales.filter(F.col("customerid").isNotNull())
                 .join(customers, "customerid", "left_anti")
                 .agg(F.count(F.lit(1)).cast("long").alias("orphans")))


def row_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MD5 change-detection fingerprint of each staged customer's tracked attributes."""
    return stg_customers(spark, sf_dir).select(
        "customerid", row_hash(["customername", "category"]).alias("fingerprint"))
