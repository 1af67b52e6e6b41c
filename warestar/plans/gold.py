"""Gold layer: type 2 dimensions, the calendar and the two facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.keys import date_key, ts_lit
from warestar.operators.lookups import lookup_keys
from warestar.operators.scd2 import DimensionSpec, assert_unique_keys, current_rows, scd2_replay

# The six type 2 dimensions: table, surrogate key, business key, tracked
# attributes and the staging table they load from.
DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("dimemployee", "employeekey", "personid", ("fullname", "issalesperson"), "stg_employees"),
    DimensionSpec("dimcustomer", "customerkey", "customerid", ("customername", "category"), "stg_customers"),
    DimensionSpec("dimlocation", "locationkey", "locationid", ("city", "state", "country", "salesterritory"),
                  "stg_locations"),
    DimensionSpec("dimproduct", "productkey", "stockitemid", ("stockitemname", "brand"), "stg_products"),
    DimensionSpec("dimdeliverymethod", "deliverymethodkey", "deliverymethodid", ("deliverymethodname",),
                  "stg_delivery_methods"),
    DimensionSpec("dimpaymentmethod", "paymentmethodkey", "paymentmethodid", ("paymentmethodname",),
                  "stg_payment_methods"),
)
DIM_BY_TABLE = {d.table: d for d in DIMENSIONS}
GOLD_TABLES = tuple(d.table for d in DIMENSIONS) + ("dimdate", "factsales", "factinvoices")

# Calendar used when there are no invoices at all.
DEFAULT_CALENDAR_YEARS = (2013, 2016)
# Money columns of the facts are stored as decimal(10,2).
FACT_MONEY = "decimal(10,2)"
YEAR_PARTITION = "invoice_year"

FACT_SALES_COLUMNS = ["saleskey", "invoiceid", "datekey", "employeekey", "customerkey", "productkey",
                      "locationkey", "quantity", "unitprice", "taxamount", "extendedprice", "lineprofit"]
FACT_INVOICES_COLUMNS = ["invoicefactkey", "invoiceid", "datekey", "employeekey", "customerkey",
                         "locationkey", "accountsemployeekey", "deliverymethodkey", "paymentdelay_days",
                         "invoiceamount", "outstandingbalance"]

# (fact, business key column, surrogate key column) pairs whose misses are
# reported while loading the facts.
UNMAPPED_PAIRS = (
    ("factsales", "salespersonpersonid", "employeekey"),
    ("factsales", "customerid", "customerkey"),
    ("factsales", "stockitemid", "productkey"),
    ("factsales", "deliverycityid", "locationkey"),
    ("factinvoices", "customerid", "customerkey"),
    ("factinvoices", "deliverymethodid", "deliverymethodkey"),
)


def stack_loads(loads: Sequence[tuple[int, datetime, DataFrame]]) -> DataFrame:
    """Stack staged frames of several loads with ``_load_no`` and ``_effective_at``."""
    out = None
    for load_no, at, df in loads:
        tagged = df.withColumns({"_load_no": F.lit(load_no).cast("int"),
                                 "_effective_at": ts_lit(at)})
        out = tagged if out is None else out.unionByName(tagged)
    return out


def replay_dimension(spec: DimensionSpec, loads: Sequence[tuple[int, datetime, DataFrame]]) -> DataFrame:
    """The dimension after applying every load in order (see ``scd2_replay``); a key staged twice is rejected."""
    staged = stack_loads([(n, at, df.select(spec.business_key, *spec.attrs)) for n, at, df in loads])
    assert_unique_keys(staged, [spec.business_key, "_load_no"], spec.table)
    return scd2_replay(staged, spec)


def dim_date(spark: SparkSession, invoices_stage: DataFrame) -> DataFrame:
    """One row per day from 1 January of the first invoice year to 31 December of the last."""
    years = invoices_stage.agg(F.min(F.year("invoicedate")).alias("y0"), F.max(F.year("invoicedate")).alias("y1"))
    y0 = F.coalesce(F.col("y0"), F.lit(DEFAULT_CALENDAR_YEARS[0]))
    y1 = F.coalesce(F.col("y1"), F.lit(DEFAULT_CALENDAR_YEARS[1]))
    days = years.select(F.explode(F.sequence(F.make_date(y0, F.lit(1), F.lit(1)),
                                             F.make_date(y1, F.lit(12), F.lit(31)))).alias("date"))
    return days.select(date_key("date").alias("datekey"), "date",
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"))


def _current(dims: dict[str, DataFrame], table: str) -> DataFrame:
    spec = DIM_BY_TABLE[table]
    return current_rows(dims[table]).select(spec.business_key, spec.surrogate_key)


def fact_sales_with_keys(stage: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged sales with surrogate keys added; business keys are kept for checks.

    Joins on the same key stay adjacent so the fact is shuffled once per key.
    Join strategies are left to Spark: a dimension is broadcast only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (the fixed
    location and method lists always are), otherwise both sides are shuffled
    and adaptive execution splits partitions of a very frequent customer or
    product.
    """
    f = stage.withColumn("datekey", date_key("invoicedate"))
    f = lookup_keys(f, _current(dims, "dimcustomer"), "customerid", "customerid", "customerkey", "customerkey")
    f = lookup_keys(f, (_current(dims, "dimlocation")), "deliverycityid", "locationid",
                    "locationkey", "locationkey")
    f = lookup_keys(f, _current(dims, "dimemployee"), "salespersonpersonid", "personid", "employeekey",
                    "employeekey")
    f = lookup_keys(f, _current(dims, "dimproduct"), "stockitemid", "stockitemid", "productkey", "productkey")
    return f


def fact_sales(keyed: DataFrame) -> DataFrame:
    """The sales fact at line grain; money as decimal(10,2), NULL where it does not fit, which a load rejects."""
    return keyed.select(
        "saleskey", "invoiceid", "datekey", "employeekey", "customerkey", "productkey", "locationkey",
        F.col("quantity").cast("int"),
        *[F.col(c).try_cast(FACT_MONEY).alias(c) for c in ("unitprice", "taxamount", "extendedprice", "lineprofit")])


def fact_invoices_with_keys(stage: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged invoices with surrogate keys; the employee plays two roles."""
    f = stage.withColumn("datekey", date_key("invoicedate"))
    f = lookup_keys(f, _current(dims, "dimcustomer"), "customerid", "customerid", "customerkey", "customerkey")
    f = lookup_keys(f, (_current(dims, "dimlocation")), "deliverycityid", "locationid",
                    "locationkey", "locationkey")
    f = lookup_keys(f, (_current(dims, "dimdeliverymethod")), "deliverymethodid",
                    "deliverymethodid", "deliverymethodkey", "deliverymethodkey")
    f = lookup_keys(f, _current(dims, "dimemployee"), "salespersonpersonid", "personid", "employeekey",
                    "employeekey")
    f = lookup_keys(f, _current(dims, "dimemployee"), "accountspersonid", "personid", "employeekey",
                    "accountsemployeekey")
    return f


def fact_invoices(keyed: DataFrame) -> DataFrame:
    """The invoice fact; the invoice id doubles as the fact key. Money as in :func:`fact_sales`."""
    return keyed.select(
        F.col("invoiceid").alias("invoicefactkey"), "invoiceid", "datekey", "employeekey", "customerkey",
        "locationkey", "accountsemployeekey", "deliverymethodkey", F.col("paymentdelay_days").cast("int"),
        F.col("invoiceamount").try_cast(FACT_MONEY).alias("invoiceamount"),
        F.col("outstandingbalance").try_cast(FACT_MONEY).alias("outstandingbalance"))


FACT_PAYMENTS_COLUMNS = ["paymentkey", "invoiceid", "datekey", "customerkey", "paymentmethodkey", "amount_paid"]


def fact_payments(stage: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Payments keyed to current customer and payment-method rows; the transaction id is the fact key."""
    f = stage.withColumn("datekey", date_key("transactiondate"))
    f = lookup_keys(f, _current(dims, "dimcustomer"), "customerid", "customerid", "customerkey", "customerkey")
    f = lookup_keys(f, _current(dims, "dimpaymentmethod"), "paymentmethodid", "paymentmethodid",
                    "paymentmethodkey", "paymentmethodkey")
    return f.select(F.col("customertransactionid").alias("paymentkey"), "invoiceid", "datekey", "customerkey",
                    "paymentmethodkey", F.col("amount_paid").cast(FACT_MONEY).alias("amount_paid"))


def with_year_partition(fact: DataFrame) -> DataFrame:
    """Add the storage partition column: the invoice year of the date key."""
    return fact.withColumn(YEAR_PARTITION, (F.col("datekey") / 10000).cast("int"))


def unmapped_exprs(fact_name: str) -> list[tuple[str, str, F.Column]]:
    return [(bk, sk, F.count_if(F.col(bk).isNotNull() & F.col(sk).isNull()).alias(f"{bk}__{sk}"))
            for f, bk, sk in UNMAPPED_PAIRS if f == fact_name]


def unmapped_at_load(sales_keyed: DataFrame, invoices_keyed: DataFrame) -> DataFrame:
    """Rows whose business key found no current dimension row, per pair."""
    parts = []
    for name, df in (("factsales", sales_keyed), ("factinvoices", invoices_keyed)):
        exprs = unmapped_exprs(name)
        counts = df.agg(*[e for _, _, e in exprs])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("fact"), F.lit(bk).alias("business_key"), F.lit(sk).alias("surrogate_key"),
                     F.col(f"{bk}__{sk}").cast("long").alias("unmapped")) for bk, sk, _ in exprs])).alias("r"))
        parts.append(stacked.select("r.*"))
    return parts[0].unionByName(parts[1])
