"""Why the revenue on the dashboard differs from that of the source lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warestar.plans.silver import loaded_invoices

#: Keys of a sales row without which the star does not show it, in the order in which they are named as the reason.
SHOWN_BY = {"customerkey": "no_customer", "locationkey": "no_location", "productkey": "no_product", "employeekey": "no_salesperson"}


def revenue_bridge(lines: DataFrame, invoices: DataFrame, factsales: DataFrame) -> DataFrame:
    """Rows and revenue of all source lines per invoice year and reason for which the dashboard shows them or not.

    Every line has one reason, so the rows add up to the source, and those that are `shown` to the dashboard.
    """
    heads = loaded_invoices(invoices.select("invoiceid", "invoicedate", "lasteditedwhen")).select(
        "invoiceid", F.year("invoicedate").alias("year"), F.lit(True).alias("known"))
    rows = lines.select("invoicelineid", "invoiceid", "lasteditedwhen", "extendedprice").join(heads, "invoiceid", "left")
    latest = Window.partitionBy("invoicelineid").orderBy(F.col("known").desc_nulls_last(), F.desc("lasteditedwhen"))
    rows = rows.withColumn("place", F.row_number().over(latest))
    keys = factsales.select(F.col("saleskey").alias("invoicelineid"), *SHOWN_BY)
    reason = reduce(lambda found, key: found.when(F.isnull(key), SHOWN_BY[key]), SHOWN_BY,
                    F.when(F.isnull("known"), "unknown_invoice").when(F.col("place") > 1, "repeated")).otherwise("shown")
    return rows.join(keys, "invoicelineid", "left").groupBy("year", reason.alias("reason")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("extendedprice"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
