"""Sales summed per month and group, kept beside the fact so that dashboards need not read it.

The table has one row per month, customer category, sales territory and country,
so its size depends on the dimensions and not on the number of lines. Each row
holds sums and HyperLogLog sketches of its customers and products. Sketches merge,
so the number of different customers can be estimated for any slice.

Every row bears the digest of the fact year that it was made from. A load sums up
again only the years whose digest is another one, also those of a load that
stopped before it came to this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.plans.gold import DIMENSIONS, YEAR_PARTITION
from warestar.plans.star import Slice, sales_star
from warestar.plans.warehouse import Warehouse

TABLE = "salessummary"
GROUPS = ["year", "month", "category", "salesterritory", "country"]
#: Registers of a sketch, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14


def summarised(star: DataFrame) -> DataFrame:
    """The sales star summed per group. The sums keep the names of what they add up, so that they can be added up further."""
    return star.groupBy(*GROUPS).agg(
        F.sum("extendedprice").cast("decimal(20,2)").alias("extendedprice"), F.sum("lineprofit").cast("decimal(20,2)").alias("lineprofit"),
        F.sum("quantity").cast("long").alias("quantity"), F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("customerkey", SKETCH_SIZE).alias("customers"), F.hll_sketch_agg("productkey", SKETCH_SIZE).alias("products"))


def update_summary(wh: Warehouse, digests: dict[int | None, str]) -> list[int]:
    """Sum up the years whose digest differs from that of the stored rows; the years written."""
    stored = wh.read_or_none("gold", TABLE)
    known = {} if stored is None else {r[0]: r[1] for r in stored.groupBy(YEAR_PARTITION).agg(F.max("digest")).collect()}
    stale = sorted(year for year, digest in digests.items() if year is not None and known.get(year) != digest)
    gone = set(known) - set(digests)
    if stored is not None and not stale and not gone:
        return []
    if gone:
        stale = sorted(year for year in digests if year is not None)
    dims = {spec.table: wh.read("gold", spec.table) for spec in DIMENSIONS}
    fact = wh.read("gold", "factsales").where(F.col(YEAR_PARTITION).isin(stale))
    star = sales_star(Slice(years=(min(stale, default=0), max(stale, default=0))), fact, wh.read("gold", "dimdate"), dims)
    digest = F.coalesce(*[F.when(F.col("year") == year, F.lit(digests[year])) for year in stale], F.lit(None).cast("string"))
    rows = summarised(star).withColumns({"digest": digest, YEAR_PARTITION: F.col("year")})
    if stored is None or gone or not known:
        wh.publish(rows, "gold", TABLE, partition_by=[YEAR_PARTITION])
    else:
        wh.replace_partitions(rows, "gold", TABLE, [YEAR_PARTITION], GROUPS)
    return stale


def summary_slice(summary: DataFrame, s: Slice) -> DataFrame:
    """Rows of a slice; the year filter skips files."""
    rows = summary.where(F.col(YEAR_PARTITION).between(*s.years))
    for condition in s.filters(include_delivery=False):
        rows = rows.where(condition)
    return rows


def estimated_kpis(rows: DataFrame) -> DataFrame:
    """Exact revenue, profit, quantity and lines, and estimated numbers of customers and products; 0 without rows."""
    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    def different(column: str):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(column)), F.lit(0)).cast("double")

    return rows.agg(total("extendedprice", "decimal(20,2)").alias("revenue"), total("lineprofit", "decimal(20,2)").alias("profit"),
                    total("quantity", "long").alias("qty"), total("lines", "long").alias("lines"),
                    different("customers").alias("active_customers"), different("products").alias("products_sold"))
