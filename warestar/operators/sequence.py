"""Global row numbers and running sums without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. Here rows are dealt by range over the whole sort key, so that many equal
leading values still spread over tasks. Each row is written once with its
bucket and its place in it, and then moved on by the totals of all earlier
buckets, of which there is one row per bucket.

The result equals ``row_number() OVER (ORDER BY ...)`` and
``sum(...) OVER (ORDER BY ... ROWS UNBOUNDED PRECEDING)`` for the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warestar.session import new_run_dir

RANK_COL = "_rank"
#: Low bits of monotonically_increasing_id(): the row's place within its partition.
PLACE_BITS = (1 << 33) - 1


def ordered_prefix(df: DataFrame, order: Sequence[Column], sums: dict[str, Column] | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based position in the full order) and running sums.

    ``order`` is the complete sort order; rows that tie in all of it are numbered
    in any order. ``sums`` maps output names to expressions whose running total
    (this row and all earlier rows) is wanted. Without ``buckets``, Spark chooses
    how many there are. The rows are written to the shared folder, since range
    bounds drawn a second time could differ.
    """
    sums = sums or {}
    spark = df.sparkSession
    dealt = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    placed = dealt.sortWithinPartitions(*order).select(
        *[F.col(f"`{c}`") for c in df.columns if c != RANK_COL and c not in sums],
        F.spark_partition_id().alias("_bucket"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS)) + 1).alias("_place"),
        *[v.alias("_v_" + name) for name, v in sums.items()])
    path = new_run_dir(spark, "ordered")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    totals = placed.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum("_v_" + name).alias("_tot_" + name) for name in sums])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_cnt_before"),
        *[F.coalesce(F.sum("_tot_" + name).over(earlier), F.lit(0)).alias("_before_" + name) for name in sums])
    within = Window.partitionBy("_bucket").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if sums:
        placed = placed.withColumns({"_local_" + name: F.sum("_v_" + name).over(within) for name in sums})
    kept = [F.col(f"`{c}`") for c in df.columns if c != RANK_COL and c not in sums]
    return placed.join(offsets, "_bucket").select(
        *kept, (F.col("_cnt_before") + F.col("_place")).alias(RANK_COL),
        *[(F.col("_before_" + name) + F.col("_local_" + name)).alias(name) for name in sums])
