"""Facts laid out by day and customer at once."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from warestar.operators.clustering import interleaved
from warestar.plans.facts import by_day_and_customer
from warestar.plans.warehouse import Warehouse


@pytest.fixture()
def many_tasks(spark):
    """As many files as a large table would have."""
    wanted = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_filter_on_either_key_skips_most_row_groups(spark, scratch, many_tasks):
    # Made-up sales of one year; a third of them go to customer 7.
    day = F.date_format(F.date_add(F.lit("2015-01-01"), (F.col("id") * 7919 % 365).cast("int")), "yyyyMMdd").cast("int")
    customer = F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id") % 500 + 500).cast("long")
    rows = spark.range(60_000).select("id", day.alias("datekey"), customer.alias("customerkey"), F.lit(2015).alias("invoice_year"))
    laid, order = by_day_and_customer(rows)
    path = Warehouse(spark, scratch).publish(laid, "gold", "f", partition_by=["invoice_year"], sort_within=order)

    groups = []
    for file in glob.glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(file).metadata
        for k in range(meta.num_row_groups):
            columns = {c.path_in_schema: c.statistics for c in (meta.row_group(k).column(i) for i in range(meta.num_columns))}
            groups.append(columns)
    assert len(groups) > 40

    def read(key: str, value: int) -> float:
        return sum(g[key].min <= value <= g[key].max for g in groups) / len(groups)

    assert max(read("datekey", d) for d in (20150105, 20150614, 20151130)) < 0.35
    assert max(read("customerkey", c) for c in (120, 480, 777, 990)) < 0.35
    assert read("customerkey", 7) < 0.6
    assert spark.read.parquet(path).agg(F.count("*"), F.sum("id")).first() == (60_000, 60_000 * 59_999 // 2)


def test_places_of_missing_and_equal_keys(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, None)], "a int, b int")
    assert rows.select(interleaved(rows, [F.col("a"), F.col("b")])).distinct().count() == 1
    none = rows.limit(0)
    assert none.select(interleaved(none, [F.col("a"), F.col("b")])).count() == 0
