"""Profiles of source tables and landed extracts.

One aggregate per table (row count, NULLs and distinct values of the first
column), unioned into a single report; an unreadable table yields a row with
its error and NULL figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from warestar.plans.warehouse import Warehouse

PROFILE_SCHEMA = ("table_name string, kind string, columns int, row_count bigint, pk_column string, "
                  "pk_null_count bigint, pk_distinct_count bigint, pk_uniqueness_pct double, error string")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame | None], kinds: dict[str, str]) -> DataFrame:
    """Kind, column count, rows, and NULLs and uniqueness of the first column, per table."""
    parts = []
    for name, df in tables.items():
        kind = kinds.get(name, "object")
        try:
            if df is None:
                raise FileNotFoundError(f"table {name} cannot be read")
            first = df.columns[0]
            agg = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                         F.count_if(F.col(first).isNull()).cast("long").alias("pk_null_count"),
                         F.count_distinct(first).cast("long").alias("pk_distinct_count"))
            parts.append(agg.select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
                F.lit(len(df.columns)).cast("int").alias("columns"), "row_count", F.lit(first).alias("pk_column"),
                "pk_null_count", "pk_distinct_count",
                F.when(F.col("row_count") == 0, F.lit(None).cast("double"))
                 .otherwise(F.col("pk_distinct_count") * 100.0 / F.col("row_count")).alias("pk_uniqueness_pct"),
                F.lit(None).cast("string").alias("error")))
        except Exception as exc:
            parts.append(spark.createDataFrame(
                [(name, kind, None, None, None, None, None, None, str(exc))], PROFILE_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def profile_csv(spark: SparkSession, landing_dir: str, names: list[str]) -> DataFrame:
    """Per landed extract, read as text: records, columns, first id column and its uniqueness.

    An empty field counts as a value (the empty string).
    """
    wh = Warehouse(spark, landing_dir)
    parts = []
    schema = "table_name string, records bigint, columns int, id_column string, uniqueness_pct double"
    for name in names:
        path = f"{landing_dir}/{name}"
        if not wh.exists(path):
            continue
        df = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("inferSchema", "false").csv(path))
        df = df.select(*[F.col(c).cast(T.StringType()) for c in df.columns])
        id_col = next((c for c in df.columns if c.lower().endswith("id")), None)
        aggs = [F.count(F.lit(1)).cast("long").alias("records")]
        if id_col:
            aggs.append(F.count_distinct(F.coalesce(F.col(id_col), F.lit(""))).cast("long").alias("_d"))
        agg = df.agg(*aggs)
        pct = (F.when(F.col("records") == 0, F.lit(None).cast("double"))
                .otherwise(F.col("_d") * 100.0 / F.col("records")) if id_col else F.lit(None).cast("double"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "records",
                                F.lit(len(df.columns)).cast("int").alias("columns"),
                                F.lit(id_col).cast("string").alias("id_column"), pct.alias("uniqueness_pct")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")
