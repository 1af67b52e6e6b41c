"""Reading source tables from the operational database over JDBC.

Every column of a table is read in its ordinal order. A large table is split
into parallel range reads on a numeric key, so the extract spreads over
executors instead of running through one connection; the key's bounds come
from one small aggregate query pushed to the database. A table that cannot
be read is reported and skipped, and the other tables are still read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Rows fetched per round trip; the drivers' defaults (often 10 to 100) make
# wide extracts slow.
FETCH_SIZE = 10_000


@dataclass(frozen=True)
class RangeSplit:
    """Split a table's read into ``partitions`` ranges of a numeric column."""

    column: str
    partitions: int


def partition_options(split: RangeSplit, lower: int, upper: int) -> dict[str, str]:
    """Spark JDBC options for a range-partitioned read of ``[lower, upper]``.

    The bounds only decide the stride: rows outside them still land in the
    first or last range, so none are lost.
    """
    parts = max(1, min(split.partitions, upper - lower + 1))
    return {"partitionColumn": split.column, "lowerBound": str(lower), "upperBound": str(upper + 1),
            "numPartitions": str(parts)}


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(FETCH_SIZE))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = _reader(spark, url, properties).option("dbtable", query).load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def jdbc_extract(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                 split: RangeSplit | None = None) -> DataFrame:
    """All columns of ``table``; range-partitioned on ``split.column`` when given."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if split is not None:
        bounds = key_bounds(spark, url, table, split.column, properties)
        if bounds is not None:
            reader = reader.options(**partition_options(split, *bounds))
    return reader.load()


def extract_sources(spark: SparkSession, url: str, tables: list[str], properties: dict[str, str] | None = None,
                    splits: dict[str, RangeSplit] | None = None) -> dict[str, DataFrame | None]:
    """Every table that can be read; ``None`` for one that cannot (the others go on)."""
    out: dict[str, DataFrame | None] = {}
    for table in tables:
        try:
            out[table] = jdbc_extract(spark, url, table, properties, (splits or {}).get(table))
        except Exception as exc:
            log.warning("source table %s cannot be read over JDBC: %s", table, exc)
            out[table] = None
    return out
