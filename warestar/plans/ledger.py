"""The load ledger: one row per table and load attempt.

It is the only record of snapshot numbers and date watermarks. Rows are
appended after the data they describe is stored, so a stop between the two
leaves data without a ledger row, never the reverse.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.plans.warehouse import Warehouse

LEDGER = "load_ledger"
LEDGER_LAYER = "bronze"
LEDGER_SCHEMA = ("table_name string, strategy string, snapshot_id int, watermark_date date, "
                 "loaded_at timestamp_ntz, rows_total bigint, rows_inserted bigint, rows_updated bigint, "
                 "rows_deleted bigint, status string")
LEDGER_COLUMNS = [f.split()[0] for f in LEDGER_SCHEMA.split(", ")]
DEFAULT_WATERMARK = date(1900, 1, 1)
SUCCESS, ERROR = "SUCCESS", "ERROR"


@dataclass
class LoadRecord:
    table_name: str
    strategy: str
    loaded_at: datetime
    snapshot_id: int | None = None
    watermark_date: date | None = None
    rows_total: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    status: str = SUCCESS


def create_ledger(wh: Warehouse) -> None:
    wh.create_empty(LEDGER_LAYER, LEDGER, LEDGER_SCHEMA, append_only=True)


def read_ledger(wh: Warehouse) -> DataFrame:
    df = wh.read_or_none(LEDGER_LAYER, LEDGER)
    if df is None:
        return wh.spark.createDataFrame([], LEDGER_SCHEMA)
    return df.select(*LEDGER_COLUMNS)


def register_load(wh: Warehouse, rec: LoadRecord) -> None:
    """Append one ledger row (counts default to 0, status to SUCCESS)."""
    register_loads(wh, [rec])


def register_loads(wh: Warehouse, recs: list[LoadRecord]) -> None:
    """Append the ledger rows of several loads in one write."""
    if not recs:
        return
    rows = [(rec.table_name, rec.strategy, rec.snapshot_id, rec.watermark_date,
             rec.loaded_at.isoformat(sep=" "), int(rec.rows_total), int(rec.rows_inserted),
             int(rec.rows_updated), int(rec.rows_deleted), rec.status) for rec in recs]
    schema = LEDGER_SCHEMA.replace("loaded_at timestamp_ntz", "loaded_at string")
    df = wh.spark.createDataFrame(rows, schema).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    create_ledger(wh)
    wh.append(df.select(*LEDGER_COLUMNS), LEDGER_LAYER, LEDGER)


def next_snapshot_id(wh: Warehouse, table: str, log: DataFrame | None) -> int:
    """Highest snapshot id of the table in the ledger or its change log, plus 1.

    Taking the higher of the two makes a load that stopped after writing its
    change rows but before its ledger row use a fresh number on restart.
    """
    led = read_ledger(wh).filter(F.col("table_name") == table).select(F.max("snapshot_id")).first()[0]
    stored = log.select(F.max("_snapshot_id")).first()[0] if log is not None else None
    return max(led or 0, stored or 0) + 1


def read_watermark(wh: Warehouse, table: str) -> date:
    """Highest watermark of the table's SUCCESS rows; 1900-01-01 when there is none."""
    value = (read_ledger(wh).filter((F.col("table_name") == table) & (F.col("status") == SUCCESS))
             .select(F.max("watermark_date")).first()[0])
    return value or DEFAULT_WATERMARK


def last_committed_at(wh: Warehouse, table: str) -> datetime | None:
    """Load time of the table's newest completed load: rows stored later are uncommitted."""
    return (read_ledger(wh).filter((F.col("table_name") == table) & (F.col("status") == SUCCESS))
            .select(F.max("loaded_at")).first()[0])


def ledger_state(spark: SparkSession, ledger: DataFrame, tables: list[str]) -> DataFrame:
    """Per table: the next snapshot number and the date watermark a load starts from."""
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    agg = ledger.groupBy("table_name").agg(
        F.max("snapshot_id").alias("_sid"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("watermark_date"))).alias("_wm"))
    return (names.join(agg, "table_name", "left")
                 .select("table_name", (F.coalesce("_sid", F.lit(0)) + 1).cast("int").alias("next_snapshot_id"),
                         F.coalesce("_wm", F.lit(DEFAULT_WATERMARK)).alias("watermark"))
                 .orderBy("table_name"))


def load_status_summary(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("table_name", "strategy", "status")
                  .agg(F.count(F.lit(1)).cast("long").alias("loads"),
                       F.max("loaded_at").alias("latest_loaded_at"))
                  .orderBy("table_name", "strategy", "status"))


def recent_loads(ledger: DataFrame, n: int = 50) -> DataFrame:
    return ledger.orderBy(F.col("loaded_at").desc(), F.col("table_name").asc()).limit(n).select(*LEDGER_COLUMNS)
