"""The operational source tables and how to read them.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Snapshot tables are full copies of a source table; those with an
``extractedat`` column hold several stacked daily extracts. Event tables
(invoices and their lines) arrive incrementally by date.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.keys import ts_lit

EXTRACT_COL = "extractedat"


@dataclass(frozen=True)
class TableSpec:
    """One source table: name, primary key, load strategy and watermark."""

    name: str
    pk: tuple[str, ...]
    strategy: str  # "snapshot" or "incremental"
    watermark: str | None = None
    kind: str = "object"  # "object" or "event", for profiling

    @property
    def is_snapshot(self) -> bool:
        return self.strategy == "snapshot"


# The twelve source tables in load order: ten snapshot tables, then the two
# incremental event tables.
SOURCE_TABLES: tuple[TableSpec, ...] = (
    TableSpec("countries", ("countryid",), "snapshot"),
    TableSpec("stateprovinces", ("stateprovinceid",), "snapshot"),
    TableSpec("cities", ("cityid",), "snapshot"),
    TableSpec("customercategories", ("customercategoryid",), "snapshot"),
    TableSpec("deliverymethods", ("deliverymethodid",), "snapshot"),
    TableSpec("paymentmethods", ("paymentmethodid",), "snapshot"),
    TableSpec("people", ("personid",), "snapshot"),
    TableSpec("stockitems", ("stockitemid",), "snapshot"),
    TableSpec("customers", ("customerid",), "snapshot"),
    TableSpec("customertransactions", ("customertransactionid",), "snapshot", kind="event"),
    TableSpec("invoices", ("invoiceid",), "incremental", watermark="invoicedate", kind="event"),
    TableSpec("invoicelines", ("invoicelineid",), "incremental", kind="event"),
)
SPECS = {s.name: s for s in SOURCE_TABLES}
SNAPSHOT_TABLES = tuple(s for s in SOURCE_TABLES if s.is_snapshot)
INCREMENTAL_TABLES = tuple(s for s in SOURCE_TABLES if not s.is_snapshot)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table."""
    return spark.read.parquet(source_path(source_dir, name))


def source_state(spark: SparkSession, source_dir: str) -> tuple:
    """The folder with each table's size, file count and time of change: it differs once rows are added."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    state = [source_dir.rstrip("/")]
    for spec in SOURCE_TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_path(source_dir, spec.name))
        fs = path.getFileSystem(hadoop)
        if fs.exists(path):
            size = fs.getContentSummary(path)
            state.append((spec.name, size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(state)


class Sources:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # One reader per table: schema discovery runs once, and plans that use
        # a table twice share the same scan.
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None when it cannot be read."""
        try:
            return self[name]
        except Exception:
            return None


def has_extracts(df: DataFrame) -> bool:
    return EXTRACT_COL in df.columns


def extract_times(df: DataFrame) -> list[datetime]:
    """Distinct extract times of a snapshot table, ascending.

    Only the handful of daily extract stamps reach the driver.
    """
    if not has_extracts(df):
        return []
    rows = df.select(EXTRACT_COL).distinct().orderBy(EXTRACT_COL).collect()
    return [r[0] for r in rows]


def extract_at(df: DataFrame, at: datetime | None) -> DataFrame:
    """The rows of one extract (the whole table when it has no extracts)."""
    if at is None or not has_extracts(df):
        return df
    return df.filter(F.col(EXTRACT_COL) == ts_lit(at))


def latest_extract(df: DataFrame) -> DataFrame:
    """Rows of the newest extract, selected with a scalar subquery."""
    if not has_extracts(df):
        return df
    newest: Column = df.select(F.max(EXTRACT_COL)).scalar()
    return df.filter(F.col(EXTRACT_COL) == newest)


def load_times(*tables: DataFrame) -> list[datetime]:
    """Sorted union of the extract times of several snapshot tables."""
    stamps = [t.select(EXTRACT_COL) for t in tables if has_extracts(t)]
    if not stamps:
        return []
    union = stamps[0]
    for more in stamps[1:]:
        union = union.unionByName(more)
    return [r[0] for r in union.distinct().orderBy(EXTRACT_COL).collect()]
