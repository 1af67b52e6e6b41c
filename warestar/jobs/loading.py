"""Loading jobs: landing extracts, bronze loads, the full pipeline and its checks.

Jobs that build a warehouse write it under the shared folder
(``spark.checkpoint.dir``). The complete warehouse of a source folder is
built once per process by :func:`ensure_warehouse`; the check jobs read it.
"""

from __future__ import annotations

import threading
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.plans import bronze as b
from warestar.plans import daily
from warestar.plans import pipeline as p
from warestar.plans import profiling as prof
from warestar.plans import quality as q
from warestar.plans.ledger import LEDGER, LEDGER_LAYER, ledger_state as _ledger_state
from warestar.plans.ledger import load_status_summary as _load_status_summary
from warestar.plans.ledger import last_committed_at, read_ledger
from warestar.plans.ledger import recent_loads as _recent_loads
from warestar.plans.restatements import month_changes
from warestar.plans.warehouse import Warehouse
from warestar.session import new_run_dir, shared_dir
from warestar.sources import landing
from warestar.sources.tables import SOURCE_TABLES, SPECS, Sources, extract_at, extract_times, source_state

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple, str] = {}
_CURRENT: dict[tuple, str] = {}
_LANDINGS: dict[tuple, str] = {}


def _key(spark: SparkSession, sf_dir: str) -> tuple:
    """What a built warehouse depends on: the source files as they are now and the shared folder."""
    return source_state(spark, sf_dir), shared_dir(spark)


def ensure_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The complete warehouse of ``sf_dir`` (built by the full pipeline once per process)."""
    key = _key(spark, sf_dir)
    with _LOCK:
        root = _WAREHOUSES.get(key)
        if root is None or not Warehouse(spark, root).has("gold", "factsales"):
            root = new_run_dir(spark, "warehouse")
            p.build_warehouse(spark, sf_dir, root)
            _WAREHOUSES[key] = root
    return Warehouse(spark, root)


def ensure_current_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """A warehouse that daily runs have brought up to the newest source rows (once per process)."""
    key = _key(spark, sf_dir)
    with _LOCK:
        if key not in _CURRENT:
            root = new_run_dir(spark, "daily")
            daily.run_schedule(Warehouse(spark, root), Sources(spark, sf_dir), facts_each_run=False)
            _CURRENT[key] = root
    return Warehouse(spark, _CURRENT[key])


def _ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_ledger(ensure_warehouse(spark, sf_dir))


# ------------------------------------------------------------------ landing and profiles

def _source_frames(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame | None]:
    src = Sources(spark, sf_dir)
    return {t.name: src.get(t.name) for t in SOURCE_TABLES}


def _ensure_landing(spark: SparkSession, sf_dir: str) -> tuple[str, list[tuple[str, int, int]]]:
    key = _key(spark, sf_dir)
    with _LOCK:
        if key not in _LANDINGS:
            folder = new_run_dir(spark, "landing")
            _LANDINGS[key] = folder
            landed = landing.land_sources(spark, _source_frames(spark, sf_dir), folder)
            return folder, landed
    folder = _LANDINGS[key]
    return folder, []


def source_landing_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every source table as a headed CSV with a schema sidecar; rows and columns per table."""
    folder = new_run_dir(spark, "landing")
    landed = landing.land_sources(spark, _source_frames(spark, sf_dir), folder)
    with _LOCK:
        _LANDINGS[_key(spark, sf_dir)] = folder
    return spark.createDataFrame(landed, "table_name string, rows bigint, columns int").orderBy("table_name")


def profile_landing_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder, _ = _ensure_landing(spark, sf_dir)
    return prof.profile_csv(spark, folder, [t.name for t in SOURCE_TABLES])


def profile_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    kinds = {t.name: t.kind for t in SOURCE_TABLES}
    return prof.profile_tables(spark, _source_frames(spark, sf_dir), kinds)


# ------------------------------------------------------------------ bronze

def bronze_snapshot_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every extract of every snapshot table in order; one ledger row per table and load."""
    wh = Warehouse(spark, new_run_dir(spark, "bronze"))
    src = Sources(spark, sf_dir)
    extracts = p.snapshot_extracts(src)
    times = p.load_times_of(extracts) or [datetime(2016, 5, 31, 2, 0)]
    rows = []
    for k, at in enumerate(times, start=1):
        rows += p.load_snapshot_round(wh, src, k, extracts, run_at=at)
    data = [(r.table_name, r.load_no, r.snapshot_id, r.rows_total, r.rows_inserted, r.rows_updated,
             r.rows_deleted, r.status) for r in rows]
    return spark.createDataFrame(
        data, "table_name string, load_no int, snapshot_id int, rows_total bigint, rows_inserted bigint, "
              "rows_updated bigint, rows_deleted bigint, status string").orderBy("table_name", "load_no")


INCREMENT_SCHEMA = "table_name string, run_no int, rows_total bigint, watermark_date date, status string"


def bronze_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four incremental runs of invoices and lines; one ledger row per table and run."""
    wh = Warehouse(spark, new_run_dir(spark, "bronze"))
    runs = p.run_increments(wh, Sources(spark, sf_dir))
    data = [(r.table_name, k, r.rows_total, r.watermark_date, r.status) for k, res in runs for r in res]
    return spark.createDataFrame(data, INCREMENT_SCHEMA).orderBy("table_name", "run_no")


def _bronze_counts(wh: Warehouse) -> DataFrame:
    parts = []
    for table, key in (("invoices", "invoiceid"), ("invoicelines", "invoicelineid")):
        df = b.read_log(wh, table)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                            F.count_distinct(key).cast("long").alias("distinct_keys"))
                       .select(F.lit(table).alias("table_name"), "rows", "distinct_keys"))
    return parts[0].unionByName(parts[1])


def bronze_incremental_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop run 3 after its invoices are stored, start again, finish; the bronze tables end the same."""
    wh = Warehouse(spark, new_run_dir(spark, "bronze"))
    src = Sources(spark, sf_dir)
    p.run_increments(wh, src, stop_in_run=3)
    p.run_increments(wh, src, first_run=3)
    return _bronze_counts(wh)


def incremental_reset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a warehouse, then empty the incremental tables and their facts and forget their ledger rows."""
    root = new_run_dir(spark, "warehouse")
    wh, _ = p.build_warehouse(spark, sf_dir, root)
    rows = p.incremental_reset(wh)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def snapshot_diff_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes between the first and second customers extracts (raw values, null-safe)."""
    from warestar.operators.changes import CHANGE_OP, snapshot_diff
    customers = Sources(spark, sf_dir)["customers"]
    times = extract_times(customers)
    prev, new = extract_at(customers, times[0]), extract_at(customers, times[1])
    diff = snapshot_diff(new, prev, ["customerid"], exclude=("extractedat",))
    return diff.select("customerid", F.col(CHANGE_OP).alias("change_op"), "customername", "customercategoryid",
                       "deliverycityid", "validfrom").orderBy("customerid")


def _customers_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "bronze"))
    src = Sources(spark, sf_dir)
    customers = src["customers"]
    spec = SPECS["customers"]
    for at in extract_times(customers):
        b.apply_snapshot(wh, spec, extract_at(customers, at), run_at=at)
    return b.read_log(wh, "customers")


def active_snapshot_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warestar.operators.changes import active_snapshot
    live = active_snapshot(_customers_log(spark, sf_dir), ["customerid"], "state")
    return live.select("customerid", "customername", "customercategoryid", "deliverycityid",
                       F.col("_snapshot_id").alias("snapshot_id")).orderBy("customerid")


def active_snapshot_latest_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    from warestar.operators.changes import active_snapshot
    live = active_snapshot(_customers_log(spark, sf_dir), ["customerid"], "latest_batch")
    return live.select("customerid", "customername", "customercategoryid", "deliverycityid",
                       F.col("_change_op").alias("change_op")).orderBy("customerid")


INCREMENT_WATERMARK = date(2016, 4, 30)


def increment_extract_lookback(spark: SparkSession, sf_dir: str) -> DataFrame:
    invoices = Sources(spark, sf_dir)["invoices"]
    return (b.extract_increment(invoices, "invoicedate", INCREMENT_WATERMARK, lookback_days=1)
            .select("invoiceid", "customerid", "invoicedate", "lasteditedwhen"))


def increment_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    src = Sources(spark, sf_dir)
    heads = b.extract_increment(src["invoices"], "invoicedate", INCREMENT_WATERMARK)
    return (b.extract_children(src["invoicelines"], heads)
            .select("invoicelineid", "invoiceid", "stockitemid", "quantity", "extendedprice"))


# ------------------------------------------------------------------ warehouse runs

def ledger_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _ledger_state(spark, _ledger(spark, sf_dir), [t.name for t in SOURCE_TABLES])


def silver_staging_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the staging tables of an up-to-date warehouse from its live bronze rows; rows per table."""
    wh = ensure_current_warehouse(spark, sf_dir)
    counts = p.silver_build(wh, run_at=last_committed_at(wh, "invoices"))
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def gold_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the six dimensions from every daily extract; all rows and current rows of each."""
    from warestar.plans.gold import DIMENSIONS
    wh = p.build_dimensions(spark, sf_dir, new_run_dir(spark, "dimensions"))
    parts = []
    for spec in DIMENSIONS:
        parts.append(wh.read("gold", spec.table).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col("date_to").isNull()).cast("long").alias("current_rows"))
            .select(F.lit(spec.table).alias("table_name"), "rows", "current_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gold_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the calendar and both facts of an up-to-date warehouse."""
    wh = ensure_current_warehouse(spark, sf_dir)
    parts = [wh.read("gold", t).agg(F.count(F.lit(1)).cast("long").alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in ("dimdate", "factsales", "factinvoices")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _all_daily_runs(spark: SparkSession, sf_dir: str) -> tuple[Warehouse, list[tuple]]:
    """A new warehouse after every scheduled run, and the size and totals of the star after each."""
    root = new_run_dir(spark, "daily")
    rows = daily.run_schedule(Warehouse(spark, root), Sources(spark, sf_dir))
    with _LOCK:
        _CURRENT[_key(spark, sf_dir)] = root
    return Warehouse(spark, root), rows


def revenue_month_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice months whose revenue each daily run changed, with the figures before and after."""
    wh, _ = _all_daily_runs(spark, sf_dir)
    return month_changes(wh, [cutoff for cutoff, _ in daily.scheduled_runs(Sources(spark, sf_dir))])


def warehouse_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring a warehouse up to date extract by extract; size and totals of the star after each run."""
    _, rows = _all_daily_runs(spark, sf_dir)
    return spark.createDataFrame(rows, "run_no int, factsales bigint, factinvoices bigint, dimension_rows bigint, "
                                       "revenue decimal(28,2), outstanding decimal(28,2)")


def warehouse_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, silver, gold and the strict checks from an empty warehouse; the verdict."""
    root = new_run_dir(spark, "warehouse")
    wh, _ = p.build_warehouse(spark, sf_dir, root)
    report, verdict, _ = q.quality_gate(wh, "strict")
    with _LOCK:
        _WAREHOUSES[_key(spark, sf_dir)] = root
    return report.agg(F.count_if(F.col("status") == "FAIL").cast("long").alias("failures"),
                      F.count_if(F.col("status") == "WARN").cast("long").alias("warnings")).select(
        F.lit(verdict).alias("verdict"), "failures", "warnings")


def quality_gate_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    report, _, _ = q.quality_gate(ensure_warehouse(spark, sf_dir), "strict")
    return report


def quality_gate_short(spark: SparkSession, sf_dir: str) -> DataFrame:
    report, _, _ = q.quality_gate(ensure_warehouse(spark, sf_dir), "short")
    return report


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.orphan_keys(ensure_warehouse(spark, sf_dir))


def unmapped_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.unmapped_keys(ensure_warehouse(spark, sf_dir))


def duplicate_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.duplicate_current(ensure_warehouse(spark, sf_dir))


def null_percent(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.null_percent(ensure_warehouse(spark, sf_dir))


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.reconcile_counts(ensure_warehouse(spark, sf_dir))


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.layer_counts(ensure_warehouse(spark, sf_dir))


def date_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.date_coverage(ensure_warehouse(spark, sf_dir))


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.constraint_violations(ensure_warehouse(spark, sf_dir))


def table_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    return q.table_inventory(ensure_warehouse(spark, sf_dir))


def load_status_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _load_status_summary(_ledger(spark, sf_dir))


def recent_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _recent_loads(_ledger(spark, sf_dir), n=50)


__all__ = ["LEDGER", "LEDGER_LAYER"]
