"""Bronze layer: append-only change logs of snapshot tables and incremental event tables.

Snapshot loads diff an extract against the table's live rows and append only
the changes (partitioned by snapshot id). Incremental loads take events
after the date watermark, keep one row per key, skip keys already stored and
append the rest. Every attempt is recorded in the ledger, after its data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.functions.keys import ts_lit
from warestar.operators.changes import (CHANGE_OP, DELETE, INSERT, LINEAGE_COLS, LOADED_AT, SNAPSHOT_ID, UPDATE,
                                        active_snapshot, latest_per_key, snapshot_diff, stamp_lineage)
from warestar.plans.ledger import (ERROR, SUCCESS, LoadRecord, last_committed_at, next_snapshot_id,
                                   read_watermark, register_load)
from warestar.plans.warehouse import Warehouse
from warestar.session import written
from warestar.sources.tables import EXTRACT_COL, TableSpec

log = logging.getLogger(__name__)
LAYER = "bronze"
#: Live rows of the snapshot tables, and the column that names the last snapshot in them.
STATE_LAYER, THROUGH = "bronze_live", "_through"


def align_to_target(df: DataFrame, target: DataFrame | None) -> DataFrame:
    """Drop columns the target lacks; columns the batch lacks become typed NULLs."""
    if target is None:
        return df
    types = dict(target.dtypes)
    cols = []
    for c in target.columns:
        if c in LINEAGE_COLS:
            continue
        if c in df.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def read_log(wh: Warehouse, table: str) -> DataFrame | None:
    return wh.read_or_none(LAYER, table)


def live_state(wh: Warehouse, spec: TableSpec) -> DataFrame | None:
    """Live rows of a snapshot table with the lineage of their last change.

    They are kept as a table, which knows the last snapshot that it holds. Only later snapshots are read from the change
    log, so that a load costs the same however many came before it, and one that stopped before it stored the new state
    leaves nothing to mend.
    """
    logdf = read_log(wh, spec.name)
    if logdf is None:
        return None
    key = list(spec.pk)
    state = wh.read_or_none(STATE_LAYER, spec.name)
    through = None if state is None else state.select(F.max(THROUGH)).first()[0]
    if through is None:
        return active_snapshot(logdf, key, "state")
    later = latest_per_key(logdf.filter(F.col(SNAPSHOT_ID) > through), key, SNAPSHOT_ID)
    changed = written(later.select(*key), "changed-keys")  # few, so that the state need not be shuffled to leave them out
    untouched = state.select(*logdf.columns).join(changed, key, "left_anti")
    return untouched.select(*logdf.columns).unionByName(later.filter(F.col(CHANGE_OP) != DELETE))


def store_live_state(wh: Warehouse, spec: TableSpec, through: int) -> None:
    wh.publish(live_state(wh, spec).withColumn(THROUGH, F.lit(through)), STATE_LAYER, spec.name)


def live_rows(wh: Warehouse, spec: TableSpec) -> DataFrame | None:
    """Live rows of a snapshot table, without lineage columns."""
    live = live_state(wh, spec)
    return None if live is None else live.drop(*[c for c in LINEAGE_COLS if c in live.columns])


@dataclass
class SnapshotResult:
    table_name: str
    snapshot_id: int | None
    rows_total: int
    rows_inserted: int
    rows_updated: int
    rows_deleted: int
    status: str


def snapshot_load(wh: Warehouse, spec: TableSpec, extract: DataFrame, run_at: datetime,
                  source: str = "source") -> LoadRecord:
    """Diff one extract against the live rows and append the changes; the ledger row to record.

    A load without changes writes no rows and records a NULL snapshot id. A
    failure gives an ERROR row and is reported, not raised, so the other
    tables still load. Loads of different tables are independent and may run
    at the same time; their ledger rows are then written together.
    """
    try:
        logdf = read_log(wh, spec.name)
        body = align_to_target(extract, logdf)
        prev = live_rows(wh, spec)
        diff = snapshot_diff(body, prev, list(spec.pk), exclude=(EXTRACT_COL,))
        sid = next_snapshot_id(wh, spec.name, logdf)
        stamped = stamp_lineage(diff, run_at, source, snapshot_id=sid)
        ordered = stamped.select(*[c for c in body.columns], SNAPSHOT_ID, LOADED_AT, CHANGE_OP, "_source")
        wh.append(ordered, LAYER, spec.name, partition_by=[SNAPSHOT_ID])
        after = read_log(wh, spec.name)
        counts = (0, 0, 0)
        if after is not None:
            counts = (after.filter(F.col(SNAPSHOT_ID) == sid)
                           .agg(F.count_if(F.col(CHANGE_OP) == INSERT), F.count_if(F.col(CHANGE_OP) == UPDATE),
                                F.count_if(F.col(CHANGE_OP) == DELETE)).first())
        total = extract.count()
        changed = sum(int(c or 0) for c in counts)
        if changed:  # a load without changes leaves its number to the next one
            store_live_state(wh, spec, sid)
        return LoadRecord(spec.name, "snapshot", run_at, snapshot_id=sid if changed else None,
                          rows_total=total, rows_inserted=int(counts[0] or 0), rows_updated=int(counts[1] or 0),
                          rows_deleted=int(counts[2] or 0))
    except Exception as exc:
        log.warning("snapshot load of %s failed: %s", spec.name, exc)
        return LoadRecord(spec.name, "snapshot", run_at, status=ERROR)


def snapshot_result(rec: LoadRecord) -> SnapshotResult:
    return SnapshotResult(rec.table_name, rec.snapshot_id, rec.rows_total, rec.rows_inserted, rec.rows_updated,
                          rec.rows_deleted, rec.status)


def apply_snapshot(wh: Warehouse, spec: TableSpec, extract: DataFrame, run_at: datetime,
                   source: str = "source") -> SnapshotResult:
    """Load one extract (see :func:`snapshot_load`) and record it in the ledger."""
    rec = snapshot_load(wh, spec, extract, run_at, source)
    register_load(wh, rec)
    return snapshot_result(rec)


def extract_increment(df: DataFrame, col: str, watermark: date, lookback_days: int = 0) -> DataFrame:
    """Rows strictly after ``watermark - lookback_days`` on a date column (pushed to the scan)."""
    start = watermark - timedelta(days=lookback_days)
    return df.filter(F.col(col) > F.lit(start.isoformat()).cast("date"))


def extract_children(lines: DataFrame, headers: DataFrame, key: str = "invoiceid") -> DataFrame:
    """Lines belonging to the extracted headers (a header repeated does not repeat its lines)."""
    return lines.join(headers.select(key), key, "left_semi")


def new_children(lines: DataFrame, heads: DataFrame, since: datetime | None) -> DataFrame:
    """As :func:`extract_children`, for headers that have nearly all lines edited from ``since`` on, and few earlier ones.

    Invoices are matched by their ids alone. What is written of them are the exceptions: invoices of recent lines that
    are not among the headers, and headers that have early lines. Lines then meet these short lists, which Spark can
    broadcast, and are not shuffled.
    """
    early = F.lit(False) if since is None else F.coalesce(F.col("lasteditedwhen") < ts_lit(since), F.lit(False))
    recent = lines.where(~early & F.col("invoiceid").isNotNull())
    others = written(recent.select("invoiceid").distinct().join(heads.select("invoiceid"), "invoiceid", "left_anti"), "other-invoices")
    children = recent.join(others, "invoiceid", "left_anti")
    if since is None:
        return children
    ids = written(extract_children(lines.where(early).select("invoiceid").distinct(), heads), "early-lines")
    return children.unionByName(extract_children(lines.where(early), ids))


@dataclass
class IncrementResult:
    table_name: str
    rows_total: int
    watermark_date: date | None
    status: str


def _committed(stored: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Stored rows whose run reached the ledger; later rows are leftovers of a stopped run."""
    at = last_committed_at(wh, table)
    if at is None:
        return stored.limit(0)
    return stored.filter(F.col(LOADED_AT) <= F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))


def _keys_in(stored: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Stored keys that also occur in the batch, with the time of their load.

    The batch's keys are the build side, so a daily increment is broadcast
    and the stored table is only streamed past it, instead of shuffling every
    stored key on each run. Anti-joining the batch with these keys equals
    anti-joining it with the whole stored table. They are few and are written,
    so that the batch itself need not be shuffled for that.
    """
    return written(stored.select(*key, LOADED_AT).join(batch.select(*key), key, "left_semi"), "stored-keys")


def _append_new(wh: Warehouse, spec: TableSpec, batch: DataFrame, run_at: datetime, source: str,
                order_col: str, watermark: str | None = None) -> tuple[DataFrame, int, date | None]:
    """Append batch rows whose key is not stored yet; this run's rows, their count and newest watermark.

    The run's rows are the batch keys not held by committed loads, so a rerun
    after a stop reports the same rows as an uninterrupted run, while keys a
    stopped attempt already stored are not appended twice.
    """
    key = list(spec.pk)
    deduped = latest_per_key(batch, key, order_col)
    stored = read_log(wh, spec.name)
    owned = to_append = deduped
    if stored is not None:
        known = _keys_in(stored, batch, key)
        owned = deduped.join(_committed(known, wh, spec.name).select(*key), key, "left_anti")
        to_append = deduped.join(known.select(*key), key, "left_anti")
    stamped = stamp_lineage(to_append, run_at, source)
    if stored is not None:
        stamped = stamped.select(*[c for c in stored.columns])
    wh.append(stamped, LAYER, spec.name)
    newest = F.max(watermark) if watermark else F.lit(None)
    n, wm = owned.agg(F.count(F.lit(1)), newest).first()
    return owned, int(n), wm


def apply_increment(wh: Warehouse, invoices_spec: TableSpec, lines_spec: TableSpec, invoices: DataFrame,
                    lines: DataFrame, run_at: datetime, source: str = "source", lookback_days: int = 0,
                    stop_after_invoices: bool = False) -> list[IncrementResult]:
    """One incremental run: invoices after the watermark, then their lines, then the ledger.

    The watermark advances (in the invoices ledger row) only after the lines
    are stored. ``stop_after_invoices`` simulates a run that stops right
    after storing its invoices.
    """
    out = []
    try:
        wm = read_watermark(wh, invoices_spec.name)
        heads = extract_increment(invoices, invoices_spec.watermark, wm, lookback_days)
        _, n_inv, inv_wm = _append_new(wh, invoices_spec, heads, run_at, source, "lasteditedwhen",
                                       invoices_spec.watermark)
        if stop_after_invoices:
            return out
        children = new_children(lines, heads, last_committed_at(wh, lines_spec.name))
        _, n_lines, _ = _append_new(wh, lines_spec, children, run_at, source, "lasteditedwhen")
        recs = [LoadRecord(lines_spec.name, "incremental", run_at, rows_total=n_lines),
                LoadRecord(invoices_spec.name, "incremental", run_at, watermark_date=inv_wm, rows_total=n_inv)]
    except Exception as exc:
        log.warning("incremental load failed: %s", exc)
        recs = [LoadRecord(lines_spec.name, "incremental", run_at, status=ERROR),
                LoadRecord(invoices_spec.name, "incremental", run_at, status=ERROR)]
    for rec in recs:
        register_load(wh, rec)
        out.append(IncrementResult(rec.table_name, rec.rows_total, rec.watermark_date, rec.status))
    return out
