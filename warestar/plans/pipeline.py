"""The warehouse pipeline: setup, bronze loads, silver rebuild, gold loads, checks.

Every step reads what earlier steps published and writes whole tables (or
appends to logs); only scalars (snapshot ids, watermarks, counts) come back
to the driver. ``run_at`` values are parameters, never the clock, so a run is
repeatable.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.keys import ts_lit
from warestar.operators.changes import LINEAGE_COLS, SNAPSHOT_ID
from warestar.operators.scd2 import assert_unique_keys, scd2_merge
from warestar.plans import bronze as b
from warestar.plans import gold as g
from warestar.plans import quality as q
from warestar.plans import silver as s
from warestar.plans.facts import load_fact
from warestar.plans.ledger import LoadRecord, create_ledger, register_loads
from warestar.plans.parallel import run_all
from warestar.plans.summary import update_summary
from warestar.plans.warehouse import LAYERS, Warehouse
from warestar.sources.tables import INCREMENTAL_TABLES, SNAPSHOT_TABLES, SPECS, Sources, extract_at, extract_times

log = logging.getLogger(__name__)

# Gold table schemas created by the setup step.
GOLD_SCHEMAS = {
    "dimemployee": "employeekey bigint, personid bigint, fullname string, issalesperson int",
    "dimcustomer": "customerkey bigint, customerid bigint, customername string, category string",
    "dimlocation": "locationkey bigint, locationid bigint, city string, state string, country string, "
                   "salesterritory string",
    "dimproduct": "productkey bigint, stockitemid bigint, stockitemname string, brand string",
    "dimdeliverymethod": "deliverymethodkey bigint, deliverymethodid int, deliverymethodname string",
    "dimpaymentmethod": "paymentmethodkey bigint, paymentmethodid int, paymentmethodname string",
}
SCD_COLUMNS = ", version int, date_from timestamp_ntz, date_to timestamp_ntz"
DIMDATE_SCHEMA = "datekey int, date date, year int, month int, day int"
FACTSALES_SCHEMA = ("saleskey bigint, invoiceid bigint, datekey int, employeekey bigint, customerkey bigint, "
                    "productkey bigint, locationkey bigint, quantity int, unitprice decimal(10,2), "
                    "taxamount decimal(10,2), extendedprice decimal(10,2), lineprofit decimal(10,2), "
                    "invoice_year int")
FACTINVOICES_SCHEMA = ("invoicefactkey bigint, invoiceid bigint, datekey int, employeekey bigint, "
                       "customerkey bigint, locationkey bigint, accountsemployeekey bigint, "
                       "deliverymethodkey bigint, paymentdelay_days int, invoiceamount decimal(10,2), "
                       "outstandingbalance decimal(10,2), invoice_year int")

# Incremental runs of the standard load: each sees source rows edited before its cutoff.
INCREMENT_CUTOFFS = (datetime(2014, 1, 1), datetime(2015, 1, 1), datetime(2016, 1, 1), datetime(2016, 7, 1))


def warehouse_setup(wh: Warehouse) -> None:
    """Create the three layers, the ledger and the nine gold tables (idempotent)."""
    for layer in LAYERS:
        wh.mkdirs(f"{wh.root}/{layer}")
    create_ledger(wh)
    tasks = {table: (lambda t=table, sc=schema: wh.create_empty("gold", t, sc + SCD_COLUMNS))
             for table, schema in GOLD_SCHEMAS.items()}
    tasks["dimdate"] = lambda: wh.create_empty("gold", "dimdate", DIMDATE_SCHEMA)
    tasks["factsales"] = lambda: wh.create_empty("gold", "factsales", FACTSALES_SCHEMA,
                                                 partition_by=[g.YEAR_PARTITION])
    tasks["factinvoices"] = lambda: wh.create_empty("gold", "factinvoices", FACTINVOICES_SCHEMA,
                                                    partition_by=[g.YEAR_PARTITION])
    run_all(tasks)


# ------------------------------------------------------------------ bronze

@dataclass
class SnapshotLoad:
    table_name: str
    load_no: int
    snapshot_id: int | None
    rows_total: int
    rows_inserted: int
    rows_updated: int
    rows_deleted: int
    status: str


def snapshot_extracts(src: Sources) -> dict[str, list[datetime | None]]:
    """Extract times per snapshot table; ``[None]`` for a table without extracts."""
    out = {}
    for spec in SNAPSHOT_TABLES:
        df = src.get(spec.name)
        if df is None:
            out[spec.name] = [None]
            continue
        times = extract_times(df)
        out[spec.name] = times or [None]
    return out


def load_snapshot_round(wh: Warehouse, src: Sources, k: int, extracts: dict[str, list[datetime | None]],
                        run_at: datetime) -> list[SnapshotLoad]:
    """Load the k-th extract (1-based) of every snapshot table that has one.

    The tables load at the same time; their ledger rows are written together
    once all have finished, in table order.
    """
    tasks, recs = {}, {}
    for spec in SNAPSHOT_TABLES:
        times = extracts[spec.name]
        if k > len(times):
            continue
        df = src.get(spec.name)
        if df is None:
            recs[spec.name] = LoadRecord(spec.name, "snapshot", run_at, status="ERROR")
        else:
            tasks[spec.name] = (lambda sp=spec, ex=extract_at(df, times[k - 1]):
                                b.snapshot_load(wh, sp, ex, run_at))
    recs.update(run_all(tasks))
    ordered = [recs[spec.name] for spec in SNAPSHOT_TABLES if spec.name in recs]
    register_loads(wh, ordered)
    out = []
    for rec in ordered:
        res = b.snapshot_result(rec)
        out.append(SnapshotLoad(rec.table_name, k, res.snapshot_id, res.rows_total, res.rows_inserted,
                                res.rows_updated, res.rows_deleted, res.status))
    return out


def load_times_of(extracts: dict[str, list[datetime | None]]) -> list[datetime]:
    return sorted({t for times in extracts.values() for t in times if t is not None})


def run_increments(wh: Warehouse, src: Sources, cutoffs=INCREMENT_CUTOFFS, stop_in_run: int | None = None,
                   lookback_days: int = 0, first_run: int = 1) -> list[tuple[int, list[b.IncrementResult]]]:
    """Incremental runs; run k sees source rows edited before ``cutoffs[k-1]``.

    ``stop_in_run`` stops that run right after its invoices are stored and
    returns, as a crash would; ``first_run`` resumes the schedule there.
    """
    inv_spec, line_spec = SPECS["invoices"], SPECS["invoicelines"]
    out = []
    for k, cutoff in enumerate(cutoffs, start=1):
        if k < first_run:
            continue
        visible = F.col("lasteditedwhen") < ts_lit(cutoff)
        res = b.apply_increment(wh, inv_spec, line_spec, src["invoices"].filter(visible),
                                src["invoicelines"].filter(visible), run_at=cutoff, lookback_days=lookback_days,
                                stop_after_invoices=(k == stop_in_run))
        out.append((k, res))
        if k == stop_in_run:
            break
    return out


# ------------------------------------------------------------------ silver

def bronze_live(wh: Warehouse) -> dict[str, DataFrame | None]:
    """Live rows of every snapshot log (latest change per key, deletes dropped), lineage kept."""
    out = {}
    for spec in SNAPSHOT_TABLES:
        out[spec.name] = b.live_state(wh, spec)
    return out


def _loaded_increment(wh: Warehouse, table: str) -> DataFrame:
    df = b.read_log(wh, table)
    if df is None:
        raise FileNotFoundError(f"bronze.{table} has not been loaded")
    return df.drop(*[c for c in LINEAGE_COLS if c in df.columns])


STAGING_SOURCE = {"stg_employees": "people", "stg_customers": "customers", "stg_locations": "cities",
                  "stg_products": "stockitems", "stg_delivery_methods": "deliverymethods",
                  "stg_payment_methods": "paymentmethods"}


def silver_build(wh: Warehouse, run_at: datetime, with_facts: bool = True) -> dict[str, int]:
    """Rebuild the staging tables from live bronze rows and loaded increments; rows per table.

    ``with_facts=False`` rebuilds only the six dimension staging tables, for
    a daily round whose fact staging would be replaced before any use.
    """
    spark = wh.spark
    live_full = bronze_live(wh)
    live = {k: (None if v is None else v.drop(*[c for c in LINEAGE_COLS if c in v.columns]))
            for k, v in live_full.items()}
    loaded_at = ts_lit(run_at)

    def publish(name: str, df: DataFrame) -> int:
        out = df.withColumn("_loaded_at", loaded_at)
        if name in STAGING_SOURCE:
            driving = live_full.get(STAGING_SOURCE[name])
            sid = (driving.select(F.max(SNAPSHOT_ID)).scalar() if driving is not None
                   else F.lit(None))
            out = out.withColumn("_source_snapshot", sid.cast("int"))
        wh.publish(out, "silver", name)
        return wh.read("silver", name).count()

    tasks = {name: (lambda n=name, d=df: publish(n, d)) for name, df in s.dimension_staging(spark, live).items()}
    if not with_facts:
        return run_all(tasks)
    invoices, lines = _loaded_increment(wh, "invoices"), _loaded_increment(wh, "invoicelines")
    rows = run_all(tasks | {"stg_fact_sales": lambda: publish("stg_fact_sales", s.stg_fact_sales(lines, invoices, live["customers"]))})
    # The invoices' amounts come from the sales as written, so that these are not derived twice.
    staged = s.stg_fact_invoices(invoices, live["customers"], wh.read("silver", "stg_fact_sales"), live.get("customertransactions"))
    return rows | {"stg_fact_invoices": publish("stg_fact_invoices", staged)}


# ------------------------------------------------------------------ gold

def gold_dimension_load(wh: Warehouse, effective_at: datetime) -> dict[str, tuple[int, int]]:
    """One type 2 load of all six dimensions from the current staging; returns (inserted, updated).

    The constraints of each new dimension are checked before it replaces the
    published one; a staged key repeated is rejected.
    """
    def load(spec) -> tuple[int, int]:
        stage = wh.read("silver", spec.staging).select(spec.business_key, *spec.attrs)
        assert_unique_keys(stage, [spec.business_key], spec.staging)
        dim = wh.read("gold", spec.table).select(*spec.columns)
        new_dim, counts = scd2_merge(stage, dim, spec, effective_at)
        c = counts.first()
        wh.publish(new_dim, "gold", spec.table,
                   check=lambda df: q.require(q.dimension_constraints(spec, df), spec.table))
        return int(c["inserted"]), int(c["updated"])

    # The six dimensions are independent tables, so they load at the same time.
    return run_all({spec.table: (lambda sp=spec: load(sp)) for spec in g.DIMENSIONS})


def gold_fact_load(wh: Warehouse) -> dict[str, int]:
    """Calendar and both facts from staging and current dimensions; only years whose rows changed are written.

    A fact that breaks a constraint is not published. Business keys without a current dimension row are logged.
    """
    stg_sales = wh.read("silver", "stg_fact_sales")
    stg_inv = wh.read("silver", "stg_fact_invoices")
    wh.publish(g.dim_date(wh.spark, stg_inv), "gold", "dimdate")
    if stg_sales.isEmpty() or stg_inv.isEmpty():
        for name in ("factsales", "factinvoices"):
            wh.empty_table("gold", name)
        update_summary(wh, {})
    else:
        dims = {spec.table: wh.read("gold", spec.table) for spec in g.DIMENSIONS}
        years = run_all({"factsales": lambda: load_fact(wh, "factsales", g.fact_sales_with_keys(stg_sales, dims), g.fact_sales),
                         "factinvoices": lambda: load_fact(wh, "factinvoices", g.fact_invoices_with_keys(stg_inv, dims), g.fact_invoices)})
        update_summary(wh, years["factsales"])
    return {t: wh.read("gold", t).count() for t in ("dimdate", "factsales", "factinvoices")}


# ------------------------------------------------------------------ full run

@dataclass
class FullRun:
    snapshot_loads: list[SnapshotLoad]
    increments: list[tuple[int, list[b.IncrementResult]]]
    dimension_counts: list[tuple[int, dict[str, tuple[int, int]]]]
    fact_counts: dict[str, int]
    load_times: list[datetime]


def load_extracts(wh: Warehouse, src: Sources, extracts: dict[str, list[datetime | None]], with_facts: bool
                  ) -> tuple[list[SnapshotLoad], list[tuple[int, dict[str, tuple[int, int]]]], list[datetime]]:
    """Per daily extract: bronze, staging, dimensions. Returns the loads, the counts of each dimension load and its times.

    ``with_facts`` stages the facts too, from the loaded increments.
    """
    times = load_times_of(extracts) or [datetime(2016, 5, 31, 2, 0)]
    loads, dim_counts = [], []
    for k, at in enumerate(times, start=1):
        loads += load_snapshot_round(wh, src, k, extracts, run_at=at)
        # Fact staging of earlier rounds would be replaced before the fact load reads it.
        silver_build(wh, run_at=at, with_facts=with_facts and k == len(times))
        dim_counts.append((k, gold_dimension_load(wh, effective_at=at)))
    return loads, dim_counts, times


def build_dimensions(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    """Only the six dimensions, after every daily extract: they need neither invoices nor the receivables ledger."""
    wh = Warehouse(spark, root)
    src = Sources(spark, source_dir)
    warehouse_setup(wh)
    load_extracts(wh, src, {**snapshot_extracts(src), "customertransactions": []}, with_facts=False)
    return wh


def build_warehouse(spark: SparkSession, source_dir: str, root: str,
                    cutoffs: Sequence[datetime] = INCREMENT_CUTOFFS) -> tuple[Warehouse, FullRun]:
    """Setup, an incremental run per cutoff, then per daily extract: bronze, silver, gold dimensions; then facts."""
    wh = Warehouse(spark, root)
    src = Sources(spark, source_dir)
    warehouse_setup(wh)
    increments = run_increments(wh, src, cutoffs)
    loads, dim_counts, times = load_extracts(wh, src, snapshot_extracts(src), with_facts=True)
    facts = gold_fact_load(wh)
    return wh, FullRun(loads, increments, dim_counts, facts, times)


def incremental_reset(wh: Warehouse) -> list[tuple[str, int, int]]:
    """Empty the incremental tables and the facts built on them; forget their ledger rows."""
    from warestar.plans.ledger import LEDGER, LEDGER_LAYER, read_ledger
    targets = [("bronze", "invoices"), ("bronze", "invoicelines"), ("silver", "stg_fact_sales"),
               ("silver", "stg_fact_invoices"), ("gold", "factsales"), ("gold", "factinvoices")]
    before = {t: (wh.read(layer, t).count() if wh.has(layer, t) else 0) for layer, t in targets}
    for layer, t in targets:
        if wh.has(layer, t):
            wh.empty_table(layer, t)
    update_summary(wh, {})
    names = [spec.name for spec in INCREMENTAL_TABLES]
    kept = read_ledger(wh).filter(~F.col("table_name").isin(names))
    wh.publish(kept, LEDGER_LAYER, LEDGER)
    return [(t, before[t], wh.read(layer, t).count()) for layer, t in targets]
