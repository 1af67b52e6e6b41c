"""Build the star schema straight from a source folder.

The dimensions are rebuilt from all daily extracts at once with
:func:`warestar.operators.scd2.scd2_replay`; the result equals applying the
loads one after another (the full pipeline in :mod:`warestar.plans.pipeline`
does that, with bronze change logs and a ledger). Staging uses the newest
extract; facts bind to the current dimension rows.

:func:`materialize_gold` writes dimensions, calendar and facts once
to a warehouse folder so that dashboard queries read published tables (facts
partitioned by invoice year) instead of recomputing the history.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from warestar.operators.scd2 import DimensionSpec
from warestar.plans import gold as g
from warestar.plans import quality as q
from warestar.plans import silver as s
from warestar.plans.facts import load_fact
from warestar.plans.parallel import run_all
from warestar.plans.summary import TABLE, update_summary
from warestar.plans.warehouse import Warehouse
from warestar.session import new_run_dir, shared_dir
from warestar.sources.tables import Sources, extract_at, has_extracts, latest_extract, load_times, source_state

EXTRACTED_TABLES = ("people", "customers", "stockitems")


@dataclass
class Gold:
    """Published (or lazily built) gold tables."""

    dims: dict[str, DataFrame]
    dimdate: DataFrame
    factsales: DataFrame
    factinvoices: DataFrame
    summary: DataFrame
    root: str | None = None


def live_rows(src: Sources, at: datetime | None) -> dict[str, DataFrame | None]:
    """Snapshot tables as of extract ``at`` (newest extract when ``None``)."""
    out: dict[str, DataFrame | None] = {}
    for name in ("countries", "stateprovinces", "cities", "customercategories", "deliverymethods",
                 "paymentmethods", "people", "stockitems", "customers", "customertransactions"):
        df = src.get(name)
        if df is not None and has_extracts(df):
            df = extract_at(df, at) if at is not None else latest_extract(df)
        out[name] = df
    return out


def daily_loads(src: Sources) -> list[datetime]:
    """Effective times of the daily loads: the extract times of the snapshot tables."""
    return load_times(*[src[t] for t in EXTRACTED_TABLES])


def staged_loads(spark: SparkSession, src: Sources) -> list[tuple[int, datetime, dict[str, DataFrame]]]:
    """Dimension staging of every daily load, in order."""
    return [(k, at, s.dimension_staging(spark, live_rows(src, at)))
            for k, at in enumerate(daily_loads(src), start=1)]


def replay_dimensions(spark: SparkSession, src: Sources) -> dict[str, DataFrame]:
    """All six dimensions after every daily load, with ``_load_no`` per version."""
    loads = staged_loads(spark, src)
    out = {}
    for spec in g.DIMENSIONS:
        out[spec.table] = g.replay_dimension(spec, [(k, at, st[spec.staging]) for k, at, st in loads])
    return out


def dimension_rows(spec: DimensionSpec, versions: DataFrame) -> DataFrame:
    return versions.select(*spec.columns)


def stage_facts(wh: Warehouse, src: Sources) -> None:
    """Write the staged facts; the invoices' amounts come from the sales as written."""
    live = live_rows(src, None)
    wh.publish(s.stg_fact_sales(src["invoicelines"], src["invoices"], live["customers"]), "silver", "stg_fact_sales")
    wh.publish(s.stg_fact_invoices(src["invoices"], live["customers"], wh.read("silver", "stg_fact_sales"), live.get("customertransactions")),
               "silver", "stg_fact_invoices")


def staged_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """The staged rows that the published facts were made from."""
    return {name: wh.read("silver", name) for name in s.FACT_STAGING}


def build_facts(spark: SparkSession, staging: dict[str, DataFrame], dims: dict[str, DataFrame]
                ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Keyed and final sales and invoice facts; both empty when either stage is."""
    sales_keyed = g.fact_sales_with_keys(staging["stg_fact_sales"], dims)
    inv_keyed = g.fact_invoices_with_keys(staging["stg_fact_invoices"], dims)
    return sales_keyed, inv_keyed, g.fact_sales(sales_keyed), g.fact_invoices(inv_keyed)


_BUILT: dict[tuple, str] = {}
_LOCK = threading.Lock()


def materialize_gold(spark: SparkSession, source_dir: str, root: str) -> Gold:
    """Write dimensions, calendar and facts of ``source_dir`` under ``root``."""
    wh = Warehouse(spark, root)
    src = Sources(spark, source_dir)
    versions = replay_dimensions(spark, src)
    # Independent tables are written at the same time: the six dimensions,
    # then the calendar and the two facts that bind to them.
    run_all({spec.table: (lambda sp=spec: wh.publish(
        dimension_rows(sp, versions[sp.table]), "gold", sp.table,
        check=lambda rows: q.require(q.dimension_constraints(sp, rows), sp.table))) for spec in g.DIMENSIONS}
        | {"staging": lambda: stage_facts(wh, src)})
    dims = {spec.table: wh.read("gold", spec.table) for spec in g.DIMENSIONS}
    staged = staged_facts(wh)
    wh.publish(g.dim_date(spark, staged["stg_fact_invoices"]), "gold", "dimdate")
    keyed = {"factsales": (g.fact_sales_with_keys(staged["stg_fact_sales"], dims), g.fact_sales),
             "factinvoices": (g.fact_invoices_with_keys(staged["stg_fact_invoices"], dims), g.fact_invoices)}
    if any(stage.isEmpty() for stage in staged.values()):  # neither fact has rows then
        for name, (rows, build) in keyed.items():
            wh.publish(g.with_year_partition(build(rows.limit(0))), "gold", name)
        update_summary(wh, {})
    else:
        years = run_all({name: (lambda n=name, r=rows, bld=build: load_fact(wh, n, r, bld)) for name, (rows, build) in keyed.items()})
        update_summary(wh, years["factsales"])
    return read_gold(spark, root)


def read_gold(spark: SparkSession, root: str) -> Gold:
    wh = Warehouse(spark, root)
    dims = {spec.table: wh.read("gold", spec.table) for spec in g.DIMENSIONS}
    return Gold(dims=dims, dimdate=wh.read("gold", "dimdate"), factsales=wh.read("gold", "factsales"),
                factinvoices=wh.read("gold", "factinvoices"), summary=wh.read("gold", TABLE), root=root)


def ensure_gold(spark: SparkSession, source_dir: str) -> Gold:
    """The published star of ``source_dir``, built once per process under the shared folder."""
    key = (source_state(spark, source_dir), shared_dir(spark))
    with _LOCK:
        root = _BUILT.get(key)
        if root is None or not Warehouse(spark, root).has("gold", "factsales"):
            root = new_run_dir(spark, "star")
            materialize_gold(spark, source_dir, root)
            _BUILT[key] = root
    return read_gold(spark, root)

