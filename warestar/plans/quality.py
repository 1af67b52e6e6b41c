"""Data-quality checks over a published warehouse, and the gate that runs them.

Each check is a small aggregate plan returning one row per checked item.
The gate turns them into (check, target, value, status) rows, writes the
report as JSON and returns a verdict: FAIL when any row fails; warnings
alone pass. A check that raises counts as one failing row.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.operators.scd2 import DimensionSpec, current_rows
from warestar.plans import gold as g
from warestar.plans.ledger import ERROR, LEDGER, LEDGER_LAYER, read_ledger
from warestar.plans.parallel import run_all
from warestar.plans.silver import STAGING_TABLES
from warestar.plans.warehouse import Warehouse
from warestar.sources.tables import SOURCE_TABLES

log = logging.getLogger(__name__)

# Fact foreign keys: (fact, column, dimension table, dimension key).
FACT_FOREIGN_KEYS = (
    ("factsales", "customerkey", "dimcustomer", "customerkey"),
    ("factsales", "employeekey", "dimemployee", "employeekey"),
    ("factsales", "productkey", "dimproduct", "productkey"),
    ("factsales", "locationkey", "dimlocation", "locationkey"),
    ("factsales", "datekey", "dimdate", "datekey"),
    ("factinvoices", "customerkey", "dimcustomer", "customerkey"),
    ("factinvoices", "employeekey", "dimemployee", "employeekey"),
    ("factinvoices", "accountsemployeekey", "dimemployee", "employeekey"),
    ("factinvoices", "locationkey", "dimlocation", "locationkey"),
    ("factinvoices", "deliverymethodkey", "dimdeliverymethod", "deliverymethodkey"),
    ("factinvoices", "datekey", "dimdate", "datekey"),
)
SHORT_FOREIGN_KEYS = ("factsales.customerkey", "factsales.employeekey", "factsales.productkey",
                      "factsales.locationkey", "factinvoices.customerkey", "factinvoices.employeekey",
                      "factinvoices.locationkey", "factinvoices.deliverymethodkey")

# Staged business keys feeding each fact key: (relation, staging table, column, dimension, business key).
STAGED_KEYS = (
    ("factsales.customerkey", "stg_fact_sales", "customerid", "dimcustomer", "customerid"),
    ("factsales.productkey", "stg_fact_sales", "stockitemid", "dimproduct", "stockitemid"),
    ("factsales.employeekey", "stg_fact_sales", "salespersonpersonid", "dimemployee", "personid"),
    ("factsales.locationkey", "stg_fact_sales", "deliverycityid", "dimlocation", "locationid"),
    ("factinvoices.customerkey", "stg_fact_invoices", "customerid", "dimcustomer", "customerid"),
    ("factinvoices.employeekey", "stg_fact_invoices", "salespersonpersonid", "dimemployee", "personid"),
    ("factinvoices.accountsemployee", "stg_fact_invoices", "accountspersonid", "dimemployee", "personid"),
    ("factinvoices.locationkey", "stg_fact_invoices", "deliverycityid", "dimlocation", "locationid"),
    ("factinvoices.deliverymethodkey", "stg_fact_invoices", "deliverymethodid", "dimdeliverymethod",
     "deliverymethodid"),
)
SHORT_STAGED_KEYS = ("factsales.customerkey", "factsales.productkey", "factinvoices.deliverymethodkey")

RECONCILE_PAIRS = tuple((d.staging, d.table) for d in g.DIMENSIONS)
NULL_THRESHOLD = 5.0
SHORT_TOLERANCE = 0.01


def expected_tables() -> list[tuple[str, str]]:
    """The 30 tables a complete warehouse holds."""
    return ([("bronze", t.name) for t in SOURCE_TABLES] + [("bronze", LEDGER)]
            + [("silver", t) for t in STAGING_TABLES] + [("gold", t) for t in g.GOLD_TABLES])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unmatched(wh: Warehouse, rows: DataFrame, keys: list[tuple[str, str, str, str]]) -> DataFrame:
    """(relation, unmatched): rows whose non-NULL key has no current row in the dimension (any row of the calendar).

    ``keys`` lists (relation, column, dimension, key of the dimension). All columns are counted by value in one scan, so
    that only different values meet the dimensions, and a very frequent one is a single row by then.
    """
    used = rows.select(F.explode(F.array(*[F.struct(F.lit(name).alias("relation"), F.lit(f"{dim}.{key}").alias("of"), F.col(col).cast("long").alias("key"))
                                           for name, col, dim, key in keys])).alias("u")).select("u.*")
    used = used.where("key is not null").groupBy("relation", "of", "key").agg(F.count(F.lit(1)).alias("n"))
    known = []
    for dim, key in dict.fromkeys((dim, key) for _, _, dim, key in keys):
        d = wh.read("gold", dim)
        known.append((d if dim == "dimdate" else current_rows(d)).select(F.lit(f"{dim}.{key}").alias("of"), F.col(key).cast("long").alias("key")))
    missing = used.join(_union(known), ["of", "key"], "left_anti").groupBy("relation").agg(F.sum("n").alias("n"))
    names = wh.spark.createDataFrame([(name,) for name, *_ in keys], "relation string")
    return names.join(missing, "relation", "left").select("relation", F.coalesce("n", F.lit(0)).cast("long").alias("unmatched"))


def orphan_keys(wh: Warehouse, relations: tuple[str, ...] | None = None) -> DataFrame:
    """Fact rows whose non-NULL key matches no current dimension row (any calendar row for dates)."""
    parts = []
    for table in FACT_KEYS:
        keys = [(f"{fact}.{col}", col, dim, key) for fact, col, dim, key in FACT_FOREIGN_KEYS
                if fact == table and (relations is None or f"{fact}.{col}" in relations)]
        if keys:
            parts.append(_unmatched(wh, wh.read("gold", table), keys).withColumnRenamed("unmatched", "orphans"))
    return _union(parts)


def unmapped_keys(wh: Warehouse, relations: tuple[str, ...] | None = None) -> DataFrame:
    """Staged rows whose non-NULL business key has no current dimension row; repeats count."""
    parts = []
    for table in ("stg_fact_sales", "stg_fact_invoices"):
        keys = [(name, col, dim, bk) for name, stage, col, dim, bk in STAGED_KEYS
                if stage == table and (relations is None or name in relations)]
        if keys:
            parts.append(_unmatched(wh, wh.read("silver", table), keys).withColumnRenamed("unmatched", "unmapped"))
    return _union(parts)


def duplicate_current(wh: Warehouse) -> DataFrame:
    """Business keys with two or more current rows, per dimension."""
    parts = []
    for spec in g.DIMENSIONS:
        dups = (current_rows(wh.read("gold", spec.table)).groupBy(spec.business_key).count()
                .filter(F.col("count") > 1))
        parts.append(dups.agg(F.count(F.lit(1)).cast("long").alias("duplicated_keys"))
                         .select(F.lit(spec.table).alias("table_name"), "duplicated_keys"))
    return _union(parts)


def null_percent(wh: Warehouse, threshold: float = NULL_THRESHOLD,
                 columns: dict[str, str] | None = None) -> DataFrame:
    """NULL share of each dimension's business key over all versions; FAIL strictly above the threshold.

    A checked column that does not exist fails.
    """
    columns = columns or {spec.table: spec.business_key for spec in g.DIMENSIONS}
    parts = []
    for table, col in columns.items():
        df = wh.read("gold", table)
        if col not in df.columns:
            parts.append(wh.spark.createDataFrame(
                [(table, col, None, None, None, "FAIL")],
                "table_name string, column_name string, total bigint, nulls bigint, null_pct double, status string"))
            continue
        agg = df.agg(F.count(F.lit(1)).cast("long").alias("total"),
                     F.count_if(F.col(col).isNull()).cast("long").alias("nulls"))
        pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("nulls") * 100.0 / F.col("total"))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "total",
                                "nulls", pct.alias("null_pct"))
                        .withColumn("status", F.when(F.col("null_pct") > threshold, "FAIL").otherwise("PASS")))
    return _union(parts)


def reconcile_counts(wh: Warehouse, tolerance: float = SHORT_TOLERANCE) -> DataFrame:
    """Staged rows against current dimension rows; strict and tolerant statuses."""
    parts = []
    for stage, dim in RECONCILE_PAIRS:
        staged = wh.read("silver", stage).select(F.count(F.lit(1)).cast("long")).scalar()
        current = current_rows(wh.read("gold", dim)).select(F.count(F.lit(1)).cast("long")).scalar()
        parts.append(wh.spark.range(1).select(
            F.lit(stage).alias("staging_table"), F.lit(dim).alias("dimension"), staged.alias("staged"),
            current.alias("current")))
    out = _union(parts).withColumn("gap", F.col("current") - F.col("staged"))
    return out.select(
        "staging_table", "dimension", "staged", "current", "gap",
        F.when(F.col("gap") != 0, "FAIL").otherwise("PASS").alias("strict_status"),
        F.when(F.abs(F.col("gap")) > F.col("staged") * tolerance, "WARN").otherwise("PASS").alias("short_status"))


def layer_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the 30 expected tables: MISSING fails, EMPTY warns (an empty ledger is OK)."""
    parts = []
    for layer, table in expected_tables():
        if wh.has(layer, table):
            n = wh.read(layer, table).select(F.count(F.lit(1)).cast("long")).scalar()
            status = F.when((n == 0) & F.lit(table != LEDGER), F.lit("EMPTY")).otherwise(F.lit("OK"))
            parts.append(wh.spark.range(1).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                                                  n.alias("rows"), status.alias("status")))
        else:
            parts.append(wh.spark.range(1).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                                                  F.lit(None).cast("long").alias("rows"),
                                                  F.lit("MISSING").alias("status")))
    return _union(parts)


def date_coverage(wh: Warehouse) -> DataFrame:
    """Calendar span and fact rows whose non-NULL date key is outside it."""
    cal = wh.read("gold", "dimdate")
    span = cal.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                   F.count(F.lit(1)).cast("long").alias("days"))
    parts = []
    for fact in ("factsales", "factinvoices"):
        f = wh.read("gold", fact).select("datekey").filter(F.col("datekey").isNotNull())
        outside = f.join(cal.select("datekey"), "datekey", "left_anti").select(F.count(F.lit(1)).cast("long")).scalar()
        parts.append(span.select(F.lit(fact).alias("fact"), "first_day", "last_day", "days",
                                 outside.alias("outside")))
    out = _union(parts)
    return out.withColumn("status", F.when(F.col("outside") > 0, "FAIL").otherwise("PASS"))


# ------------------------------------------------------------------ constraints

FACT_KEYS = {"factsales": ("saleskey", "stg_fact_sales", ("unitprice", "taxamount", "extendedprice", "lineprofit")),
             "factinvoices": ("invoicefactkey", "stg_fact_invoices", ("invoiceamount", "outstandingbalance"))}


class ConstraintError(ValueError):
    """A new table version breaks a declared constraint, so it is not published."""


def _bad_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows without a key, plus keys that repeat."""
    counts = df.groupBy(key).count().filter(F.col(key).isNull() | (F.col("count") > 1))
    return counts.agg(F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(1)), F.lit(0)).alias("v"))


def out_of_range(columns: Sequence[str]) -> list[Column]:
    """Per column, the number of amounts that do not fit the money type of the facts."""
    return [F.count_if(F.col(c).try_cast(g.FACT_MONEY).isNull() & F.col(c).isNotNull()).alias(f"range:{c}")
            for c in columns]


def _unpivot(df: DataFrame, counts: list[Column], names: list[str]) -> DataFrame:
    """One row per count, all taken in a single pass over the table."""
    row = df.agg(*counts)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(f"`{n}`").cast("long").alias("violations"))
        for n in names])).alias("c")).select("c.*")


def _named(count: DataFrame, name: str) -> DataFrame:
    return count.select(F.lit(name).alias("constraint_name"), F.col("v").cast("long").alias("violations"))


def dimension_constraints(spec: DimensionSpec, dim: DataFrame) -> DataFrame:
    """Key, completeness, text length and single current row of a dimension."""
    checks = {f"not_null:{c}": F.count_if(F.col(c).isNull()) for c in (spec.business_key, "version", "date_from")}
    for col in spec.attrs:
        if dict(dim.dtypes)[col] == "string":
            checks[f"length:{col}"] = F.count_if(F.length(col) > (50 if col == "salesterritory" else 255))
    repeated = current_rows(dim).groupBy(spec.business_key).count().filter(F.col("count") > 1)
    return _union([_named(_bad_keys(dim, spec.surrogate_key), "pk"),
                   _unpivot(dim, [c.alias(n) for n, c in checks.items()], list(checks)),
                   _named(repeated.agg(F.count(F.lit(1)).alias("v")), "one_current")])


def fact_constraints(wh: Warehouse, table: str, fact: DataFrame, staged_amounts: bool = True) -> DataFrame:
    """Key and foreign keys of a fact, and the range of the staged amounts it was made from, unless that is known."""
    key, staging, money = FACT_KEYS[table]
    foreign = [(f"fk:{col}", col, dim, dim_key) for name, col, dim, dim_key in FACT_FOREIGN_KEYS if name == table]
    parts = [_named(_bad_keys(fact, key), "pk"),
             _unmatched(wh, fact, foreign).select(F.col("relation").alias("constraint_name"), F.col("unmatched").alias("violations"))]
    if staged_amounts:
        parts.append(_unpivot(wh.read("silver", staging), out_of_range(money), [f"range:{c}" for c in money]))
    return _union(parts)


def require(constraints: DataFrame, table: str) -> None:
    """Raise when any constraint of the table is violated."""
    broken = constraints.filter("violations > 0").collect()  # one row per constraint at most
    if broken:
        raise ConstraintError(f"{table}: " + ", ".join(f"{r.constraint_name} ({r.violations})" for r in broken))


def constraint_violations(wh: Warehouse) -> DataFrame:
    """Declared constraints of the nine gold tables, one row per table and constraint."""
    tables = {spec.table: dimension_constraints(spec, wh.read("gold", spec.table)) for spec in g.DIMENSIONS}
    tables["dimdate"] = _named(_bad_keys(wh.read("gold", "dimdate"), "datekey"), "pk")
    tables |= {t: fact_constraints(wh, t, wh.read("gold", t)) for t in FACT_KEYS}
    return _union([df.select(F.lit(t).alias("table_name"), "constraint_name", "violations") for t, df in tables.items()])


# ------------------------------------------------------------------ gate

REPORT_SCHEMA = "check string, target string, value string, status string"


def _failed(wh: Warehouse, check: str, exc: Exception) -> DataFrame:
    log.warning("check %s failed to run: %s", check, exc)
    return wh.spark.createDataFrame([(check, "error", str(exc), "FAIL")], REPORT_SCHEMA)


def _count_rows(df: DataFrame, check: str, target: str, value: str, status=None) -> DataFrame:
    st = status if status is not None else F.when(F.col(value) > 0, "FAIL").otherwise("PASS")
    return df.select(F.lit(check).alias("check"), F.col(target).alias("target"),
                     F.col(value).cast("string").alias("value"), st.alias("status"))


def strict_checks(wh: Warehouse) -> dict[str, callable]:
    return {
        "layer_counts": lambda: layer_counts(wh).select(
            F.lit("layer_counts").alias("check"), F.concat_ws(".", "layer", "table_name").alias("target"),
            F.coalesce(F.col("rows").cast("string"), F.lit("MISSING")).alias("value"),
            F.when(F.col("status") == "MISSING", "FAIL").when(F.col("status") == "EMPTY", "WARN")
             .otherwise("PASS").alias("status")),
        "reconcile_counts": lambda: _count_rows(reconcile_counts(wh), "reconcile_counts", "staging_table", "gap",
                                                F.col("strict_status")),
        "orphan_keys": lambda: _count_rows(orphan_keys(wh), "orphan_keys", "relation", "orphans"),
        "unmapped_keys": lambda: _count_rows(unmapped_keys(wh), "unmapped_keys", "relation", "unmapped"),
        "duplicate_current": lambda: _count_rows(duplicate_current(wh), "duplicate_current", "table_name",
                                                 "duplicated_keys"),
        "null_percent": lambda: null_percent(wh).select(
            F.lit("null_percent").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("target"),
            F.col("null_pct").cast("string").alias("value"), "status"),
        "date_coverage": lambda: _count_rows(date_coverage(wh), "date_coverage", "fact", "outside",
                                             F.col("status")),
        "load_status_summary": lambda: read_ledger(wh).agg(F.count_if(F.col("status") == ERROR).alias("errors")).select(
            F.lit("load_status_summary").alias("check"), F.lit("ledger").alias("target"),
            F.col("errors").cast("string").alias("value"),
            F.when(F.col("errors") > 0, "FAIL").otherwise("PASS").alias("status")),
    }


def short_checks(wh: Warehouse) -> dict[str, callable]:
    return {
        "orphan_keys": lambda: _count_rows(orphan_keys(wh, SHORT_FOREIGN_KEYS), "orphan_keys", "relation",
                                           "orphans"),
        "unmapped_keys": lambda: _count_rows(unmapped_keys(wh, SHORT_STAGED_KEYS), "unmapped_keys", "relation",
                                             "unmapped"),
        "duplicate_current": lambda: _count_rows(duplicate_current(wh), "duplicate_current", "table_name",
                                                 "duplicated_keys"),
        "null_percent": lambda: null_percent(wh).select(
            F.lit("null_percent").alias("check"), F.concat_ws(".", "table_name", "column_name").alias("target"),
            F.col("null_pct").cast("string").alias("value"), "status"),
        "reconcile_counts": lambda: _count_rows(reconcile_counts(wh), "reconcile_counts", "staging_table", "gap",
                                                F.col("short_status")),
    }


def quality_gate(wh: Warehouse, suite: str = "strict", run_at: datetime | None = None
                 ) -> tuple[DataFrame, str, str]:
    """Run a suite, write its JSON report and return (report, verdict, report path).

    Each check runs on its own, so one that errors becomes a FAIL row and
    the others still report.
    """
    checks = strict_checks(wh) if suite == "strict" else short_checks(wh)

    def run_check(name: str, build) -> list[tuple]:
        # A check returns one row per checked item (a table, relation or column).
        try:
            return [tuple(r) for r in build().collect()]
        except Exception as exc:
            return [tuple(r) for r in _failed(wh, name, exc).collect()]

    # The checks only read the warehouse, so they run at the same time.
    results = run_all({name: (lambda n=name, bld=build: run_check(n, bld)) for name, build in checks.items()})
    rows = [row for name in checks for row in results[name]]
    report = wh.spark.createDataFrame(rows, REPORT_SCHEMA)
    verdict = "FAIL" if any(r[3] == "FAIL" for r in rows) else "PASS"
    path = f"{wh.root}/reports/quality_{suite}.json"
    items = [dict(zip(report.columns, row, strict=True)) for row in rows]
    wh.write_text(path, json.dumps({
        "suite": suite, "run_at": run_at.isoformat(sep=" ") if run_at else None, "verdict": verdict,
        "failures": [i for i in items if i["status"] == "FAIL"], "warnings": [i for i in items if i["status"] == "WARN"],
        "checks": items}, ensure_ascii=False, indent=1))
    return report, verdict, path


def table_inventory(wh: Warehouse) -> DataFrame:
    """Tables per layer with their column counts (storage partition columns of facts excluded)."""
    rows = []
    for layer, table in expected_tables():
        if wh.has(layer, table):
            cols = [c for c in wh.read(layer, table).columns if c != g.YEAR_PARTITION]
            rows.append((layer, table, len(cols)))
    return wh.spark.createDataFrame(rows, "layer string, table_name string, columns int").orderBy(
        "layer", "table_name")


__all__ = ["orphan_keys", "unmapped_keys", "duplicate_current", "null_percent", "reconcile_counts",
           "layer_counts", "date_coverage", "constraint_violations", "quality_gate", "table_inventory",
           "LEDGER_LAYER"]
