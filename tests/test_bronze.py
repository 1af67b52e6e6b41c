"""Incremental loads: repeatability, restarts, look-back; snapshot loads and the ledger."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from warestar.operators.changes import active_snapshot
from warestar.plans import bronze as b
from warestar.plans import pipeline as p
from warestar.plans.ledger import read_ledger, read_watermark
from warestar.plans.warehouse import Warehouse
from warestar.sources.tables import SPECS

INV = "invoiceid bigint, invoicedate date, lasteditedwhen timestamp_ntz"
LINES = "invoicelineid bigint, invoiceid bigint, extendedprice decimal(18,2), lasteditedwhen timestamp_ntz"


def made_up(spark):
    # Small made-up increments: invoice 3 arrives twice; invoice 4 lands late for its day.
    inv = spark.createDataFrame([
        (1, date(2016, 1, 1), datetime(2016, 1, 1, 9)), (2, date(2016, 1, 2), datetime(2016, 1, 2, 9)),
        (3, date(2016, 1, 3), datetime(2016, 1, 3, 9)), (3, date(2016, 1, 3), datetime(2016, 1, 3, 9)),
        (4, date(2016, 1, 2), datetime(2016, 1, 9, 9))], INV)
    lines = spark.createDataFrame([
        (10, 1, Decimal(5), datetime(2016, 1, 1, 9)), (20, 2, Decimal(7), datetime(2016, 1, 2, 9)),
        (30, 3, Decimal(1), datetime(2016, 1, 3, 9)), (30, 3, Decimal(1), datetime(2016, 1, 3, 9)),
        (40, 4, Decimal(2), datetime(2016, 1, 9, 9)), (99, 77, Decimal(3), datetime(2016, 1, 3, 9))], LINES)
    return inv, lines


def run(wh, inv, lines, cutoff, **kw):
    visible = F.col("lasteditedwhen") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    return b.apply_increment(wh, SPECS["invoices"], SPECS["invoicelines"], inv.filter(visible),
                             lines.filter(visible), run_at=cutoff, **kw)


def test_repeat_appends_nothing_and_dedupes(spark, scratch):
    wh = Warehouse(spark, scratch)
    inv, lines = made_up(spark)
    first = run(wh, inv, lines, datetime(2016, 1, 5))
    assert {r.table_name: r.rows_total for r in first} == {"invoices": 3, "invoicelines": 3}
    again = run(wh, inv, lines, datetime(2016, 1, 5, 1))
    assert {r.table_name: r.rows_total for r in again} == {"invoices": 0, "invoicelines": 0}
    assert b.read_log(wh, "invoices").count() == 3
    assert read_watermark(wh, "invoices") == date(2016, 1, 3)


def test_late_invoice_needs_lookback(spark, scratch):
    wh = Warehouse(spark, scratch)
    inv, lines = made_up(spark)
    run(wh, inv, lines, datetime(2016, 1, 5))
    missed = run(wh, inv, lines, datetime(2016, 1, 10))
    assert [r.rows_total for r in missed if r.table_name == "invoices"] == [0]
    caught = run(wh, inv, lines, datetime(2016, 1, 11), lookback_days=2)
    assert [r.rows_total for r in caught if r.table_name == "invoices"] == [1]
    assert b.read_log(wh, "invoicelines").select("invoicelineid").distinct().count() == 4


def test_restart_after_stop_matches_uninterrupted(spark, scratch):
    inv, lines = made_up(spark)
    cutoffs = (datetime(2016, 1, 2, 12), datetime(2016, 1, 4), datetime(2016, 2, 1))
    plain = Warehouse(spark, scratch + "/plain")
    for c in cutoffs:
        run(plain, inv, lines, c)
    stopped = Warehouse(spark, scratch + "/stopped")
    run(stopped, inv, lines, cutoffs[0])
    run(stopped, inv, lines, cutoffs[1], stop_after_invoices=True)
    for c in cutoffs[1:]:
        run(stopped, inv, lines, c)
    for table in ("invoices", "invoicelines"):
        a, c = b.read_log(plain, table), b.read_log(stopped, table)
        assert a.count() == c.count() == a.select(a.columns[0]).distinct().count()
    assert ledger_rows(plain) == ledger_rows(stopped)


def ledger_rows(wh):
    return sorted((r.table_name, r.rows_total, r.watermark_date, r.status) for r in read_ledger(wh).collect())


def test_snapshot_loads_and_no_change_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = SPECS["paymentmethods"]
    schema = "paymentmethodid int, paymentmethodname string"
    first = spark.createDataFrame([(1, "Cash"), (2, "Check")], schema)
    r1 = b.apply_snapshot(wh, spec, first, datetime(2016, 1, 1))
    r2 = b.apply_snapshot(wh, spec, first, datetime(2016, 1, 2))
    drift = spark.createDataFrame([(1, "Cash", "x"), (3, "EFT", "y")], schema + ", extra string")
    r3 = b.apply_snapshot(wh, spec, drift, datetime(2016, 1, 3))
    assert (r1.snapshot_id, r1.rows_inserted) == (1, 2)
    assert r2.snapshot_id is None and r2.rows_total == 2
    assert (r3.snapshot_id, r3.rows_inserted, r3.rows_deleted) == (2, 1, 1)
    assert "extra" not in b.read_log(wh, "paymentmethods").columns
    live = sorted(tuple(r) for r in b.live_rows(wh, spec).collect())
    assert live == [(1, "Cash"), (3, "EFT")]


def test_missing_column_becomes_null(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = SPECS["deliverymethods"]
    b.apply_snapshot(wh, spec, spark.createDataFrame([(1, "Post", 5)], "deliverymethodid int, "
                                                     "deliverymethodname string, lasteditedby bigint"),
                     datetime(2016, 1, 1))
    b.apply_snapshot(wh, spec, spark.createDataFrame([(1, "Post")], "deliverymethodid int, deliverymethodname string"),
                     datetime(2016, 1, 2))
    live = b.live_rows(wh, spec).first()
    assert live.lasteditedby is None


def test_reset_empties_increments_and_forgets_watermark(spark, scratch):
    wh = Warehouse(spark, scratch)
    p.warehouse_setup(wh)
    inv, lines = made_up(spark)
    run(wh, inv, lines, datetime(2016, 2, 1))
    for t in ("stg_fact_sales", "stg_fact_invoices"):
        wh.publish(spark.createDataFrame([(1,)], "x int"), "silver", t)
    counts = {t: (before, after) for t, before, after in p.incremental_reset(wh)}
    assert counts["invoices"] == (4, 0) and counts["invoicelines"] == (4, 0)
    assert read_watermark(wh, "invoices") == date(1900, 1, 1)
    again = run(wh, inv, lines, datetime(2016, 2, 2))
    assert [r.rows_total for r in again if r.table_name == "invoices"] == [4]


def test_kept_live_rows_equal_the_replayed_log(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = SPECS["deliverymethods"]
    schema = "deliverymethodid int, deliverymethodname string"
    days = [[(1, "Van"), (2, "Post")], [(1, "Van"), (2, "Mail"), (3, None)], [(2, "Mail")], [(2, "Mail"), (3, "Bike")], []]

    def same_as_replay() -> list[tuple]:
        live = sorted(map(tuple, b.live_state(wh, spec).collect()), key=str)
        assert live == sorted(map(tuple, active_snapshot(b.read_log(wh, spec.name), ["deliverymethodid"]).collect()), key=str)
        return sorted(r[:2] for r in live)

    for n, rows in enumerate(days, start=1):
        b.apply_snapshot(wh, spec, spark.createDataFrame(rows, schema), datetime(2016, 1, n))
        assert same_as_replay() == sorted(rows)
        if n == 3:  # a load that stopped after it wrote its changes
            change = spark.createDataFrame([(4, "Boat", 90, datetime(2016, 1, 3), "INSERT", "source")],
                                           b.read_log(wh, spec.name).select("deliverymethodid", "deliverymethodname", "_snapshot_id", "_loaded_at", "_change_op", "_source").schema)
            wh.append(change, "bronze", spec.name, partition_by=["_snapshot_id"])
            assert same_as_replay() == [(2, "Mail"), (4, "Boat")]


def test_a_load_reads_only_new_parts_of_the_change_log(spark, scratch):
    wh = Warehouse(spark, scratch)
    spec = SPECS["deliverymethods"]
    for n in range(1, 5):
        rows = spark.createDataFrame([(1, f"Van {n}")], "deliverymethodid int, deliverymethodname string")
        b.apply_snapshot(wh, spec, rows, datetime(2016, 1, n))
    plan = b.live_state(wh, spec)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_snapshot_id" in plan and "> 4)" in plan


def test_lines_edited_before_the_last_load_come_with_their_new_invoice(spark):
    lines = spark.createDataFrame([(1, 10, datetime(2015, 1, 1)), (2, 10, datetime(2015, 3, 1)), (3, 11, datetime(2015, 3, 1)),
                                   (4, 12, datetime(2015, 1, 1)), (None, 10, None)], "invoicelineid long, invoiceid long, lasteditedwhen timestamp_ntz")
    heads = spark.createDataFrame([(10,), (10,), (13,)], "invoiceid long")
    for since in (None, datetime(2015, 2, 1)):
        assert {r.invoicelineid for r in b.new_children(lines, heads, since).collect()} == {1, 2, None}


def test_lines_of_a_large_load_are_not_shuffled(spark, capsys):
    lines = spark.range(200000).selectExpr("id as invoicelineid", "id div 2 as invoiceid", "timestamp_ntz '2015-03-01' as lasteditedwhen")
    heads = spark.range(1, 100000).selectExpr("id as invoiceid", "repeat('x', 50) as comments")
    small = {c: "100000" for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    before = {c: spark.conf.get(c) for c in small}
    try:
        for c, value in small.items():
            spark.conf.set(c, value)
        for since in (None, datetime(2015, 2, 1)):
            children = b.new_children(lines, heads, since)
            children.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
            assert children.count() == 199998 and children.where("invoiceid = 0").isEmpty()
    finally:
        for c, value in before.items():
            spark.conf.set(c, value)


def test_tables_are_stored_compactly(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(100000).selectExpr("id", "sha2(cast(id div 3 as string), 256) as code")
    wh.publish(rows, "silver", "codes")
    wh.append(rows, "bronze", "codes")
    for layer in ("silver", "bronze"):
        files = wh.read(layer, "codes").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") or ".zstd." in f for f in files)
        assert wh.read(layer, "codes").count() == 100000
