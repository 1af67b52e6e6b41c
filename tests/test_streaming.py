"""Streaming ingestion survives a restart; daily revenue lateness is batch-independent."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from warestar.streaming import ingest as ing
from warestar.streaming import revenue as rev

INV = "invoiceid bigint, invoicedate date, lasteditedwhen timestamp_ntz"
LINES = "invoicelineid bigint, invoiceid bigint, extendedprice decimal(18,2), lasteditedwhen timestamp_ntz"


def drop_files(spark, folder, table, batches, schema, start=0):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/tmp-{table}-{i}")
        # Move the single part file into the source folder under the table's drop name.
        fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        src_dir = fs.Path(f"{folder}/tmp-{table}-{i}")
        system = src_dir.getFileSystem(conf)
        part = [s.getPath() for s in system.listStatus(src_dir) if s.getPath().getName().startswith("part-")][0]
        system.rename(part, fs.Path(f"{folder}/{table}-{i:03d}.parquet"))


def test_ingest_restart_keeps_each_key_once(spark, scratch):
    src = scratch + "/source"
    # Made-up invoice drops; invoice 2 arrives again in the second drop.
    b1 = [(1, date(2016, 1, 1), datetime(2016, 1, 1, 9)), (2, date(2016, 1, 1), datetime(2016, 1, 1, 10))]
    b2 = [(2, date(2016, 1, 1), datetime(2016, 1, 1, 10)), (3, date(2016, 1, 2), datetime(2016, 1, 2, 9))]
    b3 = [(4, date(2016, 1, 3), datetime(2016, 1, 3, 9))]
    schema = spark.createDataFrame([], INV).schema
    drop_files(spark, src, "invoices", [b1, b2], INV)
    out, ck = scratch + "/bronze", scratch + "/ck"
    ing.start_ingest(spark, src, "invoices", schema, out, ck, files_per_trigger=1).awaitTermination()
    drop_files(spark, src, "invoices", [b3], INV, start=2)
    ing.start_ingest(spark, src, "invoices", schema, out, ck, files_per_trigger=1).awaitTermination()
    stored = spark.read.parquet(out)
    assert sorted(r.invoiceid for r in stored.collect()) == [1, 2, 3, 4]
    summary = ing.ingest_summary(spark, {"invoices": out}).first()
    assert summary.rows == 4 and summary.max_edited == datetime(2016, 1, 3, 9)


def test_daily_revenue_lateness(spark, scratch):
    src = scratch + "/source"
    invoices = spark.createDataFrame([(1, date(2016, 1, 1), datetime(2016, 1, 1, 9)),
                                      (2, date(2016, 1, 2), datetime(2016, 1, 2, 9))], INV)
    # Line 12 arrives exactly at the lateness bound (day + 8 at 00:00); line 13 just before it.
    b1 = [(11, 1, Decimal("5.00"), datetime(2016, 1, 1, 9)), (21, 2, Decimal("1.00"), datetime(2016, 1, 2, 9))]
    b2 = [(13, 1, Decimal("2.00"), datetime(2016, 1, 8, 23, 59)), (12, 1, Decimal("7.00"), datetime(2016, 1, 9)),
          (11, 1, Decimal("5.00"), datetime(2016, 1, 1, 9)), (99, 42, Decimal("3.00"), datetime(2016, 1, 9))]
    drop_files(spark, src, "invoicelines", [b1, b2], LINES)
    schema = spark.createDataFrame([], LINES).schema
    lines = ing.source_stream(spark, src, "invoicelines", schema, files_per_trigger=1)
    rev.start_daily_revenue(spark, lines, invoices, scratch + "/partials", scratch + "/ck").awaitTermination()
    got = {r.invoicedate: (r.revenue, r.lines, r.late_lines, r.final)
           for r in rev.daily_revenue(spark, scratch + "/partials").collect()}
    assert got[date(2016, 1, 1)] == (Decimal("7.00"), 2, 1, True)
    assert got[date(2016, 1, 2)] == (Decimal("1.00"), 1, 0, False)


def test_lines_wait_for_their_invoice_and_finished_days_are_emitted(spark, scratch):
    """Made-up drops, each taken by a stream that starts anew on the same folders."""
    src = scratch + "/source"
    schemas = {"invoices": spark.createDataFrame([], INV).schema, "invoicelines": spark.createDataFrame([], LINES).schema}

    def run() -> dict:
        lines, invoices = (ing.source_stream(spark, src, t, schemas[t]) for t in ("invoicelines", "invoices"))
        rev.start_daily_revenue(spark, lines, invoices, scratch + "/partials", scratch + "/ck", scratch + "/finished").awaitTermination()
        return {r.invoicedate: (r.revenue, r.lines, r.late_lines) for r in rev.finished_days(spark, scratch + "/finished").collect()}

    first, second, last = date(2016, 1, 1), date(2016, 1, 2), date(2016, 2, 1)
    drop_files(spark, src, "invoices", [[(1, first, datetime(2016, 1, 1, 9))]], INV)
    drop_files(spark, src, "invoicelines", [[(11, 1, Decimal("5.00"), datetime(2016, 1, 1, 9)), (21, 2, Decimal("3.00"), datetime(2016, 1, 2, 9))]], LINES)
    assert run() == {}
    # A newer day ends the first one. Line 21 still has no invoice.
    drop_files(spark, src, "invoices", [[(3, last, datetime(2016, 2, 1, 9))]], INV, start=1)
    drop_files(spark, src, "invoicelines", [[(31, 3, Decimal("1.00"), datetime(2016, 2, 1, 9)), (11, 1, Decimal("5.00"), datetime(2016, 1, 1, 9))]], LINES, start=1)
    assert run() == {first: (Decimal("5.00"), 1, 0)}
    # The invoice of line 21, and a late line of the first day.
    drop_files(spark, src, "invoices", [[(2, second, datetime(2016, 1, 2, 9))]], INV, start=2)
    drop_files(spark, src, "invoicelines", [[(12, 1, Decimal("9.00"), datetime(2016, 2, 2))]], LINES, start=2)
    assert run() == {first: (Decimal("5.00"), 1, 1), second: (Decimal("3.00"), 1, 0)}
    assert rev.daily_revenue(spark, scratch + "/partials").count() == 3
