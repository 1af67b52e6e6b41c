"""Rows that arrive late, move between parents or lie on the edge of a bin."""

from __future__ import annotations

import datetime as dt

import pytest
from warestar.plans import silver
from warestar.streaming.ingest import start_ingest


def test_stream_reads_folder_tables_in_any_order_once_per_key(spark, scratch):
    days = [dt.datetime(2016, 6, 29), dt.datetime(2013, 1, 1), dt.datetime(2015, 3, 3)]
    for n, day in enumerate(days):  # newest first, and each key twice
        rows = spark.createDataFrame([(10 * n + k % 5, day) for k in range(10)], "invoiceid long, lasteditedwhen timestamp")
        rows.repartition(2).write.parquet(f"{scratch}/in/invoices.parquet" if n == 0 else f"{scratch}/in/invoices-{n}.parquet")
        query = start_ingest(spark, f"{scratch}/in", "invoices", rows.schema, f"{scratch}/out", f"{scratch}/state", files_per_trigger=1)
        assert query.awaitTermination(120)
        assert query.exception() is None
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.count() == stored.select("invoiceid").distinct().count() == 15


def test_a_line_moved_to_another_invoice_is_one_line(spark):
    early, late = dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 2)
    lines = spark.createDataFrame([(1, 10, early), (1, 11, late), (2, 10, early), (2, 99, late)], "invoicelineid long, invoiceid long, lasteditedwhen timestamp")
    invoices = spark.createDataFrame([(10,), (11,)], "invoiceid long")
    assert {tuple(r) for r in silver.loaded_lines(lines, invoices).collect()} == {(1, 11, late), (2, 10, early)}


@pytest.mark.parametrize("days, band", [(0, "days_0_30"), (30, "days_0_30"), (31, "days_31_60"), (90, "days_61_90"), (91, "over_90")])
def test_age_bands_include_both_ends(spark, days, band):
    newest = dt.date(2016, 5, 31)
    rows = spark.createDataFrame([(1, 1, newest - dt.timedelta(days), 5.0), (1, 2, newest, 0.0)],
                                 "customerid long, transactiontypeid int, transactiondate date, outstandingbalance double")
    customers = spark.createDataFrame([], "customerid long, customername string")
    row = silver.receivables_aging(rows, customers).first()
    assert row[band] == row.total == 5 and row.customername is None
