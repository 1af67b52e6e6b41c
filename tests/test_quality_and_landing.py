"""Quality checks must fail on planted faults; extracts survive a CSV round trip."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from warestar.plans import pipeline as p
from warestar.plans import quality as q
from warestar.plans.facts import load_fact
from warestar.plans.warehouse import Warehouse
from warestar.sources import landing

T0 = datetime(2016, 5, 29, 2)


def small_warehouse(spark, root):
    """A made-up warehouse: two customers (one duplicated current row), facts with a bad key."""
    wh = Warehouse(spark, root)
    p.warehouse_setup(wh)
    dims = {
        "dimcustomer": [(1, 10, "A", "Shop", 1, T0, None), (2, 11, "B", None, 1, T0, None),
                        (3, 11, "B2", None, 1, T0, None)],
        "dimemployee": [(1, 5, "Pat", 1, 1, T0, None)],
        "dimlocation": [(1, 7, "City", "State", "Land", "Islands", 1, T0, None)],
        "dimproduct": [(1, 3, "Thing", None, 1, T0, None)],
        "dimdeliverymethod": [(1, 1, "Post", 1, T0, None)],
        "dimpaymentmethod": [(1, 1, "Cash", 1, T0, None)],
    }
    for table, rows in dims.items():
        schema = p.GOLD_SCHEMAS[table] + p.SCD_COLUMNS
        wh.publish(spark.createDataFrame(rows, schema), "gold", table)
    wh.publish(spark.createDataFrame([(20160101, date(2016, 1, 1), 2016, 1, 1)], p.DIMDATE_SCHEMA), "gold", "dimdate")
    sales = [(1, 100, 20160101, 1, 1, 1, 1, 2, Decimal(1), Decimal(0), Decimal(2), Decimal(1), 2016),
             (1, 100, 20160101, 1, 99, 1, 1, 2, Decimal(1), Decimal(0), Decimal(2), Decimal(1), 2016),
             (2, 100, 20170101, 1, None, 1, 1, 2, Decimal(1), Decimal(0), Decimal(2), Decimal(1), 2017)]
    wh.publish(spark.createDataFrame(sales, p.FACTSALES_SCHEMA), "gold", "factsales", partition_by=["invoice_year"])
    inv = [(100, 100, 20160101, 1, 1, 1, 1, 1, 3, Decimal(4), Decimal(0), 2016)]
    wh.publish(spark.createDataFrame(inv, p.FACTINVOICES_SCHEMA), "gold", "factinvoices",
               partition_by=["invoice_year"])
    stg = spark.createDataFrame([(1, 100, date(2016, 1, 1), 5, 5, 10, 3, 7, 1, 2, Decimal(1), Decimal(0),
                                  Decimal(2), Decimal(1)),
                                 (2, 100, date(2016, 1, 1), 5, 5, 12, 4, 7, 1, 2, Decimal(1), Decimal(0),
                                  Decimal(2), Decimal(1))],
                                "saleskey bigint, invoiceid bigint, invoicedate date, salespersonpersonid bigint, "
                                "accountspersonid bigint, customerid bigint, stockitemid bigint, deliverycityid bigint,"
                                " deliverymethodid int, quantity int, unitprice decimal(18,2), taxamount decimal(18,2),"
                                " extendedprice decimal(18,2), lineprofit decimal(18,2)")
    wh.publish(stg, "silver", "stg_fact_sales")
    amounts = [(100, Decimal("123456789.00"), Decimal(0))]  # one digit more than the fact holds
    wh.publish(spark.createDataFrame(amounts, "invoiceid bigint, invoiceamount decimal(28,2), "
                                              "outstandingbalance decimal(28,2)"), "silver", "stg_fact_invoices")
    return wh


def test_checks_find_planted_faults(spark, scratch):
    wh = small_warehouse(spark, scratch)
    orphans = {r.relation: r.orphans for r in q.orphan_keys(wh).collect()}
    assert orphans["factsales.customerkey"] == 1 and orphans["factsales.datekey"] == 1
    assert orphans["factinvoices.customerkey"] == 0
    unmapped = {r.relation: r.unmapped for r in q.unmapped_keys(wh, ("factsales.customerkey",
                                                                       "factsales.productkey")).collect()}
    assert unmapped == {"factsales.customerkey": 1, "factsales.productkey": 1}
    dups = {r.table_name: r.duplicated_keys for r in q.duplicate_current(wh).collect()}
    assert dups["dimcustomer"] == 1 and dups["dimproduct"] == 0
    cv = {(r.table_name, r.constraint_name): r.violations for r in q.constraint_violations(wh).collect()}
    assert cv[("factsales", "pk")] == 1 and cv[("dimcustomer", "one_current")] == 1
    assert cv[("factsales", "fk:customerkey")] == 1 and cv[("dimproduct", "pk")] == 0
    assert cv[("factinvoices", "range:invoiceamount")] == 1 and cv[("factsales", "range:unitprice")] == 0
    cov = {r.fact: (r.outside, r.status) for r in q.date_coverage(wh).collect()}
    assert cov["factsales"] == (1, "FAIL") and cov["factinvoices"] == (0, "PASS")
    layers = {(r.layer, r.table_name): r.status for r in q.layer_counts(wh).collect()}
    assert layers[("bronze", "invoices")] == "MISSING" and layers[("bronze", "load_ledger")] == "OK"


def test_a_rejected_version_leaves_the_published_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    p.warehouse_setup(wh)
    schema = p.GOLD_SCHEMAS["dimproduct"] + p.SCD_COLUMNS
    spec = next(d for d in p.g.DIMENSIONS if d.table == "dimproduct")

    def publish(rows):
        wh.publish(spark.createDataFrame(rows, schema), "gold", "dimproduct",
                   check=lambda df: q.require(q.dimension_constraints(spec, df), "dimproduct"))

    good = (1, 3, "Thing", None, 1, T0, None)
    publish([good])
    faults = {"pk": (1, 4, "Other", None, 1, T0, None), "one_current": (2, 3, "Thing", None, 2, T0, None),
              "not_null:version": (2, 4, "Other", None, None, T0, None),
              "length:brand": (2, 4, "Other", "x" * 256, 1, T0, None)}
    for name, bad in faults.items():
        with pytest.raises(q.ConstraintError, match=name):
            publish([good, bad])
        assert [tuple(r) for r in wh.read("gold", "dimproduct").collect()] == [good]


def test_written_facts_are_sorted_by_day_within_a_year(spark, scratch):
    wh = Warehouse(spark, scratch)
    days = [(20150101 + n * 7919 % 97 + 10000 * (n % 2),) for n in range(200)]
    facts = p.g.with_year_partition(spark.createDataFrame(days, "datekey int").coalesce(1))
    path = wh.publish(facts, "gold", "f", partition_by=["invoice_year"], sort_within=["datekey"])
    for year in (2015, 2016):
        stored = [r[0] for r in spark.read.parquet(f"{path}/invoice_year={year}").collect()]
        assert stored == sorted(stored) and len(stored) == 100


def test_null_percent_threshold_and_missing_column(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name, nulls in (("five", 5), ("six", 6)):
        rows = [(None if i < nulls else i,) for i in range(100)]
        wh.publish(spark.createDataFrame(rows, "k int"), "gold", name)
    got = {(r.table_name, r.column_name): r.status for r in
           q.null_percent(wh, columns={"five": "k", "six": "k"}).collect()}
    assert got == {("five", "k"): "PASS", ("six", "k"): "FAIL"}
    missing = q.null_percent(wh, columns={"five": "nope"}).first()
    assert missing.status == "FAIL"


def test_gate_reports_errors_as_failures(spark, scratch):
    wh = Warehouse(spark, scratch)
    p.warehouse_setup(wh)
    report, verdict, path = q.quality_gate(wh, "short")
    assert verdict == "FAIL"
    assert report.filter(F.col("status") == "FAIL").count() >= 1
    stored = json.loads(wh.read_text(path))
    assert stored["verdict"] == "FAIL" and stored["suite"] == "short"
    assert [tuple(c.values()) for c in stored["checks"]] == [tuple(r) for r in report.collect()]
    assert stored["failures"] == [c for c in stored["checks"] if c["status"] == "FAIL"]


def test_csv_round_trip_is_lossless(spark, scratch):
    # Made-up awkward values for the round trip.
    rows = [(1, "NA", "", Decimal("1.50"), date(2016, 1, 2), datetime(2016, 1, 2, 3, 4, 5, 678901)),
            (2, None, " padded\t", None, None, None),
            (3, 'quote " and, comma', "line\nbreak", Decimal("-0.01"), date(2013, 1, 1), datetime(2013, 1, 1)),
            (4, " nbsp ", "Ελληνικά 中文", Decimal("0.00"), None, None),
            (4, " nbsp ", "Ελληνικά 中文", Decimal("0.00"), None, None)]
    schema = "id bigint, a string, b string, m decimal(18,2), d date, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    wh = Warehouse(spark, scratch)
    landing.csv_land(wh, df, scratch + "/things")
    back = landing.csv_load(spark, wh, scratch + "/things")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert landing.csv_load(spark, wh, scratch + "/absent") is None


def test_landed_source_tables_read_back_exactly(spark, scratch, data_root):
    from warestar.sources.tables import SOURCE_TABLES, Sources
    src = Sources(spark, f"{data_root}/odd")
    tables = {t.name: src[t.name] for t in SOURCE_TABLES if t.name in ("customers", "invoices", "stockitems")}
    landed = dict((n, (r, c)) for n, r, c in landing.land_sources(spark, tables, scratch))
    wh = Warehouse(spark, scratch)
    for name, df in tables.items():
        back = landing.csv_load(spark, wh, f"{scratch}/{name}")
        assert landed[name] == (df.count(), len(df.columns))
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_jdbc_range_split_options():
    from warestar.sources.jdbc import RangeSplit, partition_options
    opts = partition_options(RangeSplit("invoiceid", 16), 1, 70_510)
    assert opts == {"partitionColumn": "invoiceid", "lowerBound": "1", "upperBound": "70511",
                    "numPartitions": "16"}
    # Fewer distinct key values than ranges: one range per value at most.
    assert partition_options(RangeSplit("paymentmethodid", 16), 1, 4)["numPartitions"] == "4"


def test_a_first_fact_load_writes_its_rows_once_and_checks_them(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    p.warehouse_setup(wh)
    wh.publish(spark.sql("select 20150101 + cast(id as int) as datekey, date_add(date '2015-01-01', cast(id as int)) as date, 2015 as year, "
                         "1 as month, cast(id as int) + 1 as day from range(20)"), "gold", "dimdate")
    none = ", ".join(f"cast(null as bigint) as {c}" for c in ("employeekey", "customerkey", "productkey", "locationkey", "salespersonpersonid",
                                                              "stockitemid", "deliverycityid"))
    money = ", ".join(f"cast(id as decimal(18,2)) as {c}" for c in ("unitprice", "taxamount", "extendedprice", "lineprofit"))
    keyed = spark.sql(f"select id as saleskey, id as invoiceid, 20150101 + cast(id % 20 as int) as datekey, {none}, 7L as customerid, 1 as quantity, {money} "
                      "from range(100)")
    copies = []
    monkeypatch.setattr("warestar.plans.facts.written", lambda rows, name: copies.append(name) or rows)
    with pytest.raises(q.ConstraintError, match="pk"):
        load_fact(wh, "factsales", keyed.union(keyed.limit(1)), p.g.fact_sales)
    assert wh.read("gold", "factsales").isEmpty()
    seen = []
    monkeypatch.setattr("warestar.plans.facts.log.warning", lambda *found: seen.append(found[1:]))
    assert list(load_fact(wh, "factsales", keyed, p.g.fact_sales)) == [2015]
    assert wh.read("gold", "factsales").count() == 100 and seen == [("factsales", "customerid", 100)] and not copies
