"""The dimensions load from their own source tables alone."""

from __future__ import annotations

from warestar.jobs import loading

FIRST, SECOND = "timestamp_ntz'2016-05-30 02:00:00'", "timestamp_ntz'2016-05-31 02:00:00'"
TABLES = {
    "countries": "select 1 countryid, 'Norland' ountryname",
    "stateprovinces": "select 1 stateprovinceid, 1 countryid, 'North' stateprovincename, 'Islands' salesterritory",
    "cities": "select 1L cityid, 'Port' cityname, 1 stateprovinceid",
    "customercategories": "select 1 customercategoryid, 'Agent' customercategoryname",
    "deliverymethods": "select 1 deliverymethodid, 'Post' deliverymethodname",
    "paymentmethods": "select 1 paymentmethodid, 'Cash' paymentmethodname",
    "people": f"select * from values (1L, 'Ann', 1, {FIRST}), (1L, 'Anna', 1, {SECOND}) t(personid, fullname, issalesperson, extractedat)",
    "stockitems": f"select * from values (1L, 'Cup', 'A', {FIRST}), (1L, 'Cup', 'A', {SECOND}), (2L, 'Jug', 'A', {SECOND}) "
                  "t(stockitemid, stockitemname, brand, extractedat)",
    "customers": f"select * from values (1L, 'Shop', 1, 1L, {FIRST}), (1L, 'Shop', 1, 1L, {SECOND}) "
                 "t(customerid, customername, customercategoryid, deliverycityid, extractedat)",
}


def test_dimensions_load_without_invoices_and_receivables(spark, scratch):
    for table, rows in TABLES.items():
        spark.sql(rows).write.parquet(f"{scratch}/{table}.parquet")
    assert {tuple(r) for r in loading.gold_dimension_load(spark, scratch).collect()} == {
        ("dimemployee", 2, 1), ("dimcustomer", 1, 1), ("dimlocation", 1, 1), ("dimproduct", 2, 2),
        ("dimdeliverymethod", 1, 1), ("dimpaymentmethod", 1, 1)}
