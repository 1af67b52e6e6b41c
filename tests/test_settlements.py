"""Payments without an invoice pay the oldest dues first; made-up ledger rows with the results written out."""

from __future__ import annotations

from decimal import Decimal

from warestar.plans.settlements import payment_allocation

COLUMNS = ("customertransactionid long, customerid long, transactiontypeid int, invoiceid long, transactiondate string, "
           "transactionamount decimal(18,2)")


def test_payments_pay_the_oldest_dues_first(spark):
    rows = [
        (1, 7, 1, 100, "2015-01-02", 50), (2, 7, 1, 101, "2015-01-01", 30), (3, 7, 2, 101, "2015-01-03", -10),  # dues 20, then 50
        (4, 7, 2, None, "2015-01-04", -20), (5, 7, 2, None, "2015-01-05", -30), (6, 7, 2, None, "2015-01-06", -45),
        (7, 8, 2, None, "2015-01-01", -5),  # nothing is due
        (8, 9, 1, 102, "2015-01-01", 5), (9, 9, 2, None, "2015-01-01", 5),  # a refund pays nothing
    ]
    ledger = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows], COLUMNS)
    found = {(r.customertransactionid, r.invoiceid, r.customerid, int(r.amount)) for r in payment_allocation(ledger).collect()}
    assert found == {(4, 101, 7, 20), (5, 100, 7, 30), (6, 100, 7, 20), (6, None, 7, 25), (7, None, 8, 5)}
    assert payment_allocation(ledger.limit(0)).count() == 0
