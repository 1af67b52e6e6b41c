"""Which invoices customers have paid, and how much of the rest they are likely to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warestar.operators.sequence import ordered_prefix
from warestar.plans.receivables import CHARGE_TRANSACTION_TYPE, MONEY
from warestar.plans.silver import PAYMENT_TRANSACTION_TYPE

HORIZONS = (30, 60, 90)


def _dues_and_payments(transactions: DataFrame) -> DataFrame:
    """(customerid, is_payment, date, id, amount): what invoices are still due, and payments that name no invoice."""
    charge = F.col("transactiontypeid") == CHARGE_TRANSACTION_TYPE
    dues = (transactions.where(F.col("invoiceid").isNotNull() & F.col("transactiontypeid").isin(
                CHARGE_TRANSACTION_TYPE, PAYMENT_TRANSACTION_TYPE))
            .groupBy("customerid", F.col("invoiceid").alias("id"))
            .agg(F.min(F.when(charge, F.col("transactiondate"))).alias("date"), F.sum("transactionamount").alias("amount"),
                 F.count_if(charge).alias("charges"))
            .where("charges > 0 and amount > 0"))
    payments = transactions.where((F.col("transactiontypeid") == PAYMENT_TRANSACTION_TYPE) & F.isnull("invoiceid")
                                  & (F.col("transactionamount") < 0))
    return dues.select("customerid", F.lit(0).alias("is_payment"), "date", "id", F.col("amount").cast(MONEY)).union(
        payments.select("customerid", F.lit(1), "transactiondate", "customertransactionid", (-F.col("transactionamount")).cast(MONEY)))


def payment_allocation(transactions: DataFrame) -> DataFrame:
    """Payments that name no invoice, matched to the same customer's open invoices, oldest first.

    Laid end to end, a customer's dues and payments are two rows of stretches of money, and a payment pays the invoices
    whose stretches it overlaps. Wherever a stretch ends, the one of the other kind that lies there is the next to end,
    so it is found by its number: no customer, however large, is worked through in one task. What a payment has left when
    nothing is due any more is a row without an invoice.
    """
    entries = ordered_prefix(_dues_and_payments(transactions), [F.col(c) for c in ("is_payment", "customerid", "date", "id")],
                             {"upto": F.col("amount")})
    entries = entries.withColumn("before", F.col("upto") - F.col("amount"))
    customers = entries.groupBy("customerid").agg(
        F.min(F.when(F.col("is_payment") == 0, F.col("before"))).alias("first_due"),
        F.min(F.when(F.col("is_payment") == 1, F.col("before"))).alias("first_payment"),
        F.sum(F.when(F.col("is_payment") == 0, F.col("amount")).otherwise(0)).alias("all_due"))
    first = F.when(F.col("is_payment") == 1, F.col("first_payment")).otherwise(F.col("first_due"))
    stretches = entries.join(customers, "customerid").select(
        "customerid", "is_payment", "id", (F.col("before") - first).cast(MONEY).alias("start"),
        (F.col("upto") - first).cast(MONEY).alias("end"), F.col("all_due").cast(MONEY).alias("all_due"))
    ends = ordered_prefix(stretches, [F.col(c) for c in ("customerid", "end", "is_payment")],
                          {"payments": F.col("is_payment"), "dues": 1 - F.col("is_payment")})
    payments, dues = ends.where("is_payment = 1"), ends.where("is_payment = 0")

    def there(side: DataFrame, number: str) -> DataFrame:
        return side.select("customerid", F.col(number).alias("number"), F.col("id").alias("other"), F.col("start").alias("other_start"))

    paying = payments.withColumn("number", F.col("dues") + 1).join(there(dues, "dues"), ["customerid", "number"], "left").select(
        F.col("id").alias("customertransactionid"), F.col("other").alias("invoiceid"), "customerid", "start", "end",
        F.coalesce("other_start", "all_due").alias("other_start"))
    paid = dues.withColumn("number", F.col("payments") + 1).join(there(payments, "payments"), ["customerid", "number"]).select(
        F.col("other").alias("customertransactionid"), F.col("id").alias("invoiceid"), "customerid", "start", "end", "other_start")
    return paying.unionByName(paid).select(
        "customertransactionid", "invoiceid", "customerid",
        (F.col("end") - F.greatest("start", "other_start")).cast(MONEY).alias("amount")).where("amount > 0")


def collections_forecast(transactions: DataFrame) -> DataFrame:
    """Each customer's open balance and how much of it is likely to be paid within 30, 60 and 90 days.

    The share of charges that stay open for so many days is estimated from all charges, open ones included for as long
    as they have been open (Kaplan-Meier). That curve has one row per day of age, whatever the number of charges.
    """
    newest = transactions.select(F.max("transactiondate")).scalar()
    charges = transactions.where(F.col("transactiontypeid") == CHARGE_TRANSACTION_TYPE).select(
        "customerid", "outstandingbalance", F.col("finalizationdate").isNotNull().alias("settled"),
        F.greatest(F.lit(0), F.date_diff(F.coalesce("finalizationdate", newest), "transactiondate")).alias("age"))
    ages = charges.groupBy("age").agg(F.count("*").alias("n"), F.count_if("settled").alias("settled"))
    days = ages.agg(F.max("age").alias("last")).where("last is not null").select(
        F.explode(F.sequence(F.lit(0), F.col("last") + max(HORIZONS))).alias("age"))
    older = Window.orderBy(F.desc("age"))
    by_age = Window.orderBy("age")
    left = F.when(F.coalesce("settled", F.lit(0)) > 0, 1 - F.col("settled") / F.col("reached")).otherwise(1.0)
    curve = days.join(ages, "age", "left").withColumn("reached", F.sum("n").over(older)).withColumn(
        "open_share", F.product(left).over(by_age.rowsBetween(Window.unboundedPreceding, 0)))
    curve = curve.select("age", *[
        F.when(F.col("open_share") > 0, 1 - F.lead("open_share", n).over(by_age) / F.col("open_share")).otherwise(0.0).alias(f"paid_{n}")
        for n in HORIZONS])
    balances = charges.where("not settled").groupBy("customerid", "age").agg(F.sum("outstandingbalance").alias("balance"))
    return balances.join(curve, "age").groupBy("customerid").agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("open"),
        *[F.coalesce(F.sum(F.col("balance").cast("double") * F.col(f"paid_{n}")), F.lit(0.0)).alias(f"due_{n}") for n in HORIZONS])
