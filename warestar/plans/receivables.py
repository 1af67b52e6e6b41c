"""The receivables ledger over time and against the invoices it charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warestar.sources.tables import EXTRACT_COL, extract_times

MONEY = "decimal(28,2)"
CHARGE_TRANSACTION_TYPE = 1
#: Ledger rows that one task holds, so that its memory does not grow with the ledger.
ROWS_A_TASK = 250_000
MOVEMENTS = ("opening", "added", "changed", "removed", "closing")


def _movement(at: Column, **amounts: Column) -> Column:
    zero = F.lit(0).cast(MONEY)
    return F.struct(at.alias("at"), *[amounts.get(m, zero).cast(MONEY).alias(m) for m in MOVEMENTS])


def receivables_rollforward(extracts: DataFrame) -> DataFrame:
    """How each customer's open balance moved from one ledger extract to the next.

    A posting is a transaction of a customer. Each posting is compared with its own neighbours in time, so the
    ledger is shuffled once however many extracts there are, and a very large customer is spread over its postings.
    """
    times = extract_times(extracts)
    loads = extracts.sparkSession.createDataFrame(
        list(zip(times, [None, *times[:-1]], [*times[1:], None], strict=True)),
        f"{EXTRACT_COL} timestamp_ntz, _before timestamp_ntz, _after timestamp_ntz")
    posting = ["customertransactionid", "customerid"]
    tasks = extracts.count() // ROWS_A_TASK + 1
    balances = (extracts.select(*posting, EXTRACT_COL, "outstandingbalance").repartition(tasks, *posting)
                .groupBy(*posting, EXTRACT_COL)
                .agg(F.coalesce(F.sum("outstandingbalance"), F.lit(0)).cast(MONEY).alias("_new")))
    in_time = Window.partitionBy(*posting).orderBy(EXTRACT_COL)
    seen = (balances.withColumns({"_old": F.lag("_new").over(in_time), "_seen": F.lag(EXTRACT_COL).over(in_time),
                                  "_again": F.lead(EXTRACT_COL).over(in_time)})
            .join(loads, EXTRACT_COL))
    new, old = F.col("_new"), F.col("_old")
    here = (F.when(F.col("_seen") == F.col("_before"),
                   _movement(F.col(EXTRACT_COL), opening=old, changed=new - old, closing=new))
             .otherwise(_movement(F.col(EXTRACT_COL), added=new, closing=new)))
    gone = F.when(F.col("_after").isNotNull() & ~F.col("_again").eqNullSafe(F.col("_after")),
                  _movement(F.col("_after"), opening=new, removed=-new))
    moves = seen.select("customerid", F.explode(F.array_compact(F.array(here, gone))).alias("m"))
    return (moves.groupBy(F.col("m.at").alias(EXTRACT_COL), "customerid")
                 .agg(*[F.sum(f"m.{m}").cast(MONEY).alias(m) for m in MOVEMENTS]))


def invoice_ledger_mismatches(invoices: DataFrame, amounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Invoices that the ledger does not charge, charges differently, or names although they do not exist.

    ``amounts`` holds the invoiced amount per invoice id.
    """
    charge = F.col("transactiontypeid") == CHARGE_TRANSACTION_TYPE
    ledger = (transactions.where("invoiceid is not null").groupBy("invoiceid")
              .agg(F.coalesce(F.sum(F.when(charge, F.col("transactionamount"))), F.lit(0)).cast(MONEY).alias("charged"),
                   F.count_if(charge).alias("_charges")))
    known = invoices.select("invoiceid").distinct().withColumn("_known", F.lit(True))
    both = (known.join(amounts.select("invoiceid", "invoiceamount"), "invoiceid", "left")
                 .join(ledger, "invoiceid", "full_outer"))
    both = both.withColumns({"invoiced": F.coalesce("invoiceamount", F.lit(0)).cast(MONEY),
                             "charged": F.coalesce("charged", F.lit(0)).cast(MONEY)})
    status = (F.when(F.col("_known").isNull(), "unknown_invoice")
               .when(F.coalesce("_charges", F.lit(0)) == 0, "not_charged")
               .when(F.col("charged") != F.col("invoiced"), "amount_differs"))
    return (both.withColumn("status", status).where("status is not null")
                .select(F.col("invoiceid").cast("long"), "status", "invoiced", "charged",
                        (F.col("charged") - F.col("invoiced")).cast(MONEY).alias("difference")))
