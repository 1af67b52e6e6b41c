"""Invoice totals with every subtotal, for drilling down without the fact."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The steps by which each side of the cube is drilled down.
DRILLS = (((), ("year",), ("year", "month")), ((), ("category",), ("category", "customer")),
          ((), ("salesterritory",)), ((), ("delivery_method",)))
LEVELS = ("year", "month", "category", "customer", "salesterritory", "delivery_method")


def invoice_cube(star: DataFrame) -> DataFrame:
    """Invoices, invoiced and outstanding amounts for every combination of drill steps.

    `levels` names the columns of a combination, which tells a subtotal from a value that is NULL. Invoices are summed
    at the finest grain first, so only those sums are repeated for the combinations.
    """
    finest = star.groupBy(*LEVELS).agg(F.count("*").alias("invoices"), F.sum("invoiceamount").alias("invoiced"),
                                       F.sum("outstandingbalance").alias("outstanding"))
    combinations = [[F.col(c) for step in steps for c in step] for steps in product(*DRILLS)]
    levels = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in LEVELS])

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)

    return finest.groupingSets(combinations, *LEVELS).agg(
        levels.alias("levels"), F.sum("invoices").alias("invoices"), total("invoiced"), total("outstanding")).select(
        "levels", *LEVELS, "invoices", "invoiced", "outstanding")
