"""Star joins and the dashboard slice.

A slice is an inclusive year range plus optional lists of customer
categories, sales territories and delivery methods. ``None`` or an empty list
means no filter; an active list matches exact text and rejects NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.operators.scd2 import current_rows
from warestar.plans.gold import YEAR_PARTITION


@dataclass(frozen=True)
class Slice:
    years: tuple[int, int] = (2013, 2016)
    categories: tuple[str, ...] | None = None
    territories: tuple[str, ...] | None = None
    delivery: tuple[str, ...] | None = None

    def member(self, col: str, values: tuple[str, ...] | None) -> Column | None:
        if not values:
            return None
        return F.col(col).isNotNull() & F.col(col).isin(list(values))

    def filters(self, include_delivery: bool) -> list[Column]:
        out = [self.member("category", self.categories), self.member("salesterritory", self.territories)]
        if include_delivery:
            out.append(self.member("delivery_method", self.delivery))
        return [c for c in out if c is not None]


FULL_SLICE = Slice()


def _fact_in_years(fact: DataFrame, s: Slice) -> DataFrame:
    """Restrict a fact to the slice's years on the stored columns.

    The date-key range (and, when stored, the year partition column) reach
    the Parquet scan, so other years are skipped before any join.
    """
    y0, y1 = s.years
    cond = F.col("datekey").between(y0 * 10000 + 101, y1 * 10000 + 1231)
    if YEAR_PARTITION in fact.columns:
        cond = F.col(YEAR_PARTITION).between(y0, y1) & cond
    return fact.filter(cond)


def _calendar(dimdate: DataFrame, s: Slice) -> DataFrame:
    y0, y1 = s.years
    return dimdate.filter(F.col("year").between(y0, y1)).select("datekey", "date", "year", "month")


def sales_star(s: Slice, factsales: DataFrame, dimdate: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales lines joined (inner) to calendar and current customer, location, product, employee.

    Lines with a NULL or unmatched key drop out, as in the dashboard's star.
    """
    f = _fact_in_years(factsales, s)
    cal = (_calendar(dimdate, s))
    cust = current_rows(dims["dimcustomer"]).select(
        "customerkey", F.col("customername").alias("customer"), "category")
    loc = (current_rows(dims["dimlocation"]).select("locationkey", "salesterritory", "country"))
    prod = current_rows(dims["dimproduct"]).select("productkey", F.col("stockitemname").alias("product"), "brand")
    emp = current_rows(dims["dimemployee"]).select(
        "employeekey", F.col("fullname").alias("salesperson"), "issalesperson")
    star = (f.join(cal, "datekey").join(loc, "locationkey").join(cust, "customerkey")
             .join(prod, "productkey").join(emp, "employeekey"))
    for cond in s.filters(include_delivery=False):
        star = star.filter(cond)
    return star.select(
        "saleskey", "invoiceid", "date", "year", "month", "customer", "category", "salesterritory",
        "country", "product", "brand", "salesperson", "issalesperson", "quantity", "extendedprice",
        "lineprofit", "customerkey", "productkey")


SALES_STAR_COLUMNS = ["saleskey", "invoiceid", "date", "year", "month", "customer", "category",
                      "salesterritory", "country", "product", "brand", "salesperson", "issalesperson",
                      "quantity", "extendedprice", "lineprofit"]


def invoice_star(s: Slice, factinvoices: DataFrame, dimdate: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Invoices joined (inner) to calendar, customer and location; delivery method and salesperson optional."""
    f = _fact_in_years(factinvoices, s)
    cal = (_calendar(dimdate, s))
    cust = current_rows(dims["dimcustomer"]).select(
        "customerkey", F.col("customername").alias("customer"), "category")
    loc = (current_rows(dims["dimlocation"]).select("locationkey", "salesterritory"))
    dm = (current_rows(dims["dimdeliverymethod"]).select(
        "deliverymethodkey", F.col("deliverymethodname").alias("delivery_method")))
    emp = current_rows(dims["dimemployee"]).select("employeekey", F.col("fullname").alias("salesperson"))
    star = (f.join(cal, "datekey").join(loc, "locationkey").join(cust, "customerkey")
             .join(dm, "deliverymethodkey", "left").join(emp, "employeekey", "left"))
    for cond in s.filters(include_delivery=True):
        star = star.filter(cond)
    return star.select(
        "invoiceid", "year", "month", "customer", "category", "salesterritory", "delivery_method",
        "salesperson", "invoiceamount", "paymentdelay_days", "outstandingbalance")
