"""Silver layer: cleaned staging tables built from the live bronze rows.

Dimension staging reads the live rows of one snapshot (the newest extract);
fact staging reads the loaded increments. Each function is a pure
``DataFrame -> DataFrame`` transform; :func:`dimension_staging` assembles those of the dimensions.
Exact copies of a staged row are dropped. A key that repeats with different
values stays, so that the dimension load can reject it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.functions.text import clean_str
from warestar.operators.changes import latest_per_key

# Column of the country name: misspelt at source, correct in some copies.
COUNTRY_NAME_COLUMNS = ("ountryname", "countryname")


def stg_employees(people: DataFrame) -> DataFrame:
    """Every person of the extract: cleaned full name and the salesperson flag."""
    return people.select(F.col("personid").cast("long"), clean_str("fullname").alias("fullname"),
                         F.col("issalesperson").cast("int")).distinct()


def stg_customers(customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Customers with their category name looked up (NULL when unknown)."""
    cats = (categories.select(
        F.col("customercategoryid").alias("_catid"),
        clean_str("customercategoryname").alias("category")).dropDuplicates(["_catid"]))
    cust = customers.select("customerid", "customername", "customercategoryid", "deliverycityid").distinct()
    return (cust.join(cats, cust["customercategoryid"] == cats["_catid"], "left")
                .select(F.col("customerid").cast("long"), clean_str("customername").alias("customername"),
                        "category", F.col("deliverycityid").cast("long")))


def country_name_column(countries: DataFrame) -> str:
    for c in COUNTRY_NAME_COLUMNS:
        if c in countries.columns:
            return c
    raise ValueError("countries has neither ountryname nor countryname")


def stg_locations(cities: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Each city flattened with its state, country and sales territory."""
    name_col = country_name_column(countries)
    st = (states.select(
        F.col("stateprovinceid").alias("_stateid"), F.col("countryid").alias("_countryid"),
        clean_str("stateprovincename").alias("state"),
        clean_str("salesterritory").alias("salesterritory")).dropDuplicates(["_stateid"]))
    co = (countries.select(
        F.col("countryid").alias("_cid"), clean_str(name_col).alias("country")).dropDuplicates(["_cid"]))
    city = cities.select("cityid", "cityname", "stateprovinceid").distinct()
    return (city.join(st, city["stateprovinceid"] == st["_stateid"], "left")
                .join(co, F.col("_countryid") == co["_cid"], "left")
                .select(F.col("cityid").cast("long").alias("locationid"),
                        clean_str("cityname").alias("city"), "state", "country", "salesterritory"))


def stg_products(stockitems: DataFrame) -> DataFrame:
    """Products with cleaned name and brand (a blank brand becomes NULL)."""
    return stockitems.select(F.col("stockitemid").cast("long"), clean_str("stockitemname").alias("stockitemname"),
                             clean_str("brand").alias("brand")).distinct()


def stg_lookup(spark: SparkSession, df: DataFrame | None, key: str, name: str) -> DataFrame:
    """Id and cleaned name of a small lookup table; empty when the source is missing."""
    if df is None:
        return spark.createDataFrame([], f"{key} int, {name} string")
    return df.select(F.col(key).cast("int"), clean_str(name).alias(name)).distinct()


def loaded_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice id: its latest edit."""
    return latest_per_key(invoices, ["invoiceid"], "lasteditedwhen")


def loaded_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per line id (latest edit) among lines whose invoice exists."""
    return latest_per_key(lines.join(invoices.select("invoiceid"), "invoiceid", "left_semi"),
                          ["invoicelineid"], "lasteditedwhen", among=lines).select(*lines.columns)


def with_delivery_city(heads: DataFrame, customers_live: DataFrame) -> DataFrame:
    """Invoices with their customer's delivery city (NULL when unknown)."""
    cities = customers_live.select(F.col("customerid").alias("_cust"), F.col("deliverycityid").cast("long")
                                   .alias("deliverycityid")).dropDuplicates(["_cust"])
    return heads.join(cities, heads["customerid"] == cities["_cust"], "left").drop("_cust")


SALES_COLUMNS = ["saleskey", "invoiceid", "invoicedate", "salespersonpersonid", "accountspersonid",
                 "customerid", "stockitemid", "deliverycityid", "deliverymethodid", "quantity",
                 "unitprice", "taxamount", "extendedprice", "lineprofit"]


def stg_fact_sales(lines: DataFrame, invoices: DataFrame, customers_live: DataFrame) -> DataFrame:
    """Loaded lines joined to their header and to the customer's delivery city.

    ``lines`` and ``invoices`` are the raw increments; they are deduplicated
    here. The city is looked up for each invoice, not for each of its lines, and
    the lines meet their invoices once: that join also drops lines without one,
    before the latest edit of each line is taken. Measures keep their NULLs.
    """
    heads = loaded_invoices(invoices.select(
        "invoiceid", "invoicedate", "salespersonpersonid", "accountspersonid", "customerid",
        F.col("deliverymethodid").cast("int").alias("deliverymethodid"), "lasteditedwhen")).drop("lasteditedwhen")
    ln = lines.select("invoicelineid", "invoiceid", "stockitemid", "quantity", "unitprice", "taxamount",
                      "extendedprice", "lineprofit", "lasteditedwhen")
    joined = latest_per_key(ln.join(with_delivery_city(heads, customers_live), "invoiceid"), ["invoicelineid"], "lasteditedwhen", among=lines)
    return joined.select(
        F.col("invoicelineid").cast("long").alias("saleskey"), F.col("invoiceid").cast("long"),
        "invoicedate", F.col("salespersonpersonid").cast("long"), F.col("accountspersonid").cast("long"),
        F.col("customerid").cast("long"), F.col("stockitemid").cast("long"), "deliverycityid",
        "deliverymethodid", F.col("quantity").cast("int"),
        *[F.col(c).cast("decimal(18,2)") for c in ("unitprice", "taxamount", "extendedprice", "lineprofit")])


def invoice_amounts(sales_stage: DataFrame) -> DataFrame:
    """Sum of extended prices per invoice (NULL prices ignored, 0 when all NULL)."""
    return (sales_stage.groupBy("invoiceid")
                       .agg(F.coalesce(F.sum("extendedprice"), F.lit(0)).cast("decimal(28,2)")
                            .alias("invoiceamount")))


AGE_BANDS = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "over_90": (91, None)}


def receivables_aging(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Open invoice charges per customer by age in days at the newest transaction date.

    ``customers`` are staged customers; one that is not there keeps its balances under a NULL name.
    """
    newest = transactions.select(F.max("transactiondate")).scalar()
    charges = transactions.where("transactiontypeid = 1 and outstandingbalance <> 0").withColumn(
        "age", F.date_diff(newest, F.col("transactiondate")))
    balance = F.col("outstandingbalance")

    def band(low: int, high: int | None):
        inside = F.col("age") >= low if high is None else F.col("age").between(low, high)
        return F.sum(F.when(inside, balance).otherwise(0)).cast("decimal(28,2)")

    ages = charges.groupBy("customerid").agg(*[band(*days).alias(name) for name, days in AGE_BANDS.items()],
                                             F.sum(balance).cast("decimal(28,2)").alias("total"))
    return ages.join(customers.select("customerid", "customername"), "customerid", "left").select(
        "customerid", "customername", *AGE_BANDS, "total")


def payment_method_mix(transactions: DataFrame, methods: DataFrame) -> DataFrame:
    """Amount received per year and payment method, with its share of the year's total; refunds reduce it.

    Payments without a method, or with an unknown one, are rows of their own with a NULL name.
    """
    received = transactions.where("transactiontypeid = 2").groupBy(
        F.year("transactiondate").alias("year"), "paymentmethodid").agg(
        (-F.sum("transactionamount")).cast("decimal(28,2)").alias("received"))
    years = received.groupBy("year").agg(F.sum("received").cast("decimal(28,2)").alias("year_total"))
    share = F.when(F.col("year_total") == 0, F.lit(0.0)).otherwise(
        F.col("received").cast("double") / F.col("year_total").cast("double") * 100)
    names = methods.select("paymentmethodid", F.col("paymentmethodname").alias("payment_method"))
    return received.join(years, "year").join(names, "paymentmethodid", "left").select(
        "year", "paymentmethodid", "payment_method", "received", "year_total", share.alias("share_pct"))


def transaction_rollup(transactions: DataFrame) -> DataFrame:
    """Per non-NULL invoice id: summed balance, latest finalization, first transaction."""
    return (transactions.filter(F.col("invoiceid").isNotNull())
            .groupBy(F.col("invoiceid").cast("long").alias("invoiceid"))
            .agg(F.coalesce(F.sum("outstandingbalance"), F.lit(0)).cast("decimal(28,2)").alias("outstandingbalance"),
                 F.max("finalizationdate").alias("last_finalization"),
                 F.min("transactiondate").alias("first_transaction")))


def stg_fact_invoices(invoices: DataFrame, customers_live: DataFrame, sales_stage: DataFrame,
                      transactions: DataFrame | None) -> DataFrame:
    """Loaded invoices with amount, payment delay (days to the latest settlement) and balance.

    Unsettled invoices get delay 0 and no receivables a balance of 0; the
    amount stays NULL for an invoice without loaded lines.
    """
    heads = loaded_invoices(invoices.select(
        "invoiceid", "invoicedate", "salespersonpersonid", "accountspersonid", "customerid", "deliverymethodid",
        "lasteditedwhen"))
    amounts = invoice_amounts(sales_stage)
    out = with_delivery_city(heads, customers_live).join(amounts, "invoiceid", "left")
    if transactions is not None:
        out = out.join(transaction_rollup(transactions), "invoiceid", "left")
    else:
        out = out.withColumns({"outstandingbalance": F.lit(None).cast("decimal(28,2)"),
                               "last_finalization": F.lit(None).cast("date")})
    return out.select(
        F.col("invoiceid").cast("long"), "invoicedate", F.col("salespersonpersonid").cast("long"),
        F.col("accountspersonid").cast("long"), F.col("customerid").cast("long"), "deliverycityid",
        F.col("deliverymethodid").cast("int"), F.col("invoiceamount").cast("decimal(28,2)"),
        F.coalesce(F.datediff("last_finalization", "invoicedate"), F.lit(0)).cast("int").alias("paymentdelay_days"),
        F.coalesce(F.col("outstandingbalance"), F.lit(0)).cast("decimal(28,2)").alias("outstandingbalance"))


# Transaction type of a customer payment in the receivables ledger.
PAYMENT_TRANSACTION_TYPE = 2


def stg_payments(transactions: DataFrame) -> DataFrame:
    """Customer payments of the receivables ledger, one row per transaction (its latest edit).

    Payments are negative ledger amounts; ``amount_paid`` is the amount
    received (a reversed payment shows as a negative amount paid).
    """
    pay = transactions.filter(F.col("transactiontypeid") == PAYMENT_TRANSACTION_TYPE).select(
        "customertransactionid", "customerid", "paymentmethodid", "invoiceid", "transactiondate",
        "transactionamount", "lasteditedwhen")
    pay = latest_per_key(pay, ["customertransactionid"], "lasteditedwhen")
    return pay.select(
        F.col("customertransactionid").cast("long"), F.col("customerid").cast("long"),
        F.col("paymentmethodid").cast("int"), F.col("invoiceid").cast("long"), "transactiondate",
        (-F.col("transactionamount")).cast("decimal(18,2)").alias("amount_paid"))


DIMENSION_STAGING = ("stg_employees", "stg_customers", "stg_locations", "stg_products",
                     "stg_delivery_methods", "stg_payment_methods")
FACT_STAGING = ("stg_fact_sales", "stg_fact_invoices")
STAGING_TABLES = DIMENSION_STAGING + FACT_STAGING


def dimension_staging(spark: SparkSession, live: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """The six dimension staging tables from live snapshot rows."""
    return {
        "stg_employees": stg_employees(live["people"]),
        "stg_customers": stg_customers(live["customers"], live["customercategories"]),
        "stg_locations": stg_locations(live["cities"], live["stateprovinces"], live["countries"]),
        "stg_products": stg_products(live["stockitems"]),
        "stg_delivery_methods": stg_lookup(spark, live.get("deliverymethods"), "deliverymethodid", "deliverymethodname"),
        "stg_payment_methods": stg_lookup(spark, live.get("paymentmethods"), "paymentmethodid", "paymentmethodname"),
    }
