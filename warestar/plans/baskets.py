"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.session import new_run_dir


def products_bought_together(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products that share an invoice, with how many do and how that compares with chance.

    A lift above 1 means more often than if both were bought independently. Lines without a positive quantity, such as
    those of credit notes, do not count. An invoice has few lines, so its pairs are few as well; they are counted
    before they are shuffled, which spreads a product that nearly every invoice has.
    """
    spark = sales.sparkSession
    path = new_run_dir(spark, "baskets")
    sales.where("quantity > 0 and stockitemid is not null").select("invoiceid", "stockitemid").distinct().write.parquet(path)
    baskets = spark.read.schema("invoiceid long, stockitemid long").parquet(path)
    one = baskets.withColumnRenamed("stockitemid", "stockitemid_a")
    two = baskets.withColumnRenamed("stockitemid", "stockitemid_b")
    pairs = one.join(two, "invoiceid").where("stockitemid_a < stockitemid_b").groupBy("stockitemid_a", "stockitemid_b").agg(
        F.count("*").alias("together"))
    bought = baskets.groupBy("stockitemid").agg(F.count("*").alias("n")).join(
        products.select("stockitemid", F.col("stockitemname").alias("product")), "stockitemid", "left")
    for side in "ab":
        pairs = pairs.join(bought.select(*[F.col(c).alias(f"{c}_{side}") for c in bought.columns]), f"stockitemid_{side}")
    everyone = baskets.select(F.count_distinct("invoiceid")).scalar()
    lift = F.col("together").cast("double") * everyone / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("stockitemid_a", "stockitemid_b", "product_a", "product_b", "together", lift.alias("lift"))
