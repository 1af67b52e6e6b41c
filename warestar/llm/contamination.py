"""Passages of a benchmark in documents, found with built-in functions of Spark alone.

A stretch of a document that is similar to a benchmark item shares a run of five
words with it. So each such run that a document holds says where a stretch as
long as the item may lie. The similarity of the two is then computed exactly from
runs of five words, each weighted by its length in characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import row_key, stored, whole_rows

SIMILARITY = 0.8
WORDS = 5
#: Runs of words of all items that are sent to every executor; with more, Spark picks another join.
BROADCAST_RUNS = 1_000_000


def word_list(text: Column) -> Column:
    """Lower-case words of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def runs(words: Column, length: int = WORDS) -> Column:
    """Hashes of all runs of so many words, in order; one of all words where there are fewer, none where there are none."""
    def run(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(length)])

    return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))), run))


def weighted_runs(words: Column) -> Column:
    """The distinct runs of five words with their lengths in characters."""
    def run(i: Column) -> Column:
        own = [F.get(words, i + k) for k in range(WORDS)]
        return F.struct(F.xxhash64(*own).alias("run"), F.length(F.concat_ws("", *own)).alias("weight"))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))), run))


def total_weight(weighted: Column) -> Column:
    return F.aggregate(weighted, F.lit(0), lambda n, r: n + r["weight"])


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(row_key, doc_id, item_id, start, similarity): the best stretch for each item that a document holds.

    `start` counts words. Null and empty texts and items match nothing. An item of fewer than five words is found
    where a text has the same words in a row.
    """
    items = stored(benchmark.select("item_id", word_list(F.col("text")).alias("words")).where("size(words) > 0").withColumn(
        "size", F.size("words")).withColumn("asked", weighted_runs(F.col("words"))), "items")
    filed = stored(items.select("item_id", "size", F.posexplode(runs(F.col("words"))).alias("at", "run")).distinct(), "item-runs")
    asked = items.select("item_id", "asked")
    if filed.count() <= BROADCAST_RUNS:
        filed, asked = F.broadcast(filed), F.broadcast(asked)

    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    held = keyed.select("row_key", word_list(F.col("text")).alias("words")).select(
        "row_key", F.posexplode(runs(F.col("words"))).alias("place", "run"))
    for short in items.where(F.col("size") < WORDS).select("size").distinct().collect():
        own = keyed.select("row_key", F.posexplode(runs(word_list(F.col("text")), short["size"])).alias("place", "run"))
        held = held.unionByName(own.groupBy("row_key", "run").agg(F.min("place").alias("place")))  # the first place is enough
    stretches = held.join(filed, "run").select("row_key", (F.col("place") - F.col("at")).alias("start"), "size", "item_id").distinct()
    stretches = stored(stretches.groupBy("row_key").agg(F.collect_set(F.struct("start", "size", "item_id")).alias("stretches")), "stretches")

    texts = keyed.join(stretches, "row_key").dropDuplicates(["row_key"]).select(
        "row_key", "doc_id", word_list(F.col("text")).alias("words"), "stretches")
    cut = texts.select("row_key", "doc_id", "words", F.explode("stretches").alias("s")).select(
        "row_key", "doc_id", "words", F.greatest(F.lit(0), F.least(F.col("s.start"), F.size("words") - F.col("s.size"))).alias("start"),
        F.col("s.size").alias("size"), "s.item_id")
    # Columns that a function reads more than once are made in a step before it, so that they are computed once.
    cut = stored(cut.select("row_key", "doc_id", "start", "item_id", F.slice("words", F.col("start") + 1, F.col("size")).alias("words")).withColumn(
        "weighted", weighted_runs(F.col("words"))).drop("words"), "windows")
    both = cut.join(asked, "item_id")
    common = F.col("common")
    scored = both.withColumn("common", total_weight(F.array_intersect("weighted", "asked"))).withColumn(
        "similarity", common / (total_weight(F.col("weighted")) + total_weight(F.col("asked")) - common))
    return scored.where(F.col("similarity") >= least).groupBy("row_key", "doc_id", "item_id").agg(
        F.max(F.struct("similarity", -F.col("start"))).alias("best")).select(
        "row_key", "doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("row_key")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any benchmark item, unchanged."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("row_key").distinct()
    return whole_rows(docs).join(found, "row_key", "left_anti").select("document.*")
