"""Streaming jobs over a source folder: continuous ingestion and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warestar.session import new_run_dir
from warestar.sources.tables import Sources
from warestar.streaming import ingest as ing
from warestar.streaming import revenue as rev


def streaming_invoice_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream invoices and lines into bronze until the input is drained; rows and newest edit per table."""
    run = new_run_dir(spark, "ingest")
    src = Sources(spark, sf_dir)
    bronze = {t: f"{run}/bronze/{t}" for t in ("invoices", "invoicelines")}
    queries = [ing.start_ingest(spark, sf_dir, t, src[t].schema, bronze[t], f"{run}/checkpoints/{t}")
               for t in bronze]
    for q in queries:
        q.awaitTermination()
    return ing.ingest_summary(spark, bronze)


def streaming_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per invoice day: on-time revenue and lines, and lines that arrived more than seven days late."""
    run = new_run_dir(spark, "revenue")
    src = Sources(spark, sf_dir)
    lines = ing.source_stream(spark, sf_dir, "invoicelines", src["invoicelines"].schema)
    invoices = ing.source_stream(spark, sf_dir, "invoices", src["invoices"].schema)
    q = rev.start_daily_revenue(spark, lines, invoices, f"{run}/partials", f"{run}/checkpoint", f"{run}/finished")
    q.awaitTermination()
    return rev.daily_revenue(spark, f"{run}/partials").select("invoicedate", "revenue", "lines", "late_lines")
