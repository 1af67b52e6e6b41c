"""Daily revenue from the invoice-line stream, with late lines reported apart.

A line's event day is its invoice's date. It is late when it reaches the
source (``lasteditedwhen``) at or after the event day plus 8 days, i.e. more
than seven days after the day ended; lateness depends only on those two
dates, never on how the stream is cut into batches.

Lines and invoices are two streams that are joined as they arrive. Either may
come first: the join keeps a line until its invoice is there, on the executors'
disks and in the checkpoint folder, so also after a restart. Each micro-batch
writes its per-day partial totals into a folder named after the batch id,
replacing that folder on a replay, so the sink is exactly-once.

A day is finished once the newest edit seen is past its lateness bound. The batch
that gets there emits the day's row. Where a later batch still adds to a finished
day, by a late line or by an invoice that comes after its lines, it emits the row
anew; the newest row of a day holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warestar.operators.changes import latest_per_key
from warestar.streaming.ingest import dedup_stream

LATE_AFTER_DAYS = 8


PARTIALS = ("invoicedate date, revenue decimal(28,2), lines bigint, late_lines bigint, max_edited timestamp_ntz, "
            "batch_id bigint")


def _bound(event_day: str) -> Column:
    return F.date_add(F.col(event_day), LATE_AFTER_DAYS).cast("timestamp_ntz")


def late_flag(event_day: str = "invoicedate", arrived: str = "lasteditedwhen") -> Column:
    return F.col(arrived) >= _bound(event_day)


def day_partials(joined: DataFrame) -> DataFrame:
    """Lines with their invoice's date, per day: on-time revenue and line count, late line count, newest edit."""
    joined = joined.withColumn("_late", late_flag())
    return (joined.groupBy("invoicedate")
                  .agg(F.coalesce(F.sum(F.when(~F.col("_late"), F.col("extendedprice"))), F.lit(0))
                       .cast("decimal(28,2)").alias("revenue"),
                       F.count_if(~F.col("_late")).cast("long").alias("lines"),
                       F.count_if(F.col("_late")).cast("long").alias("late_lines"),
                       F.max("lasteditedwhen").alias("max_edited")))


def start_daily_revenue(spark: SparkSession, lines: DataFrame, invoices: DataFrame, partials_dir: str,
                        checkpoint_dir: str, finished_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; partial totals land in ``partials_dir/batch_id=<n>``, rows of finished days in ``finished_dir``."""
    heads = dedup_stream(invoices.select("invoiceid", "invoicedate"), "invoiceid")
    counted = dedup_stream(lines.select("invoicelineid", "invoiceid", "extendedprice", "lasteditedwhen"), "invoicelineid")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day_partials(batch).write.mode("overwrite").parquet(f"{partials_dir}/batch_id={batch_id}")
        if finished_dir:
            rows = newly_finished(batch.sparkSession, partials_dir, batch_id)
            rows.write.mode("overwrite").parquet(f"{finished_dir}/batch_id={batch_id}")

    writer = (counted.join(heads, "invoiceid").writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def newly_finished(spark: SparkSession, partials_dir: str, batch_id: int) -> DataFrame:
    """Totals of the days that this batch finished, or that it added to when they were finished already."""
    parts = spark.read.schema(PARTIALS).parquet(partials_dir).where(F.col("batch_id") <= batch_id)
    before = parts.where(F.col("batch_id") < batch_id).select(F.max("max_edited")).scalar()
    touched = parts.where(F.col("batch_id") == batch_id).select("invoicedate")
    days = daily_revenue_of(parts).where("final").withColumn("known", F.coalesce(before >= _bound("invoicedate"), F.lit(False)))
    return days.join(touched.withColumn("touched", F.lit(True)), "invoicedate", "left").where("touched or not known").select(
        "invoicedate", "revenue", "lines", "late_lines")


def finished_days(spark: SparkSession, finished_dir: str) -> DataFrame:
    """The newest row of every finished day."""
    return latest_per_key(spark.read.parquet(finished_dir), ["invoicedate"], "batch_id").drop("batch_id")


def daily_revenue(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Day totals from the partials written so far, with whether each day is final."""
    return daily_revenue_of(spark.read.schema(PARTIALS).parquet(partials_dir)).orderBy("invoicedate")


def daily_revenue_of(parts: DataFrame) -> DataFrame:
    newest = parts.select(F.max("max_edited")).scalar()
    totals = parts.groupBy("invoicedate").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("lines").cast("long").alias("lines"),
        F.sum("late_lines").cast("long").alias("late_lines"))
    return totals.withColumn("final", newest >= _bound("invoicedate"))
