"""Continuous ingestion of invoices and invoice lines into bronze.

Each table is read as a file stream (new extract files dropped into the
source folder are picked up as they arrive, oldest first). Rows are
deduplicated by key with no time limit, however late a row arrives; the keys
seen so far live in the state store on each executor's disk (RocksDB), not in
memory. Spark's file sink writes them, whose commit log makes every micro-batch
land exactly once. Progress and the deduplication state live in the checkpoint folder, so
a stopped stream restarted on the same folders resumes without loss or
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Keeps the keys seen so far on disk, with changes saved in the checkpoint folder.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEYS = {"invoices": "invoiceid", "invoicelines": "invoicelineid"}


def table_glob(table: str) -> str:
    """Names of a table in a source folder, each a file or a folder of files: the table and any later drops."""
    return f"{{{table}.parquet,{table}-*.parquet}}"


def source_stream(spark: SparkSession, source_dir: str, table: str, schema: StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``source_dir`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/{table_glob(table)}")


def dedup_stream(stream: DataFrame, key: str) -> DataFrame:
    """The first row to arrive of each key."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return stream.dropDuplicates([key])


def start_ingest(spark: SparkSession, source_dir: str, table: str, schema: StructType, bronze_dir: str,
                 checkpoint_dir: str, source_name: str = "stream", available_now: bool = True,
                 files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending one table's stream to its bronze folder with lineage columns."""
    key = KEYS[table]
    rows = dedup_stream(source_stream(spark, source_dir, table, schema, files_per_trigger), key)
    stamped = rows.withColumns({"_loaded_at": F.current_timestamp().cast("timestamp_ntz"),
                                "_source": F.lit(source_name)})
    writer = (stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
              .outputMode("append").queryName(f"ingest_{table}_{abs(hash(bronze_dir)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(bronze_dir)


def ingest_summary(spark: SparkSession, bronze_dirs: dict[str, str]) -> DataFrame:
    """Rows and newest edit stored per bronze table."""
    parts = []
    for table, path in bronze_dirs.items():
        df = spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                            F.max("lasteditedwhen").alias("max_edited"))
                       .select(F.lit(table).alias("table_name"), "rows", "max_edited"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
