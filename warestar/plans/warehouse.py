"""Warehouse storage: three layers of Parquet tables under one root folder.

A table lives in ``<root>/<layer>/<table>/``. Tables that are replaced as a
whole (staging, dimensions, facts) are written to a new version folder
``v<n>``, checked there if the caller asks for it, and become visible with
their schema file, so readers never see half a table or a rejected one and a
table can be rebuilt from its own contents.
Append-only tables (change logs, increments, the ledger) are plain folders
written with ``mode("append")``.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
SUCCESS_MARKER = "_SUCCESS"
SCHEMA_FILE = "_SCHEMA.json"
#: Codec of the Parquet files: tables are kept and read often, so small files are worth some time when they are written.
COMPRESSION = "zstd"


class Warehouse:
    """Paths, reads and writes of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    # ------------------------------------------------------------ file system
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        jvm = self.spark.sparkContext._jvm
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def _remove_own(self, path: str) -> None:
        """Delete a folder, but only one this object wrote in this run."""
        if path not in self._made:
            return
        fs, p = self._fs(path)
        fs.delete(p, True)
        self._made.discard(path)

    # ------------------------------------------------------------ layout
    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _versions(self, layer: str, table: str, complete: bool = True) -> list[int]:
        base = self.table_dir(layer, table)
        out = []
        for name in self.list_dirs(base):
            if not (name.startswith("v") and name[1:].isdigit()):
                continue
            if complete and not self.exists(f"{base}/{name}/{SCHEMA_FILE}"):
                continue
            out.append(int(name[1:]))
        return sorted(out)

    def current_path(self, layer: str, table: str) -> str | None:
        """Folder holding the table's rows: newest complete version, or the append folder."""
        versions = self._versions(layer, table)
        if versions:
            return f"{self.table_dir(layer, table)}/v{versions[-1]}"
        base = self.table_dir(layer, table)
        if self.exists(f"{base}/{SUCCESS_MARKER}") or self.exists(f"{base}/_APPEND"):
            return base
        return None

    def has(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"{layer}.{table} does not exist under {self.root}")
        schema = self.read_text(f"{path}/{SCHEMA_FILE}")
        if schema:
            # The stored schema also covers tables written with no rows.
            return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)
        return self.spark.read.parquet(path)

    def read_or_none(self, layer: str, table: str) -> DataFrame | None:
        return self.read(layer, table) if self.has(layer, table) else None

    # ------------------------------------------------------------ writes
    def publish(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                sort_within: list[str | Column] | None = None, check: Callable[[DataFrame], None] | None = None) -> str:
        """Write ``df`` as the table's next version and make it current.

        ``check`` gets the written rows and raises to reject them; the previous version then stays current.
        ``sort_within`` orders the rows of each file.

        The previous version is read lazily by ``df`` itself when a table is
        rebuilt from its own rows, so it is removed only after the new one is
        complete, and only when this object wrote it.
        """
        versions = self._versions(layer, table)
        prev = f"{self.table_dir(layer, table)}/v{versions[-1]}" if versions else None
        # Number past any folder a failed attempt may have left behind.
        started = self._versions(layer, table, complete=False)
        path = f"{self.table_dir(layer, table)}/v{(started[-1] + 1) if started else 1}"
        # The writer sorts by the partition columns itself unless the rows already are, which would undo this order.
        writer_df = df.sortWithinPartitions(*(partition_by or []), *sort_within) if sort_within else df
        writer = writer_df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.add(path)
        if check is not None:
            try:
                check(self.spark.read.schema(df.schema).parquet(path))
            except Exception:
                self._remove_own(path)
                raise
        self.write_text(f"{path}/{SCHEMA_FILE}", df.schema.json())
        if prev:
            self._remove_own(prev)
        return path

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str],
                           sort_within: list[str | Column]) -> None:
        """Replace the partitions that ``df`` has rows for; the files of the others stay. ``df`` must not read the table."""
        (df.sortWithinPartitions(*partition_by, *sort_within).write.mode("overwrite").option("compression", COMPRESSION)
           .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(self.current_path(layer, table)))

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> None:
        """Append rows to an append-only table, by column name."""
        base = self.table_dir(layer, table)
        target = self.current_path(layer, table) or base
        existing = self.read_or_none(layer, table)
        if existing is not None:
            df = df.select(*[c for c in existing.columns if c in df.columns])
        writer = df.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not self.exists(f"{target}/{SCHEMA_FILE}"):
            self.write_text(f"{target}/{SCHEMA_FILE}", df.schema.json())
        if target == base:
            self._mark_append(base)

    def _mark_append(self, base: str) -> None:
        marker = f"{base}/_APPEND"
        if not self.exists(marker):
            self.mkdirs(marker)

    def create_empty(self, layer: str, table: str, schema: str, partition_by: list[str] | None = None,
                     append_only: bool = False) -> None:
        """Create the table with no rows if it does not exist yet."""
        if self.has(layer, table):
            return
        empty = self.spark.createDataFrame([], schema)
        if append_only:
            base = self.table_dir(layer, table)
            writer = empty.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(base)
            self.write_text(f"{base}/{SCHEMA_FILE}", empty.schema.json())
            self._mark_append(base)
        else:
            self.publish(empty, layer, table, partition_by=partition_by)

    def empty_table(self, layer: str, table: str) -> None:
        """Replace a table's rows with none, keeping its schema.

        Append-only tables get a fresh empty version folder, which from then
        on holds the table (appends go on in the new folder).
        """
        df = self.read(layer, table)
        self.publish(self.spark.createDataFrame([], df.schema), layer, table)

    def tables(self, layer: str) -> list[str]:
        return [t for t in self.list_dirs(f"{self.root}/{layer}") if self.has(layer, t)]
