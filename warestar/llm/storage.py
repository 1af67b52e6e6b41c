"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet under spark.checkpoint.dir and read them back: nothing before is computed again."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def row_key(id_column: str = "doc_id", text: str = "text") -> Column:
    """A key of a row's id and text, so that rows which share only an id stay apart."""
    return F.xxhash64(F.col(id_column), F.col(text))


def whole_rows(docs: DataFrame) -> DataFrame:
    """(document, row_key): all columns in one, so that no name can clash with those that an operator adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), row_key().alias("row_key"))
