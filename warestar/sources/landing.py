"""Landing extracts: headed CSV plus a schema sidecar, readable losslessly later.

Extraction and loading can then run at different times. The sidecar lists
each column's name, source type name, nullability and, for decimals,
precision and scale; reading an extract back applies that schema instead of
inferring types, so text such as 'NA' stays text and integers stay integers.
NULL is written as ``\\N`` so that it differs from the empty string; white
space is kept exactly.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from warestar.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

NULL_TOKEN = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Source type names recorded in the sidecar, per Spark type, and back.
TYPE_NAMES = {
    T.ShortType: "smallint", T.IntegerType: "integer", T.LongType: "bigint", T.StringType: "text",
    T.DateType: "date", T.TimestampNTZType: "timestamp without time zone",
    T.TimestampType: "timestamp with time zone", T.DecimalType: "numeric", T.FloatType: "real",
    T.DoubleType: "double precision", T.BooleanType: "boolean", T.BinaryType: "bytea",
}
SOURCE_TYPES = {
    "smallint": T.ShortType(), "integer": T.IntegerType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "text": T.StringType(), "character varying": T.StringType(), "character": T.StringType(),
    "date": T.DateType(), "timestamp without time zone": T.TimestampNTZType(),
    "timestamp with time zone": T.TimestampType(), "real": T.FloatType(),
    "double precision": T.DoubleType(), "boolean": T.BooleanType(), "bytea": T.BinaryType(),
    "uuid": T.StringType(), "json": T.StringType(), "jsonb": T.StringType(),
}


def schema_capture(schema: T.StructType) -> list[dict]:
    """Name, source type name and nullability of each column (precision and scale for decimals)."""
    out = []
    for f in schema.fields:
        entry = {"column_name": f.name, "data_type": TYPE_NAMES.get(type(f.dataType), "text"),
                 "is_nullable": "YES" if f.nullable else "NO"}
        if isinstance(f.dataType, T.DecimalType):
            entry["numeric_precision"] = f.dataType.precision
            entry["numeric_scale"] = f.dataType.scale
        out.append(entry)
    return out


def typed_schema(sidecar: list[dict]) -> T.StructType:
    """The Spark schema of a sidecar; unknown types fall back to text."""
    fields = []
    for c in sidecar:
        name = c["data_type"].lower()
        if name == "numeric":
            dt = T.DecimalType(int(c.get("numeric_precision") or 38), int(c.get("numeric_scale") or 18))
        else:
            dt = SOURCE_TYPES.get(name, T.StringType())
        fields.append(T.StructField(c["column_name"], dt, True))
    return T.StructType(fields)


def binary_as_text(df: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F
    return df.select(*[F.base64(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.BinaryType)
                       else F.col(f.name) for f in df.schema.fields])


def csv_land(wh: Warehouse, df: DataFrame, path: str) -> None:
    """Write a headed CSV extract and its sidecar beside it."""
    binary_as_text(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    wh.write_text(path + ".schema.json", json.dumps(schema_capture(df.schema)))


def csv_load(spark: SparkSession, wh: Warehouse, path: str) -> DataFrame | None:
    """Read an extract with its sidecar schema; None when either is absent."""
    sidecar = wh.read_text(path + ".schema.json")
    if sidecar is None or not wh.exists(path):
        return None
    schema = typed_schema(json.loads(sidecar))
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def land_sources(spark: SparkSession, tables: dict[str, DataFrame | None], landing_dir: str
                 ) -> list[tuple[str, int, int]]:
    """Land every readable table; an unreadable one is skipped and the others still land."""
    wh = Warehouse(spark, landing_dir)
    out = []
    for name, df in tables.items():
        if df is None:
            log.warning("source table %s cannot be read; skipped", name)
            continue
        try:
            path = f"{landing_dir}/{name}"
            csv_land(wh, df, path)
            landed = csv_load(spark, wh, path)
            out.append((name, landed.count(), len(landed.columns)))
        except Exception as exc:
            log.warning("landing %s failed: %s", name, exc)
    return out
