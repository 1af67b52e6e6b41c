"""Key and fingerprint expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime | str) -> Column:
    """A naive timestamp literal, independent of the session and process time zones."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_key(col: Column | str) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def row_hash(cols: Sequence[Column | str], sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``.

    NULL is written as the empty string, so NULL and '' fingerprint alike,
    while a value moving from one column to the next changes the hash.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair of columns differs, treating two NULLs as equal."""
    cond = F.lit(False)
    for a, b in zip(left, right, strict=True):
        cond = cond | ~a.eqNullSafe(b)
    return cond
