"""Human-readable labels for money, counts and ratios.

Values are formatted as doubles with ``format_number``, which rounds the exact
binary value half to even, the way Python's format specification does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "—"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fmt_money(col: Column | str) -> Column:
    """'$1.23M' from a million, '$1.2K' from a thousand, else '$123'.

    The sign follows the dollar sign ('$-2.50M'); NULL gives '—'.
    """
    v = _col(col).cast("double")
    a = F.abs(v)
    label = (F.when(a >= 1_000_000, F.concat(F.lit("$"), F.format_number(v / 1_000_000, 2), F.lit("M")))
             .when(a >= 1_000, F.concat(F.lit("$"), F.format_number(v / 1_000, 1), F.lit("K")))
             .otherwise(F.concat(F.lit("$"), F.format_number(v, 0))))
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(label)


def fmt_int(col: Column | str) -> Column:
    """Integer with comma grouping (fractions truncate); NULL gives '—'."""
    v = _col(col).cast("double").cast("long")
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(F.format_number(v, 0))


def fmt_float(col: Column | str, decimals: int = 1) -> Column:
    """Number with comma grouping and fixed decimals; NULL gives '—'."""
    v = _col(col).cast("double")
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(F.format_number(v, decimals))
