"""Row order that serves filters on any of several keys.

Sorting by one key lets a reader skip files for that key alone. Here each key is
cut into shares of about equally many rows, and the bits of the share numbers are
interleaved (a Z-order curve). A stretch of that order covers a narrow range of
every key, so the minima and maxima in Parquet files rule most of them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each key is cut into two to this power shares.
BITS = 6


def _share(key: Column, bounds: Sequence[float], low: int = 0) -> Column:
    """Number of the share that a value falls into, by halving the sorted upper bounds; nulls go last."""
    if not bounds:
        return F.lit(low)
    middle = len(bounds) // 2
    return F.when(key <= F.lit(bounds[middle]), _share(key, bounds[:middle], low)).otherwise(
        _share(key, bounds[middle + 1:], low + middle + 1))


def interleaved(rows: DataFrame, keys: Sequence[Column]) -> Column:
    """The place of each row on a curve through all keys, from one pass over the rows for their quantiles.

    Keys are numeric. A value that many rows share takes up several shares, so the others still spread.
    """
    steps = [k / 2 ** BITS for k in range(1, 2 ** BITS)]
    quantiles = rows.agg(*[F.percentile_approx(key, steps, 1000) for key in keys]).first()
    place = F.lit(0)
    for i, (key, bounds) in enumerate(zip(keys, quantiles, strict=True)):
        share = _share(key, bounds or [])
        for bit in range(BITS):
            moved = F.shiftleft(F.shiftright(share, bit).bitwiseAND(F.lit(1)), bit * len(keys) + len(keys) - 1 - i)
            place = place.bitwiseOR(moved)
    return place
