"""Lookup joins: swapping business keys for surrogate keys.

Join strategy is left to Spark: under adaptive execution a dimension is
broadcast only when its measured size is below the session's broadcast
bound, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_keys(fact: DataFrame, dim_current: DataFrame, on: str, business_key: str,
                surrogate_key: str, as_key: str) -> DataFrame:
    """Add ``as_key``: the surrogate key of the current row whose business key equals ``fact[on]``.

    A left join: no match gives NULL and keeps the fact row. ``dim_current``
    must hold one row per business key.
    """
    tmp = "_lk_" + as_key
    dim = dim_current.select(F.col(business_key).alias(tmp), F.col(surrogate_key).alias(as_key))
    return fact.join(dim, fact[on] == dim[tmp], "left").drop(tmp)
