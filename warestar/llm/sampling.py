"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts longer than this are not used for fitting, which bounds the size of a sample.
LONGEST_SAMPLE_TEXT = 20_000
BUCKETS = 1 << 30


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample_per_key(rows: DataFrame, key: str, doc_id: str, per_key: int) -> DataFrame:
    """About `per_key` rows of each value of `key`, chosen by a hash of the id; never over twice that in all."""
    counts = {r[key]: r["count"] for r in rows.groupBy(key).count().collect()}
    if not counts:
        return rows.limit(0)
    share = F.coalesce(*[F.when(F.col(key) == F.lit(k), F.lit(min(1.0, per_key / n))) for k, n in counts.items()])
    chosen = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(BUCKETS)) < share * BUCKETS
    return rows.where(chosen).limit(2 * per_key * len(counts))
