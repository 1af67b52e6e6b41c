"""Change capture over snapshot extracts and append-only change logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warestar.functions.keys import null_safe_differs, ts_lit
from warestar.session import written

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"
CHANGE_OP = "_change_op"
SNAPSHOT_ID = "_snapshot_id"
LOADED_AT = "_loaded_at"
SOURCE = "_source"
LINEAGE_COLS = (SNAPSHOT_ID, LOADED_AT, CHANGE_OP, SOURCE)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, among: DataFrame | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Most keys of a change log or an event table occur once. They are told by
    counting keys alone, and their rows pass as they are; only rows of keys
    that occur again are sorted and moved. The repeated keys are written first,
    so that Spark knows how few they are and need not shuffle all rows to find
    theirs. ``among`` may name a table that holds every key at least as often as
    ``df`` and is cheaper to count, such as ``df`` before a join. Those rows are reduced by a ``max_by``
    aggregate rather than a window, which is partially applied before the
    shuffle; a key holding a large share of the rows never lands whole in one
    task.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    counted = (df if among is None else among).groupBy(*keys).count().where("count > 1")
    again = written(counted.select(*[F.col(k).alias("_again_" + k) for k in keys]), "repeated-keys")
    same = same_keys(keys, "", "_again_")
    packed = F.struct(*[F.col(c) for c in others])
    latest = (df.join(again, same, "left_semi").groupBy(*keys)
                .agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
                .select(*keys, *[F.col("_latest." + c).alias(c) for c in others]))
    return df.join(again, same, "left_anti").unionByName(latest).select(*df.columns)


def same_keys(keys: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of all key columns, which bear a prefix on each side."""
    return reduce(and_, [F.col(left + k).eqNullSafe(F.col(right + k)) for k in keys])


def differing_keys(new: DataFrame, prev: DataFrame, keys: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Keys (named ``_k_...``) that are in one table only, or whose compared columns have another 64-bit digest.

    Only keys and digests are shuffled. The keys are written, so that Spark knows how few they are.
    """
    types = dict(new.dtypes)

    def digests(rows: DataFrame, prefix: str) -> DataFrame:
        # A digest skips nulls, so that a value which moves to another column needs the places of the nulls to be told.
        nulls = F.concat(F.lit(""), *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in compared])
        digest = F.xxhash64(nulls, *[F.col(c).cast(types[c]) for c in compared])
        return rows.select(*[F.col(k).alias(prefix + k) for k in keys], digest.alias(prefix))

    n, p = digests(new, "_n_"), digests(prev, "_p_")
    on = reduce(and_, [F.col("_n_" + k) == F.col("_p_" + k) for k in keys])
    found = n.join(p, on, "full_outer").where(~F.col("_n_").eqNullSafe(F.col("_p_")))
    return written(found.select(*[F.coalesce("_n_" + k, "_p_" + k).alias("_k_" + k) for k in keys]).distinct(), "differing-keys")


def snapshot_diff(new: DataFrame, prev: DataFrame | None, pk: Sequence[str],
                  exclude: Iterable[str] = ("extractedat",)) -> DataFrame:
    """Classify a new extract against the previous live rows.

    Keys only in ``new`` are INSERT; keys whose shared columns differ (typed,
    null-safe, ``exclude`` ignored) are UPDATE; keys only in ``prev`` are
    DELETE and carry their old values in the new column set. Unchanged keys
    are dropped. Output: the columns of ``new`` plus ``_change_op``.

    Most rows of an extract are as before. They are told by their digests, and
    only the others are compared whole.
    """
    pk = list(pk)
    if prev is None:
        return new.withColumn(CHANGE_OP, F.lit(INSERT))
    excluded = set(exclude) | set(pk) | set(LINEAGE_COLS)
    new_cols = new.columns
    shared = [c for c in new_cols if c in prev.columns and c not in excluded]
    differing = differing_keys(new, prev, pk, shared)
    n = new.select(*[F.col(c).alias("n__" + c) for c in new_cols]).join(differing, same_keys(pk, "n__", "_k_"), "left_semi")
    p = prev.select(*[F.col(c).alias("p__" + c) for c in prev.columns if c not in LINEAGE_COLS]).join(
        differing, same_keys(pk, "p__", "_k_"), "left_semi")
    cond = None
    for k in pk:
        term = F.col("n__" + k) == F.col("p__" + k)
        cond = term if cond is None else cond & term
    joined = n.join(p, cond, "full_outer")
    new_missing = F.col("n__" + pk[0]).isNull()
    prev_missing = F.col("p__" + pk[0]).isNull()
    types = dict(new.dtypes)
    differs = null_safe_differs(
        [F.col("n__" + c) for c in shared],
        [F.col("p__" + c).cast(types[c]) for c in shared])
    op = (F.when(prev_missing, F.lit(INSERT))
           .when(new_missing, F.lit(DELETE))
           .when(differs, F.lit(UPDATE)))
    out = []
    for c in new_cols:
        old = F.col("p__" + c).cast(types[c]) if c in prev.columns else F.lit(None).cast(types[c])
        out.append(F.when(new_missing, old).otherwise(F.col("n__" + c)).alias(c))
    return (joined.withColumn(CHANGE_OP, op)
                  .filter(F.col(CHANGE_OP).isNotNull())
                  .select(*out, CHANGE_OP))


def change_counts(diff: DataFrame) -> DataFrame:
    """One row with the numbers of inserted, updated and deleted rows."""
    op = F.col(CHANGE_OP)
    return diff.agg(
        F.count_if(op == INSERT).alias("rows_inserted"),
        F.count_if(op == UPDATE).alias("rows_updated"),
        F.count_if(op == DELETE).alias("rows_deleted"))


def stamp_lineage(df: DataFrame, run_at: datetime, source: str,
                  snapshot_id: int | None = None) -> DataFrame:
    """Add ``_loaded_at`` and ``_source`` and, for snapshots, ``_snapshot_id``."""
    out = df.withColumns({
        LOADED_AT: ts_lit(run_at),
        SOURCE: F.lit(source),
    })
    if snapshot_id is not None:
        out = out.withColumn(SNAPSHOT_ID, F.lit(int(snapshot_id)).cast("int"))
    return out


def active_snapshot(log: DataFrame, pk: Sequence[str], mode: str = "state") -> DataFrame:
    """Live rows of a change log.

    ``state``: per key, the change row with the highest snapshot id, dropped
    when that row is a DELETE; this equals the newest extract exactly.
    ``latest_batch``: non-DELETE rows of the highest snapshot id only, the
    literal reading of a log that stores deltas.
    """
    if mode == "state":
        latest = latest_per_key(log, pk, SNAPSHOT_ID)
        return latest.filter(F.col(CHANGE_OP) != DELETE)
    if mode == "latest_batch":
        newest = log.select(F.max(SNAPSHOT_ID)).scalar()
        return log.filter((F.col(SNAPSHOT_ID) == newest) & (F.col(CHANGE_OP) != DELETE))
    raise ValueError(f"unknown mode {mode!r}")
