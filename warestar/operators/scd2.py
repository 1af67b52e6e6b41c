"""Type 2 slowly changing dimensions.

A dimension row has a surrogate key, the business key, tracked attributes,
``version``, ``date_from`` and ``date_to``; the current row of a key has
``date_to IS NULL``. A load compares staged rows with current rows: a new key
gets version 1; a key whose tracked attributes differ (null-safe) has its
current row closed at the effective time and a new version opened at the same
instant; keys missing from the load stay open.

Surrogate keys are assigned in (load, business key) order: the highest key
so far plus the rank of the business key among the load's new versions. The
same numbering falls out of :func:`scd2_replay`, which rebuilds the history
of many loads in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from warestar.functions.keys import null_safe_differs, ts_lit
from warestar.operators.sequence import RANK_COL, ordered_prefix


@dataclass(frozen=True)
class DimensionSpec:
    """A type 2 dimension: table, surrogate key, business key, attributes."""

    table: str
    surrogate_key: str
    business_key: str
    attrs: tuple[str, ...]
    staging: str

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.attrs, "version", "date_from", "date_to"]


class DuplicateKeyError(ValueError):
    """Staged rows repeat a business key, so a load cannot decide its version."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when any key occurs twice (NULL keys are ignored)."""
    dup = (df.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).count()
             .filter(F.col("count") > 1).limit(1).count())
    if dup:
        raise DuplicateKeyError(f"{what}: duplicate values of {list(keys)}")


def empty_dimension(spark, spec: DimensionSpec, stage: DataFrame) -> DataFrame:
    types = dict(stage.dtypes)
    fields = [f"{spec.surrogate_key} bigint", f"{spec.business_key} {types[spec.business_key]}"]
    fields += [f"{a} {types[a]}" for a in spec.attrs]
    fields += ["version int", "date_from timestamp_ntz", "date_to timestamp_ntz"]
    return spark.createDataFrame([], ", ".join(fields))


def scd2_changes(stage: DataFrame, current: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Staged rows with non-NULL keys tagged ``new``, ``changed`` or ``unchanged``.

    Output: business key, attributes, ``_change`` and ``_prev_version``.
    """
    bk = spec.business_key
    cur = current.filter(F.col("date_to").isNull()).select(
        F.col(bk).alias("_c_bk"), F.col("version").alias("_prev_version"),
        *[F.col(a).alias("_c_" + a) for a in spec.attrs])
    st = stage.filter(F.col(bk).isNotNull()).select(bk, *spec.attrs)
    joined = st.join(cur, st[bk] == cur["_c_bk"], "left")
    differs = null_safe_differs([F.col(a) for a in spec.attrs], [F.col("_c_" + a) for a in spec.attrs])
    change = (F.when(F.col("_c_bk").isNull(), F.lit("new"))
               .when(differs, F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    return joined.select(bk, *spec.attrs, change.alias("_change"), "_prev_version")


def scd2_merge(stage: DataFrame, dim: DataFrame, spec: DimensionSpec,
               effective_at: datetime) -> tuple[DataFrame, DataFrame]:
    """Apply one load. Returns the new dimension and a one-row count frame.

    The dimension is returned whole (history, closed rows and new versions)
    so that it can be published in one write.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    eff = ts_lit(effective_at)
    changes = scd2_changes(stage, dim, spec)
    moving = changes.filter(F.col("_change") != "unchanged")
    closing = moving.filter(F.col("_change") == "changed").select(F.col(bk).alias("_close_bk"))
    closed = (dim.join(closing, dim[bk] == closing["_close_bk"], "left")
                 .withColumn("date_to", F.when(F.col("_close_bk").isNotNull() & F.col("date_to").isNull(), eff)
                                        .otherwise(F.col("date_to")))
                 .select(*spec.columns))
    top = dim.select(F.coalesce(F.max(sk), F.lit(0)).cast("long")).scalar()
    ranked = ordered_prefix(moving, [F.col(bk).asc()])
    opened = ranked.select(
        (top + F.col(RANK_COL)).cast("long").alias(sk), bk, *spec.attrs,
        (F.coalesce(F.col("_prev_version"), F.lit(0)) + 1).cast("int").alias("version"),
        eff.alias("date_from"), F.lit(None).cast("timestamp_ntz").alias("date_to"))
    counts = changes.agg(F.count_if(F.col("_change") == "new").alias("inserted"),
                         F.count_if(F.col("_change") == "changed").alias("updated"))
    return closed.unionByName(opened), counts


def scd2_replay(staged: DataFrame, spec: DimensionSpec, load_col: str = "_load_no",
                effective_col: str = "_effective_at") -> DataFrame:
    """The dimension after every load of ``staged`` at once.

    ``staged`` stacks the staged rows of all loads, tagged with the load
    number and its effective time. A row opens a version when its key is new
    or its attributes differ from the key's previous staged row (which is
    the current version's value, since unchanged loads repeat it). Each key
    is handled by one window partition, so the work spreads over keys.
    Output: the dimension columns plus ``_load_no`` of each version.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    per_key = Window.partitionBy(bk).orderBy(load_col)
    st = staged.filter(F.col(bk).isNotNull())
    prev = [F.lag(a).over(per_key) for a in spec.attrs]
    first = F.lag(F.col(load_col)).over(per_key).isNull()
    differs = null_safe_differs([F.col(a) for a in spec.attrs], [F.col("_p_" + a) for a in spec.attrs])
    marked = (st.withColumns({"_p_" + a: p for a, p in zip(spec.attrs, prev, strict=True)})
                .withColumn("_first", first))
    opened = marked.filter(F.col("_first") | differs)
    versions = (opened
                .withColumn("version", F.row_number().over(per_key).cast("int"))
                .withColumn("date_from", F.col(effective_col).cast("timestamp_ntz"))
                .withColumn("date_to", F.lead(F.col(effective_col)).over(per_key).cast("timestamp_ntz")))
    ranked = ordered_prefix(versions, [F.col(load_col).asc(), F.col(bk).asc()])
    return ranked.select(F.col(RANK_COL).cast("long").alias(sk), bk, *spec.attrs,
                         "version", "date_from", "date_to", load_col)


def replay_counts(versions: DataFrame, load_col: str = "_load_no") -> DataFrame:
    """Inserted (version 1) and updated (later versions) counts per load."""
    return (versions.groupBy(load_col)
                    .agg(F.count_if(F.col("version") == 1).alias("inserted"),
                         F.count_if(F.col("version") > 1).alias("updated")))


def current_rows(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("date_to").isNull())
