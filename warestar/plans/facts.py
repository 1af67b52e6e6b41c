"""Fact loads that write only the years whose rows changed.

A fact is keyed to the current dimension rows, so a new version of a customer
can touch any year. Each load therefore derives all rows, in one pass over
staging with the dimensions joined in, and compares a digest of every year with
that of the published rows. Years that differ are written, checked and swapped
in; the files of all others stay as they are.

What the load has to report is observed in the same pass: business keys without
a current dimension row, and amounts out of range.

Within a year, rows are laid out by day and customer at once, so that a filter on
either reads few files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from warestar.operators.clustering import interleaved
from warestar.plans import gold as g
from warestar.plans import quality as q
from warestar.plans.warehouse import Warehouse
from warestar.session import written

log = logging.getLogger(__name__)
#: The keys that reports filter by.
KEYS = ["datekey", "customerkey"]


def year_digests(fact: DataFrame) -> dict[int | None, str]:
    """Row count and an order-free digest of each year's rows, as text; one entry per year."""
    row = F.xxhash64(*fact.columns).cast("decimal(38,0)")
    found = fact.groupBy(g.YEAR_PARTITION).agg(F.count(F.lit(1)), F.sum(row)).collect()
    return {year: f"{n}:{digest}" for year, n, digest in found}


def _verify(name: str, seen: Observation) -> None:
    """Reject amounts out of range; log business keys that found no current dimension row."""
    counts = seen.get
    amounts = {c: counts[f"range:{c}"] for c in q.FACT_KEYS[name][2]}
    if any(amounts.values()):
        raise q.ConstraintError(f"{name}: amounts out of range {amounts}")
    for key, surrogate, _ in g.unmapped_exprs(name):
        if counts[f"{key}__{surrogate}"]:
            log.warning("%s.%s: %d rows have no current dimension row", name, key, counts[f"{key}__{surrogate}"])


def by_day_and_customer(rows: DataFrame) -> tuple[DataFrame, list[str | Column]]:
    """The rows dealt over tasks by year, then by day and customer at once; and the order that files are to have."""
    place = interleaved(rows, [F.col("datekey") % 10000, F.col("customerkey")])
    return rows.repartitionByRange(g.YEAR_PARTITION, place, *KEYS), [place, *KEYS]


def load_fact(wh: Warehouse, name: str, keyed: DataFrame, build: Callable[[DataFrame], DataFrame]) -> dict[int | None, str]:
    """Bring a published fact in line with its keyed staging rows; the digest of each year that it now holds.

    ``build`` turns keyed rows into fact rows. Rows that break a constraint are not published. A run that stopped while
    it replaced years is mended by the next one, since the digests of those years then differ.
    """
    seen = Observation()
    observed = g.with_year_partition(build(keyed.observe(seen, *q.out_of_range(q.FACT_KEYS[name][2]), *[e for _, _, e in g.unmapped_exprs(name)])))

    def check(rows: DataFrame) -> None:
        q.require(q.fact_constraints(wh, name, rows, staged_amounts=False), name)

    def replace_all(rows: DataFrame) -> None:
        """Publish the rows, which are checked as written."""
        laid_out, order = by_day_and_customer(rows)
        _verify(name, seen)
        wh.publish(laid_out, "gold", name, partition_by=[g.YEAR_PARTITION], sort_within=order, check=check)

    published = wh.read_or_none("gold", name)
    old = {} if published is None or published.isEmpty() else year_digests(published.select(*observed.columns))
    if not old:
        replace_all(observed)
        return year_digests(wh.read("gold", name))
    new = year_digests(observed)
    _verify(name, seen)
    fresh = g.with_year_partition(build(keyed))
    if set(old) - set(new):  # a year without rows any more
        replace_all(fresh)
        return new
    changed = [year for year in new if new[year] != old.get(year)]
    if changed:
        # Replaced years are visible at once, so that their rows are written apart and checked before.
        rows = written(fresh.where(F.coalesce(g.YEAR_PARTITION, F.lit(0)).isin([y or 0 for y in changed])), f"changed-{name}")
        check(rows)
        laid_out, order = by_day_and_customer(rows)
        wh.replace_partitions(laid_out, "gold", name, [g.YEAR_PARTITION], order)
    return new
