"""Run independent Spark jobs of one step at the same time.

Loading a warehouse step means many small, independent writes (one per
dimension or staging table). Submitted one after another, each leaves most
executor cores idle while its few tasks run; submitted from a few driver
threads, Spark schedules their tasks side by side. Only jobs that write
different tables may run together: two commits into one folder would clash.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Jobs submitted at once; enough to fill a step's independent tables.
MAX_CONCURRENT_JOBS = 8


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Call every task, several at a time; results by name. The first error is raised after all finish."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values()]
    first = next((e for e in errors if e is not None), None)
    if first is not None:
        raise first
    return {name: f.result() for name, f in futures.items()}
