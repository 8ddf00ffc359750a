"""Submit independent Spark jobs from several driver threads at once.

Model fits on folds or on separate datasets are independent; submitting them
concurrently lets the scheduler fill the cluster with tasks from all of them
instead of running many short, latency-bound jobs one after another (the same
idea as ``CrossValidator(parallelism=...)``).  Threads inherit the caller's
local properties (job group, scheduler pool).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")


def run_concurrently(tasks: list[Callable[[], T]], parallelism: int | None = None,
                     spark: SparkSession | None = None) -> list[T]:
    """Run each zero-argument task in its own driver thread; results in task order.

    Pass ``spark`` when calling from a worker thread, which has no active session of its own.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    session = spark or SparkSession.getActiveSession()
    wrap = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=parallelism or len(tasks)) as pool:
        futures = [pool.submit(wrap(t)) for t in tasks]
        return [f.result() for f in futures]
