"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[..., Result],
    job_args: Sequence[tuple],
    max_workers: int = 4,
) -> list[Result]:
    """Call ``job`` with each tuple of ``job_args`` in a thread pool and return the results in order.

    Fitting a tree model runs a long chain of short stages that underutilizes a cluster, so fits parallelize well.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), *args)
            for args in job_args
        ]
        return [future.result() for future in futures]
