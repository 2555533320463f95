"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently so the cluster does not sit idle between jobs.

    All steps run to completion, up to ``at_most`` at a time. Results are returned in submission order; if
    any step fails, the first exception in that order is raised instead. Steps inherit the caller's job group,
    so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def running_ahead(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], at_most: int
) -> Iterator[Iterator[Any]]:
    """Run steps in the background and yield an iterator over their results in submission order.

    The iterator blocks only until the next result is ready. Steps that have not started are cancelled on exit.
    """
    pool = ThreadPoolExecutor(at_most)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)
