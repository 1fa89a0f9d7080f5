"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


@contextmanager
def background_executor(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """Yield a function that submits background actions, so small writes do not idle the cluster.

    On exit, wait for all actions to finish, then raise the first failure, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[[], object]) -> Future:
            future = pool.submit(inheritable_thread_target(spark)(action))
            futures.append(future)
            return future

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results once all have finished."""
    with background_executor(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
