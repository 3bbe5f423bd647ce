"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run ``steps`` concurrently and return their results in order, raising if any step fails.

    Each step can use cores that the others leave idle. All inherit the caller's job group and tags.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    futures: list[Future[T]] = [Future() for _ in steps]
    threads = [
        InheritableThread(target=_run_into_future, args=(step, future), session=spark)
        for step, future in zip(steps, futures, strict=True)
    ]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    return [future.result() for future in futures]


def _run_into_future[T](step: Callable[[], T], outcome: Future[T]) -> None:
    try:
        outcome.set_result(step())
    except BaseException as error:
        outcome.set_exception(error)
