"""Concurrent submission of independent Spark jobs, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently, under the caller's job group.

    All calls run to completion before the first exception, in input order, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def map_with_prefetch(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_concurrency: int,
) -> Iterator[Result]:
    """Yield the results of ``func`` in input order, with up to ``max_concurrency`` calls in flight.

    A failed call raises when its result is reached, which ends the iteration.
    """
    with ThreadPoolExecutor(max_workers=max_concurrency) as pool:
        in_flight: deque[Future[Result]] = deque()
        for item in items:
            in_flight.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(in_flight) == max_concurrency:
                yield in_flight.popleft().result()
        while in_flight:
            yield in_flight.popleft().result()
