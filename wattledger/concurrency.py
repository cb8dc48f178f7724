"""Concurrent submission of Spark jobs that would underutilize the cluster if run one at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

# Blocks until an upstream step completes, and raises if that step failed.
WaitFn = Callable[[], object]


def no_wait() -> None:
    """No-op :data:`WaitFn` for a step with no upstream dependency."""


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently and return the results in input order.

    Each call inherits the caller's Spark job properties and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [_submit_with_context(spark, pool, func, item) for item in items]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, steps: Iterable[Callable[[WaitFn], None]]
) -> None:
    """Run steps concurrently. Each gets a :data:`WaitFn` so it can prepare, then block on the previous step."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        wait_fns: list[WaitFn] = [no_wait]
        for step in steps:
            wait_fns.append(
                _submit_with_context(spark, pool, step, wait_fns[-1]).result
            )
        for wait in wait_fns:
            wait()


def _submit_with_context(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    func: Callable[[Item], Result],
    item: Item,
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(func), item)
