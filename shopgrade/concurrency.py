"""Concurrent submission of independent Spark jobs, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], _Result]],
    max_workers: int | None = None,
) -> list[_Result]:
    """Run the steps in a thread pool and return their results in order. Errors are raised after all steps finish.

    Steps inherit the caller's job group and `temporary_results` context, so a streaming micro-batch leaves no scratch
    data behind. `max_workers` limits concurrency; the default is one thread per step.
    """
    with ThreadPoolExecutor(max_workers or max(len(steps), 1)) as pool:
        # Spark passes query settings to tasks through thread-local properties, so each step needs its own copy.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
