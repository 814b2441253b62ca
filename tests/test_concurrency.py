"""Tests for concurrent step execution."""

from functools import partial
from threading import Barrier

import pytest

from shopgrade.concurrency import run_concurrently
from shopgrade.storage.location import Location
from shopgrade.storage.scratch import scratch_folder, temporary_results


def test_scratch_folders_of_concurrent_steps_are_deleted_on_context_exit(spark):
    folders = []
    with temporary_results():
        run_concurrently(
            spark, [lambda: folders.append(Location(spark, scratch_folder(spark)))] * 2
        )
        assert [folder.exists() for folder in folders] == [True, True]
    assert [folder.exists() for folder in folders] == [False, False]


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(3, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(
        spark, [partial(count_rows, num_rows) for num_rows in (3, 1, 2)]
    ) == [3, 1, 2]


def test_step_exception_is_raised_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(2).count())]
        )
    assert results == [2]


def test_local_properties_are_isolated_between_steps(spark):
    barrier = Barrier(2, timeout=60)
    sc = spark.sparkContext

    def set_and_get(value):
        sc.setLocalProperty("step", value)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert run_concurrently(spark, [partial(set_and_get, value) for value in "ab"]) == [
        "a",
        "b",
    ]
