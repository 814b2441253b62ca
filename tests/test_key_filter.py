"""The three forms of a key filter."""

import pytest
from pyspark.sql.functions import col, lit, unhex, when

from shopgrade.operators.key_filter import key_filter
from shopgrade.storage.scratch import materialize
from tests.helpers import get_physical_plan, collect_sorted_tuples

# For each form: the limits that force it, and what shows it in a plan.
FILTER_STRATEGIES = {
    "literals": ({}, "INSET"),
    "bloom": ({"_MOST_LISTED_KEYS": 0}, "BroadcastHashJoin"),
    "join": ({"_MOST_LISTED_KEYS": 0, "_MOST_BLOCKS": 0}, "SortMergeJoin"),
}


@pytest.mark.parametrize("form", FILTER_STRATEGIES)
def test_every_form_parts_the_rows_alike(spark, monkeypatch, form):
    limits, operator = FILTER_STRATEGIES[form]
    for name, value in limits.items():
        monkeypatch.setattr(f"shopgrade.operators.key_filter.{name}", value)
    number = col("id")
    # The bytes that are not UTF-8 are made up for the test.
    name = when(number == 0, unhex(lit("ff")).cast("string")).otherwise(
        number.cast("string")
    )
    rows = spark.range(200).select(
        "id", name.alias("name"), when(number != 10, number % 7).alias("part")
    )
    wanted = key_filter(rows.filter(number % 10 == 0), ["name", "part"])
    assert operator in get_physical_plan(wanted.passed(rows))
    assert collect_sorted_tuples(wanted.passed(rows), "id") == [
        (key,) for key in range(0, 200, 10)
    ]
    assert collect_sorted_tuples(wanted.failed(rows), "id") == [
        (key,) for key in range(200) if key % 10
    ]


def test_without_keys_nothing_passes(spark):
    rows = spark.range(5)
    wanted = key_filter(rows.filter("id < 0"), ["id"])
    assert (wanted.passed(rows).count(), wanted.failed(rows).count()) == (0, 5)


@pytest.mark.parametrize("count", [200_000, 4_000_000])
def test_the_share_of_other_keys_that_pass_does_not_grow_with_the_keys(spark, count):
    even, odd = (spark.range(start, 2 * count, 2) for start in (0, 1))
    wanted = key_filter(even, ["id"])
    assert wanted.failed(even).isEmpty()
    assert wanted.passed(odd).count() < 0.006 * count


@pytest.mark.parametrize(
    ("count", "pushed"),
    [(3, "In(id, [500,501,502])"), (2000, "GreaterThanOrEqual(id,500)")],
)
def test_the_keys_or_their_range_reach_the_scan(spark, count, pushed):
    wanted = key_filter(spark.range(500, 500 + count), ["id"])
    assert pushed in get_physical_plan(wanted.passed(materialize(spark.range(5000))))
