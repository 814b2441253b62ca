"""Compare skew-safe primitives and the operators built on them with brute-force results on inputs with a hot key."""

import random
import re
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, when

from shopgrade.operators.catalog import catalog_changes
from shopgrade.operators.linkage import connected_components
from shopgrade.operators.relational import as_of_join, latest_by, prefilter, salted_join
from tests.helpers import (
    make_df,
    get_physical_plan,
    make_raw_df,
    parse_utc,
    collect_sorted_tuples,
)


def test_latest_by_uses_partial_aggregation_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn(
        "key", when(col("id") % 3 > 0, "hot")
    )
    latest_df = latest_by(df, ["key"], "id")
    assert "Partial" in get_physical_plan(latest_df).split("Exchange")[1]
    assert collect_sorted_tuples(latest_df) == [(998, "hot"), (999, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(600).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id") % 20)
    )
    lookup_df = make_df(
        spark,
        "key bigint, value int",
        [(key, value) for key in range(0, 30, 2) for value in range(2)],
    )
    assert collect_sorted_tuples(
        salted_join(skewed_df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    filtered_df = prefilter(spark.range(100_000), keys_df, ["id"])
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 10_100


def test_as_of_join_finds_latest_version_at_or_before_event_time(spark):
    rng = random.Random(3)

    def make_event():
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        return key, parse_utc("2024-01-01") + timedelta(minutes=rng.randrange(900))

    versions = sorted({make_event() for _ in range(60)})
    events = [
        *(make_event() for _ in range(300)),
        *versions,
        ("stranger", parse_utc("2024-01-02")),
    ]
    expected = [
        (
            index,
            max(
                (
                    valid_from
                    for version_key, valid_from in versions
                    if version_key == key and valid_from <= event_time
                ),
                default=None,
            ),
        )
        for index, (key, event_time) in enumerate(events)
    ]
    events_df = make_df(
        spark,
        "place int, key string, at timestamp",
        [(index, *event) for index, event in enumerate(events)],
    )
    joined_df = as_of_join(
        events_df,
        make_df(spark, "key string, since timestamp", versions),
        ["key"],
        col("at"),
        "since",
    )
    assert collect_sorted_tuples(joined_df, "place", "since") == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chains = [range(60), random.Random(5).sample(range(100, 160), 60)]
    hub = range(1000, 3000)
    edges = [
        (node, str(pair))
        for chain in chains
        for pair in pairwise(chain)
        for node in pair
    ]
    memberships = make_df(
        spark,
        "member int, link string",
        [*edges, *((node, "hub") for node in hub), (99, "alone")],
    )
    expected = sorted(
        (node, min(component))
        for component in (*chains, hub)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(memberships, "member", "link"), "node", "parent"
        )
        == expected
    )


def test_catalog_changes_salts_join_to_avoid_skew_on_large_fetches(spark, request):
    listings = [
        (day, offer_id) for day in (1, 2) for offer_id in range(day, 3000 + day)
    ]
    product = {"client_key": "large", "source": "feed", "pos": 0}
    rows = [
        product
        | {"fetched_at": parse_utc(f"2024-01-0{day}"), "offer_id": str(offer_id)}
        for day, offer_id in listings
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    changes = catalog_changes(make_raw_df(spark, "catalog_products", rows))
    assert (
        re.findall(r"SortMergeJoin .*?(\w+)#\d+L?\]", get_physical_plan(changes))[0]
        == "_salt"
    )
    assert collect_sorted_tuples(changes, "product_key", "change") == [
        ("1", "removed"),
        ("3001", "added"),
    ]
