"""Operators on the catalog products table, which has one row per listed product and fetch.

Windows run over a sequence of fetches, never over all products in a fetch, so catalogs of any size are distributed
across the cluster. The only join on the fetch key is salted by product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from shopgrade.functions.arrays import build_struct
from shopgrade.functions.commerce import (
    availability_score,
    is_approved,
    has_listing_fields,
    is_feed,
)
from shopgrade.functions.dates import days_between
from shopgrade.functions.text import first_non_empty, has_content, is_empty, strip
from shopgrade.operators.relational import salted_join, top_n_by

_FETCH_KEY = ["client_key", "fetched_at"]
_PRODUCT_KEY = ["client_key", "product_key"]


def check_products(products: DataFrame) -> DataFrame:
    """Check the first listing of each feed product in each fetch for completeness, availability and approval."""
    product_key = first_non_empty(col("offer_id"), col("product_id"))
    has_price = ~is_empty(col("price.value")) & ~is_empty(col("price.currency"))
    listings = products.filter(
        is_feed(col("source")) & has_content(product_key)
    ).select(
        *_FETCH_KEY,
        strip(product_key).alias("product_key"),
        "pos",
        (
            has_listing_fields(col("title"), col("link"), col("image_link")) & has_price
        ).alias("complete"),
        availability_score(col("availability")).alias("inventory"),
        is_approved(col("issues"), col("destination_statuses")).alias("approved"),
    )
    deduplicated = top_n_by(
        listings, [*_FETCH_KEY, "product_key"], ["pos"], 1, "listing"
    ).drop("listing")
    return deduplicated.withColumn(
        "ok", col("complete") & col("approved") & (col("inventory") > 0)
    )


def catalog_changes(products: DataFrame) -> DataFrame:
    """List feed products that were added, removed, broken, repaired or changed stock since the client's previous fetch."""
    fetch_window = Window.partitionBy("client_key").orderBy("fetched_at")
    adjacent = {
        "previous_at": lag("fetched_at").over(fetch_window),
        "next_at": lead("fetched_at").over(fetch_window),
    }
    fetches = products.select(_FETCH_KEY).distinct().withColumns(adjacent)

    product_window = Window.partitionBy(_PRODUCT_KEY).orderBy("fetched_at")
    was_listed = lag("fetched_at").over(product_window) == col("previous_at")
    compared = salted_join(
        check_products(products), fetches, _FETCH_KEY, spread_by="product_key"
    ).withColumns(
        {
            "old_inventory": when(was_listed, lag("inventory").over(product_window)),
            "was_ok": lag("ok").over(product_window),
            "leaves": ~lead("fetched_at")
            .over(product_window)
            .eqNullSafe(col("next_at")),
        }
    )
    change_type = (
        when(isnull("previous_at"), None)
        .when(isnull("old_inventory"), "added")
        .when(col("was_ok") & ~col("ok"), "broken")
        .when(col("ok") & ~col("was_ok"), "repaired")
        .when(col("inventory") != col("old_inventory"), "stock")
    )
    current_event = build_struct(
        fetched_at=col("fetched_at"),
        previous_at=col("previous_at"),
        change=change_type,
        old_inventory=col("old_inventory"),
        new_inventory=col("inventory"),
    )
    removal_event = build_struct(
        fetched_at=col("next_at"),
        previous_at=col("fetched_at"),
        change=when(col("leaves"), "removed"),
        old_inventory=col("inventory"),
        new_inventory=lit(None),
    )
    changes = compared.select(
        *_PRODUCT_KEY, inline(array(current_event, removal_event))
    ).filter(isnotnull("change"))
    return changes.select(
        *_FETCH_KEY,
        "product_key",
        "previous_at",
        "change",
        "old_inventory",
        "new_inventory",
    )


def stockout_spells(products: DataFrame) -> DataFrame:
    """Find runs of consecutive fetches in which a feed product was unavailable, ignoring fetches that don't list it."""
    window = Window.partitionBy(_PRODUCT_KEY).orderBy("fetched_at")
    is_available = col("inventory") > 0
    spells = (
        check_products(products)
        .withColumns(
            {
                "spell": count_if(is_available).over(window),
                "next_at": lead("fetched_at").over(window),
            }
        )
        .filter(~is_available)
        .groupBy(*_PRODUCT_KEY, "spell")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("n_fetches"),
            max_by("next_at", "fetched_at").alias("restocked_at"),
        )
    )
    days_out = days_between(col("started_at"), coalesce("restocked_at", "last_seen_at"))
    return spells.drop("spell").withColumn("days_out", days_out)
