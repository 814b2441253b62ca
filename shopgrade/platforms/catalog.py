"""Product catalog platform, with support for three document layouts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    lower,
    schema_of_variant,
    transform,
    try_divide,
    when,
)

from shopgrade.functions.arrays import (
    count_where,
    group_by,
    has_null,
    array_length,
    let,
    build_struct,
    total,
)
from shopgrade.functions.commerce import (
    availability_score,
    is_approved,
    has_listing_fields,
    is_feed,
)
from shopgrade.functions.dates import parse_date, utc_day
from shopgrade.functions.numbers import ratio_or_zero
from shopgrade.functions.text import is_empty, null_to_empty, strip
from shopgrade.functions.variants import (
    transform_objects,
    first_truthy,
    has_elements,
    is_array,
    is_malformed_object,
    is_object,
    objects,
    text_at,
    timestamp_at,
    truthy,
    value_at,
)
from shopgrade.platforms.base import (
    Extract,
    Platform,
    get_rejection_reason,
    upload_time,
)
from shopgrade.platforms.layout import ListOf, ScalarKind, to_ddl_fields

# Feed health score weights for the share of healthy products and for their inventory score.
_STATUS_WEIGHT = 0.75
_INVENTORY_WEIGHT = 0.25

_ISSUE_LAYOUT = {"severity": ScalarKind.TEXT}
_DESTINATION_LAYOUT = {"approved": ScalarKind.ANY, "status": ScalarKind.TEXT}
_PRODUCT_LAYOUT = {
    **dict.fromkeys(("offerId", "id"), ScalarKind.ANY),
    **dict.fromkeys(
        ("source", "title", "link", "imageLink", "availability"), ScalarKind.TEXT
    ),
    "price": {"value": ScalarKind.ANY, "currency": ScalarKind.ANY},
    "issues": ListOf(_ISSUE_LAYOUT),
    **dict.fromkeys(
        ("destinationStatuses", "destinations"), ListOf(_DESTINATION_LAYOUT)
    ),
}
_WRAPPER_LAYOUT = dict.fromkeys(("products", "items"), ListOf(_PRODUCT_LAYOUT))
_LAYOUT = {
    "fetched_at": ScalarKind.TEXT,
    "endDate": ScalarKind.DATE,
    "metrics": {"products": (ListOf(_PRODUCT_LAYOUT), _WRAPPER_LAYOUT)},
    **_WRAPPER_LAYOUT,
}

_PRODUCTS_JSON_PATH = "$.metrics.products"


def _get_raw_products(document: Column) -> Column:
    """Return the raw products. `metrics.products` is an array, a wrapper object or a placeholder for a top-level array."""

    def get_products_at(*paths: str) -> Column:
        return objects(document, *paths, fields=to_ddl_fields(_PRODUCT_LAYOUT))

    return (
        when(
            is_object(document, _PRODUCTS_JSON_PATH),
            get_products_at(
                f"{_PRODUCTS_JSON_PATH}.products", f"{_PRODUCTS_JSON_PATH}.items"
            ),
        )
        .when(
            is_array(document, _PRODUCTS_JSON_PATH),
            get_products_at(_PRODUCTS_JSON_PATH),
        )
        .when(
            value_at(document, _PRODUCTS_JSON_PATH).isNotNull(),
            get_products_at("$.products", "$.items"),
        )
    )


def _parse_destination(entry: Column) -> Column:
    """Parse a destination status. `approved` must be a JSON boolean; values such as 0 and "false" become null."""
    raw_approved = entry["approved"]
    approved = when(
        schema_of_variant(raw_approved) == "BOOLEAN", raw_approved.try_cast("boolean")
    )
    return build_struct(approved=approved, status=entry["status"])


def _parse_product(product: Column) -> Column:
    price = product["price"]
    destinations = coalesce(
        objects(
            product["destinationStatuses"], fields=to_ddl_fields(_DESTINATION_LAYOUT)
        ),
        objects(product["destinations"], fields=to_ddl_fields(_DESTINATION_LAYOUT)),
    )
    return build_struct(
        product_key=null_to_empty(
            strip(text_at(first_truthy(product["offerId"], product["id"])))
        ),
        source=product["source"],
        title=product["title"],
        availability=product["availability"],
        inventory=availability_score(product["availability"]),
        described=has_listing_fields(
            product["title"], product["link"], product["imageLink"]
        ),
        misshapen_price=is_malformed_object(price),
        has_price=truthy(value_at(price, "$.value"))
        & truthy(value_at(price, "$.currency")),
        issues=coalesce(
            objects(product["issues"], fields=to_ddl_fields(_ISSUE_LAYOUT)), array()
        ),
        destinations=transform_objects(destinations, _parse_destination),
    )


def _parse_snapshot(document: Column) -> Column:
    end_date = text_at(document, "$.endDate")
    return build_struct(
        misshapen=is_malformed_object(document, "$.metrics", allow_null=False),
        fetched_at=timestamp_at(document, "$.fetched_at"),
        dated=~is_empty(end_date),
        end_date=let(end_date, parse_date),
        nested=has_elements(document, f"{_PRODUCTS_JSON_PATH}.products"),
        products=transform_objects(_get_raw_products(document), _parse_product),
    )


def _is_malformed_product(product: Column) -> Column:
    has_malformed_arrays = has_null(product["issues"]) | has_null(
        product["destinations"]
    )
    return product.isNull() | product["misshapen_price"] | has_malformed_arrays


def _validate_snapshot(content: Column) -> Column:
    return get_rejection_reason(
        bad_shape=content["misshapen"]
        | exists(content["products"], _is_malformed_product),
        bad_date=content["dated"] & content["end_date"].isNull(),
    )


def _count_in_stock(products: Column) -> Column:
    return count_where(products, lambda product: product["inventory"] == 1)


def _is_healthy_product(product: Column) -> Column:
    approved = is_approved(product["issues"], product["destinations"])
    return (
        product["described"]
        & product["has_price"]
        & (product["inventory"] > 0)
        & approved
    )


def _extract_feed_health(content: Column) -> Column:
    """Compute health metrics for the merchant's feed, deduplicating by product key and keeping the first listing."""
    feed_products = F.filter(
        content["products"],
        lambda product: is_feed(product["source"]) & (product["product_key"] != ""),
    )
    unique_products = transform(
        group_by(feed_products, "product_key"), lambda listings: listings[0]
    )

    def build_metrics(products: Column, healthy_products: Column) -> Column:
        ok_share = ratio_or_zero(array_length(healthy_products), array_length(products))
        inventory_score = ratio_or_zero(
            total(healthy_products["inventory"], "double"),
            array_length(healthy_products),
        )
        return build_struct(
            as_of_date=coalesce(
                content["end_date"],
                utc_day(coalesce(content["fetched_at"], upload_time())),
            ),
            fetched_at=content["fetched_at"],
            n_products=array_length(products),
            product_status_ok_share=ok_share,
            inventory_score=inventory_score,
            in_stock_share=ratio_or_zero(
                _count_in_stock(healthy_products), array_length(healthy_products)
            ),
            merchant_basic=_STATUS_WEIGHT * ok_share
            + _INVENTORY_WEIGHT * inventory_score,
        )

    return array(
        let(
            unique_products,
            lambda products: let(
                F.filter(products, _is_healthy_product),
                lambda healthy: build_metrics(products, healthy),
            ),
        )
    )


def _is_sellable(product: Column) -> Column:
    meets_price_requirement = product["has_price"] | ~is_feed(strip(product["source"]))
    return product["described"] & meets_price_requirement & (product["inventory"] > 0)


def _extract_catalog_shares(content: Column) -> Column:
    """Compute catalog-wide shares for the score overlay. Only the nested `products` layout is counted.

    Unlike feed health, this includes all sources and duplicates, ignores approval status and requires a price only
    for feed products.
    """
    products = when(content["nested"], content["products"]).otherwise(array())
    product_count = array_length(products)
    return array(
        build_struct(
            n_products=product_count,
            ok_share=try_divide(count_where(products, _is_sellable), product_count),
            inventory_score=try_divide(
                total(products["inventory"], "double"), product_count
            ),
            in_stock_share=try_divide(_count_in_stock(products), product_count),
        )
    )


def _extract_products(content: Column) -> Column:
    return transform(
        content["products"],
        lambda product, position: build_struct(
            pos=position.cast("bigint"),
            product_key=product["product_key"],
            source=lower(null_to_empty(product["source"])),
            title=null_to_empty(strip(product["title"])),
            availability=lower(null_to_empty(strip(product["availability"]))),
            has_price=product["has_price"],
            n_issues=array_length(product["issues"]),
        ),
    )


PLATFORM = Platform(
    "merchant", ("merchant",), _LAYOUT, _parse_snapshot, _validate_snapshot
)
PRODUCTS = Extract("products", PLATFORM, _extract_products)
FEED_HEALTH = Extract("merchant_metrics", PLATFORM, _extract_feed_health)
SHARES = Extract("catalog_shares", PLATFORM, _extract_catalog_shares)
