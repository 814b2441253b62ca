"""Sales platform: store orders from `ventas`, falling back to the per-day arrays in `ventas_diarias`."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    exists,
    flatten,
    lit,
    nullif,
    schema_of_variant,
    transform,
    when,
)

from shopgrade.functions.arrays import (
    count_where,
    group_by,
    has_null,
    array_length,
    build_struct,
    total,
)
from shopgrade.functions.commerce import currency_or_default, is_paid
from shopgrade.functions.dates import month_start, parse_date
from shopgrade.functions.numbers import parse_decimal
from shopgrade.functions.text import is_empty
from shopgrade.functions.variants import (
    transform_objects,
    is_malformed_object,
    objects,
    text_at,
    values_at,
)
from shopgrade.platforms.base import (
    Extract,
    Platform,
    has_invalid_numbers,
    get_rejection_reason,
)
from shopgrade.platforms.layout import ListOf, MapOf, ScalarKind, to_ddl_fields

_ORDER_LAYOUT = {
    "created_at": ScalarKind.DATE,
    **dict.fromkeys(("payment_status", "currency"), ScalarKind.TEXT),
    **dict.fromkeys(
        ("total", "subtotal", "discount", "discount_gateway"), ScalarKind.DECIMAL
    ),
}
_ORDER_WITH_ID_LAYOUT = {"id": ScalarKind.ANY, **_ORDER_LAYOUT}
_LAYOUT = {
    "ventas": ListOf(_ORDER_WITH_ID_LAYOUT),
    "ventas_diarias": MapOf(ListOf(_ORDER_WITH_ID_LAYOUT)),
}


def _get_raw_orders(document: Column, fields: str) -> Column:
    days = values_at(document, "$.ventas_diarias")
    daily_orders = flatten(
        array_compact(transform(days, lambda day: objects(day, fields=fields)))
    )
    return coalesce(
        objects(document, "$.ventas", fields=fields),
        daily_orders,
        when(is_malformed_object(document, "$.ventas_diarias"), array(lit(None))),
    )


def _parse_order(order: Column) -> Column:
    return build_struct(
        order_date=parse_date(order["created_at"]),
        currency=currency_or_default(order["currency"]),
        total=parse_decimal(order["total"]),
        subtotal=parse_decimal(order["subtotal"]),
        discount=parse_decimal(order["discount"])
        + parse_decimal(order["discount_gateway"]),
        paid=is_paid(order["payment_status"]),
    )


def _parse_order_with_id(order: Column) -> Column:
    """Parse an order and add `order_id`, which is null unless the ID is a non-empty string or a JSON integer."""
    has_valid_id_type = schema_of_variant(order["id"]).rlike(
        r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))$"
    )
    return _parse_order(order).withField(
        "order_id", when(has_valid_id_type, nullif(text_at(order["id"]), lit("")))
    )


def _parse_snapshot(
    document: Column,
    order: dict = _ORDER_LAYOUT,
    read: Callable[[Column], Column] = _parse_order,
) -> Column:
    """Parse the orders. Those without a date are filtered out first, so their amounts cannot fail validation."""
    filtered_orders = F.filter(
        _get_raw_orders(document, to_ddl_fields(order)),
        lambda raw_order: raw_order.isNull() | ~is_empty(raw_order["created_at"]),
    )
    return transform_objects(filtered_orders, read)


def _validate_snapshot(orders: Column) -> Column:
    return get_rejection_reason(
        bad_shape=has_null(orders),
        bad_date=has_null(orders["order_date"]),
        bad_number=exists(
            orders,
            lambda order: has_invalid_numbers(order, ("total", "subtotal", "discount")),
        ),
    )


def _aggregate_orders(orders: Column) -> Column:
    revenue = total(orders["total"], "double")
    return build_struct(
        month=orders[0]["month"],
        currency=orders[0]["currency"],
        orders=array_length(orders),
        gross_revenue=revenue,
        subtotal=total(orders["subtotal"], "double"),
        discount=total(orders["discount"], "double"),
        paid=count_where(orders, lambda order: order["paid"]),
        avg_order_value=revenue / array_length(orders),
    )


def _extract_monthly(orders: Column) -> Column:
    orders_with_month = transform(
        orders, lambda order: order.withField("month", month_start(order["order_date"]))
    )
    return transform(
        group_by(orders_with_month, "month", "currency"), _aggregate_orders
    )


def _extract_paid_monthly(orders: Column) -> Column:
    return _extract_monthly(F.filter(orders, lambda order: order["paid"]))


PLATFORM = Platform("tn", ("tiendanube",), _LAYOUT, _parse_snapshot, _validate_snapshot)
ORDERS = Extract("orders", PLATFORM, lambda orders: orders)
MONTHLY = Extract("tn_sales_monthly", PLATFORM, _extract_monthly)
PAID_MONTHLY = Extract("tn_sales_monthly", PLATFORM, _extract_paid_monthly)

# Only the order history needs IDs, so it uses its own parser in a separate parsing pass.
_PLATFORM_WITH_IDS = replace(
    PLATFORM,
    read=partial(
        _parse_snapshot, order=_ORDER_WITH_ID_LAYOUT, read=_parse_order_with_id
    ),
)
ORDERS_WITH_IDS = Extract(
    "identified_orders", _PLATFORM_WITH_IDS, lambda orders: orders
)
