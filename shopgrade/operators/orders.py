"""Operators on the store orders table, which has one row per received version of an order."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    sequence,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from shopgrade.functions.commerce import currency_or_default, is_paid
from shopgrade.functions.dates import classify_date_format, month_start, parse_date
from shopgrade.functions.numbers import null_to_zero, parse_decimal
from shopgrade.operators.relational import latest_by
from shopgrade.operators.web import web_daily_rollup

# Store revenue below the minimum counts as missing. A web-to-store revenue ratio outside the bounds is a mismatch.
_MIN_REVENUE = 0.01
_MATCH_RATIO_BOUNDS = (0.8, 1.25)

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse raw order strings into typed columns. Empty or unparseable dates and invalid amounts become null."""
    return orders.select(
        "order_id",
        "client_key",
        "received_at",
        "created_at",
        parse_date(col("created_at")).alias("order_date"),
        currency_or_default(col("currency")).alias("currency"),
        is_paid(col("payment_status")).alias("paid"),
        parse_decimal(col("total")).alias("total"),
        parse_decimal(col("subtotal")).alias("subtotal"),
        (parse_decimal(col("discount")) + parse_decimal(col("discount_gateway"))).alias(
            "discount"
        ),
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders to their latest version. Parsing happens first to reduce shuffle size."""
    return latest_by(parse_orders(orders), ["order_id"], "received_at")


def normalize_dates(orders: DataFrame) -> DataFrame:
    """Return each order's date and month, with the format of the raw date classified in `date_status`."""
    order_date = col("order_date")
    return current_orders(orders).select(
        "order_id",
        "client_key",
        "received_at",
        "created_at",
        classify_date_format(col("created_at"), order_date).alias("date_status"),
        order_date,
        month_start(order_date).alias("month"),
    )


def sales_monthly(orders: DataFrame, only_paid: bool = False) -> DataFrame:
    """Aggregate orders with a valid date and amounts by client, month and currency."""
    valid = current_orders(orders).dropna(
        subset=["order_date", "total", "subtotal", "discount"]
    )
    filtered = valid.filter("paid") if only_paid else valid
    return filtered.groupBy(
        "client_key", month_start("order_date").alias("month"), "currency"
    ).agg(
        count("*").alias("orders"),
        F.sum("total").alias("gross_revenue"),
        F.sum("subtotal").alias("subtotal"),
        F.sum("discount").alias("discount"),
        count_if("paid").alias("paid"),
        avg("total").alias("avg_order_value"),
    )


def monthly_revenue(orders: DataFrame, since: date) -> DataFrame:
    """Count and sum orders on or after `since` by client and month, regardless of payment status or currency."""
    filtered = current_orders(orders).filter(
        (col("order_date") >= since) & isnotnull("total")
    )
    return filtered.groupBy("client_key", month_start("order_date").alias("month")).agg(
        count("*").alias("orders"), F.sum("total").alias("gross_revenue")
    )


def reconcile_revenue(
    orders: DataFrame, web_daily: DataFrame, since: date
) -> DataFrame:
    """Reconcile monthly store revenue with web analytics revenue to show where the web fallback is unreliable."""
    join_keys = ["client_key", "month"]
    store = monthly_revenue(orders, since).select(
        *join_keys, col("gross_revenue").alias("store_revenue")
    )
    web = web_daily_rollup(web_daily, since).select(
        *join_keys, col("revenue").alias("web_revenue")
    )
    has_store = null_to_zero(col("store_revenue")) >= _MIN_REVENUE
    ratio = when(has_store, try_divide("web_revenue", "store_revenue"))
    min_ratio, max_ratio = _MATCH_RATIO_BOUNDS
    match_status = (
        when(~has_store, "no_store")
        .when(null_to_zero(col("web_revenue")) == 0, "no_web")
        .when(F.round(ratio, 6) < min_ratio, "web_low")
        .when(F.round(ratio, 6) > max_ratio, "web_high")
        .otherwise("agree")
    )
    return store.join(web, join_keys, "full").withColumns(
        {"ratio": ratio, "verdict": match_status}
    )


def rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compare each client's trailing 30-day revenue with the previous 30 days, for every day with an order.

    Orders are pre-aggregated by day, so each window partition has at most one row per day regardless of order volume.
    """
    valid = current_orders(orders).filter(isnotnull("order_date") & (col("total") > 0))
    daily = valid.groupBy("client_key", "order_date").agg(
        count("*").alias("orders"), F.sum("total").alias("revenue")
    )
    client_window = Window.partitionBy("client_key").orderBy("day_number")
    trailing_window = client_window.rangeBetween(-29, 0)
    previous_window = client_window.rangeBetween(-59, -30)
    rolling_sums = daily.withColumn("day_number", unix_date("order_date")).select(
        "client_key",
        "order_date",
        "revenue",
        F.sum("orders").over(trailing_window).alias("orders_30d"),
        F.sum("revenue").over(trailing_window).alias("revenue_30d"),
        null_to_zero(F.sum("revenue").over(previous_window)).alias("previous_30d"),
    )
    return rolling_sums.withColumn("trend", try_divide("revenue_30d", "previous_30d"))


def active_merchants(orders: DataFrame) -> DataFrame:
    """Estimate trailing 30-day distinct merchants and orders for each order date, across all order versions.

    One set of HyperLogLog sketches is built per day, and only the sketches are replicated across overlapping windows.
    """
    metrics = {"merchants_30d": "client_key", "orders_30d": "order_id"}
    daily = (
        parse_orders(orders)
        .groupBy(col("order_date").alias("day"))
        .agg(
            *[
                hll_sketch_agg(xxhash64(column), _SKETCH_BITS).alias(name)
                for name, column in metrics.items()
            ]
        )
    )
    windows = daily.withColumn(
        "order_date", explode(sequence("day", date_add("day", 29)))
    )
    estimates = windows.groupBy("order_date").agg(
        F.max("day").alias("last_day"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics]
    )
    return estimates.filter(col("last_day") == col("order_date")).drop("last_day")
