"""Order value distributions per client and currency, for orders with a positive total."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    log2,
    percentile_approx,
    when,
)

from shopgrade.functions.numbers import null_to_zero
from shopgrade.operators.orders import current_orders
from shopgrade.storage.scratch import materialize

_GROUP_KEY = ["client_key", "currency"]
_BUCKET_KEY = [*_GROUP_KEY, "bucket"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of the quantile sketches is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Log-scale buckets: totals within a bucket differ by up to about 2%.
_BUCKETS_PER_DOUBLING = 32


def _positive_value_orders(orders: DataFrame) -> DataFrame:
    return (
        current_orders(orders)
        .filter(col("total") > 0)
        .select(*_GROUP_KEY, "total", "paid")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order value quantiles using sketches that are built per partition and then merged."""
    quantiles = percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = [quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)]
    return (
        _positive_value_orders(orders)
        .groupBy(_GROUP_KEY)
        .agg(count("*").alias("n_orders"), *estimates)
    )


def _sum_above(column: str, partition_by: list[str], order_by: str) -> Column:
    """Sum `column` over the rows in the same window partition with a higher `order_by` value."""
    window = (
        Window.partitionBy(partition_by)
        .orderBy(desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum(column).over(window))


def _contains_rank(rank: Column) -> Column:
    """Check whether `rank` falls within a group of `n` orders preceded by `above` larger orders."""
    return (col("above") < rank) & (rank <= col("above") + col("n"))


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Compute the exact median order value and the revenue shares of the top 1% of orders and of unpaid orders.

    To avoid sorting a whole group, a fine-grained histogram locates the two median ranks and the top 1% cutoff. Only
    the buckets containing those ranks (at most three) are expanded into their distinct totals.
    """
    by_total = _positive_value_orders(orders).groupBy(*_GROUP_KEY, "total")
    counts = by_total.agg(
        count("*").alias("n"), count_if(~col("paid")).alias("n_unpaid")
    )
    totals = materialize(counts).withColumns(
        {
            "bucket": floor(log2("total") * _BUCKETS_PER_DOUBLING),
            "amount": col("n") * col("total"),
        }
    )
    cutoff_rank = ceil(col("orders") / 100)
    median_ranks = [ceil(col("orders") / 2), floor(col("orders") / 2) + 1]

    group_window = Window.partitionBy(_GROUP_KEY)
    histogram = totals.groupBy(_BUCKET_KEY).agg(
        F.sum("n").alias("n"),
        F.sum("amount").alias("amount"),
        F.sum(col("n_unpaid") * col("total")).alias("owed"),
    )
    target_buckets = (
        histogram.select(
            *_BUCKET_KEY,
            "n",
            _sum_above("n", _GROUP_KEY, "bucket").alias("above"),
            _sum_above("amount", _GROUP_KEY, "bucket").alias("amount_above"),
            F.sum("n").over(group_window).alias("orders"),
            F.sum("amount").over(group_window).alias("revenue"),
            F.sum("owed").over(group_window).alias("unpaid"),
        )
        .filter(
            _contains_rank(cutoff_rank)
            | _contains_rank(median_ranks[0])
            | _contains_rank(median_ranks[1])
        )
        .drop("n")
    )
    ranked = totals.join(target_buckets, _BUCKET_KEY).withColumns(
        {
            "above": col("above") + _sum_above("n", _BUCKET_KEY, "total"),
            "amount_above": col("amount_above")
            + _sum_above("amount", _BUCKET_KEY, "total"),
        }
    )

    median_high, median_low = (
        F.max(when(_contains_rank(rank), col("total"))) for rank in median_ranks
    )
    top_amount = F.max(
        when(
            _contains_rank(cutoff_rank),
            col("amount_above") + (cutoff_rank - col("above")) * col("total"),
        )
    )
    return ranked.groupBy(_GROUP_KEY).agg(
        F.max("orders").alias("orders"),
        F.max("revenue").alias("revenue"),
        ((median_high + median_low) / 2).alias("median_total"),
        (top_amount / F.max("revenue")).alias("top_share"),
        (F.max("unpaid") / F.max("revenue")).alias("unpaid_share"),
    )
