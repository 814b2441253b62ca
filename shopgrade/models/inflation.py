"""Detect merchants whose orders, traffic or video reach look inflated to game the score.

There are no labels, so merchants are compared against the portfolio. Each signal rises with one type of manipulation.
Its median and upper spread are estimated over all merchants, and a merchant's suspicion is its highest robust z-score.
Small samples are noisy, so their signals are shrunk towards the median; no merchant is excluded for having little data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from shopgrade.config import Scorecard
from shopgrade.functions.dates import month_start
from shopgrade.functions.numbers import finite_or_null, null_to_zero, min_max_scale
from shopgrade.operators.orders import current_orders
from shopgrade.operators.relational import latest_by, union_all
from shopgrade.operators.videos import parse_videos
from shopgrade.operators.web import web_days
from shopgrade.storage.scratch import materialize

# For each area: its sample size column, and the sample size at which noise equals the spread between merchants.
_AREAS = {
    "orders": ("n_orders", 10),
    "traffic": ("n_traffic_days", 7),
    "video": ("n_video_views", 500),
}

# In a normal distribution the 90th percentile lies this many standard deviations above the median.
_P90_Z_SCORE = 1.2816

# Signals are logarithms or ratings. This floor keeps tiny differences from becoming outliers in a uniform portfolio.
_MIN_SPREAD = 0.1


def _safe_sum(name: str) -> Column:
    """Sum a count column as doubles to avoid overflow, returning 0 instead of null."""
    return null_to_zero(F.sum(col(name).cast("double")))


def _unpivot_signals(
    client_stats: DataFrame, area: str, exact: bool = False, **signals: Column
) -> DataFrame:
    """Unpivot to one row per client and signal. `reliability` grows with the client's `evidence`, or is 1 if `exact`."""
    evidence = col("evidence").cast("double")
    reliability = lit(1.0) if exact else sqrt(evidence / (evidence + _AREAS[area][1]))
    shared_cols = {"evidence": evidence, "reliability": reliability, "area": lit(area)}
    wide = client_stats.withColumns(
        shared_cols | {name: finite_or_null(value) for name, value in signals.items()}
    )
    return wide.unpivot(["client_key", *shared_cols], list(signals), "signal", "value")


def _order_signals(orders: DataFrame) -> DataFrame:
    """Compute signals for unpaid, outsized and cloned orders. Revenue includes unpaid orders, so all can inflate it."""
    amount_stats = orders.groupBy("client_key", "total").agg(
        count("*").alias("n"), F.sum("unpaid").alias("unpaid")
    )
    client_stats = amount_stats.groupBy("client_key").agg(
        F.sum("n").alias("evidence"),
        (F.max("n") - 1).alias("clones"),
        F.max("total").alias("largest"),
        F.sum(col("n") * col("total")).alias("revenue"),
        F.sum("unpaid").alias("unpaid"),
    )
    n_orders = col("evidence")
    unpaid_share = col("unpaid") / col("revenue")
    return _unpivot_signals(
        client_stats,
        "orders",
        unpaid_revenue=log1p(n_orders * unpaid_share)
        - log1p(n_orders * (1 - unpaid_share)),
        outsized_order=log(col("largest") / col("revenue") * n_orders),
        cloned_orders=log(n_orders / (n_orders - col("clones"))),
    )


def _rating_signals(orders: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Compute the revenue rating lift from unpaid orders. A single order can cause it, so no shrinkage is applied."""
    rating, paid_rating = (
        min_max_scale(F.sum(amount), *scorecard.revenue)
        for amount in ("total", col("total") - col("unpaid"))
    )
    lift = when(count("order_date") > 0, rating - paid_rating)
    monthly_lift = orders.groupBy("client_key", month_start("order_date")).agg(
        count("*").alias("n"), lift.alias("lift")
    )
    client_stats = monthly_lift.groupBy("client_key").agg(
        F.sum("n").alias("evidence"), null_to_zero(avg("lift")).alias("lift")
    )
    return _unpivot_signals(
        client_stats, "orders", exact=True, unpaid_rating=col("lift")
    )


def _traffic_signals(web_daily: DataFrame) -> DataFrame:
    """Compute traffic signals: fake transactions raise the conversion rate, and purchased visits come in bursts."""
    daily_totals = (
        web_days(web_daily)
        .filter(col("sessions") > 0)
        .groupBy("client_key", "report_date")
        .agg(
            _safe_sum("sessions").alias("sessions"),
            _safe_sum("transactions").alias("transactions"),
        )
    )
    client_stats = daily_totals.groupBy("client_key").agg(
        count("*").alias("evidence"),
        log((F.sum("transactions") + 1) / F.sum("sessions")).alias("conversion"),
        (F.max(log("sessions")) - avg(log("sessions"))).alias("burst"),
    )
    return _unpivot_signals(
        client_stats,
        "traffic",
        conversion_rate=col("conversion"),
        session_burst=col("burst"),
    )


def _video_signals(video_records: DataFrame) -> DataFrame:
    """Compute video signals: fake views get no engagement; fake comments and shares (weighted most) outnumber likes."""
    latest_videos = latest_by(
        parse_videos(video_records), ["client_key", "video_key"], "fetched_at", "pos"
    )
    client_stats = latest_videos.groupBy("client_key").agg(
        greatest(_safe_sum("views"), lit(0)).alias("evidence"),
        greatest(_safe_sum("likes"), lit(1)).alias("likes"),
        greatest(_safe_sum("comments") + _safe_sum("shares"), lit(1)).alias(
            "responses"
        ),
    )
    return _unpivot_signals(
        client_stats,
        "video",
        silent_views=log(col("evidence") / (col("likes") + col("responses"))),
        responses_without_likes=log(col("responses") / col("likes")),
    )


def detect_inflation(
    orders: DataFrame,
    web_daily: DataFrame,
    video_records: DataFrame,
    threshold: float = 3.5,
    scorecard: Scorecard = Scorecard(),
) -> DataFrame:
    """Compute robust z-scores against the portfolio for every merchant in the three tables.

    Each area has a z-score (null if it has no usable rows) and a sample size. `suspicion` is the highest z-score, or 0
    if there is none; `strongest_signal` names the signal behind it, and `inflated` is true if it exceeds `threshold`.
    """
    unpaid_amount = when(col("paid"), 0.0).otherwise(col("total")).alias("unpaid")
    sales = materialize(
        current_orders(orders)
        .filter("total > 0")
        .select("client_key", "order_date", "total", unpaid_amount)
    )
    signal_dfs = [_order_signals(sales), _rating_signals(sales, scorecard)]
    signal_dfs += [_traffic_signals(web_daily), _video_signals(video_records)]
    signals = materialize(union_all(signal_dfs).filter(isnotnull("value")))
    median, p90 = (percentile_approx("value", [0.5, 0.9])[index] for index in range(2))
    spread = greatest((p90 - median) / _P90_Z_SCORE, lit(_MIN_SPREAD))
    signal_stats = signals.groupBy("signal").agg(
        median.alias("median"), spread.alias("spread")
    )

    z_score = col("reliability") * (col("value") - col("median")) / col("spread")
    area_aggs = []
    for area, (count_col, _) in _AREAS.items():
        in_area = col("area") == area
        evidence = least(
            null_to_zero(F.max(when(in_area, col("evidence")))), lit(2.0**62)
        ).cast("bigint")
        area_aggs += [
            F.max(when(in_area, z_score)).alias(f"{area}_suspicion"),
            evidence.alias(count_col),
        ]
    client_key_dfs = [
        df.select("client_key") for df in (orders, web_daily, video_records)
    ]
    return (
        union_all([signals.join(broadcast(signal_stats), "signal"), *client_key_dfs])
        .filter(isnotnull("client_key"))
        .groupBy("client_key")
        .agg(
            *area_aggs,
            null_to_zero(F.max(z_score)).alias("suspicion"),
            max_by("signal", struct(z_score, "signal")).alias("strongest_signal"),
            (null_to_zero(F.max(z_score)) > threshold).alias("inflated"),
        )
    )
