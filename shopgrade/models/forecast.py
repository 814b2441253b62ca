"""Forecast each merchant's web revenue for an upcoming month.

Revenue is traffic times revenue per visit. Traffic is measured accurately and its changes are real, while revenue per
visit is noisy, so each is exponentially smoothed on a log scale with its own decay factor. The two decay factors and
the month-over-month drift are fitted to the whole portfolio's one-step-ahead errors in earlier months.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_size,
    avg,
    col,
    collect_list,
    datediff,
    day,
    element_at,
    exp,
    inline,
    last_day,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from shopgrade.functions.arrays import build_struct, total
from shopgrade.functions.dates import month_index, month_start
from shopgrade.functions.numbers import null_to_zero
from shopgrade.operators.web import web_days
from shopgrade.storage.scratch import materialize

# Candidate decay factors for the grid search: the fraction of its weight an observation retains per month of age.
_TRAFFIC_DECAYS = (0.1, 0.4, 0.7)
_VALUE_DECAYS = (0.4, 0.7, 1.0)
_DEFAULT_PARAMS = {"traffic_decay": 0.4, "value_decay": 0.7, "drift": 0.0}

# The lookback window of a forecast, and the minimum number of months in it that must have revenue.
_HISTORY_MONTHS = 6
_MIN_HISTORY_MONTHS = 3


def _monthly_web_revenue(web_daily: DataFrame, since: date | None) -> DataFrame:
    """Aggregate months with positive revenue. Rates are per day covered, so a partial first month isn't understated."""
    days_covered = datediff(F.max("report_date"), F.min("report_date")) + 1
    grouped = web_days(web_daily, since).groupBy(
        "client_key", month_start("report_date").alias("month")
    )
    totals = grouped.agg(
        F.sum("revenue").alias("revenue"),
        log(F.sum("revenue") / days_covered).alias("daily_revenue"),
        log(F.sum(col("sessions").cast("double")) / days_covered).alias(
            "daily_traffic"
        ),
    )
    return totals.filter(col("revenue") > 0).withColumn(
        "month_number", month_index("month")
    )


def _history_entry() -> Column:
    return struct("month_number", "revenue", "daily_revenue", "daily_traffic")


def _exp_weighted_mean(rate_field: str, decay_col: str) -> Column:
    """Return the exponentially weighted mean of `rate_field` over the `history` entries where it is not null."""
    observations = F.filter("history", lambda entry: entry[rate_field].isNotNull())
    weights = transform(
        observations,
        lambda entry: F.pow(decay_col, month_index("month") - entry["month_number"]),
    )
    weighted_values = zip_with(
        weights, observations[rate_field], lambda weight, value: weight * value
    )
    return try_divide(total(weighted_values, "double"), total(weights, "double"))


def _log_forecast() -> Column:
    traffic_change = _exp_weighted_mean(
        "daily_traffic", "traffic_decay"
    ) - _exp_weighted_mean("daily_traffic", "value_decay")
    return (
        _exp_weighted_mean("daily_revenue", "value_decay")
        + null_to_zero(traffic_change)
        + log(day(last_day("month")))
    )


def _fit_params(monthly_revenue: DataFrame) -> dict[str, float]:
    """Grid-search the two decay factors for the lowest mean absolute error, with their median residual as `drift`."""
    history_window = (
        Window.partitionBy("client_key")
        .orderBy("month_number")
        .rangeBetween(-_HISTORY_MONTHS, -1)
    )
    param_grid = [
        build_struct(traffic_decay=lit(traffic_decay), value_decay=lit(value_decay))
        for traffic_decay, value_decay in product(_TRAFFIC_DECAYS, _VALUE_DECAYS)
    ]
    best_params = (
        monthly_revenue.withColumn(
            "history", collect_list(_history_entry()).over(history_window)
        )
        .filter(array_size("history") >= _MIN_HISTORY_MONTHS)
        .select("*", inline(array(param_grid)))
        .withColumn("error", log("revenue") - _log_forecast())
        .groupBy("traffic_decay", "value_decay")
        .agg(
            avg(F.abs("error")).alias("loss"),
            percentile_approx("error", 0.5).alias("drift"),
        )
        .orderBy(F.round("loss", 9), "traffic_decay", "value_decay")
        .drop("loss")
        .first()
    )
    return best_params.asDict() if best_params else _DEFAULT_PARAMS


def forecast_revenue(
    web_daily: DataFrame, month: date, since: date | None = None
) -> DataFrame:
    """Forecast `month` from earlier data only, for clients with revenue in at least three of the previous six months.

    `last_revenue` is the revenue of the latest of those months, and `actual` is the revenue of `month` itself, if any.
    """
    monthly_revenue = materialize(_monthly_web_revenue(web_daily, since))
    is_past = col("month") < month
    param_cols = {
        name: lit(value)
        for name, value in _fit_params(monthly_revenue.filter(is_past)).items()
    }
    client_histories = (
        monthly_revenue.filter(
            col("month").between(add_months(lit(month), -_HISTORY_MONTHS), month)
        )
        .groupBy("client_key")
        .agg(
            sort_array(collect_list(when(is_past, _history_entry()))).alias("history"),
            F.max(when(~is_past, col("revenue"))).alias("actual"),
        )
        .withColumns({**param_cols, "month": lit(month)})
    )
    return client_histories.filter(array_size("history") >= _MIN_HISTORY_MONTHS).select(
        "client_key",
        element_at("history", -1)["revenue"].alias("last_revenue"),
        "actual",
        exp(_log_forecast() + col("drift")).alias("forecast"),
    )
