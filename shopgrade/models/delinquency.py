"""Predict which merchants in good standing will become delinquent within three months."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, log1p

from shopgrade.functions.commerce import BAD_GRADE, BEST_GRADE
from shopgrade.functions.dates import month_index, month_start, utc_day
from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.text import is_in_ignore_case
from shopgrade.models.logistic import fit_logistic
from shopgrade.operators.debts import parse_loans
from shopgrade.storage.scratch import materialize

_HORIZON_MONTHS = 3
_L2_PENALTY = 0.005
_LOST_STATUSES = ("voided", "refunded", "abandoned")
_FEATURES = (
    "is_late",
    "late_lenders",
    "late_months",
    "recently_bad",
    "lost_orders",
    "order_trend",
)

# Smoothing pseudo-counts: rates are computed as if this many extra on-time months or non-lost order states were seen.
_PRIOR_MONTHS = 4
_PRIOR_ORDER_STATES = 20


def _monthly_bureau_features(debts: DataFrame) -> DataFrame:
    lender_grades = (
        parse_loans(debts)
        .groupBy("client_key", "month", "lender")
        .agg(F.max("grade").alias("grade"))
    )
    return lender_grades.groupBy("client_key", "month").agg(
        F.max("grade").alias("grade"),
        avg((col("grade") > BEST_GRADE).cast("double")).alias("late_lenders"),
    )


def _monthly_order_features(orders: DataFrame) -> DataFrame:
    """Count order states by month received. A lender could not know of them earlier, so this avoids data leakage."""
    is_lost = is_in_ignore_case(col("payment_status"), *_LOST_STATUSES)
    order_states = orders.select(
        "order_id", "received_at", "client_key", is_lost.alias("lost")
    ).distinct()
    return order_states.groupBy(
        "client_key", month_start(utc_day(col("received_at"))).alias("month")
    ).agg(count("*").alias("states"), count_if("lost").alias("lost"))


def build_delinquency_examples(debts: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one example for each month in which a client was in good standing and the outcome is known.

    `label` is true if a bad grade followed within three months. Features use only the current and earlier months.
    """
    client_window = Window.partitionBy("client_key").orderBy("month_number")
    grade = col("grade")

    def window_sum(
        value: Column, start: int = Window.unboundedPreceding, end: int = 0
    ) -> Column:
        return null_to_zero(
            F.sum(value.cast("bigint")).over(client_window.rangeBetween(start, end))
        )

    client_months = _monthly_bureau_features(debts).join(
        _monthly_order_features(orders), ["client_key", "month"], "full"
    )
    features = client_months.withColumn(
        "month_number", month_index("month")
    ).withColumns(
        {
            "label": F.max(grade).over(client_window.rangeBetween(1, _HORIZON_MONTHS))
            >= BAD_GRADE,
            "is_late": (grade > BEST_GRADE).cast("double"),
            "late_months": window_sum(grade > BEST_GRADE)
            / (window_sum(grade.isNotNull()) + _PRIOR_MONTHS),
            "recently_bad": (window_sum(grade >= BAD_GRADE, -2) > 0).cast("double"),
            "lost_orders": window_sum(col("lost"))
            / (window_sum(col("states")) + _PRIOR_ORDER_STATES),
            "order_trend": log1p(window_sum(col("states"), -2))
            - log1p(window_sum(col("states"), -5, -3)),
        }
    )
    examples = features.filter((grade < BAD_GRADE) & isnotnull("label"))
    return examples.select("client_key", "month", "label", *_FEATURES)


def predict_delinquency(
    examples: DataFrame, train_until: date, first_month: date, last_month: date
) -> DataFrame:
    """Train on examples up to `train_until` and predict a `probability` for those from `first_month` to `last_month`.

    Leave a three-month gap between the two periods, so that training labels don't leak the predicted months. Unless
    the training set contains both classes, every example gets the smoothed training base rate.
    """
    examples = materialize(examples)
    training = examples.filter(col("month") <= train_until)
    n_examples, n_positives = training.agg(count("*"), count_if("label")).first()
    probability = lit((n_positives + 1) / (n_examples + 2))
    if 0 < n_positives < n_examples:
        probability = fit_logistic(
            training, _FEATURES, "label", _L2_PENALTY, standardize=True
        ).probability()
    holdout = examples.filter(col("month").between(first_month, last_month))
    return holdout.select(
        "client_key", "month", "label", probability.alias("probability")
    )
