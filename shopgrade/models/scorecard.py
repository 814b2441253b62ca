"""Validate the manually configured scorecard against observed delinquency.

Both functions take scored clients with a boolean `bad` column, as returned by `monitoring.with_outcomes`.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit

from shopgrade.config import FACTORS
from shopgrade.functions.arrays import build_struct
from shopgrade.models.logistic import fit_logistic
from shopgrade.operators.monitoring import outcomes_by_score
from shopgrade.storage.scratch import materialize


def refit_weights(outcomes: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a logistic regression of `bad` on the five unscaled factors. Coefficients are null unless both classes occur."""
    examples = materialize(outcomes.select(*FACTORS, "bad"))
    counts = examples.agg(count("*").alias("n_clients"), count_if("bad").alias("n_bad"))
    n_clients, n_bad = counts.first()
    coefficients = dict.fromkeys((*FACTORS, "intercept"))
    if 0 < n_bad < n_clients:
        model = fit_logistic(examples, FACTORS, "bad", penalty, standardize=False)
        coefficients = {**model.coefficients, "intercept": model.intercept}
    rows = [
        build_struct(term=lit(term), coefficient=lit(value).cast("double"))
        for term, value in coefficients.items()
    ]
    return counts.select(inline(array(rows)), "n_clients", "n_bad")


def calibrate_scores(outcomes: DataFrame) -> DataFrame:
    """Map each score to a delinquency probability, non-increasing in the score, by weighted isotonic regression."""
    histogram = materialize(outcomes_by_score(outcomes))
    bad_rates = histogram.withColumns(
        {
            "position": col("score").cast("double"),
            "bad_rate": col("n_bad") / col("n_clients"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="bad_rate",
        weightCol="n_clients",
        predictionCol="p_bad",
        isotonic=False,
    )
    return (
        regression.fit(bad_rates)
        .transform(bad_rates)
        .select(*histogram.columns, "p_bad")
    )
