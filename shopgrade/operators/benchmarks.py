"""Monthly five-factor benchmark scores and the portfolio's distribution of the benchmarked metrics.

Unlike the credit score, the benchmark score takes its social factor from the social profile only, and can
renormalize the weights when the profile is missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    when,
)

from shopgrade.config import MONTHLY_FACTORS, ScoringOptions
from shopgrade.functions.dates import month_start
from shopgrade.functions.numbers import null_to_zero
from shopgrade.operators.panel import monthly_panel, recent_months, with_factor_scores
from shopgrade.operators.scoring import weighted_factor_sum
from shopgrade.operators.signals import Signals
from shopgrade.operators.social import social_scores
from shopgrade.operators.terms import ScoringParams

# The relative rank error of the approximate quartiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _factor_scores(signals: Signals, options: ScoringOptions) -> DataFrame:
    return with_factor_scores(
        monthly_panel(signals, ScoringParams.fixed(options)), options.scorecard
    )


def monthly_benchmark_scores(
    signals: Signals, options: ScoringOptions, policies: Sequence[str]
) -> DataFrame:
    """Score every panel row under each policy for missing social data, excluding clients with invalid profiles."""
    scorecard = options.scorecard
    profiles = social_scores(signals.social_metrics).select(
        "client_key", "valid", "ig_score"
    )
    panel = _factor_scores(signals, options).join(profiles, "client_key", "left")
    commercial_score = weighted_factor_sum(
        ((name, col(f"{name}_score")) for name in MONTHLY_FACTORS), scorecard
    )
    has_profile = isnotnull("valid")
    score = (
        when(
            has_profile,
            commercial_score + scorecard.weights["social"] * col("ig_score"),
        )
        .when(
            col("rrss_policy") == "neutral",
            commercial_score + scorecard.weights["social"] * scorecard.neutral_social,
        )
        .otherwise(
            commercial_score / sum(scorecard.weights[name] for name in MONTHLY_FACTORS)
        )
    )
    return (
        panel.filter(~has_profile | col("valid"))
        .withColumn("rrss_policy", explode(lit(list(policies))))
        .select(
            "client_key",
            "month",
            "rrss_policy",
            has_profile.alias("has_profile"),
            score.alias("score_benchmark"),
            (100 * score).alias("score_benchmark_100"),
        )
    )


def client_benchmark_scores(
    signals: Signals, options: ScoringOptions, roster: DataFrame
) -> DataFrame:
    """Aggregate monthly scores into each client's recent mean and latest score. Both default to 0 without scores."""
    monthly_scores = monthly_benchmark_scores(signals, options, [options.rrss_policy])
    client_scores = (
        recent_months(monthly_scores, ["client_key"], ScoringParams.fixed(options))
        .groupBy("client_key")
        .agg(
            count("*").alias("months_used"),
            F.max("month").alias("latest_month"),
            avg("score_benchmark_100").alias("mean_last_n"),
            max_by("score_benchmark_100", "month").alias("latest"),
        )
    )
    invalid_profiles = social_scores(signals.social_metrics).filter(~col("valid"))
    eligible_clients = (
        roster.select("client_key")
        .distinct()
        .join(invalid_profiles, "client_key", "left_anti")
    )
    zero_filled_columns = {
        name: null_to_zero(col(name))
        for name in ("months_used", "mean_last_n", "latest")
    }
    return client_scores.join(eligible_clients, "client_key", "full").withColumns(
        zero_filled_columns
    )


def benchmark_quantiles(signals: Signals, options: ScoringOptions) -> DataFrame:
    """Estimate each month's quartiles of the positive values of the four scored metrics, with mergeable sketches."""
    values = _factor_scores(signals, options).unpivot(
        "month",
        ["purchase_revenue", "user_conv_rate", "roas", "cac"],
        "metric",
        "value",
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    estimates = [
        quartiles[index].alias(name) for index, name in enumerate(("p25", "p50", "p75"))
    ]
    positive = values.filter(col("value") > 0)
    return positive.groupBy("metric", month_start("month").alias("month")).agg(
        count("*").alias("n_values"), *estimates
    )
