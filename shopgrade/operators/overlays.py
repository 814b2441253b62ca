"""The two optional overlays on the base score: catalog quality and credit bureau standing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, least, lit, when

from shopgrade.config import Scorecard
from shopgrade.functions.commerce import CRITICAL_GRADE, HIGH_RISK_GRADE
from shopgrade.functions.numbers import clip, null_to_zero
from shopgrade.operators.digest import explode_latest_extract
from shopgrade.operators.terms import ScoringParams
from shopgrade.platforms import bureau, catalog

OVERLAY_EXTRACTS = (catalog.SHARES, bureau.DEBT_SUMMARY)

# Catalog score weights, and the share thresholds below which a catalog is flagged.
_STATUS_WEIGHT = 0.70
_INVENTORY_WEIGHT = 0.30
_LOW_STATUS_THRESHOLD = 0.70
_LOW_STOCK_THRESHOLD = 0.60

# Minimum number of bad months for a high-risk grade to cap the score.
_HIGH_RISK_MONTHS = 3


def catalog_overlay(digests: DataFrame) -> DataFrame:
    """Score each client's latest accepted catalog from 0 to 1. `flags` is informational and never affects a score."""
    flags = concat_ws(
        ",",
        when(col("n_products") == 0, "mc_missing"),
        when(col("ok_share") < _LOW_STATUS_THRESHOLD, "mc_low_status"),
        when(col("in_stock_share") < _LOW_STOCK_THRESHOLD, "mc_low_stock"),
    )
    return explode_latest_extract(digests, catalog.SHARES).select(
        "client_key",
        "n_products",
        "ok_share",
        "inventory_score",
        "in_stock_share",
        (
            _STATUS_WEIGHT * col("ok_share")
            + _INVENTORY_WEIGHT * col("inventory_score")
        ).alias("catalog_score"),
        flags.alias("flags"),
    )


def bureau_standing(digests: DataFrame) -> DataFrame:
    """Return the 12-month metrics from each client's latest accepted bureau snapshot."""
    return explode_latest_extract(digests, bureau.DEBT_SUMMARY).select(
        "client_key",
        "worst_situation_12m",
        "months_bad_12m",
        "entity_count_12m",
        "periods",
    )


def score_bureau_standing(standing: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `bureau_score` (the worst grade's score, penalized for bad months) and the risk `flag`.

    If the worst grade is null, the score is null and the flag is `bcra_missing`.
    """
    worst_grade = col("worst_situation_12m")
    bad_months = col("months_bad_12m")
    grade_score = coalesce(
        *[
            when(worst_grade == grade, value)
            for grade, value in scorecard.grade_worth.items()
        ],
        lit(0.0)
    )
    penalty_factor = greatest(
        lit(scorecard.least_penalty_factor),
        1 - scorecard.bad_month_penalty * null_to_zero(bad_months),
    )
    flag = (
        when(worst_grade.isNull(), "bcra_missing")
        .when(worst_grade >= CRITICAL_GRADE, "bcra_critical")
        .when(
            (worst_grade == HIGH_RISK_GRADE) & (bad_months >= _HIGH_RISK_MONTHS),
            "bcra_high_risk",
        )
        .otherwise("")
    )
    return standing.withColumns(
        {
            "bureau_score": when(
                worst_grade.isNotNull(), clip(grade_score * penalty_factor)
            ),
            "flag": flag,
        }
    )


def blend_overlays(
    base_score: Column,
    catalog_score: Column,
    bureau_score: Column,
    params: ScoringParams,
) -> Column:
    """Return the weighted mean of the base score and non-null overlays, or the base score if the total weight is zero."""
    base_weight = greatest(lit(0.0), 1 - params.catalog_weight - params.bureau_weight)
    overlays = (
        (catalog_score, params.catalog_weight),
        (bureau_score, params.bureau_weight),
    )
    weighted_sum = sum(
        (null_to_zero(score * weight) for score, weight in overlays),
        base_score * base_weight,
    )
    total_weight = sum(
        (when(score.isNotNull(), weight).otherwise(0.0) for score, weight in overlays),
        base_weight,
    )
    return when(total_weight > 0, weighted_sum / total_weight).otherwise(base_score)


def apply_risk_cap(score: Column, flag: Column, scorecard: Scorecard) -> Column:
    """Cap a score at the limit for its bureau risk flag, if any."""
    cap = when(flag == "bcra_critical", scorecard.critical_cap).when(
        flag == "bcra_high_risk", scorecard.high_risk_cap
    )
    return least(score, cap)
