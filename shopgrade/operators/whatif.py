"""Reason codes and what-if analysis of scores under alternative policies, stress scenarios and revenue levels."""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shopgrade.config import (
    BLEND_POLICIES,
    FACTORS,
    MAX_SCORE,
    MISSING_SOCIAL_POLICIES,
    MONTHLY_FACTORS,
    Scorecard,
    ScoringOptions,
)
from shopgrade.functions.arrays import let, build_struct, total
from shopgrade.functions.numbers import round_half_up
from shopgrade.operators.panel import (
    PANEL_COLUMNS,
    factor_columns,
    factor_means,
    monthly_panel,
    recent_months,
)
from shopgrade.operators.relational import evaluate_once
from shopgrade.operators.scoring import (
    apply_scorecard,
    is_scored,
    scale_score,
    scoring_inputs,
    weighted_factor_sum,
    with_features,
)
from shopgrade.operators.signals import Signals
from shopgrade.operators.terms import ScoringParams


class Scenario(NamedTuple):
    """A stress scenario: multipliers for monthly revenue and ad cost, and steps added to the worst debt grade."""

    scenario: str
    revenue_factor: float = 1.0
    cost_factor: float = 1.0
    grade_steps: int = 0


STRESS_SCENARIOS = (
    Scenario("revenue_drop", revenue_factor=0.7),
    Scenario("cost_rise", cost_factor=1.5),
    Scenario("downgrade", grade_steps=1),
    Scenario("combined", revenue_factor=0.7, cost_factor=1.5, grade_steps=1),
)
_BASELINE_SCENARIO = Scenario("")


def _scored_months(signals: Signals, params: ScoringParams) -> DataFrame:
    return recent_months(monthly_panel(signals, params), ["client_key"], params)


def scores_by_social_policy(signals: Signals, options: ScoringOptions) -> DataFrame:
    """Score every client under each combination of missing-social-data policy and network blend policy."""
    params = ScoringParams.fixed(options)
    policy_grid = (
        scoring_inputs(signals, params)
        .withColumn("rrss_policy", explode(lit(list(MISSING_SOCIAL_POLICIES))))
        .withColumn("rrss_blend_policy", explode(lit(list(BLEND_POLICIES))))
    )
    policy_params = replace(
        params,
        rrss_policy=col("rrss_policy"),
        rrss_blend_policy=col("rrss_blend_policy"),
    )
    scores = apply_scorecard(policy_grid, policy_params).filter(is_scored())
    return scores.select(
        "client_key", "rrss_policy", "rrss_blend_policy", "social", "score"
    )


def reason_codes(
    scores: DataFrame, scorecard: Scorecard, max_reasons: int = 3
) -> DataFrame:
    """Rank the factors that cost each scored client the most points, breaking ties by scorecard order."""

    def build_loss(index: int, name: str) -> Column:
        points = round_half_up(MAX_SCORE * scorecard.weights[name] * (1 - col(name)), 6)
        return build_struct(
            points_lost=points,
            priority=lit(-index),
            factor=lit(name),
            factor_value=col(name),
        )

    losses = sort_array(
        array(*[build_loss(index, name) for index, name in enumerate(FACTORS)]),
        asc=False,
    )
    ranked = scores.filter(is_scored()).select(
        "client_key", posexplode(F.slice(losses, 1, max_reasons))
    )
    return ranked.filter(col("col.points_lost") > 0).select(
        "client_key",
        (col("pos") + 1).cast("bigint").alias("reason_rank"),
        "col.factor",
        "col.factor_value",
        "col.points_lost",
    )


def stress_test(
    signals: Signals,
    options: ScoringOptions,
    scenarios: Sequence[Scenario] = STRESS_SCENARIOS,
) -> DataFrame:
    """Rescore every client under each scenario and compare with its baseline score, in one pass over the panel."""
    params = ScoringParams.fixed(options)
    scenario_structs = [
        build_struct(**{name: lit(value) for name, value in scenario._asdict().items()})
        for scenario in (_BASELINE_SCENARIO, *scenarios)
    ]
    months = (
        _scored_months(signals, params)
        .select("*", inline(array(scenario_structs)))
        .withColumn("purchase_revenue", col("purchase_revenue") * col("revenue_factor"))
        .withColumn("cost_meta", col("cost_meta") * col("cost_factor"))
    )
    means = factor_means(
        months, ["client_key", "scenario", "grade_steps"], options.scorecard
    )
    stressed_grade = col("worst_situation_12m") + col("grade_steps")
    scores = apply_scorecard(
        with_features(means, signals).withColumn("worst_situation_12m", stressed_grade),
        params,
    )

    is_baseline = col("scenario") == _BASELINE_SCENARIO.scenario
    baseline = F.max(when(is_baseline, col("score"))).over(
        Window.partitionBy("client_key")
    )
    return (
        scores.filter(is_scored())
        .select(
            "client_key",
            "scenario",
            baseline.alias("score"),
            col("score").alias("stressed_score"),
        )
        .filter(~is_baseline)
        .withColumn("change", col("stressed_score") - col("score"))
    )


def required_revenue_increase(
    signals: Signals,
    options: ScoringOptions,
    cutoff: int = 600,
    max_increase: int = 1000,
) -> DataFrame:
    """Find the smallest integer percentage increase in revenue that raises each client's base score to `cutoff`.

    The score is non-decreasing in revenue, so each row runs a binary search, rescoring the months in its average.
    `rise_percent` and `new_score` are null if even `max_increase` percent is not enough.
    """
    params = ScoringParams.fixed(options)
    scorecard = options.scorecard
    months_agg = sort_array(collect_list(struct(*PANEL_COLUMNS))).alias("months")
    means = factor_means(
        _scored_months(signals, params), ["client_key"], scorecard, months_agg
    )
    scores = apply_scorecard(with_features(means, signals), params).filter(is_scored())

    def score_at(increase: Column) -> Column:
        def score_month(month: Column) -> Column:
            factors = factor_columns(month, scorecard)
            return weighted_factor_sum(
                ((name, factors[f"{name}_score"]) for name in MONTHLY_FACTORS),
                scorecard,
            )

        adjusted_months = transform(
            "months",
            lambda month: month.withField(
                "purchase_revenue", month["purchase_revenue"] * (1 + increase / 100)
            ),
        )
        commercial_score = total(
            transform(adjusted_months, score_month), "double"
        ) / array_size("months")
        return scale_score(
            commercial_score + scorecard.weights["social"] * col("social")
        )

    def advance_bound(lower_bound: Column, step: Column) -> Column:
        return when(
            score_at(lower_bound + step) < cutoff, lower_bound + step
        ).otherwise(lower_bound)

    steps = [
        2**power for power in reversed(range(math.ceil(math.log2(max_increase + 2))))
    ]
    search_results = evaluate_once(
        scores, rise=aggregate(lit(steps), lit(-1), advance_bound) + 1
    )
    is_reachable = col("rise") <= max_increase
    return search_results.select(
        "client_key",
        "score",
        when(is_reachable, col("rise").cast("bigint")).alias("rise_percent"),
        when(is_reachable, let(col("rise"), score_at)).alias("new_score"),
    )
