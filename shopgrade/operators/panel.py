"""The monthly panel of sales, traffic and ad cost, and the four factor scores derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from shopgrade.config import MONTHLY_FACTORS, Scorecard
from shopgrade.functions.arrays import array_length, let, build_struct, total
from shopgrade.functions.numbers import (
    null_to_zero,
    min_max_scale,
    ratio_if_positive,
    ratio_or_zero,
)
from shopgrade.operators.relational import evaluate_once, top_n_by, union_all
from shopgrade.operators.signals import Signals
from shopgrade.operators.terms import ScoringParams

PANEL_COLUMNS = (
    "month",
    "purchase_revenue",
    "purchases",
    "user_conv_rate",
    "cost_meta",
    "cost_google",
)


def monthly_sources(signals: Signals) -> DataFrame:
    """Aggregate all sources to one row per subject and month, with null totals for sources that have no data.

    A union and a single aggregation read each source once and avoid three joins against a month spine.
    Amounts are summed without currency conversion.
    """
    keys = [*signals.subject, "month"]
    unioned = union_all(
        [
            signals.sales.select(*keys, "orders", "gross_revenue"),
            signals.web.select(
                *keys, "sessions", "transactions", "revenue", lit(1).alias("web_rows")
            ),
            signals.ads.select(*keys, "spend"),
        ]
    )
    totals = [try_sum(name).alias(name) for name in unioned.columns if name not in keys]
    return unioned.filter(isnotnull("month")).groupBy(keys).agg(*totals)


def _resolve_panel_month(
    source: Column, params: ScoringParams, web_has_lookback: bool
) -> tuple[Column, dict[str, Column]]:
    """Return whether a `monthly_sources` struct has any data after lookback filtering, and its panel columns.

    Store sales take precedence even when they are 0. Revenue otherwise falls back to web analytics revenue, then to
    web transactions times the fallback average order value. The lookback does not apply to ad cost.
    """
    in_lookback = params.in_lookback(source["month"])
    transactions = source["transactions"]
    has_sales = source["orders"].isNotNull() & in_lookback
    has_web = source["web_rows"].isNotNull() & (
        in_lookback if web_has_lookback else lit(True)
    )
    web_revenue = when(source["revenue"] != 0, source["revenue"]).otherwise(
        transactions * params.ga_fallback_aov
    )
    return has_sales | has_web | source["spend"].isNotNull(), {
        "month": source["month"],
        "purchase_revenue": null_to_zero(
            when(has_sales, source["gross_revenue"]).when(has_web, web_revenue)
        ),
        "purchases": null_to_zero(
            when(has_sales, source["orders"]).when(has_web, transactions)
        ),
        "user_conv_rate": when(
            has_web, ratio_or_zero(transactions, source["sessions"])
        ).otherwise(0.0),
        "cost_meta": null_to_zero(source["spend"]),
        "cost_google": lit(0.0),
    }


def monthly_panel(signals: Signals, params: ScoringParams) -> DataFrame:
    """Build the panel, with one row per subject and month that has data. Missing months are not filled."""
    sources = monthly_sources(signals)
    has_data, columns = _resolve_panel_month(
        col("source"), params, signals.web_has_lookback
    )
    nested = sources.select(*signals.subject, struct(*sources.columns).alias("source"))
    return nested.filter(has_data).withColumns(columns).drop("source")


def factor_columns(month: Column, scorecard: Scorecard) -> dict[str, Column]:
    """Compute unit economics and factor scores (0 to 1) from a struct of panel columns.

    CAC is undefined for a month without purchases, regardless of spend. ROAS is undefined for a month without spend.
    """
    cost = month["cost_meta"] + month["cost_google"]
    metrics = {
        "revenue": month["purchase_revenue"],
        "roas": ratio_if_positive(month["purchase_revenue"], cost),
        "conversion": month["user_conv_rate"],
        "cac": ratio_if_positive(cost, month["purchases"]),
    }
    scores = {
        f"{name}_score": min_max_scale(metric, *getattr(scorecard, name))
        for name, metric in metrics.items()
    }
    return {"cost": cost, "cac": metrics["cac"], "roas": metrics["roas"], **scores}


def with_factor_scores(panel: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add `cost`, `cac`, `roas` and the four factor scores to panel rows."""
    return panel.withColumns(factor_columns(struct(*PANEL_COLUMNS), scorecard))


def recent_months(
    panel: DataFrame, keys: Sequence[str], params: ScoringParams
) -> DataFrame:
    """Return the latest `aggregate_last_n` panel rows per key. The limit counts rows, not calendar months."""
    return top_n_by(
        panel, keys, [desc("month")], params.aggregate_last_n, "recency"
    ).drop("recency")


def factor_means(
    months: DataFrame, keys: Sequence[str], scorecard: Scorecard, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean factor scores, the row count (`months_used`) and any `extra_aggs` per key."""
    means = [avg(f"{name}_score").alias(name) for name in MONTHLY_FACTORS]
    return (
        with_factor_scores(months, scorecard)
        .groupBy(*keys)
        .agg(count("*").alias("months_used"), *means, *extra_aggs)
    )


def collect_monthly_sources(signals: Signals) -> DataFrame:
    """Collect each subject's `monthly_sources` into a `months` array, latest first, bounded at one element per month."""
    sources = monthly_sources(signals)
    month = struct(*sources.drop(*signals.subject).columns)
    return sources.groupBy(*signals.subject).agg(
        sort_array(collect_list(month), asc=False).alias("months")
    )


def with_factor_means(
    df: DataFrame, params: ScoringParams, web_has_lookback: bool
) -> DataFrame:
    """Replace `months` from `collect_monthly_sources` with the `factor_means` columns, using per-row parameters."""

    def score_month(source: Column) -> Column:
        has_data, columns = _resolve_panel_month(source, params, web_has_lookback)
        return when(
            has_data,
            let(
                build_struct(**columns),
                lambda month: build_struct(**factor_columns(month, params.scorecard)),
            ),
        )

    recent = F.slice(
        array_compact(transform("months", score_month)),
        1,
        greatest(params.aggregate_last_n, lit(0)),
    )
    months_used = nullif(array_length(col("recent")), lit(0))
    means = {
        name: total(col(f"recent.{name}_score"), "double") / months_used
        for name in MONTHLY_FACTORS
    }
    return (
        evaluate_once(df, recent=recent)
        .withColumns({"months_used": months_used, **means})
        .drop("months", "recent")
    )
