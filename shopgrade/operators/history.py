"""Point-in-time history of scores, sales and orders."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from shopgrade.config import FACTORS, MAX_SCORE, Scorecard, ScoringOptions
from shopgrade.functions.dates import utc_day
from shopgrade.gold import (
    ADS_MONTHLY,
    SALES_MONTHLY,
    SOCIAL_METRICS,
    VIDEO_ROLLUP,
    GoldTable,
    version_precedence,
)
from shopgrade.operators.digest import explode_extract, is_accepted
from shopgrade.operators.relational import as_of_join, latest_by, salted_join
from shopgrade.operators.scoring import apply_scorecard, is_scored, scoring_inputs
from shopgrade.operators.signals import Signals
from shopgrade.operators.terms import ScoringParams
from shopgrade.operators.web import sum_by_month, web_days
from shopgrade.platforms.sales import ORDERS_WITH_IDS

# Revenue differences up to this amount are treated as rounding, not as restatements.
_REVENUE_TOLERANCE = 0.005


def _days_on_or_after(known_on: Column, days: Sequence[date]) -> list[Column]:
    """Return one column per entry in `days`: the date if it is on or after `known_on`, otherwise null."""
    return [when(known_on <= day, lit(day)) for day in days]


def _explode_as_of_days(
    df: DataFrame, known_on: Column, days: Sequence[date]
) -> DataFrame:
    dated = df.withColumn("known_on", known_on)
    return dated.withColumn(
        "as_of", explode(array_compact(array(_days_on_or_after(col("known_on"), days))))
    )


def _gold_rows_as_of(
    digests: DataFrame, table: GoldTable, days: Sequence[date]
) -> DataFrame:
    """Return a gold table's rows as of each of `days`. A row is valid from upload until a higher version arrives."""
    ordering = [column.desc() for column in version_precedence()]
    window = (
        Window.partitionBy("client_key", *table.key)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    valid_from = col("known_on")
    valid_to = coalesce("replaced_on", lit(date.max))
    valid_days = F.filter(
        lit(list(days)), lambda day: (valid_from <= day) & (day < valid_to)
    )
    rows = explode_extract(
        digests.withColumn("known_on", utc_day(col("updated_at"))),
        table.extract,
        "known_on",
    )
    versioned = rows.filter(valid_from <= days[-1]).withColumn(
        "replaced_on", F.min(valid_from).over(window)
    )
    return versioned.select(explode(valid_days).alias("as_of"), *table.column_names)


def score_history(
    digests: DataFrame,
    web_daily: DataFrame,
    days: Sequence[date],
    options: ScoringOptions,
) -> DataFrame:
    """Score every client as of each of `days` (the `as_of` column), using only the uploads and web data known by then.

    Snapshots are parsed once and daily web data is aggregated once, regardless of the number of dates: only those
    small results are replicated for the dates they apply to. Clients rejected on a date have no row for that date.
    """
    days = sorted(set(days))
    daily_traffic = web_days(web_daily, replace(options, as_of=days[0]).lookback_start)
    first_known = coalesce(*_days_on_or_after(col("report_date"), days))
    monthly_traffic = sum_by_month(
        daily_traffic.withColumn("first_known", first_known), "first_known"
    )
    signals = Signals(
        sales=_gold_rows_as_of(digests, SALES_MONTHLY, days),
        ads=_gold_rows_as_of(digests, ADS_MONTHLY, days),
        web=_explode_as_of_days(monthly_traffic, col("first_known"), days),
        social_metrics=_gold_rows_as_of(digests, SOCIAL_METRICS, days),
        video_rollup=_gold_rows_as_of(digests, VIDEO_ROLLUP, days),
        subject=("as_of", "client_key"),
    )
    params = replace(ScoringParams.fixed(options), as_of=col("as_of"))
    return apply_scorecard(scoring_inputs(signals, params), params).filter(is_scored())


def score_changes(history: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Decompose each client's score change since its previous scored date into the points contributed by each factor."""
    window = Window.partitionBy("client_key").orderBy("as_of")

    def delta(name: str) -> Column:
        return col(name) - lag(name).over(window)

    changes = history.select(
        "client_key",
        "as_of",
        lag("as_of").over(window).alias("previous_as_of"),
        "score",
        delta("score").alias("change"),
        *[
            (MAX_SCORE * scorecard.weights[name] * delta(name)).alias(f"{name}_points")
            for name in FACTORS
        ],
    )
    return changes.filter(isnotnull("previous_as_of"))


def sales_restatements(digests: DataFrame) -> DataFrame:
    """List changes to a month's orders or revenue between each snapshot and the previous one covering that month."""
    keys = ["client_key", "month", "currency"]
    value_cols = ["generation", "orders", "gross_revenue"]
    versions = (
        explode_extract(digests, SALES_MONTHLY.extract)
        .select(*keys, *value_cols)
        .distinct()
    )
    previous_versions = versions.withColumnsRenamed(
        {name: f"previous_{name}" for name in value_cols}
    )
    joined = as_of_join(
        versions, previous_versions, keys, col("generation") - 1, "previous_generation"
    )
    revenue_change = F.abs(col("gross_revenue") - col("previous_gross_revenue"))
    restated = joined.filter(
        (col("orders") != col("previous_orders"))
        | (revenue_change > _REVENUE_TOLERANCE)
    )
    return restated.select(
        *keys,
        *[column for name in value_cols for column in (name, f"previous_{name}")],
        (col("orders") < col("previous_orders")).alias("shrunk"),
    )


def build_order_state_history(digests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order states from overlapping snapshots, keeping orders no longer listed.

    A state is a maximal run of an order's observations with the same date, currency, total and payment status. It is
    valid from its first generation until the next state's, and is `still_listed` if it appears in the client's latest
    accepted snapshot. Duplicate IDs within a snapshot resolve to the last entry. `digests` must include the
    `ORDERS_WITH_IDS` extract.
    """
    order_key = ["client_key", "order_id"]
    accepted = digests.filter(is_accepted())
    latest_generations = accepted.groupBy("client_key").agg(
        F.max("generation").alias("newest")
    )
    orders = (
        salted_join(
            accepted, latest_generations, ["client_key"], spread_by="generation"
        )
        .select(
            "client_key",
            "generation",
            "newest",
            posexplode(ORDERS_WITH_IDS.name).alias("pos", "entry"),
        )
        .select("client_key", "generation", "newest", "pos", "entry.*")
    )
    deduplicated = latest_by(
        orders.filter(isnotnull("order_id")), [*order_key, "generation"], "pos"
    )

    state_cols = ["order_date", "currency", "total", "paid"]
    window = Window.partitionBy(order_key).orderBy("generation")
    states = (
        deduplicated.withColumn(
            "changes",
            ~struct(*state_cols).eqNullSafe(lag(struct(*state_cols)).over(window)),
        )
        .withColumn(
            "from_generation",
            F.max(when(col("changes"), col("generation"))).over(window),
        )
        .groupBy(*order_key, "from_generation", *state_cols)
        .agg(
            count("*").alias("n_snapshots"),
            bool_or(col("generation") == col("newest")).alias("still_listed"),
        )
    )
    return states.withColumn(
        "to_generation", lead("from_generation").over(window.orderBy("from_generation"))
    )
