"""Portfolio ranking, score stability monitoring and backtesting.

Scores have at most 1,000 distinct values, so these operators first aggregate the portfolio into a histogram. All
global windows and broadcasts operate on these histograms, never on client-level rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    floor,
    inline,
    last_day,
    lit,
    log,
    try_divide,
    when,
    zip_with,
)

from shopgrade.config import MAX_SCORE
from shopgrade.functions.arrays import build_struct, total
from shopgrade.functions.commerce import BAD_GRADE
from shopgrade.operators.debts import parse_loans

_NUM_BANDS = 10
_BAND_WIDTH = MAX_SCORE // _NUM_BANDS

# Pseudocount added to every band to avoid log(0) for empty bands.
_BAND_SMOOTHING = 0.5


def _score_band() -> Column:
    return ceil(col("score") / _BAND_WIDTH)


def rank_scores(scores: DataFrame) -> DataFrame:
    """Compute each client's rank, percentile and decile by descending score. Ties share all three values."""
    score_window = Window.orderBy(desc("score"))
    n_higher = F.sum("count").over(score_window) - col("count")
    n_total = F.sum("count").over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    histogram = scores.groupBy("score").count()
    ranks = histogram.select(
        "score",
        (n_higher + 1).alias("score_rank"),
        ((n_total - n_higher) / n_total).alias("percentile"),
        (floor(10 * n_higher / n_total) + 1).alias("decile"),
    )
    return scores.join(broadcast(ranks), "score").select("client_key", *ranks.columns)


def band_migration(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count score band transitions between month ends from `start_date` to `end_date`. Band 0 means not scored."""
    next_month_end = last_day(date_add("as_of", 1))
    endpoints = array(
        build_struct(
            as_of=col("as_of"), from_band=lit(0).cast("bigint"), to_band=_score_band()
        ),
        build_struct(
            as_of=next_month_end, from_band=_score_band(), to_band=lit(0).cast("bigint")
        ),
    )
    transitions = (
        history.select("client_key", inline(endpoints))
        .filter((col("as_of") > start_date) & (col("as_of") <= end_date))
        .groupBy("as_of", "client_key")
        .agg(F.max("from_band").alias("from_band"), F.max("to_band").alias("to_band"))
    )
    counts = transitions.groupBy("as_of", "from_band", "to_band").agg(
        count("*").alias("n_clients")
    )
    from_band_total = F.sum("n_clients").over(Window.partitionBy("as_of", "from_band"))
    return counts.withColumn("share", col("n_clients") / from_band_total)


def score_stability(history: DataFrame, baseline: date) -> DataFrame:
    """Compute the population stability index (PSI) of each day's score band distribution against `baseline`."""
    smoothed_count = count("*") + _BAND_SMOOTHING * _NUM_BANDS
    shares = [
        (count_if(_score_band() == band) + _BAND_SMOOTHING) / smoothed_count
        for band in range(1, _NUM_BANDS + 1)
    ]
    daily = history.groupBy("as_of").agg(
        count("*").alias("n_clients"),
        avg("score").alias("mean_score"),
        array(shares).alias("shares"),
    )
    baseline_shares = F.max(when(col("as_of") == baseline, col("shares"))).over(
        Window.partitionBy()
    )
    psi_terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    with_expected = daily.withColumn(
        "expected", coalesce(baseline_shares, lit([1 / _NUM_BANDS] * _NUM_BANDS))
    )
    return with_expected.select(
        "as_of", "n_clients", "mean_score", total(psi_terms, "double").alias("psi")
    )


def with_outcomes(
    scores: DataFrame, debts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Keep clients with bureau records in the given months, labeling them `bad` if any grade is `BAD_GRADE` or worse."""
    loans = parse_loans(debts, first_month, last_month)
    outcomes = loans.groupBy("client_key").agg(
        (F.max("grade") >= BAD_GRADE).alias("bad")
    )
    return scores.join(outcomes, "client_key")


def outcomes_by_score(outcomes: DataFrame) -> DataFrame:
    """Count total and bad clients per score."""
    return outcomes.groupBy("score").agg(
        count("*").alias("n_clients"), count_if("bad").alias("n_bad")
    )


def approval_cutoffs(outcomes: DataFrame) -> DataFrame:
    """Compute the approval rate, approved bad rate and share of bad clients declined at each inclusive score cutoff."""
    at_or_above = Window.orderBy(desc("score"))
    all_scores = at_or_above.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_approved = F.sum("n_clients").over(at_or_above)
    n_bad_approved = F.sum("n_bad").over(at_or_above)
    return outcomes_by_score(outcomes).select(
        col("score").alias("cut_off"),
        n_approved.alias("n_approved"),
        (n_approved / F.sum("n_clients").over(all_scores)).alias("approval_rate"),
        (n_bad_approved / n_approved).alias("bad_rate"),
        (1 - try_divide(n_bad_approved, F.sum("n_bad").over(all_scores))).alias(
            "bad_refused_share"
        ),
    )


def backtest(outcomes: DataFrame) -> DataFrame:
    """Compute the bad rate per score band and the overall AUC, the probability that a good client outscores a bad one."""
    n_good = col("n_clients") - col("n_bad")
    n_bad_below = F.sum("n_bad").over(Window.orderBy("score")) - col("n_bad") / 2
    bands = (
        outcomes_by_score(outcomes)
        .withColumn("pairs_won", n_good * n_bad_below)
        .groupBy(_score_band().alias("band"))
        .agg(*[F.sum(name).alias(name) for name in ("n_clients", "n_bad", "pairs_won")])
    )
    cumulative_window = Window.orderBy("band")
    all_bands = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_bad = F.sum("n_bad").over(all_bands)
    total_good = F.sum(n_good).over(all_bands)
    return bands.select(
        "band",
        "n_clients",
        "n_bad",
        (col("n_bad") / col("n_clients")).alias("bad_rate"),
        try_divide(F.sum("n_bad").over(cumulative_window), total_bad).alias(
            "cum_bad_share"
        ),
        try_divide(F.sum(n_good).over(cumulative_window), total_good).alias(
            "cum_good_share"
        ),
        try_divide(
            F.sum("pairs_won").over(all_bands), total_good.cast("double") * total_bad
        ).alias("auc"),
    )
