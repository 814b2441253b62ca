"""Operators on the credit bureau's debt register, which has one row per loan and month.

Rows are aggregated by month before any window is applied, so window size is bounded by the number of months,
regardless of how many loans a client has.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    upper,
    when,
)

from shopgrade.functions.arrays import build_struct
from shopgrade.functions.commerce import (
    BAD_GRADE,
    BEST_GRADE,
    CRITICAL_GRADE,
    DEBT_WINDOW_MONTHS,
    WORST_GRADE,
)
from shopgrade.functions.dates import is_period, month_index, parse_period
from shopgrade.functions.numbers import clip, null_to_zero
from shopgrade.functions.text import null_to_empty, strip
from shopgrade.operators.relational import latest_by


def parse_loans(
    debts: DataFrame, first_month: date | None = None, last_month: date | None = None
) -> DataFrame:
    """Parse rows with a valid period in the given month range into `month`, `lender` and `grade` (0 if missing)."""
    if first_month is not None:
        debts = debts.filter(col("periodo") >= f"{first_month:%Y%m}")
    if last_month is not None:
        debts = debts.filter(col("periodo") <= f"{last_month:%Y%m}")
    return debts.filter(is_period(col("periodo"))).select(
        "client_key",
        parse_period(col("periodo")).alias("month"),
        null_to_empty(col("entidad")).alias("lender"),
        null_to_zero(col("situacion")).cast("bigint").alias("grade"),
    )


def _normalize_graded_loans(loans: DataFrame) -> DataFrame:
    """Filter to graded loans, and trim and uppercase the lender names."""
    return loans.filter(col("grade") >= BEST_GRADE).withColumn(
        "lender", upper(strip(col("lender")))
    )


def _is_next_month(candidate_month: Column, month_col: str = "month") -> Column:
    return candidate_month == add_months(month_col, 1)


def monthly_grades(debts: DataFrame) -> DataFrame:
    """Return each client's worst `grade` per reported month, clipped to the bureau's scale."""
    grade = clip(F.max("grade"), BEST_GRADE, WORST_GRADE)
    return parse_loans(debts).groupBy("client_key", "month").agg(grade.alias("grade"))


def _with_standing(monthly: DataFrame) -> DataFrame:
    rolling_window = (
        Window.partitionBy("client_key")
        .orderBy("month_number")
        .rangeBetween(1 - DEBT_WINDOW_MONTHS, 0)
    )
    return monthly.withColumn("month_number", month_index("month")).withColumns(
        {
            "worst_situation_12m": greatest(
                F.max("grade").over(rolling_window), lit(BEST_GRADE)
            ),
            "months_bad_12m": count_if(col("grade") >= BAD_GRADE).over(rolling_window),
        }
    )


def latest_standing(debts: DataFrame) -> DataFrame:
    """Return each client's worst grade and delinquent month count over the twelve months ending at its latest report."""
    monthly = (
        parse_loans(debts)
        .groupBy("client_key", "month")
        .agg(F.max("grade").alias("grade"))
    )
    latest = latest_by(_with_standing(monthly), ["client_key"], "month")
    return latest.select("client_key", "month", "worst_situation_12m", "months_bad_12m")


def rolling_debt_metrics(debts: DataFrame) -> DataFrame:
    """Compute the twelve-month worst grade, delinquent months and exact lender count per client and reported month.

    The distinct lender count is a running sum, which avoids collecting sets of lenders. A lender emits +1 in each
    month in which it reports a debt, and -1 at its next such report or a year later, whichever comes first.
    """
    reports = (
        parse_loans(debts)
        .groupBy("client_key", "lender", "month")
        .agg(F.max("grade").alias("grade"))
    )
    has_debt = col("grade") >= BEST_GRADE
    next_debt_month = lead("month").over(
        Window.partitionBy("client_key", "lender", has_debt).orderBy("month")
    )
    events = array(
        build_struct(
            month=col("month"), grade=col("grade"), lenders=has_debt.cast("int")
        ),
        build_struct(
            month=col("expires"), grade=lit(None), lenders=-has_debt.cast("int")
        ),
    )
    monthly = (
        reports.withColumn(
            "expires", least(next_debt_month, add_months("month", DEBT_WINDOW_MONTHS))
        )
        .select("client_key", inline(events))
        .groupBy("client_key", "month")
        .agg(F.max("grade").alias("grade"), F.sum("lenders").alias("lenders"))
    )
    lender_count = F.sum("lenders").over(
        Window.partitionBy("client_key").orderBy("month_number")
    )
    metrics = _with_standing(monthly).select(
        "client_key",
        "month",
        clip(col("grade"), BEST_GRADE, WORST_GRADE).alias("grade"),
        "worst_situation_12m",
        "months_bad_12m",
        lender_count.alias("entity_count_12m"),
    )
    return metrics.filter(isnotnull("grade"))


def roll_rates(grades: DataFrame) -> DataFrame:
    """Count transitions in `monthly_grades` between consecutive calendar months, with their rate per starting grade."""
    window = Window.partitionBy("client_key").orderBy("month")
    next_grade = when(
        _is_next_month(lead("month").over(window)), lead("grade").over(window)
    )
    transitions = grades.select(
        col("grade").alias("from_grade"), next_grade.alias("to_grade")
    ).dropna()
    counts = transitions.groupBy("from_grade", "to_grade").agg(
        count("*").alias("n_moves")
    )
    return counts.withColumn(
        "rate", col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_grade"))
    )


def predict_critical_grade_risk(
    grades: DataFrame, horizons: Sequence[int] = (3, 12, 36)
) -> DataFrame:
    """Estimate each client's probability of reaching a critical grade within each horizon, given in months.

    Projections start from the client's latest row in `monthly_grades`. The portfolio's roll rates (at most 36 values,
    so safe to collect) define a Markov chain in which critical grades are absorbing states.
    """
    rates = np.zeros((WORST_GRADE + 1, WORST_GRADE + 1))
    for row in roll_rates(grades).filter(col("from_grade") < CRITICAL_GRADE).collect():
        rates[row.from_grade, row.to_grade] = row.rate
    transition_matrix = rates + np.diag(rates.sum(axis=1) == 0)

    def predict_risk(horizon: int) -> Column:
        risk_by_grade = (
            np.linalg.matrix_power(transition_matrix, horizon)[:, CRITICAL_GRADE:]
            .sum(axis=1)
            .clip(0, 1)
        )
        probability = get(lit(risk_by_grade.tolist()), col("grade").cast("int"))
        return build_struct(horizon=lit(horizon).cast("bigint"), p_critical=probability)

    latest = grades.groupBy("client_key").agg(
        F.max("month").alias("latest_month"), max_by("grade", "month").alias("grade")
    )
    predictions = latest.select("*", inline(array(*map(predict_risk, horizons))))
    return predictions.select(
        "client_key", "horizon", "latest_month", "grade", "p_critical"
    )


def delinquency_spells(debts: DataFrame) -> DataFrame:
    """Find runs of consecutive delinquent months per client and lender, with the outcome `cured`, `gap` or `open`."""
    keys = ["client_key", "lender"]
    monthly = (
        _normalize_graded_loans(parse_loans(debts))
        .groupBy(*keys, "month")
        .agg(F.max("grade").alias("grade"))
    )
    window = Window.partitionBy(keys).orderBy("month")
    delinquent = monthly.withColumn("next_report", lead("month").over(window)).filter(
        col("grade") >= BAD_GRADE
    )
    spells = (
        delinquent.withColumn("spell", month_index("month") - row_number().over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").alias("n_months"),
            F.max("grade").alias("worst_grade"),
            max_by("next_report", "month").alias("next_report"),
        )
    )
    next_report = col("next_report")
    outcome = when(next_report.isNull(), "open").when(
        _is_next_month(next_report, "last_month"), "cured"
    )
    return spells.withColumn("outcome", outcome.otherwise("gap")).drop(
        "spell", "next_report"
    )


def lender_exposure(
    debts: DataFrame, scores: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count each lender's clients in the month range and those delinquent with it or only elsewhere; average the scores."""
    loans = _normalize_graded_loans(parse_loans(debts, first_month, last_month))
    client_lenders = loans.groupBy("client_key", "lender").agg(
        (F.max("grade") >= BAD_GRADE).alias("bad")
    )
    has_any_delinquency = bool_or("bad").over(Window.partitionBy("client_key"))
    return (
        client_lenders.withColumn("bad_anywhere", has_any_delinquency)
        .join(scores.select("client_key", "score"), "client_key", "left")
        .groupBy("lender")
        .agg(
            count("*").alias("n_clients"),
            count_if("bad").alias("n_bad"),
            count_if(col("bad_anywhere") & ~col("bad")).alias("n_bad_elsewhere"),
            count("score").alias("n_scored"),
            avg("score").alias("mean_score"),
        )
    )
