"""Audit incrementally refreshed gold tables against a full rebuild.

A refresh loads only the current version of each snapshot, so it misses data found only in intermediate versions.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from shopgrade.config import ScoringOptions
from shopgrade.gold import GOLD_TABLES, GoldTable, StoredGold
from shopgrade.jobs.score import read_signals
from shopgrade.operators.relational import union_all
from shopgrade.operators.scoring import score_clients
from shopgrade.storage.scratch import materialize

_TOLERANCE = 1e-9
_KEY_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
}


def _values_match(left: Column, right: Column, data_type: str) -> Column:
    if data_type != "double":
        return left.eqNullSafe(right)
    scale = greatest(lit(1.0), F.abs(left), F.abs(right))
    return left.eqNullSafe(right) | (
        (scale < math.inf) & (F.abs(left - right) <= _TOLERANCE * scale)
    ).eqNullSafe(True)


def _compare_tables(
    refreshed: StoredGold, rebuilt: StoredGold, table: GoldTable
) -> DataFrame:
    """Classify each rebuilt row's `drift` as `missing`, `different` or null, ignoring the load timestamp."""
    key = struct("client_key", "platform", *table.key).alias("key")
    expected_df, actual_df = (
        gold.read(table).drop("updated_at") for gold in (rebuilt, refreshed)
    )
    joined_df = expected_df.select(key, struct("*").alias("expected")).join(
        actual_df.select(key, struct("*").alias("actual")), "key", "left"
    )
    column_matches = [
        _values_match(col("expected")[name], col("actual")[name], dtype)
        for name, dtype in expected_df.dtypes
    ]
    drift = when(isnull("actual"), "missing").when(
        ~reduce(and_, column_matches), "different"
    )
    return joined_df.withColumn("drift", drift).select(
        lit(table.name).alias("gold_table"),
        "key.client_key",
        when(isnotnull("drift"), to_json("key", _KEY_JSON_OPTIONS)).alias("key"),
        "drift",
    )


def audit_drift(
    refreshed: StoredGold,
    rebuilt: StoredGold,
    clients: DataFrame,
    report_path: str,
    options: ScoringOptions,
    web_daily_path: str | None = None,
) -> DataFrame:
    """Compare two sets of gold tables by key, without modifying them, and score `clients` against each set.

    Writes the table name and key of every rebuilt row that is missing or different in the refreshed tables to a new
    Parquet directory at `report_path`. Returns one row per client with `rows_rebuilt`, `rows_missing`,
    `rows_different`, the names of the `drifted_tables`, `refreshed_score` and `rebuilt_score`.
    """
    comparison_df = union_all(
        _compare_tables(refreshed, rebuilt, table) for table in GOLD_TABLES
    )
    drift_counts = materialize(comparison_df.groupBy(comparison_df.columns).count())
    drift_counts.filter(isnotnull("drift")).drop("count").write.parquet(report_path)

    drift = col("drift")
    drifted_tables = collect_set(when(drift.isNotNull(), col("gold_table")))
    summary = drift_counts.groupBy("client_key").agg(
        F.sum("count").alias("rows_rebuilt"),
        count_if(drift == "missing").alias("rows_missing"),
        count_if(drift == "different").alias("rows_different"),
        array_join(sort_array(drifted_tables), ",").alias("drifted_tables"),
    )
    result = clients.select("client_key").distinct().join(summary, "client_key", "left")
    result = result.fillna(0).fillna("", ["drifted_tables"])
    for score_column, gold in (
        ("refreshed_score", refreshed),
        ("rebuilt_score", rebuilt),
    ):
        scores = score_clients(
            read_signals(gold, web_daily_path, options.lookback_start), options
        )
        result = result.join(
            scores.select("client_key", col("score").alias(score_column)),
            "client_key",
            "left",
        )
    return result
