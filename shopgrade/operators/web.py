"""Transformations on the daily web traffic table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, try_divide, try_sum, when

from shopgrade.functions.dates import month_start, parse_compact_date
from shopgrade.operators.digest import explode_extract
from shopgrade.operators.relational import evaluate_once, latest_by, union_all
from shopgrade.platforms import web
from shopgrade.sources.snapshots import VERSION_KEY


def web_days(web_daily: DataFrame, since: date | None = None) -> DataFrame:
    """Keep rows with a client key and a valid date on or after `since`, parsing the date into `report_date`.

    Rows are not deduplicated, since a client has one row per site.
    """
    filtered = web_daily.filter(isnotnull("client_key"))
    if since is not None:
        # YYYYMMDD strings sort chronologically, and only a filter on the raw column is pushed down to the Parquet scan.
        filtered = filtered.filter(col("ga_date") >= since.isoformat().replace("-", ""))
    parsed = evaluate_once(
        filtered, report_date=parse_compact_date(col("ga_date"))
    ).filter(isnotnull("report_date"))
    revenue = col("purchase_revenue").alias("revenue")
    return parsed.select(
        "client_key", "report_date", "sessions", "transactions", revenue
    )


def sum_by_month(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Sum daily traffic by client, month and any extra `keys`. A sum is null if it has no values or overflows."""
    sums = [
        try_sum(name).alias(name) for name in ("sessions", "transactions", "revenue")
    ]
    return daily_df.groupBy(
        "client_key", month_start("report_date").alias("month"), *keys
    ).agg(*sums)


def web_daily_rollup(web_daily: DataFrame, since: date | None = None) -> DataFrame:
    """Roll daily traffic up to months, with conversion rate and order value, which are null on a zero denominator."""
    return sum_by_month(web_days(web_daily, since)).withColumns(
        {
            "conversion_rate": try_divide("transactions", "sessions"),
            "order_value": try_divide("revenue", "transactions"),
        }
    )


def backfill_web_days(web_daily: DataFrame, digests: DataFrame) -> DataFrame:
    """Return totals per client and `report_date`, backfilling dates missing from the daily table from snapshot digests.

    `source` is `table` if the daily table has any row for that client and date. Otherwise it is `snapshot`, and the
    highest `generation` that contains the date is used. The two sources are never summed together.
    """
    keys = ["client_key", "report_date"]
    measures = ("sessions", "transactions", "purchase_revenue")
    snapshot_days = explode_extract(
        latest_by(digests, VERSION_KEY, "updated_at"), web.DAYS
    ).select(*keys, "generation", *measures)
    combined = union_all(
        [
            web_days(web_daily).withColumnRenamed("revenue", "purchase_revenue"),
            snapshot_days,
        ]
    )
    totals = combined.groupBy(*keys, "generation").agg(
        *[try_sum(name).alias(name) for name in measures]
    )
    is_from_table = isnull("generation")
    source = when(is_from_table, "table").otherwise("snapshot").alias("source")
    return latest_by(totals, keys, is_from_table, "generation").select(
        *keys, source, "generation", *measures
    )
