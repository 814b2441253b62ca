"""Transformations for the ad days table, which has one record per campaign and day, with measures stored as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    max_by,
    struct,
    try_divide,
    try_sum,
    when,
)

from shopgrade.functions.commerce import AD_MEASURES
from shopgrade.functions.dates import month_start, parse_date
from shopgrade.functions.numbers import (
    null_to_zero,
    parse_decimal,
    parse_integer,
    ratio_if_positive,
    ratio_or_infinity,
)
from shopgrade.operators.relational import top_n_by
from shopgrade.storage.scratch import materialize


def _with_parsed_measures(ad_days: DataFrame) -> DataFrame:
    parsers = {"double": parse_decimal, "bigint": parse_integer}
    return ad_days.withColumns(
        {name: parsers[data_type](col(name)) for name, data_type in AD_MEASURES.items()}
    )


def parse_ad_days(ad_days: DataFrame) -> DataFrame:
    """Parse each record leniently: invalid measures become 0, and empty or unparseable dates become null.

    Duplicate records are kept. They are exact copies, so calling `distinct` on any columns that include `record_id`
    removes them.
    """
    zero_filled = {name: null_to_zero(col(name)) for name in AD_MEASURES}
    return _with_parsed_measures(ad_days).withColumns(
        {**zero_filled, "report_date": parse_date(col("report_date"))}
    )


def coerce_measures(ad_days: DataFrame) -> DataFrame:
    """Coerce each record's measures to numbers, listing in `junk_fields` those that strict parsing would reject."""
    records = (
        _with_parsed_measures(ad_days)
        .select("record_id", "client_key", *AD_MEASURES)
        .distinct()
    )
    invalid_fields = concat_ws(",", *[when(isnull(name), name) for name in AD_MEASURES])
    return records.select(
        "record_id",
        "client_key",
        *[null_to_zero(col(name)).alias(name) for name in AD_MEASURES],
        invalid_fields.alias("junk_fields"),
        (invalid_fields == "").alias("strict_ok"),
    )


def campaign_ratios(ad_days: DataFrame) -> DataFrame:
    """Aggregate records with a valid date by campaign and month, and compute performance ratios.

    When the denominator is 0, `ctr` and `roas` are infinite unless the numerator is also 0, `cac` is 0 and
    `order_value` is null.
    """
    group_cols = ["client_key", "campaign_id", "month"]
    measures = ["spend", "impressions", "clicks", "purchases", "conversion_value"]
    records = (
        parse_ad_days(ad_days)
        .withColumnsRenamed(
            {
                "website_purchases": "purchases",
                "website_purchase_conversion_value": "conversion_value",
            }
        )
        .withColumn("month", month_start("report_date"))
        .select("record_id", *group_cols, *measures)
        .distinct()
    )
    totals = (
        records.filter(isnotnull("month"))
        .groupBy(group_cols)
        .agg(*[try_sum(name).alias(name) for name in measures])
    )
    spend, impressions, clicks, purchases, conversion_value = map(col, measures)
    return totals.withColumns(
        {
            "ctr": ratio_or_infinity(clicks, impressions),
            "roas": ratio_or_infinity(conversion_value, spend),
            "cac": ratio_if_positive(spend, purchases),
            "order_value": try_divide(conversion_value, purchases),
        }
    )


def top_campaigns(ad_days: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each client's `top_n` campaigns by spend, with their latest name, ROAS and share of total spend."""
    conversion_value = col("website_purchase_conversion_value")
    records = (
        parse_ad_days(ad_days.filter(col("campaign_id") != ""))
        .select(
            "record_id",
            "received_at",
            "client_key",
            "campaign_id",
            "campaign_name",
            "spend",
            conversion_value,
        )
        .distinct()
    )
    name_sort_key = when(col("campaign_name") != "", struct("received_at", "record_id"))
    campaigns = (
        records.groupBy("client_key", "campaign_id")
        .agg(
            max_by("campaign_name", name_sort_key).alias("campaign_name"),
            F.round(F.sum("spend"), 2).alias("spend"),
            F.sum(conversion_value).alias("value"),
        )
        .filter(col("spend") > 0)
    )
    campaigns = materialize(campaigns)
    budgets = campaigns.groupBy("client_key").agg(F.sum("spend").alias("budget"))
    top_by_spend = top_n_by(
        campaigns, ["client_key"], [desc("spend"), "campaign_id"], top_n, "spend_rank"
    )
    return top_by_spend.join(budgets, "client_key").select(
        "client_key",
        col("spend_rank").cast("bigint"),
        "campaign_id",
        "campaign_name",
        "spend",
        (col("value") / col("spend")).alias("roas"),
        (col("spend") / col("budget")).alias("spend_share"),
    )
