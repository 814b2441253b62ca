"""Streaming jobs over the record tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_sum,
    when,
)

from shopgrade.functions.arrays import build_struct
from shopgrade.functions.commerce import BAD_GRADE, CRITICAL_GRADE
from shopgrade.functions.dates import month_start
from shopgrade.functions.numbers import null_to_zero, ratio_if_positive
from shopgrade.operators.ads import parse_ad_days
from shopgrade.operators.debts import parse_loans
from shopgrade.operators.orders import parse_orders
from shopgrade.operators.relational import union_all
from shopgrade.operators.videos import parse_videos
from shopgrade.operators.web import web_days
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import LogTable, Partitioning, TableSpec
from shopgrade.streaming.base import StreamJob

_BY_MONTH = Partitioning("month", "month")
_BY_REPORT_MONTH = Partitioning("month", "report_date", monthly=True)

_ALERTS_SPEC = TableSpec(
    "client_key string, month date, level string",
    ("client_key", "month", "level"),
    _BY_MONTH,
)
_DAY_ENTRIES_SPEC = TableSpec(
    "client_key string, report_date date, record_id bigint, spend double, transactions bigint, revenue double",
    key=("client_key", "report_date", "record_id"),
    partitioning=_BY_REPORT_MONTH,
)
_ECONOMICS_SPEC = TableSpec(
    "client_key string, report_date date, cost double, purchases bigint, revenue double, cac double, roas double",
    key=("client_key", "report_date"),
    partitioning=_BY_REPORT_MONTH,
)
_VIDEOS_SPEC = TableSpec(
    "client_key string, video_key string, first_seen_at timestamp, fetched_at timestamp, publish_ts timestamp, "
    "views bigint, likes bigint, comments bigint, shares bigint",
    key=("client_key", "video_key"),
)
_ORDERS_SPEC = TableSpec(
    "client_key string, month date, currency string, order_id bigint, total double, paid boolean",
    key=("client_key", "month", "currency", "order_id"),
    partitioning=_BY_MONTH,
)
_SALES_SPEC = TableSpec(
    "client_key string, month date, currency string, orders bigint, gross_revenue double, paid bigint",
    key=("client_key", "month", "currency"),
    partitioning=_BY_MONTH,
)


class DebtAlerts(StreamJob):
    """Raises one alert per merchant, month and level when the credit bureau reports a `bad` or `critical` grade."""

    def updates(self, debts: DataFrame) -> DataFrame:
        grade = col("grade")
        levels = array_compact(
            array(lit("bad"), when(grade >= CRITICAL_GRADE, "critical"))
        )
        bad_loans = parse_loans(debts).filter(grade >= BAD_GRADE)
        return bad_loans.select("client_key", "month", explode(levels).alias("level"))

    def store(self, batch: DataFrame) -> None:
        """Append new alerts. The log table skips existing ones, so the stream can be stateless."""
        self._log().append(materialize(batch.distinct()))

    def result(self) -> DataFrame:
        return self._log().read()

    def _log(self) -> LogTable:
        return LogTable(self.spark, f"{self.path}/alerts", _ALERTS_SPEC)


class DailyEconomics(StreamJob):
    """Computes daily customer acquisition cost (CAC) and return on ad spend (ROAS) from ad spend and web sales.

    The two streams are unioned and aggregated rather than joined, so either side may arrive first or arbitrarily late.
    The ledger stores one row per ad record, plus a running daily total of the web rows, which have no ID.
    """

    def updates(self, ad_days: DataFrame, web_daily: DataFrame) -> DataFrame:
        keys = ["client_key", "report_date"]
        ad_records = parse_ad_days(ad_days).select("record_id", *keys, "spend")
        aggs = [try_sum(name).alias(name) for name in ("transactions", "revenue")]
        web_totals = web_days(web_daily).groupBy(keys).agg(*aggs)
        return union_all([web_totals, ad_records.filter(isnotnull("report_date"))])

    def store(self, batch: DataFrame) -> None:
        cost, purchases, revenue = (
            null_to_zero(try_sum(name)) for name in ("spend", "transactions", "revenue")
        )
        self.book(
            batch,
            _DAY_ENTRIES_SPEC,
            _ECONOMICS_SPEC,
            cost.alias("cost"),
            purchases.alias("purchases"),
            revenue.alias("revenue"),
            ratio_if_positive(cost, purchases).alias("cac"),
            ratio_if_positive(revenue, cost).alias("roas"),
        )

    def result(self) -> DataFrame:
        return self.table("totals", _ECONOMICS_SPEC).read()


class LatestVideos(StreamJob):
    """Tracks the most recently fetched metrics and the first-seen time of every video with a non-empty key."""

    def updates(self, records: DataFrame) -> DataFrame:
        latest = F.max(
            struct(
                "fetched_at",
                "pos",
                "publish_ts",
                "views",
                "likes",
                "comments",
                "shares",
            )
        )
        videos = (
            parse_videos(records)
            .filter(col("video_key") != "")
            .groupBy("client_key", "video_key")
        )
        return videos.agg(
            F.min("fetched_at").alias("first_seen_at"), latest.alias("latest")
        ).select("*", "latest.*")

    def store(self, batch: DataFrame) -> None:
        self.table("videos", _VIDEOS_SPEC).upsert(materialize(batch.drop("latest")))

    def result(self) -> DataFrame:
        return self.table("videos", _VIDEOS_SPEC).read()


class MonthlySales(StreamJob):
    """Maintains monthly sales from order states, retracting values that later states correct.

    A later state may move an order to another (client, month, currency) group. The stream tracks each order's latest
    state and every group it has belonged to. The ledger stores the order's values in its current group and nulls in
    the others. Only the groups affected by a batch are re-aggregated, so no rounding error builds up from subtractions.
    """

    def updates(self, orders: DataFrame) -> DataFrame:
        group = build_struct(
            client_key=col("client_key"),
            month=month_start("order_date"),
            currency=col("currency"),
        )
        states = parse_orders(orders).withColumn(
            "place", when(isnotnull("order_date"), group)
        )
        return states.groupBy("order_id").agg(
            F.max(struct("received_at", "place", "total", "paid")).alias("latest"),
            collect_set("place").alias("places"),
        )

    def store(self, batch: DataFrame) -> None:
        is_current_sale = (col("place") == col("latest.place")) & isnotnull(
            "latest.total"
        )
        entries = batch.withColumn("place", explode("places")).select(
            "place.*",
            "order_id",
            when(is_current_sale, col("latest.total")).alias("total"),
            when(is_current_sale, col("latest.paid")).alias("paid"),
        )
        aggs = (
            count("total").alias("orders"),
            F.sum("total").alias("gross_revenue"),
            count_if("paid").alias("paid"),
        )
        self.book(entries, _ORDERS_SPEC, _SALES_SPEC, *aggs)

    def result(self) -> DataFrame:
        return self.table("totals", _SALES_SPEC).read().filter(col("orders") > 0)
