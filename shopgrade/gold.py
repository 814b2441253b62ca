"""Definitions of the eight gold tables, with readers for stored tables and tables derived from digests."""

from collections.abc import Container, Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit

from shopgrade.functions.numbers import null_to_zero
from shopgrade.operators.digest import explode_extract
from shopgrade.operators.key_filter import KeyFilter, key_filter
from shopgrade.operators.relational import latest_by, union_all
from shopgrade.platforms import ads, bureau, catalog, sales, social, video, web
from shopgrade.platforms.base import Extract
from shopgrade.sources.snapshots import VERSION_KEY, is_preferred_folder
from shopgrade.storage.schemas import SNAPSHOT_QUARANTINE, VERSIONS
from shopgrade.storage.table import KeyedTable, LogTable, Partitioning, TableSpec


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its source extract, and its columns and key excluding `client_key` and `platform`.

    The `control` column is summed to reconcile copies of the table. `variant` names an alternative way to populate it.
    """

    extract: Extract
    columns: str
    key: tuple[str, ...]
    partitioning: Partitioning
    control: str
    variant: str = ""

    @property
    def name(self) -> str:
        """The table name, which is also its directory name."""
        return self.extract.name

    @property
    def column_names(self) -> list[str]:
        """The column names exposed to readers."""
        return [
            "client_key",
            "platform",
            *(column.split()[0] for column in self.columns.split(",")),
        ]

    def spec(self, monthly: bool = False) -> TableSpec:
        """Return the storage spec. Rows record their source version so late-arriving older data can't replace them."""
        partitioning = self.partitioning
        if monthly:
            partitioning = Partitioning(
                "partition_month", partitioning.source, monthly=True
            )
        columns = f"client_key string, platform string, {self.columns}, folder string, generation bigint"
        return TableSpec(
            columns,
            ("client_key", "platform", *self.key),
            partitioning,
            variant=self.variant,
        )


_BY_MONTH = Partitioning("month", "month")
_BY_FETCH_DAY = Partitioning("fetch_day", "fetched_at")
_BY_AS_OF_DATE = Partitioning("as_of_date", "as_of_date")

ADS_MONTHLY = GoldTable(
    ads.MONTHLY,
    "month date, campaign_id string, campaign_name string, spend double, impressions bigint, clicks bigint, "
    "inline_link_clicks bigint, unique_inline_link_clicks bigint, website_purchases bigint, "
    "website_purchase_conversion_value double, ctr double, roas double",
    key=("month", "campaign_id"),
    partitioning=_BY_MONTH,
    control="spend",
)
WEB_MONTHLY = GoldTable(
    web.MONTHLY,
    "month date, sessions bigint, transactions bigint, purchaseRevenue double, averagePurchaseRevenue double, "
    "purchaseConversionRate double",
    key=("month",),
    partitioning=_BY_MONTH,
    control="purchaseRevenue",
)
SALES_MONTHLY = GoldTable(
    sales.MONTHLY,
    "month date, currency string, orders bigint, gross_revenue double, subtotal double, discount double, "
    "paid bigint, avg_order_value double",
    key=("month", "currency"),
    partitioning=_BY_MONTH,
    control="gross_revenue",
)
SOCIAL_METRICS = GoldTable(
    social.METRICS,
    "fetched_at timestamp, metric_timestamp timestamp, username string, followers bigint, engagement_rate double, "
    "reach bigint, impressions bigint, likes bigint, views bigint, profile_views bigint, accounts_engaged bigint, "
    "total_interactions bigint, media_count bigint, updated_at timestamp",
    key=("fetched_at",),
    partitioning=_BY_FETCH_DAY,
    control="followers",
)
DEBT_METRICS = GoldTable(
    bureau.METRICS,
    "as_of_month date, fetched_at timestamp, worst_situation_12m bigint, months_bad_12m bigint, "
    "entity_count_12m bigint",
    key=("as_of_month",),
    partitioning=Partitioning("as_of_month", "as_of_month"),
    control="worst_situation_12m",
)
CATALOG_METRICS = GoldTable(
    catalog.FEED_HEALTH,
    "as_of_date date, fetched_at timestamp, n_products bigint, product_status_ok_share double, "
    "inventory_score double, in_stock_share double, merchant_basic double",
    key=("as_of_date",),
    partitioning=_BY_AS_OF_DATE,
    control="merchant_basic",
)
VIDEO_METRICS = GoldTable(
    video.METRICS,
    "fetched_at timestamp, open_id string, video_id string, publish_ts timestamp, duration_sec bigint, "
    "view_count bigint, like_count bigint, comment_count bigint, share_count bigint",
    key=("video_id", "fetched_at"),
    partitioning=_BY_FETCH_DAY,
    control="view_count",
)
VIDEO_ROLLUP = GoldTable(
    video.ROLLUP,
    "as_of_date date, fetched_at timestamp, open_id string, videos_last_30d bigint, views_30d bigint, "
    "likes_30d bigint, comments_30d bigint, shares_30d bigint, er_30d double, comment_rate_30d double, "
    "share_rate_30d double, posts_last_28d bigint, consistency_score double, followers bigint, "
    "views_per_follower double, is_observable_30d boolean",
    key=("as_of_date",),
    partitioning=_BY_AS_OF_DATE,
    control="views_30d",
)

GOLD_TABLES = (
    ADS_MONTHLY,
    WEB_MONTHLY,
    SALES_MONTHLY,
    SOCIAL_METRICS,
    DEBT_METRICS,
    CATALOG_METRICS,
    VIDEO_METRICS,
    VIDEO_ROLLUP,
)
PAID_SALES_MONTHLY = replace(
    SALES_MONTHLY, extract=sales.PAID_MONTHLY, variant="only paid orders"
)


def get_platform_tables(platform_codes: Container[str]) -> list[GoldTable]:
    """Return the gold tables populated by the given platforms."""
    return [
        table for table in GOLD_TABLES if table.extract.platform.code in platform_codes
    ]


def count_digest_rows(tables: Iterable[GoldTable]) -> Column:
    """Count the rows that a digest contains for the given tables."""
    return sum(null_to_zero(array_size(table.name)) for table in tables).cast("bigint")


def version_precedence() -> tuple[Column, Column]:
    """Return the deduplication order: highest generation first, with ties broken by the preferred folder."""
    return col("generation"), is_preferred_folder()


class GoldSource(Protocol):
    """Interface for reading gold tables."""

    def read(self, table: GoldTable) -> DataFrame:
        """Return the current rows of a table."""


@dataclass(frozen=True)
class StoredGold:
    """Gold tables and their quarantine, stored in directories under `path`.

    If `clients` is set, reads filter out nearly all rows of other clients at scan time.
    """

    spark: SparkSession
    path: str
    clients: DataFrame | None = None

    def create(
        self, tables: Iterable[GoldTable] = GOLD_TABLES, monthly: bool = False
    ) -> Self:
        """Create any tables that do not exist.

        With `monthly`, tables normally partitioned by day are partitioned by month. This suits locations used only
        for scoring, which reads the full history, and portfolios so small that daily partitions produce small files.
        """
        for table in tables:
            is_daily = table.partitioning in (_BY_FETCH_DAY, _BY_AS_OF_DATE)
            KeyedTable(
                self.spark,
                f"{self.path}/{table.name}",
                table.spec(monthly and is_daily),
            ).create()
        return self

    def table(self, table: GoldTable) -> KeyedTable:
        """Return the stored table for writing."""
        return KeyedTable(self.spark, f"{self.path}/{table.name}", table.spec())

    def as_created(self, tables: Iterable[GoldTable]) -> list[GoldTable]:
        """Resolve the tables to load, so that a sales table created as paid-only stays paid-only for every writer."""
        sales_table = self.table(SALES_MONTHLY)
        is_paid_only = sales_table.spec.variant == PAID_SALES_MONTHLY.variant
        tables = [
            PAID_SALES_MONTHLY if table is SALES_MONTHLY and is_paid_only else table
            for table in tables
        ]
        if PAID_SALES_MONTHLY in tables and sales_table.exists() and not is_paid_only:
            raise ValueError(
                f"The monthly sales in {self.path} count unpaid orders too; load paid ones elsewhere"
            )
        return tables

    def existing(self, table: GoldTable) -> KeyedTable:
        """Return the stored table for reading. Raise if it is missing, so a wrong path isn't mistaken for no data."""
        stored_table = self.table(table)
        if not stored_table.exists():
            raise FileNotFoundError(
                f"There is no gold table {table.name} in {self.path}"
            )
        return stored_table

    @cached_property
    def _wanted(self) -> KeyFilter:
        return key_filter(self.clients, ["client_key"])

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to `clients`, if set. The filter is approximate, so some other clients' rows may remain."""
        return df if self.clients is None else self._wanted.passed(df)

    def read(self, table: GoldTable, with_versions: bool = False) -> DataFrame:
        """Return the current rows of a table, optionally with each row's source `folder` and `generation`."""
        df = self.narrowed(self.existing(table).read())
        return df if with_versions else df.select(table.column_names)

    def control_totals(self) -> DataFrame:
        """Return the row count (`n_rows`) and control column sum (`total`) for each `gold_table` and client."""
        control_values = union_all(
            self.read(table).select(
                lit(table.name).alias("gold_table"),
                "client_key",
                col(table.control).cast("double").alias("value"),
            )
            for table in GOLD_TABLES
        )
        return control_values.groupBy("gold_table", "client_key").agg(
            count("*").alias("n_rows"), F.sum("value").alias("total")
        )

    def quarantine(self) -> KeyedTable:
        """Return the table of rejected snapshots, with the path, rejection reason and body of each."""
        return KeyedTable(self.spark, f"{self.path}/quarantine", SNAPSHOT_QUARANTINE)

    def withdrawn(self) -> LogTable:
        """Return the log of retracted versions, which are never reloaded."""
        return LogTable(self.spark, f"{self.path}/withdrawn", VERSIONS)

    def without_withdrawn(self, versions: DataFrame) -> DataFrame:
        """Filter out rows that belong to retracted versions."""
        withdrawn_table = self.withdrawn()
        return (
            versions.join(withdrawn_table.read(), list(VERSION_KEY), "left_anti")
            if withdrawn_table.exists()
            else versions
        )


@dataclass(frozen=True)
class DerivedGold:
    """Gold tables computed directly from digests, without being written to storage."""

    digests: DataFrame

    def read(self, table: GoldTable) -> DataFrame:
        """Return the current rows of a table."""
        df = explode_extract(self.digests, table.extract)
        return latest_by(df, ["client_key", *table.key], *version_precedence()).select(
            table.column_names
        )
