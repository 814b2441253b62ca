"""Input tables for scoring, loaded from gold or record tables."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopgrade.gold import (
    ADS_MONTHLY,
    SALES_MONTHLY,
    SOCIAL_METRICS,
    VIDEO_ROLLUP,
    WEB_MONTHLY,
    GoldSource,
    GoldTable,
)
from shopgrade.operators.ads import campaign_ratios
from shopgrade.operators.debts import latest_standing
from shopgrade.operators.orders import monthly_revenue
from shopgrade.operators.overlays import bureau_standing, catalog_overlay
from shopgrade.operators.web import web_daily_rollup


def scoring_tables(has_web_daily: bool) -> tuple[GoldTable, ...]:
    """Return the gold tables that scoring reads. The monthly web table is needed only if there is no daily one."""
    tables = (SALES_MONTHLY, ADS_MONTHLY, SOCIAL_METRICS, VIDEO_ROLLUP)
    return tables if has_web_daily else (*tables, WEB_MONTHLY)


@dataclass(frozen=True)
class Signals:
    """Merchant data used for scoring. `sales`, `ads` and `web` may have any number of rows per client and `month`.

    Attributes:
        sales: `orders` and `gross_revenue`.
        ads: `spend`.
        web: `sessions`, `transactions` and `revenue`.
        web_has_lookback: Whether the lookback window applies to `web`. True for the daily table, false for gold.
        social_metrics: The history of social profile metrics.
        video_rollup: The history of 30-day video metrics.
        catalog: One `catalog_score` and its `flags` per client.
        bureau: One `worst_situation_12m` and `months_bad_12m` per client.
        subject: The key columns that identify the entity being scored.
    """

    sales: DataFrame
    ads: DataFrame
    web: DataFrame
    web_has_lookback: bool = True
    social_metrics: DataFrame | None = None
    video_rollup: DataFrame | None = None
    catalog: DataFrame | None = None
    bureau: DataFrame | None = None
    subject: tuple[str, ...] = ("client_key",)

    @classmethod
    def commercial(
        cls, gold: GoldSource, web_daily: DataFrame | None, since: date | None = None
    ) -> Self:
        """Load only sales, ads and web traffic. Without `web_daily`, traffic comes from the monthly gold table.

        `since` is the start of the longest lookback window that will be requested, and lets scans skip older months.
        """
        sales = gold.read(SALES_MONTHLY)
        if since is not None:
            sales = sales.filter(col("month") >= since)
        if web_daily is None:
            web = gold.read(WEB_MONTHLY).withColumnRenamed("purchaseRevenue", "revenue")
        else:
            web = web_daily_rollup(web_daily, since)
        return cls(
            sales, gold.read(ADS_MONTHLY), web, web_has_lookback=web_daily is not None
        )

    @classmethod
    def from_gold(
        cls, gold: GoldSource, web_daily: DataFrame | None, since: date | None = None
    ) -> Self:
        """Load the commercial signals and the metrics for both social networks."""
        signals = cls.commercial(gold, web_daily, since)
        return replace(
            signals,
            social_metrics=gold.read(SOCIAL_METRICS),
            video_rollup=gold.read(VIDEO_ROLLUP),
        )

    @classmethod
    def from_records(
        cls,
        orders: DataFrame,
        ads_daily: DataFrame,
        web_daily: DataFrame,
        debts: DataFrame,
        since: date,
    ) -> Self:
        """Build signals directly from record tables, for portfolios without snapshots. Social data is not included."""
        web = web_daily_rollup(web_daily, since)
        return cls(
            monthly_revenue(orders, since),
            campaign_ratios(ads_daily),
            web,
            bureau=latest_standing(debts),
        )

    def with_overlays(self, digests: DataFrame) -> Self:
        """Add the catalogue and bureau overlays from digests that contain `OVERLAY_EXTRACTS`."""
        return replace(
            self, catalog=catalog_overlay(digests), bureau=bureau_standing(digests)
        )
