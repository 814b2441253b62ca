"""Business rules for orders, ads, products, videos and debts, shared by snapshots and record tables."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, lit, when

from shopgrade.functions.dates import subtract_days
from shopgrade.functions.text import (
    first_non_empty,
    has_content,
    is_in_ignore_case,
    strip,
)

# Measures that ad platforms report per campaign and day, mapped to their SQL types.
AD_MEASURES = {
    "spend": "double",
    "impressions": "bigint",
    "clicks": "bigint",
    "inline_link_clicks": "bigint",
    "unique_inline_link_clicks": "bigint",
    "website_purchases": "bigint",
    "website_purchase_conversion_value": "double",
}

# Debt bureau grades: the bounds of the scale and the thresholds for bad, high-risk and critical debt.
BEST_GRADE = 1
BAD_GRADE = 3
HIGH_RISK_GRADE = 4
CRITICAL_GRADE = 5
WORST_GRADE = 6

DEBT_WINDOW_MONTHS = 12
VIDEO_WINDOW_DAYS = 30


def currency_or_default(currency: Column) -> Column:
    """Return the order's currency unchanged, or `NA` if it is null or empty."""
    return first_non_empty(currency, default="NA")


def is_paid(payment_status: Column) -> Column:
    """Return whether an order's payment status is `paid`, ignoring case."""
    return is_in_ignore_case(payment_status, "paid")


def is_feed(source: Column) -> Column:
    """Return whether a product comes from the merchant's own feed."""
    return is_in_ignore_case(source, "feed")


def has_listing_fields(title: Column, link: Column, image_link: Column) -> Column:
    """Return whether a product has the title, link and image required for a listing."""
    return has_content(title) & has_content(link) & has_content(image_link)


def availability_score(availability: Column) -> Column:
    """Score product availability: 1 for in stock, 0.5 for preorder or backorder, otherwise 0."""
    stripped = strip(availability)
    return (
        when(is_in_ignore_case(stripped, "in stock"), 1.0)
        .when(is_in_ignore_case(stripped, "preorder", "backorder"), 0.5)
        .otherwise(0.0)
    )


def is_approved(issues: Column, destinations: Column) -> Column:
    """Return whether a product has no error-level issues and no rejected destinations. Nulls are not rejections."""
    has_error = exists(
        issues, lambda issue: is_in_ignore_case(issue["severity"], "error")
    )
    is_rejected = exists(
        destinations,
        lambda entry: ~entry["approved"]
        | is_in_ignore_case(entry["status"], "disapproved", "inactive"),
    )
    return ~coalesce(has_error | is_rejected, lit(False))


def is_recent_video(publish_ts: Column, fetched_at: Column) -> Column:
    """Return whether a video was published in the 30 days up to `fetched_at`, with both bounds inclusive."""
    return publish_ts.between(subtract_days(fetched_at, VIDEO_WINDOW_DAYS), fetched_at)
