"""Ads platform: campaign metrics nested as `metrics` -> `months` -> `days`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    element_at,
    exists,
    flatten,
    lit,
    transform,
    when,
)

from shopgrade.functions.arrays import group_by, has_null, let, build_struct, sum_fields
from shopgrade.functions.commerce import AD_MEASURES
from shopgrade.functions.dates import parse_date
from shopgrade.functions.numbers import null_to_zero, parse_decimal, ratio_or_infinity
from shopgrade.functions.text import is_empty
from shopgrade.functions.variants import transform_objects, integer, objects
from shopgrade.platforms.base import (
    Extract,
    Platform,
    has_invalid_numbers,
    get_rejection_reason,
)
from shopgrade.platforms.layout import ListOf, ScalarKind, to_ddl_fields

_DAY_LAYOUT = {
    name: ScalarKind.DECIMAL if dtype == "double" else ScalarKind.INTEGER
    for name, dtype in AD_MEASURES.items()
}
_MONTH_LAYOUT = {"month": ScalarKind.DATE, "days": ListOf(_DAY_LAYOUT)}
_CAMPAIGN_LAYOUT = {
    "campaign_id": ScalarKind.TEXT,
    "campaign_name": ScalarKind.TEXT,
    "months": ListOf(_MONTH_LAYOUT),
}
_LAYOUT = {"metrics": ListOf(_CAMPAIGN_LAYOUT)}


def _parse_ad_day(day: Column) -> Column:
    parsers = {"double": parse_decimal, "bigint": integer}
    return build_struct(
        **{name: parsers[dtype](day[name]) for name, dtype in AD_MEASURES.items()}
    )


def _parse_campaign_month(month: Column) -> Column:
    return build_struct(
        dated=~is_empty(month["month"]),
        month=parse_date(month["month"]),
        days=transform_objects(
            objects(month["days"], fields=to_ddl_fields(_DAY_LAYOUT), allow_null=False),
            _parse_ad_day,
        ),
    )


def _parse_campaign(campaign: Column) -> Column:
    return build_struct(
        campaign_id=campaign["campaign_id"],
        campaign_name=campaign["campaign_name"],
        months=transform_objects(
            objects(
                campaign["months"],
                fields=to_ddl_fields(_MONTH_LAYOUT),
                allow_null=False,
            ),
            _parse_campaign_month,
        ),
    )


def _parse_snapshot(document: Column) -> Column:
    return transform_objects(
        objects(
            document,
            "$.metrics",
            fields=to_ddl_fields(_CAMPAIGN_LAYOUT),
            allow_null=False,
        ),
        _parse_campaign,
    )


def _validate_snapshot(campaigns: Column) -> Column:
    months = flatten(campaigns["months"])
    days = flatten(months["days"])
    return get_rejection_reason(
        bad_shape=has_null(campaigns) | has_null(months) | has_null(days),
        bad_date=exists(months, lambda month: month["dated"] & month["month"].isNull()),
        bad_number=exists(days, lambda day: has_invalid_numbers(day, AD_MEASURES)),
    )


def _flatten_campaign_months(campaigns: Column) -> Column:
    """Return one entry per month of each campaign, with its position in both source arrays."""

    def build_month_entries(campaign: Column, campaign_pos: Column) -> Column:
        return transform(
            campaign["months"],
            lambda month, month_pos: build_struct(
                campaign_pos=campaign_pos.cast("bigint"),
                month_pos=month_pos.cast("bigint"),
                campaign_id=campaign["campaign_id"],
                campaign_name=campaign["campaign_name"],
                month=month["month"],
                days=month["days"],
            ),
        )

    return flatten(transform(campaigns, build_month_entries))


def _aggregate_campaign_month(entries: Column) -> Column:
    """Aggregate the entries for one campaign and month, taking the campaign name from the last entry."""
    last_entry = element_at(entries, -1)

    def with_ratios(sums: Column) -> Column:
        return build_struct(
            **{
                name: last_entry[name]
                for name in ("month", "campaign_id", "campaign_name")
            },
            **{name: sums[name] for name in AD_MEASURES},
            ctr=ratio_or_infinity(sums["clicks"], sums["impressions"]),
            roas=ratio_or_infinity(
                sums["website_purchase_conversion_value"], sums["spend"]
            ),
        )

    return let(
        let(flatten(entries["days"]), lambda days: sum_fields(days, **AD_MEASURES)),
        with_ratios,
    )


def _extract_monthly(campaigns: Column) -> Column:
    return transform(
        group_by(_flatten_campaign_months(campaigns), "month", "campaign_id"),
        _aggregate_campaign_month,
    )


def _build_daily_rows(entry: Column) -> Column:
    """Build the daily rows for one campaign month. A month with no days yields one zero-filled row."""
    days = when(array_size(entry["days"]) > 0, entry["days"]).otherwise(
        array(lit(None))
    )
    return transform(
        days,
        lambda day, day_pos: build_struct(
            **{name: entry[name] for name in ("campaign_pos", "month_pos")},
            day_pos=when(day.isNotNull(), day_pos.cast("bigint")),
            **{name: entry[name] for name in ("campaign_id", "campaign_name", "month")},
            **{name: null_to_zero(day[name]) for name in AD_MEASURES},
        ),
    )


def _extract_days(campaigns: Column) -> Column:
    return flatten(transform(_flatten_campaign_months(campaigns), _build_daily_rows))


PLATFORM = Platform(
    "meta-ads", ("meta-ads",), _LAYOUT, _parse_snapshot, _validate_snapshot
)
DAYS = Extract("ad_days", PLATFORM, _extract_days)
MONTHLY = Extract("ads_monthly", PLATFORM, _extract_monthly)
