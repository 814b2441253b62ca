"""Web analytics platform: daily sessions, transactions and revenue from `series.daily`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    exists,
    isnotnull,
    size,
    substring,
    transform,
    when,
)

from shopgrade.functions.arrays import group_by, has_null, let, build_struct, sum_fields
from shopgrade.functions.dates import month_start, parse_compact_date
from shopgrade.functions.numbers import null_to_zero, parse_decimal, ratio_or_zero
from shopgrade.functions.variants import (
    transform_objects,
    integer,
    is_malformed_object,
    objects,
    text_at,
)
from shopgrade.platforms.base import Extract, Platform, get_rejection_reason
from shopgrade.platforms.layout import ListOf, ScalarKind, to_ddl_fields

_MEASURES = {
    "sessions": ScalarKind.INTEGER,
    "transactions": ScalarKind.INTEGER,
    "purchaseRevenue": ScalarKind.DECIMAL,
}
_LAYOUT = {"series": {"daily": ListOf({"date": ScalarKind.DAY, **_MEASURES})}}

# Read measures as VARIANT to distinguish a JSON null from a missing key.
_DAY_FIELDS = to_ddl_fields(
    {"date": ScalarKind.DAY, **dict.fromkeys(_MEASURES, ScalarKind.ANY)}
)


def _parse_web_day(day: Column) -> Column:
    """Parse one daily record. Unlike on other platforms, invalid numbers are coerced to 0."""
    return build_struct(
        report_date=parse_compact_date(substring(day["date"], 1, 8)),
        sessions=null_to_zero(integer(day["sessions"])),
        transactions=null_to_zero(integer(day["transactions"])),
        purchase_revenue=null_to_zero(
            let(text_at(day["purchaseRevenue"]), parse_decimal)
        ),
    )


def _parse_snapshot(document: Column) -> Column:
    def build_content(raw_days: Column) -> Column:
        present_measures = [
            when(exists(raw_days[measure], isnotnull), measure) for measure in _MEASURES
        ]
        return build_struct(
            misshapen=is_malformed_object(document, "$.series", allow_null=False),
            measures_given=array_compact(array(*present_measures)),
            days=transform_objects(raw_days, _parse_web_day),
        )

    return let(objects(document, "$.series.daily", fields=_DAY_FIELDS), build_content)


def _validate_snapshot(content: Column) -> Column:
    days = content["days"]
    has_missing_measure = (size(days) > 0) & (
        size(array_distinct(content["measures_given"])) < len(_MEASURES)
    )
    is_malformed = content["misshapen"] | has_null(days) | has_missing_measure
    return get_rejection_reason(
        bad_shape=is_malformed, bad_date=has_null(days["report_date"])
    )


def _aggregate_days(days: Column) -> Column:
    return let(
        sum_fields(
            days, sessions="bigint", transactions="bigint", purchase_revenue="double"
        ),
        lambda sums: build_struct(
            month=days[0]["month"],
            sessions=sums["sessions"],
            transactions=sums["transactions"],
            purchaseRevenue=sums["purchase_revenue"],
            averagePurchaseRevenue=ratio_or_zero(
                sums["purchase_revenue"], sums["transactions"]
            ),
            purchaseConversionRate=ratio_or_zero(
                sums["transactions"], sums["sessions"]
            ),
        ),
    )


def _extract_monthly(content: Column) -> Column:
    days = transform(
        content["days"],
        lambda day: day.withField("month", month_start(day["report_date"])),
    )
    return transform(group_by(days, "month"), _aggregate_days)


def _extract_days(content: Column) -> Column:
    return transform(
        content["days"],
        lambda day, position: day.withField("pos", position.cast("bigint")),
    )


PLATFORM = Platform("ga", ("ga",), _LAYOUT, _parse_snapshot, _validate_snapshot)
DAYS = Extract("web_days", PLATFORM, _extract_days)
MONTHLY = Extract("ga_monthly", PLATFORM, _extract_monthly)
