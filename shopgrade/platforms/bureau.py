"""Credit bureau platform: the grade reported by each lender for each month in `historicas.periodos`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    exists,
    flatten,
    isnotnull,
    lit,
    sort_array,
    transform,
    when,
)

from shopgrade.functions.arrays import has_null, array_length, let, build_struct
from shopgrade.functions.commerce import BAD_GRADE, BEST_GRADE, DEBT_WINDOW_MONTHS
from shopgrade.functions.dates import parse_period
from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.text import null_to_empty
from shopgrade.functions.variants import (
    transform_objects,
    first_truthy,
    integer,
    is_malformed_object,
    objects,
    text_at,
    timestamp_at,
)
from shopgrade.platforms.base import Extract, Platform, get_rejection_reason
from shopgrade.platforms.layout import ListOf, ScalarKind, to_ddl_fields

_LENDER_LAYOUT = {"entidad": ScalarKind.TEXT, "situacion": ScalarKind.INTEGER}
_PERIOD_LAYOUT = {"periodo": ScalarKind.ANY, "entidades": ListOf(_LENDER_LAYOUT)}
_LAYOUT = {
    "fetched_at": ScalarKind.TEXT,
    "historicas": {"periodos": ListOf(_PERIOD_LAYOUT)},
}


def _parse_lender(entry: Column) -> Column:
    return build_struct(
        lender=null_to_empty(entry["entidad"]), grade=integer(entry["situacion"])
    )


def _parse_period_entry(period: Column) -> Column:
    lenders = transform_objects(
        objects(period["entidades"], fields=to_ddl_fields(_LENDER_LAYOUT)),
        _parse_lender,
    )
    return let(
        text_at(first_truthy(period["periodo"])),
        lambda label: build_struct(
            label=label, month=parse_period(label), lenders=lenders
        ),
    )


def _parse_snapshot(document: Column) -> Column:
    raw_periods = objects(
        document, "$.historicas.periodos", fields=to_ddl_fields(_PERIOD_LAYOUT)
    )
    return build_struct(
        misshapen=is_malformed_object(document, "$.historicas"),
        fetched_at=timestamp_at(document, "$.fetched_at"),
        periods=transform_objects(raw_periods, _parse_period_entry),
    )


def _with_as_of_month(func: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Wrap `func` so that its input includes `as_of_month`, the latest period in the whole snapshot."""

    def wrapper(content: Column) -> Column:
        return let(
            content.withField(
                "as_of_month", parse_period(array_max(content["periods"]["label"]))
            ),
            func,
        )

    return wrapper


def _is_in_window(period: Column, content: Column) -> Column:
    """Return whether a period is in the 12-month window ending at the snapshot's latest period (not today)."""
    return period["month"] > add_months(content["as_of_month"], -DEBT_WINDOW_MONTHS)


def _window(content: Column) -> Column:
    return F.filter(content["periods"], lambda period: _is_in_window(period, content))


def _validate_snapshot(content: Column) -> Column:
    """Return the rejection reason, if any. Lender entries are validated only within the 12-month window."""
    periods = content["periods"]
    lenders = flatten(_window(content)["lenders"])
    has_periods = array_size(periods) > 0
    all_labels_missing = has_periods & array_max(periods["label"]).isNull()
    return get_rejection_reason(
        bad_shape=content["misshapen"]
        | has_null(periods)
        | has_null(lenders)
        | all_labels_missing,
        bad_date=has_periods & content["as_of_month"].isNull(),
        bad_number=has_null(lenders["grade"]),
    )


def _extract_debt_summary(content: Column) -> Column:
    """Return the 12-month metrics as one row. The worst grade and bad-month count are null if there are no periods."""
    has_periods = content["as_of_month"].isNotNull()

    def build_summary(window_periods: Column) -> Column:
        debts = F.filter(
            flatten(window_periods["lenders"]),
            lambda entry: entry["grade"] >= BEST_GRADE,
        )
        bad_periods = F.filter(
            window_periods,
            lambda period: array_max(period["lenders"]["grade"]) >= BAD_GRADE,
        )
        return build_struct(
            as_of_month=content["as_of_month"],
            fetched_at=content["fetched_at"],
            worst_situation_12m=when(
                has_periods, coalesce(array_max(debts["grade"]), lit(BEST_GRADE))
            ),
            months_bad_12m=when(
                has_periods, array_length(array_distinct(bad_periods["month"]))
            ),
            entity_count_12m=array_length(array_distinct(debts["lender"])),
            periods=array_join(
                sort_array(array_distinct(window_periods["label"])), ","
            ),
        )

    return array(let(_window(content), build_summary))


def _extract_metrics(content: Column) -> Column:
    return F.filter(
        _extract_debt_summary(content), lambda row: row["as_of_month"].isNotNull()
    )


def _extract_entries(content: Column) -> Column:
    """Return one row per lender entry in each valid period. A period with no lenders yields one null-lender row."""

    def extract_period_entries(period: Column, period_pos: Column) -> Column:
        def build_row(entry: Column, lender_pos: Column) -> Column:
            return build_struct(
                period_pos=period_pos.cast("bigint"),
                lender_pos=when(entry.isNotNull(), lender_pos.cast("bigint")),
                month=period["month"],
                lender=entry["lender"],
                grade=when(entry.isNotNull(), null_to_zero(entry["grade"])),
                in_window=_is_in_window(period, content),
            )

        def build_rows(has_lenders: Column) -> Column:
            rows = transform(
                when(has_lenders, period["lenders"]).otherwise(array(lit(None))),
                build_row,
            )
            return F.filter(
                rows, lambda row: ~has_lenders | row["lender_pos"].isNotNull()
            )

        return let(exists(period["lenders"], isnotnull), build_rows)

    return F.filter(
        flatten(transform(content["periods"], extract_period_entries)),
        lambda row: row["month"].isNotNull(),
    )


PLATFORM = Platform(
    "bcra", ("bcra",), _LAYOUT, _parse_snapshot, _with_as_of_month(_validate_snapshot)
)
ENTRIES = Extract("debt_entries", PLATFORM, _with_as_of_month(_extract_entries))
METRICS = Extract("bcra_metrics", PLATFORM, _with_as_of_month(_extract_metrics))
DEBT_SUMMARY = Extract(
    "bureau_standing", PLATFORM, _with_as_of_month(_extract_debt_summary)
)
