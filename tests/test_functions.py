"""Tests for column expressions on valid, malformed and edge-case inputs."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, parse_json, transform

from shopgrade.functions import arrays, dates, numbers, text, variants
from tests.helpers import make_df, collect_rows, parse_utc


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = make_df(spark, f"place int, value {data_type}", enumerate(cases))
    results = collect_rows(
        input_df.select("place", function(col("value")).alias("result")).orderBy(
            "place"
        )
    )
    assert dict(zip(cases, (row["result"] for row in results), strict=True)) == cases


def with_json_input(function):
    return lambda value: function(parse_json(value))


def test_strip_removes_unicode_whitespace(spark):
    assert_function_results(
        spark,
        text.strip,
        {"\t a\nb \xa0\n": "a\nb", "　 ": "", "": "", "é😀 ": "é😀", None: None},
    )


def test_parse_decimal(spark):
    valid = {
        "12.5": 12.5,
        " -3\xa0": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "1e308": 1e308,
        "": 0.0,
        None: 0.0,
    }
    invalid = [
        "n/a",
        "1.234,50",
        "NaN",
        "Infinity",
        "1e999",
        " ",
        "$ 5",
        "1d",
        "0x10",
        "1_000",
        ".",
    ]
    assert_function_results(
        spark, numbers.parse_decimal, valid | dict.fromkeys(invalid)
    )


def test_parse_integer(spark):
    valid = {"12": 12, "\t+7 ": 7, "-9223372036854775808": -(2**63), "": 0, None: 0}
    assert_function_results(
        spark,
        numbers.parse_integer,
        valid | dict.fromkeys(["12.5", "1e3", " ", "9223372036854775808"]),
    )


def test_ratio_or_infinity_handles_division_by_zero(spark):
    cases = {5.0: math.inf, -5.0: -math.inf, 0.0: 0.0}
    assert_function_results(
        spark, lambda value: numbers.ratio_or_infinity(value, lit(0)), cases, "double"
    )


def test_inverted_min_max_scale_clamps_and_preserves_null(spark):
    cases = {0.0: 1.0, 10.0: 1.0, 15.0: 0.5, 25.0: 0.0, None: None}
    assert_function_results(
        spark,
        lambda value: numbers.min_max_scale(value, worst=20, best=10),
        cases,
        "double",
    )


def test_parse_date_ignores_time_and_timezone(spark):
    same_day = [
        "20240131",
        " 20240131\t",
        "2024-01-31",
        "2024-1-31",
        "2024-01-31 junk",
        "2024-01-31T23:30:00-03:00",
        "\xa02024-01-31 23:30:00",
        "Wed, 31 Jan 2024 23:30:00 -0300",
        "31 JAN 2024 23:30 GMT",
        "Wed, 31  Jan\t2024  23:30:00 -0300",
        "Wed, 31 Jan 24 23:30:00 EST",
    ]
    invalid = [
        "",
        " ",
        None,
        "2024-01",
        "2024-02-30",
        "20241301",
        "31/01/2024",
        "1706745600",
        "0000-01-01",
    ]
    invalid += ["2024-1-5 10:00", "2024-1-31T10:00"]
    assert_function_results(
        spark,
        dates.parse_date,
        dict.fromkeys(same_day, date(2024, 1, 31)) | dict.fromkeys(invalid),
    )


def test_parse_timestamp_normalizes_to_utc(spark):
    same_instant = [
        "2024-02-01T02:30:00Z",
        "2024-02-01T02:30:00.000Z",
        "2024-02-01T02:30:00+0000",
        "2024-01-31T23:30:00-03:00",
        " 2024-01-31 23:30-03 ",
        "2024-02-01 02:30:00",
        "Wed, 31 Jan 2024 23:30:00 -0300",
        "Thu, 1 Feb 2024 02:30:00 GMT",
        "Wed, 31 Jan 2024 21:30:00 EST",
        "Wed, 31  Jan 24 19:30 pdt (Pacific)",
        "20240131T233000-0300",
        "2024-02-01T08+05:30",
    ]
    cases = dict.fromkeys(same_instant, parse_utc("2024-02-01T02:30"))
    cases |= dict.fromkeys(["20240201", "2024-02-01"], parse_utc("2024-02-01"))
    cases |= {
        "2024-01-31T23Z": parse_utc("2024-01-31T23:00"),
        "1 Jan 99 0:00 Z": parse_utc("1999-01-01"),
    }
    cases |= dict.fromkeys(
        ["2024-01-31T23:30:00,5Z", "2024-01-31 23:30:00.5000000001"],
        parse_utc("2024-01-31T23:30:00.5"),
    )
    cases |= dict.fromkeys(
        [
            "",
            None,
            "1706745600",
            "2024-02",
            "2024-02-01 junk",
            "2024-02-01T25:00:00Z",
            "now",
        ]
    )
    assert_function_results(spark, dates.parse_timestamp, cases)


def test_parse_period_requires_yyyymm_format(spark):
    invalid = [
        "202413",
        "202400",
        "2024",
        "2024-01",
        " 202401",
        "202401\n",
        "20240101",
        "",
        None,
    ]
    assert_function_results(
        spark,
        dates.parse_period,
        {"202412": date(2024, 12, 1)} | dict.fromkeys(invalid),
    )


def test_utc_day_truncates_timestamp_to_utc_date(spark):
    cases = {
        parse_utc("2024-01-31T23:59:59.999999"): date(2024, 1, 31),
        parse_utc("1969-12-31T23:00"): date(1969, 12, 31),
    }
    assert_function_results(spark, dates.utc_day, cases, "timestamp")


def test_document_must_be_single_strict_json_object(spark):
    valid = ["{}", ' {\n"a": 1}\n', '{"a": 1, "a": 2}', '{"a": "\\u00e9"}']
    # Synthetic malformed payloads.
    invalid = [
        None,
        "",
        "[{}]",
        "null",
        '{"a": 1',
        "{} junk",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '""',
        "{},",
        '{"a": "\t"}',
        '{"ventas":[{"created_at":"2025-01-05","total":9}]},"end of 68"] junk',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_function_results(spark, variants.is_document, cases)
    assert_function_results(
        spark, lambda body: variants.parse_document(body).isNotNull(), cases
    )


def test_truthy_distinguishes_numbers_from_strings(spark):
    truthy = [
        '"0"',
        '" "',
        '"false"',
        '"[]"',
        "0.1",
        "-1",
        "true",
        "[0]",
        '{"a": null}',
    ]
    falsy = [None, "null", '""', "0", "0.00", "-0e0", "false", "[]", "{}"]
    assert_function_results(
        spark,
        with_json_input(variants.truthy),
        dict.fromkeys(truthy, True) | dict.fromkeys(falsy, False),
    )


def test_variant_integer_truncates_numbers_and_rejects_decimal_strings(spark):
    valid = {
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        '" 12\\u00a0"': 12,
        '""': 0,
        "null": 0,
        None: 0,
    }
    assert_function_results(
        spark,
        with_json_input(variants.integer),
        valid | dict.fromkeys(['"12.5"', '"n/a"', "true", "[1]", "1e30"]),
    )


@pytest.mark.parametrize(
    ("keys", "places"),
    [
        ([], []),
        ([None], [[0]]),
        (["b", None, "a", "b", None, "b"], [[1, 4], [2], [0, 3, 5]]),
    ],
)
def test_array_group_by_preserves_order_within_groups(spark, keys, places):
    items = [{"key": key, "place": index} for index, key in enumerate(keys)]
    input_df = make_df(
        spark, "items array<struct<key: string, place: int>>", [(items,)]
    )
    groups = transform(
        arrays.group_by(col("items"), "key"), lambda group: group["place"]
    )
    assert input_df.select(groups).first()[0] == places
