"""Tests for number and date parsing, column limits and row comparison."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    parse_date,
    time_bucket_start,
    utc_day,
    format_utc_timestamp,
)
from tallyhouse.functions.fields import (
    conform_to_schema,
    content_digest,
    exceeds_column_width,
)
from tallyhouse.functions.numbers import money_sum, parse_amount, parse_integer
from tallyhouse.schema import TARGET_SALES
from tests.building import row_multiset, make_df, orders

NUMBERS = [
    ("42", 42, 42, "42.00"),
    (" \t42\r\n", 42, 42, "42.00"),
    ("+007", 7, 7, "7.00"),
    ("12.7", 12, 12, "12.70"),
    ("-12.7", -12, -12, "-12.70"),
    ("12.", 12, 12, "12.00"),
    (".5", 0, 0, "0.50"),
    (".", 0, 0, None),
    ("1.005", 1, 1, "1.01"),
    ("-1.005", -1, -1, "-1.01"),
    ("1e3", None, None, "1000.00"),
    ("5e-3", None, None, "0.01"),
    ("0e99", None, None, "0.00"),
    ("1e-999999999", None, None, "0.00"),
    ("1e2147483647", None, None, None),
    ("-0.0e+999999999999", None, None, "0.00"),
    ("12E-00000001", None, None, "1.20"),
    ("1" + "0" * 60 + "e-60", None, None, "1.00"),
    ("99999999.995", 99999999, 99999999, None),
    ("2147483648", None, 2147483648, None),
    ("9007199254740993.9", None, 9007199254740993, None),
    ("-9223372036854775808", None, -(2**63), None),
    ("9223372036854775808", None, None, None),
    *(
        (text, None, None, None)
        for text in ["1.2.3", "..", "e5", ".e5", "1e", "--1", "1 2"]
    ),
    *(
        (text, None, None, None)
        for text in [
            None,
            "",
            " ",
            "-",
            "1,000",
            "NaN",
            "$5",
            "1d",
            "٧",
            "\xa07",
            "7\x01",
        ]
    ),
]


def parse_values(spark, texts):
    text_col = F.col("text")
    parsed_cols = (
        parse_integer(text_col, "int"),
        parse_integer(text_col, "bigint"),
        parse_amount(text_col, "decimal(10,2)"),
    )
    return [
        tuple(row)
        for row in make_df(spark, {"text": "string"}, zip(texts))
        .select(text_col, *parsed_cols)
        .collect()
    ]


def test_number_parsing(spark):
    expected = [
        (text, as_int, as_bigint, amount and Decimal(amount))
        for text, as_int, as_bigint, amount in NUMBERS
    ]
    assert parse_values(spark, [text for text, *_ in NUMBERS]) == expected


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0159.+-e \t", max_size=7), min_size=200, max_size=200))
def test_number_parsing_matches_python_reference(spark, texts):
    def parse_in_python(text):
        stripped = text.strip()
        integer = amount = None
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)", stripped):
            integer = int(Decimal(stripped + "0" if "." in stripped else stripped))
        if (
            re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", stripped)
            and abs(Decimal(stripped)) < 10**8
        ):
            amount = Decimal(stripped).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return text, integer, integer, amount

    assert parse_values(spark, texts) == list(map(parse_in_python, texts))


def test_date_parsing(spark):
    valid_dates = {
        "1/5/2023": date(2023, 1, 5),
        "01/05/2023": date(2023, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "1/1/1950": date(1950, 1, 1),
        "12/31/2099": date(2099, 12, 31),
    }
    out_of_range = ["2/29/2023", "13/1/2023", "0/1/2023", "1/1/2100"]
    invalid_dates = [
        *out_of_range,
        "2023-1-5",
        "1/5/23",
        "1/5/2023\n",
        " 1/5/2023",
        "١/5/2023",
        "",
        None,
    ]
    df = make_df(spark, {"text": "string"}, zip([*valid_dates, *invalid_dates]))
    assert dict(
        df.select("text", parse_date("text")).collect()
    ) == valid_dates | dict.fromkeys(invalid_dates)


@pytest.mark.usefixtures("as_if_large")
def test_timestamp_functions_use_utc_regardless_of_session_time_zone(spark):
    # The second timestamp's UTC wall-clock time falls in a daylight saving gap in the session time zone.
    datetime_parts = [(1969, 12, 31, 23, 59, 59, 999999), (2025, 3, 9, 2, 30)]
    timestamps = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    ts_col = F.col("instant")
    result_df = make_df(spark, {"instant": "timestamp"}, zip(timestamps)).select(
        utc_day(ts_col).alias("day"),
        time_bucket_start(ts_col, 3600).alias("hour"),
        format_utc_timestamp(ts_col).alias("stamp"),
    )
    assert row_multiset(result_df) == Counter(
        (
            ts.date(),
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y%m%d-%H%M%S}",
        )
        for ts in timestamps
    )


def test_width_counts_code_points_and_trailing_spaces(spark):
    expected = {
        "\U0001f4e6" * 5: False,
        "\U0001f4e6" * 6: True,
        "H    ": False,
        "H     ": True,
        None: False,
    }
    df = orders(spark, *({"order_priority": priority} for priority in expected))
    assert (
        dict(df.select("order_priority", exceeds_column_width()).collect()) == expected
    )


def test_conform_to_schema_rejects_varchar_overflow(spark):
    with pytest.raises(
        PySparkException, match=r"target_sales.country does not fit varchar\(100\)"
    ):
        conform_to_schema(orders(spark, (1, "x" * 101)), TARGET_SALES).collect()


@pytest.mark.usefixtures("as_if_large")
def test_money_sum_raises_on_overflow_even_without_ansi_mode(spark):
    df = orders(spark, *[{"total_revenue": "9999999999999.99"}] * 1001)
    assert df.limit(1000).agg(money_sum("total_revenue")).first()[0] == Decimal(
        "9999999999999990.00"
    )
    with pytest.raises(PySparkException, match="does not fit"):
        df.agg(money_sum("total_revenue")).collect()


def test_content_digest_ignores_only_row_order(spark):
    def digest(*rows):
        return orders(spark, *rows).agg(content_digest()).first()[0]

    row_a, row_b = (1, "a", None), (1, None, "a")
    assert digest(row_a, row_b, row_b) == digest(row_b, row_a, row_b)
    assert (
        len(
            {
                digest(row_a),
                digest(row_b),
                digest(row_a, row_a),
                digest(row_a, row_a, row_b),
                digest(row_a, row_b, row_b),
            }
        )
        == 5
    )
