"""Tests for timestamp parsing and formatting with a non-UTC session time zone."""

import sys
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedlake.functions import times
from feedlake.functions.text import is_blank
from feedlake.session import create_local_df

pytestmark = pytest.mark.usefixtures("at_scale")


def evaluate(spark, values, data_type, expression):
    table = (
        create_local_df(spark, zip(values), f"value {data_type}")
        .select(expression)
        .toArrow()
    )
    return table.column(0).to_pylist()


def test_parse_event_time_matches_python_for_supported_formats(spark):
    dates = [
        "2026-03-08",
        "20261101",
        "2024-02-29",
        "0002-01-01",
        "1582-10-10",
        "9998-12-31",
    ]
    times_of_day = ["02", "02:30", "01:30:59", "23:59:59.5", "00:00:00,123456789"]
    utc_offsets = ["", "Z", "+05", "-0330", "+18:00", "-00:00"]
    inputs = dates + [
        "".join(parts) for parts in product(dates, "T ", times_of_day, utc_offsets)
    ]
    expected = [times.as_utc(datetime.fromisoformat(text)) for text in inputs]
    assert (
        evaluate(spark, inputs, "STRING", times.parse_event_time("value")) == expected
    )


def test_parse_event_time_returns_null_for_invalid_input(spark):
    # Synthetic inputs that closely resemble valid timestamps.
    inputs = [
        None,
        "",
        "2026",
        "2026-07",
        "10:00:00",
        "1783792265",
        "2026-0701",
        "202607-01",
    ]
    inputs += [
        "0000-01-01",
        "2026-02-29",
        "2026-13-01",
        "2026-7-1",
        "２０２６-07-01",
        " 2026-07-01",
    ]
    suffixes = [
        "Z",
        "+02:00",
        "T",
        "\n",
        "t10",
        "  10",
        "T1",
        "T24",
        "T1030",
        "T10:60",
        "T10:00.5",
    ]
    suffixes += [
        "T10:00:60Z",
        "T10:00:00z",
        "T10:00:00.",
        "T10:00:00.1234567890",
        "T10:00:00Z\n",
    ]
    suffixes += [
        "T10:00:00 UTC",
        "T10:00:00+18:01",
        "T10+19",
        "T10:00:00+01:60",
        "T10:00:00+1",
    ]
    inputs += [f"2026-07-01{suffix}" for suffix in suffixes]
    assert set(evaluate(spark, inputs, "STRING", times.parse_event_time("value"))) == {
        None
    }


def test_format_timestamp_uses_utc_and_omits_zero_fractional_seconds(spark):
    iso_strings = [
        "2026-03-08T02:30:00Z",
        "2026-11-01T09:30:00.000010Z",
        "1969-12-31T23:59:59.500000Z",
    ]
    timestamps = [*map(datetime.fromisoformat, iso_strings), None]
    assert evaluate(
        spark, timestamps, "TIMESTAMP", times.format_timestamp("value")
    ) == [*iso_strings, None]


def test_days_change_at_utc_midnight(spark):
    midnights = [datetime(year, 1, 1, tzinfo=UTC) for year in (1970, 2026)]
    timestamps = [
        midnight - timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (1, 0)
    ]
    expected = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    assert evaluate(spark, timestamps, "TIMESTAMP", times.utc_day("value")) == expected


def test_seconds_between_rounds_down(spark):
    start = datetime(2026, 3, 8, 9, 59, 59, 700_000, tzinfo=UTC)
    timestamps = [
        start + timedelta(seconds=offset)
        for offset in (-1.5, -0.000001, 0, 0.999999, 1, 7200.5)
    ]
    elapsed_seconds = times.seconds_between(
        times.timestamp_literal(start), F.col("value")
    )
    assert evaluate(spark, timestamps, "TIMESTAMP", elapsed_seconds) == [
        -2,
        -1,
        0,
        0,
        1,
        7200,
    ]


def test_is_blank_matches_python_strip(spark):
    characters = [
        chr(code_point) for code_point in [*range(0x3100), 0xFEFF, sys.maxunicode]
    ]
    inputs = ["", " \t\n", " a", "a\n", *characters]
    actual = evaluate(spark, [None, *inputs], "STRING", is_blank("value"))
    assert actual == [True, *[not text.strip() for text in inputs]]
