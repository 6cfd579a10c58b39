"""Tests comparing rounding, string and date expressions with plain Python."""

import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from quarterlight.functions.dates import (
    epoch_micros,
    calendar_months_between,
    utc_now_iso,
)
from quarterlight.functions.numbers import (
    mean,
    round_binary,
    round_scaled,
    scaled_quotient,
)
from quarterlight.functions.text import (
    finite_number,
    iso_date,
    money_text,
    percent_text,
    strip,
)
from quarterlight.session import session_settings


def apply(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def rounding_edge_cases():
    rng = random.Random(3)
    half_cent_multiples = [
        rng.randrange(-(10**7), 10**7) * 5 / 1000 for _ in range(3000)
    ]
    return [*half_cent_multiples, 2.675, 0.005, 0.015, 0.125, 1e-9, 1e15 + 0.125, 1e300]


def test_round_binary_matches_python_round(spark):
    values = rounding_edge_cases()
    rounded = apply(spark, lambda x: round_binary(x, 2), "double", values)
    assert rounded == [round(value, 2) for value in values]


def test_round_scaled_matches_numpy_round(spark):
    values = rounding_edge_cases()
    assert apply(spark, lambda x: round_scaled(x, 2), "double", values) == list(
        np.round(values, 2)
    )


def test_mean_of_decimals_preserves_precision(spark):
    df = spark.sql("SELECT explode(array(0.001, 0, 0, NULL)) AS x")
    assert df.agg(mean("x")).first()[0] == 0.001 / 3


def test_money_and_percent_text(spark):
    amounts = apply(spark, money_text, "double", [803500.5, 803501.5, -1200.0, None])
    assert amounts == ["$803,500", "$803,502", "$-1,200", None]
    assert apply(spark, percent_text, "double", [76.0, 1234.5, None]) == [
        "76.0%",
        "1234.5%",
        None,
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\t a b  \r\n", "", " \n", "a" + " " * 100_000 + "b", "​x"]
    assert apply(spark, strip, "string", texts) == [text.strip() for text in texts]


def test_iso_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid = [
        "2025-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        None,
    ]
    parsed = apply(spark, iso_date, "string", ["2024-02-29", *invalid])
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_finite_number_is_stricter_than_cast(spark):
    valid = ["1", "-1.5", "+.5", "7.", "9.871e+02"]
    invalid = ["", "NaN", "inf", "1e999", "1d", "0x10", "1,000", "$5", ".", "٣"]
    parsed = apply(spark, finite_number, "string", valid + invalid)
    assert parsed == [*map(float, valid), *[None] * len(invalid)]


def test_calendar_months_between_ignores_day_of_month(spark):
    days = [date(2026, 1, 1), date(2025, 12, 1), date(2024, 11, 30)]
    diffs = apply(
        spark,
        lambda x: calendar_months_between(x, F.lit(date(2025, 12, 31))),
        "date",
        days,
    )
    assert diffs == [1, 0, -13]


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 7)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        micros = apply(spark, epoch_micros, "timestamp_ntz", [dst_gap_timestamp])
        now = spark.range(1).select(utc_now_iso()).first()[0]
    assert micros == [
        (dst_gap_timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    ]
    assert now.endswith("Z")
    assert abs(datetime.fromisoformat(now) - datetime.now(UTC)) < timedelta(minutes=5)


def test_scaled_quotient_is_exact_when_product_overflows_int64(spark):
    rng, limit = random.Random(4), 2**63 - 1
    pairs = [
        (0, 1),
        (limit, limit),
        (limit - 1, limit),
        (10**18 - 1, 2 * 10**18),
        (10**18, 2 * 10**18),
    ]
    pairs += [sorted(rng.sample(range(1, limit), 2)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "part bigint, whole bigint")
    result = df.select(scaled_quotient(10**9, "part", "whole")).collect()
    assert result == [
        (10**9 * numerator // denominator,) for numerator, denominator in pairs
    ]
