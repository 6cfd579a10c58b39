"""Tests for booking CSV ingestion. The malformed lines are synthetic."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from quarterlight.plans.feeds import load_booking_csv
from tests.building import collect_by_key, columns, read_tables
from tests.comparing import assert_same_rows

VALID_LINE = "2026-01-05,NA,A,kit,1.50,2,0.1,direct"


def make_file_lines(*lines, name="a.csv"):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(["﻿header", *lines], 1)
    ]


def reference_parse_line(line):
    fields = next(csv.reader([line], strict=True))
    if len(fields) != 8:
        return "bad_shape", None
    if "" in fields:
        return "missing_value", None
    try:
        fields[0] = date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", fields[0]).groups())
        )
    except (AttributeError, ValueError):
        return "bad_date", None
    for index, rounding_unit, limit in (
        (4, "0.01", 10**12),
        (5, "0.01", 10**12),
        (6, "0.001", 1000),
    ):
        if not re.fullmatch(r"-?\d+(\.\d+)?", fields[index]):
            return "bad_number", None
        fields[index] = Decimal(fields[index]).quantize(
            Decimal(rounding_unit), ROUND_HALF_UP
        )
        if abs(fields[index]) >= limit:
            return "bad_number", None
    return "loaded", fields


def test_loaded_rows_match_reference_parser(spark, medium_data):
    expected = []
    for row in read_tables(medium_data)["booking_csv_lines"]:
        line = row["line_text"].removesuffix("\r")
        if row["line_no"] > 1 and line:
            status, fields = reference_parse_line(line)
            expected.append(
                (row["file_name"], row["line_no"], status, *(fields or [None] * 8))
            )
    assert_same_rows(load_booking_csv(spark, medium_data).collect(), expected)


def test_assigns_status_for_each_validation_error(spark, data_of):
    status_by_line = {
        VALID_LINE + ",": "bad_shape",
        " ": "bad_shape",
        VALID_LINE.replace("kit", 'k"it'): "bad_shape",
        VALID_LINE.replace("kit", '"kit"s'): "bad_shape",
        VALID_LINE.replace("direct", '"direct'): "bad_shape",
        VALID_LINE.replace("kit", '""'): "missing_value",
        VALID_LINE.replace("direct", "\r").replace("2026", "soon"): "missing_value",
        VALID_LINE.replace("01-05", "02-30").replace("1.50", "x"): "bad_date",
        VALID_LINE.replace("1.50", " 1.50"): "bad_number",
        VALID_LINE.replace("1.50", "1e2"): "bad_number",
        VALID_LINE.replace("1.50", '"1,500"'): "bad_number",
        VALID_LINE.replace("1.50", "999999999999.995"): "bad_number",
        VALID_LINE.replace("1.50", "9" * 60): "bad_number",
        VALID_LINE.replace("0.1", "999.9995"): "bad_number",
        VALID_LINE.replace("1.50", "999999999999.994"): "loaded",
        VALID_LINE.replace("1.50", "0" * 50 + "1." + "4" * 50): "loaded",
    }
    result_df = load_booking_csv(
        spark, data_of(booking_csv_lines=make_file_lines(*status_by_line, "", "\r"))
    )
    assert [row.status for row in result_df.orderBy("line_no").collect()] == list(
        status_by_line.values()
    )
    assert result_df.filter("status <> 'loaded' AND region_code IS NOT NULL").isEmpty()


def test_parses_long_quoted_fields_and_rounds_half_away_from_zero(spark, data_of):
    channel = ' a, "b" ' * 20_000
    escaped_channel = channel.replace('"', '""')
    line = f'"2026-01-05",NA, A ,kit,-1.005,2.005,0.0005,"{escaped_channel}"\r'
    (row,) = load_booking_csv(
        spark, data_of(booking_csv_lines=make_file_lines(line))
    ).collect()
    amounts = [Decimal("-1.01"), Decimal("2.01"), Decimal("0.001")]
    assert row[3:] == (date(2026, 1, 5), "NA", " A ", "kit", *amounts, channel)


def test_file_ingestion_is_idempotent(spark, data_of, out):
    first_file_rows = make_file_lines(VALID_LINE, VALID_LINE, "torn")
    load_booking_csv(spark, data_of(booking_csv_lines=first_file_rows), output_dir=out)
    combined_data_dir = data_of(
        booking_csv_lines=first_file_rows + make_file_lines(VALID_LINE, name="b.csv")
    )
    assert (
        len(
            collect_by_key(
                load_booking_csv(spark, combined_data_dir, output_dir=out),
                "file_name",
                "line_no",
            )
        )
        == 4
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine/booking_lines")
    assert columns(quarantine_df, "line_no", "status", "line_text") == [
        (4, "bad_shape", "torn")
    ]


def test_empty_input_returns_no_rows(spark, empty_data):
    assert load_booking_csv(spark, empty_data).isEmpty()
