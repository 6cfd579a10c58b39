"""Strict parsing of booking CSV lines.

Spark's CSV reader tolerates stray quotes and accepts numbers with thousands separators. This
parser instead rejects every malformed line and records the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

from quarterlight.functions.text import first_matching_label, iso_date
from quarterlight.operators.constraints import LOADED
from quarterlight.sources.schemas import BOOKINGS_SCHEMA, without_load_time

LINE_SCHEMA = without_load_time(BOOKINGS_SCHEMA)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_NUMBER_PATTERN = r"\A-?+[0-9]++(?:\.[0-9]++)?+\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, returning null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return iso_date(raw_value)
    if isinstance(data_type, DecimalType):
        return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast(data_type))
    return raw_value


def read_booking_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ``booking`` struct with a validation ``status``.

    Headers and empty lines are skipped. ``line_text`` is retained only for rejected lines.
    """
    line = F.regexp_replace("line_text", r"\r\z", "")
    fields = F.col("fields")
    booking = F.struct(
        *(
            _cast_field(F.get(fields, index), field.dataType).alias(field.name)
            for index, field in enumerate(LINE_SCHEMA)
        )
    )
    decimal_cols = [
        field.name for field in LINE_SCHEMA if isinstance(field.dataType, DecimalType)
    ]
    status = first_matching_label(
        (~F.array_size(fields).eqNullSafe(len(LINE_SCHEMA)), "bad_shape"),
        (F.array_contains(fields, ""), "missing_value"),
        (F.isnull("booking.booking_date"), "bad_date"),
        *((F.isnull(f"booking.{name}"), "bad_number") for name in decimal_cols),
        otherwise=LOADED,
    )
    return (
        lines.filter((F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r"))
        .withColumn("line", line)
        .withColumn("fields", _fields(F.col("line")))
        .withColumn("booking", booking)
        .select("file_name", "line_no", status.alias("status"), "line_text", "booking")
        .withColumn("line_text", F.when(F.col("status") != LOADED, F.col("line_text")))
    )
