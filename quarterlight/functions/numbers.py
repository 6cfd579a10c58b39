"""Exact sums, safe division and the two rounding methods used in reports.

Monetary amounts are summed as decimals, so totals do not depend on partitioning. They are cast to
double only in the last step of a report.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exact(number: float) -> Column:
    """Convert a number to a decimal literal, for comparisons without floating-point error."""
    return F.lit(Decimal(str(number)))


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to the nearest double."""
    return column(value).cast("double")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used in report output."""
    return df.withColumns(
        {
            field.name: as_double(field.name)
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    """Treat a condition that evaluates to null as false."""
    return F.coalesce(condition, F.lit(False))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``; return 0 if there are none."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, column(value)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; return null if either operand is null or the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def scaled_quotient(
    scale: int, numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Integer-divide ``scale * numerator`` by ``denominator``; the product may exceed 64 bits."""
    product = column(numerator).cast("decimal(19)") * scale
    return F.call_function("div", product, column(denominator))


def mean(value: ColumnOrName) -> Column:
    """Divide the exact sum by the count. Spark's ``avg`` limits a decimal mean to a few places."""
    return safe_divide(F.sum(value), F.count(value))


def clamp_non_negative(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def format_fixed_point(value: ColumnOrName, digits: int) -> Column:
    """Format a double with ``digits`` decimals, rounding half-even on its exact binary value."""
    return F.replace(F.format_number(value, digits), F.lit(","), F.lit(""))


def round_binary(value: ColumnOrName, digits: int) -> Column:
    """Round like Python's ``round``: 2.675 is stored just below the midpoint, so it gives 2.67.

    ``bround`` uses the shortest decimal representation instead and would give 2.68.
    """
    number = column(value)
    # Only values with extra decimal places need the slow round trip through a string.
    is_rounded = round_scaled(number, digits) == number
    return F.when(is_rounded, number).otherwise(
        as_double(format_fixed_point(number, digits))
    )


def round_scaled(value: Column, digits: int) -> Column:
    """Round like NumPy: scale up in doubles, round half-even, and scale back down."""
    scale = float(10**digits)
    return F.rint(value * scale) / scale
