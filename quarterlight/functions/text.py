"""Helpers for cleaning and parsing input strings and formatting numbers for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, column, format_fixed_point

# The lookbehind ensures a long run of interior whitespace is scanned once, not once per character.
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    value = column(text)
    # Fast path: nearly all text starts and ends with visible ASCII, which is far cheaper to check.
    is_trimmed = value.between("!", "~") & F.substring(value, -1, 1).between("!", "~")
    return F.when(is_trimmed, value).otherwise(
        F.regexp_replace(value, _SURROUNDING_WHITESPACE, "")
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd string; return null if it is malformed or not a valid date."""
    return F.when(column(text).rlike(_ISO_DATE), column(text).try_cast("date"))


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double; otherwise return null.

    A plain cast would also accept ``NaN``, hexadecimal digits and suffixes such as ``1d``.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def money_text(amount: ColumnOrName) -> Column:
    """Format as whole dollars with commas, rounding half-even: 803500.5 becomes ``$803,500``."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def percent_text(percentage: ColumnOrName) -> Column:
    """Format a percentage with one decimal place, e.g. ``76.0%``."""
    return F.concat(format_fixed_point(percentage, 1), F.lit("%"))


def first_matching_label(
    *cases: tuple[Column, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching ``(condition, label)`` case."""
    (condition, label), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(F.lit(otherwise))
