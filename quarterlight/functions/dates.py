"""Calendar arithmetic. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(date_col, "quarter")


def is_quarter_end_month(date_col: ColumnOrName) -> Column:
    """Return true for dates in March, June, September and December."""
    return F.month(date_col).isin(3, 6, 9, 12)


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_series(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Return an array of month starts, every ``step`` months from ``start``'s month to ``end``'s."""
    return F.sequence(
        month_start(start), month_start(end), F.make_ym_interval(months=F.lit(step))
    )


def epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    seconds = (column(moment) - F.expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def utc_now_iso() -> Column:
    """Return the query or micro-batch start time in UTC, as an ISO 8601 string ending in ``Z``."""
    now = F.timestamp_add(
        "MICROSECOND", F.unix_micros(F.current_timestamp()), F.expr(_EPOCH)
    )
    return F.concat(F.replace(now.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def week_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week, clamped to years 1 to 9999."""
    min_date, max_date = (
        F.lit(bound).cast("date") for bound in ("0001-01-01", "9999-12-31")
    )
    return F.trunc(F.least(F.greatest(F.to_date(moment), min_date), max_date), "week")
