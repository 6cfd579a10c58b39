"""Current reporting periods, derived from each table's latest date rather than the system clock.

The latest date is a scalar subquery, which Spark turns into a partition or row-group filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import month_series, quarter_start
from quarterlight.functions.numbers import as_double, total
from quarterlight.operators.frames import union_all
from quarterlight.sources.schemas import BUSINESS_DATE_COLUMNS, MAIN_MEASURE_COLUMNS


def newest(df: DataFrame, date_col: str) -> Column:
    """Return the maximum of ``date_col`` as a scalar subquery."""
    return df.select(F.max(date_col)).scalar()


def latest_quarter_start(df: DataFrame, date_col: str) -> Column:
    """Return the first day of the calendar quarter containing the table's latest date."""
    return df.select(quarter_start(F.max(date_col))).scalar()


def months_spanned(df: DataFrame, date_col: str) -> Column:
    """Return an array of month start dates covering the table's date range."""
    return df.select(month_series(F.min(date_col), F.max(date_col))).scalar()


def distinct_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with a sorted ``dates`` array, bounded at one entry per calendar day."""
    return (
        df.select(date_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_col)).alias("dates"))
    )


def current_quarter_bookings(bookings: DataFrame) -> DataFrame:
    """Return bookings in the latest calendar quarter, with a ``quarter_start`` column."""
    in_quarter = F.col("booking_date") >= latest_quarter_start(bookings, "booking_date")
    return bookings.filter(in_quarter).withColumn(
        "quarter_start", quarter_start("booking_date")
    )


def latest_opportunities(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest opportunity snapshot."""
    return snapshots.filter(
        F.col("snapshot_date") == newest(snapshots, "snapshot_date")
    )


def latest_usage(usage: DataFrame) -> DataFrame:
    """Return readings for the latest usage date. Accounts with no reading that day are omitted."""
    return usage.filter(F.col("usage_date") == newest(usage, "usage_date"))


def filter_current_period(
    table: str, df: DataFrame, latest_unix_date: int | None
) -> DataFrame:
    """Filter a fact table to its current period, given its precomputed latest date."""
    latest_date = F.date_from_unix_date(F.lit(latest_unix_date))
    period_start = (
        quarter_start(latest_date) if table == "daily_bookings" else latest_date
    )
    return df.filter(F.col(BUSINESS_DATE_COLUMNS[table]) >= period_start)


def with_adjacent_snapshots(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the table-wide ``previous_snapshot`` and ``next_snapshot`` dates, or null if none exists."""
    position = F.col("position")
    calendar = (
        distinct_dates(snapshots, "snapshot_date")
        .select("dates", F.posexplode("dates").alias("position", "snapshot_date"))
        .select(
            "snapshot_date",
            F.get("dates", position - 1).alias("previous_snapshot"),
            F.get("dates", position + 1).alias("next_snapshot"),
        )
    )
    # The calendar has at most one row per day, so it is small enough to broadcast.
    return df.join(F.broadcast(calendar), "snapshot_date", "left")


def current_period_slices(
    bookings: DataFrame, snapshots: DataFrame, usage: DataFrame
) -> DataFrame:
    """Count rows and sum the main measure per account for each fact table's current period."""
    current_periods = {
        "daily_bookings": (current_quarter_bookings(bookings), "quarter_start"),
        "opportunity_snapshots": (latest_opportunities(snapshots), "snapshot_date"),
        "product_usage": (latest_usage(usage), "usage_date"),
    }
    return union_all(
        df.groupBy("account_id", F.col(period_col).alias("period_date"))
        .agg(
            F.count("*").alias("row_count"),
            as_double(total(MAIN_MEASURE_COLUMNS[table])).alias("measure_total"),
        )
        .select(F.lit(table).alias("table_name"), "*")
        for table, (df, period_col) in current_periods.items()
    )
