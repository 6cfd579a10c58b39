"""Combine feed, file and signal bookings into one table and report each source's contribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, coalesce_zero, total
from quarterlight.operators.constraints import LOADED
from quarterlight.operators.frames import union_all
from quarterlight.operators.periods import current_quarter_bookings

BOOKING_SOURCES = ("feed", "file", "signal")

_DAY_KEY = ["account_id", "booking_date"]
# The widest decimal type whose sums the forecast can use without losing precision.
_CURATED_AMOUNT = "decimal(35,2)"


def curate_bookings(
    feed: DataFrame, file_lines: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Union feed rows, loaded file lines and signal bookings for account-days missing from both.

    Each row is tagged with its ``source``. Signal rows use the account's region and have no target.
    A signal amount of 1e33 dollars or more raises an error, as the forecast could not stay exact.
    """
    file_bookings = file_lines.filter(F.col("status") == LOADED).drop("status")
    signal_bookings = (
        ledger.filter(F.col("origin") == "signal")
        .join(file_bookings.select(*_DAY_KEY).distinct(), _DAY_KEY, "left_anti")
        .join(accounts, "account_id")
        .withColumn("booking_amount_usd", F.col("bookings_usd").cast(_CURATED_AMOUNT))
        .select(*_DAY_KEY, "region_code", "booking_amount_usd")
    )
    sources = zip(BOOKING_SOURCES, (feed, file_bookings, signal_bookings))
    return union_all(df.withColumn("source", F.lit(source)) for source, df in sources)


def cycle_report(
    forecast: DataFrame,
    bookings: DataFrame,
    raw_forecast: DataFrame,
    notifications: DataFrame,
) -> DataFrame:
    """Report each forecast region's bookings by source and its gap with and without curation."""
    source_aggs = {
        f"{source}_usd": as_double(
            total("booking_amount_usd", where=F.col("source") == source)
        )
        for source in BOOKING_SOURCES
    }
    by_region = current_quarter_bookings(bookings).groupBy("region_code")
    source_totals = by_region.agg(
        *(expr.alias(name) for name, expr in source_aggs.items())
    )
    raw_gaps = raw_forecast.select(
        "region_code", F.col("forecast_gap_usd").alias("raw_gap_usd")
    )
    return (
        forecast.join(source_totals, "region_code")
        .join(raw_gaps, "region_code", "left")
        .join(notifications.groupBy("region_code").count(), "region_code", "left")
        .select(
            "region_code",
            *source_aggs,
            "bookings_usd",
            "target_usd",
            "weighted_pipeline_usd",
            "forecast_gap_usd",
            "raw_gap_usd",
            coalesce_zero("count").alias("notifications"),
        )
    )
