"""Completeness and timeliness metrics for the fact feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from quarterlight.functions.dates import month_start, quarter_start
from quarterlight.functions.numbers import as_double, coalesce_false, total
from quarterlight.operators.frames import union_all
from quarterlight.operators.periods import newest, latest_quarter_start
from quarterlight.sources.schemas import BUSINESS_DATE_COLUMNS


def account_feed_gaps(
    contracts: DataFrame, bookings: DataFrame, snapshots: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return each contract's latest date per feed and whether the current reports cover it."""

    def summarize_feed(df: DataFrame, date_col: str, *keys: str) -> DataFrame:
        return df.groupBy("account_id", *keys).agg(
            F.max(date_col).alias(date_col), F.count("*").alias("rows")
        )

    feed_activity = union_all(
        [
            summarize_feed(bookings, "booking_date", "region_code"),
            summarize_feed(snapshots, "snapshot_date", "region_code"),
            summarize_feed(usage, "usage_date"),
        ]
    )
    is_other_region = F.col("region_code") != F.col("home_region")
    last_dates = {
        f"last_{name}": F.max(name) for name in BUSINESS_DATE_COLUMNS.values()
    }
    current_quarter = latest_quarter_start(bookings, "booking_date")
    coverage = {
        "in_current_quarter": F.col("last_booking_date") >= current_quarter,
        "in_latest_snapshot": F.col("last_snapshot_date")
        == newest(snapshots, "snapshot_date"),
        "in_latest_usage": F.col("last_usage_date") == newest(usage, "usage_date"),
    }
    return (
        contracts.select("account_id", F.col("region_code").alias("home_region"))
        .join(feed_activity, "account_id", "left")
        .groupBy("account_id")
        .agg(
            *(last_date.alias(name) for name, last_date in last_dates.items()),
            total("rows", where=is_other_region).alias("other_region_rows"),
        )
        .select(
            "account_id",
            *last_dates,
            *(
                coalesce_false(is_covered).alias(name)
                for name, is_covered in coverage.items()
            ),
            "other_region_rows",
        )
    )


def feed_lateness(facts: Mapping[str, DataFrame], on_time_days: int = 1) -> DataFrame:
    """Summarize the days from business date to load date, per fact table and business month.

    Percentiles are exact, computed from a histogram with one bin per day of delay.
    """
    load_counts = union_all(
        df.groupBy(
            F.col(BUSINESS_DATE_COLUMNS[table]).alias("day"),
            F.col("loaded_at").cast("date").alias("loaded"),
        ).agg(F.lit(table).alias("table_name"), F.count("*").alias("rows"))
        for table, df in facts.items()
    )
    group_keys = ["table_name", "month_start"]
    month_window = Window.partitionBy(*group_keys)
    is_late = F.col("delay") > on_time_days

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 100 >= F.col("due") * percent, F.col("delay"))
        )

    return (
        load_counts.withColumn("month_start", month_start("day"))
        .withColumn("delay", F.datediff("loaded", "day"))
        .withColumn("arrived", F.sum("rows").over(month_window.orderBy("delay")))
        .withColumn("due", F.sum("rows").over(month_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            total("rows", where=is_late).alias("late_rows"),
            total(
                "rows", where=is_late & (quarter_start("loaded") > F.col("day"))
            ).alias("after_quarter_rows"),
            delay_percentile(50).alias("median_delay_days"),
            delay_percentile(99).alias("p99_delay_days"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def _as_number(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.length(field.name)
    if isinstance(field.dataType, DateType):
        return F.unix_date(field.name)
    return F.col(field.name)


def column_control_totals(table: str, df: DataFrame) -> DataFrame:
    """Return each column's row count, null count and sum of values, epoch days or text lengths."""
    profiles = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            as_double(total(_as_number(field))).alias("control_total"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))
