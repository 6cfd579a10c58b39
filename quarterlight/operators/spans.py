"""Sessionization of events into spans: alert incidents and periods of continuous usage.

A span is a row with a start and an end time. Spans can be merged without rereading their
events, so late-arriving events do not require reprocessing history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.dates import epoch_micros
from quarterlight.functions.numbers import coalesce_zero
from quarterlight.operators.periods import newest
from quarterlight.operators.signals import combine_value_parts


def merge_spans(
    spans: DataFrame, start_col: str, end_col: str, max_gap: Column
) -> DataFrame:
    """Merge each account's spans that are at most ``max_gap`` apart, summing the other columns."""
    sum_cols = [
        name for name in spans.columns if name not in ("account_id", start_col, end_col)
    ]
    window = Window.partitionBy("account_id").orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col(start_col) > previous_max_end + max_gap)
        .withColumn("span_no", F.count_if("after_gap").over(window))
        .groupBy("account_id", "span_no")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("span_no")
    )


def alert_bursts(alerts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate alerts into one span per account and time bucket, to merge into incidents.

    Each bucket is ``max_gap`` long, so its alerts belong to the same incident. An account's span
    count is bounded by the time range, regardless of its alert volume.
    """
    bucket_micros = max(1, max_gap // timedelta(microseconds=1))
    sent_micros = epoch_micros("sent_at")
    return (
        alerts.groupBy(
            "account_id",
            (sent_micros - F.pmod(sent_micros, F.lit(bucket_micros))).alias("slot"),
        )
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            F.count("*").alias("alert_count"),
            F.count_if(F.col("severity") == "HIGH").alias("high_count"),
        )
        .drop("slot")
    )


def gaps_between_spans(spans: DataFrame) -> DataFrame:
    """Pair each span's end date with the start date of the account's next span, if any."""
    next_start = F.lead("first_day").over(
        Window.partitionBy("account_id").orderBy("first_day")
    )
    return spans.select(
        "account_id",
        F.col("last_day").alias("last_seen_date"),
        next_start.alias("resumed_date"),
    )


def silences(gaps: DataFrame, threshold_days: int) -> DataFrame:
    """Return inactivity gaps longer than ``threshold_days``.

    An ongoing gap is measured up to the latest activity date across all accounts.
    """
    gap_end = F.coalesce("resumed_date", newest(gaps, "last_seen_date"))
    with_duration = gaps.withColumn(
        "silent_days", F.datediff(gap_end, "last_seen_date")
    )
    return with_duration.filter(F.col("silent_days") > threshold_days)


def alert_followups(activity: DataFrame, within_days: int) -> DataFrame:
    """Aggregate an account's bookings in the days following each day with high-severity alerts.

    ``activity`` has one row per account and ``day``, with ``high_alerts`` and ``bookings`` counts
    and the booking value split into ``amount`` and ``outsized``.
    """
    window = (
        Window.partitionBy("account_id")
        .orderBy("day_number")
        .rangeBetween(1, within_days)
    )
    booking_day = F.when(F.col("bookings") > 0, F.col("day"))
    bookings_usd = combine_value_parts(
        F.sum("amount").over(window), F.sum("outsized").over(window)
    )
    return (
        activity.withColumn("day_number", F.unix_date("day"))
        .select(
            "account_id",
            F.col("day").alias("alert_date"),
            "high_alerts",
            coalesce_zero(F.sum("bookings").over(window)).alias("booking_count"),
            bookings_usd.alias("bookings_usd"),
            F.min(booking_day).over(window).alias("first_booking_date"),
        )
        .filter(F.col("high_alerts") > 0)
    )
