"""Streaming jobs that consume alert envelopes.

Each micro-batch reads only the weeks that its changes can affect for each account, and writes only
the changed rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quarterlight.functions.dates import week_start
from quarterlight.operators import alerts, signals
from quarterlight.operators.frames import never_broadcast, union_all
from quarterlight.operators.spans import alert_bursts, alert_followups, merge_spans
from quarterlight.operators.suppression import SUPPRESSION_KEY, update_notified_alerts
from quarterlight.sources.stored import (
    KeyWeekRanges,
    WeeklyAppendLog,
    WeeklyMergeOnReadTable,
    WeeklyAggregateTable,
    read_parquet,
)
from quarterlight.sources.workspace import materialize
from quarterlight.streaming.feeds import deduplicate_envelopes
from quarterlight.streaming.jobs import MergingJob, StreamJob

_ROUTED_ALERTS_SCHEMA = (
    "envelope_id bigint, alert_no int, channel string, subject string, body string"
)
_ALERTS_SCHEMA = """
    envelope_id bigint, alert_no int, account_id string, severity string, sent_at timestamp_ntz
"""
_NOTIFIED_ALERTS_SCHEMA = f"{_ALERTS_SCHEMA}, suppressed_count bigint"
_INCIDENTS_SCHEMA = """
    account_id string, started_at timestamp_ntz, ended_at timestamp_ntz, alert_count bigint,
    high_count bigint
"""
_ACTIVITY_SCHEMA = """
    account_id string, day date, high_alerts bigint, bookings bigint, amount decimal(38,2),
    outsized double
"""
_FOLLOWUPS_SCHEMA = """
    account_id string, alert_date date, high_alerts bigint, booking_count bigint,
    bookings_usd double, first_booking_date date
"""


def _parse_deduplicated_alerts(envelopes: DataFrame) -> DataFrame:
    return alerts.inbound_alerts(deduplicate_envelopes(envelopes))


class AlertRouting(StreamJob):
    """Appends one notification per inbound alert to the outbox, exactly once."""

    def writer(self, envelopes: DataFrame) -> DataStreamWriter:
        notification_count = F.count("*").alias("notifications")
        routed_alerts = alerts.route_alerts(envelopes).observe(
            "alerts", notification_count
        )
        return routed_alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/outbox"
        )

    def result(self) -> DataFrame:
        return read_parquet(
            self.spark,
            StructType.fromDDL(_ROUTED_ALERTS_SCHEMA),
            [f"{self.folder}/outbox"],
        )


class AlertSuppression(MergingJob):
    """Maintains an outbox with at most one alert per ``wait`` window per account and severity.

    A late alert can shift later notifications for its key, up to the next gap of a full window.
    Every alert is therefore logged, and each key is recomputed from the notification whose
    suppression window contains the key's earliest new alert.
    Redeliveries and replayed batches are deduplicated when the log is read; the query is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        self._wait = wait
        self._log = WeeklyAppendLog(
            spark, f"{folder}/alert_log", StructType.fromDDL(_ALERTS_SCHEMA), "sent_at"
        )
        self._outbox = WeeklyMergeOnReadTable(
            spark, f"{folder}/outbox", _NOTIFIED_ALERTS_SCHEMA, "sent_at"
        )

    def changes(self, envelopes: DataFrame) -> DataFrame:
        return alerts.inbound_alerts(envelopes).drop("message")

    def _reach(self, changes: DataFrame) -> KeyWeekRanges:
        """Return each key's affected weeks, extended until no suppression window overruns them."""
        sent_at = F.col("sent_at")
        range_start = F.col("first")
        range_end = F.col("last")
        lower_bound = F.min(sent_at) - self._wait
        upper_bound = F.max(sent_at) + self._wait
        key_bounds = changes.groupBy(*SUPPRESSION_KEY).agg(
            lower_bound.alias("first"), upper_bound.alias("last")
        )
        latest_week = F.lit(max(self._log.weeks()).isoformat()).cast("date")
        lookahead = timedelta(0)
        while True:
            affected_ranges = KeyWeekRanges(
                key_bounds, SUPPRESSION_KEY, range_start, range_end
            )
            window_ends = (
                self._log.read(affected_ranges)
                .groupBy(*SUPPRESSION_KEY)
                .agg(upper_bound.alias("until"))
            )
            needs_extension = (week_start("until") > week_start(range_end)) & (
                week_start(range_end) < latest_week
            )
            joined_bounds = key_bounds.join(
                never_broadcast(window_ends), list(SUPPRESSION_KEY)
            )
            if joined_bounds.filter(needs_extension).isEmpty():
                return affected_ranges
            extended_end = (
                F.when(needs_extension, F.col("until") + lookahead)
                .otherwise(range_end)
                .alias("last")
            )
            key_bounds = materialize(
                joined_bounds.select(*SUPPRESSION_KEY, range_start, extended_end)
            )
            lookahead = 2 * lookahead + timedelta(weeks=1)

    def merge(self, changes: DataFrame, label: str) -> None:
        self._log.add(changes)
        affected_ranges = self._reach(changes)
        logged_alerts = self._log.read(affected_ranges)
        self._outbox.revise(
            affected_ranges,
            lambda notified: update_notified_alerts(
                notified, changes, logged_alerts, self._wait
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self._outbox.read()


class AlertIncidents(MergingJob):
    """Sessionizes each account's alerts into incidents, split at gaps longer than ``quiet_gap``.

    An incident that extends into another week is stored as one segment per week and merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_gap: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, folder)
        self._quiet_gap = quiet_gap
        self._incidents = WeeklyMergeOnReadTable(
            spark, f"{folder}/incidents", _INCIDENTS_SCHEMA, "started_at"
        )

    def changes(self, envelopes: DataFrame) -> DataFrame:
        return _parse_deduplicated_alerts(envelopes)

    def _united(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, "started_at", "ended_at", F.lit(self._quiet_gap))

    def merge(self, changes: DataFrame, label: str) -> None:
        affected_ranges = KeyWeekRanges(
            changes, ["account_id"], F.col("sent_at"), F.col("sent_at")
        )
        bursts = alert_bursts(changes, self._quiet_gap)
        self._incidents.revise(
            affected_ranges,
            lambda existing: self._united(existing.unionByName(bursts)),
            label,
        )

    def result(self) -> DataFrame:
        return self._united(self._incidents.read())


class AlertFollowup(MergingJob):
    """Tracks an account's bookings within ``within_days`` after each high-severity alert date."""

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 7):
        super().__init__(spark, folder)
        self._within_days = within_days
        self._activity = WeeklyAggregateTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, "account_id", "day"
        )
        self._followups = WeeklyMergeOnReadTable(
            spark, f"{folder}/followups", _FOLLOWUPS_SCHEMA, "alert_date"
        )

    def changes(
        self, alert_envelopes: DataFrame, signal_envelopes: DataFrame
    ) -> DataFrame:
        high_alerts = _parse_deduplicated_alerts(alert_envelopes).filter(
            F.col("severity") == "HIGH"
        )
        bookings = signals.booking_signals(
            deduplicate_envelopes(signal_envelopes)
        ).filter(F.col("day").isNotNull() & (F.col("value") > 0))
        alert_day = F.col("sent_at").cast("date").alias("day")
        return union_all(
            [
                high_alerts.select(
                    "account_id", alert_day, F.lit(1).alias("high_alerts")
                ),
                bookings.select(
                    "account_id",
                    "day",
                    "amount",
                    "outsized",
                    F.lit(1).alias("bookings"),
                ),
            ]
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        day = F.col("day")
        window_days = self._within_days
        key_columns = ["account_id"]
        # Follow-ups are recomputed for whole weeks, and each alert needs the activity after it.
        alert_ranges = KeyWeekRanges(changes, key_columns, day - window_days, day)
        activity_ranges = KeyWeekRanges(
            changes, key_columns, day - window_days, week_start(day) + (6 + window_days)
        )
        self._activity.add(changes, alert_ranges.weeks, label)
        followups = alert_followups(self._activity.read(activity_ranges), window_days)
        self._followups.revise(
            alert_ranges, lambda _: alert_ranges.within(followups, "alert_date"), label
        )

    def result(self) -> DataFrame:
        return self._followups.read()
