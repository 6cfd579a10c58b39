"""Jobs that process a stream's available input and return its output table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. To keep a stream
running, use the ``start`` method of its class in ``quarterlight.streaming``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import resolve_output_dir
from quarterlight.streaming import alerts, reports, signals
from quarterlight.streaming.feeds import read_feed
from quarterlight.streaming.jobs import StreamJob

# Split a backlog into this many micro-batches so an interruption does not lose all progress.
_BACKLOG_BATCHES = 3


def _folder(spark: SparkSession, output_dir: str | None, stream_name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/streams/{stream_name}"


def _process_backlog(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    feeds = [
        read_feed(job.spark, data_dir, name, job.folder, _BACKLOG_BATCHES)
        for name in table_names
    ]
    return job.catch_up(*feeds)


def stream_ingest_signals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage valid booking and usage events as their envelopes arrive."""
    job = signals.SignalIngest(spark, _folder(spark, output_dir, "signal_ingest"))
    return _process_backlog(job, data_dir, "signal_envelopes")


def stream_daily_signal_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain running event totals per day and region, deduplicating envelopes."""
    stream_dir = _folder(spark, output_dir, "daily_signal_totals")
    job = signals.DailySignalTotals(
        spark, stream_dir, SourceTables(spark, data_dir).contracts
    )
    return _process_backlog(job, data_dir, "signal_envelopes")


def stream_silent_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    quiet_days: int = 21,
) -> DataFrame:
    """Detect accounts whose usage signals stopped, which reports would otherwise silently omit."""
    job = signals.SilentAccounts(
        spark, _folder(spark, output_dir, "silent_accounts"), quiet_days
    )
    return _process_backlog(job, data_dir, "signal_envelopes")


def stream_route_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a notification to the outbox for each incoming alert."""
    job = alerts.AlertRouting(spark, _folder(spark, output_dir, "alert_routing"))
    return _process_backlog(job, data_dir, "alert_envelopes")


def stream_alert_suppression(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    wait_hours: float = 24,
) -> DataFrame:
    """Notify at most once every ``wait_hours`` per account and severity; count suppressed alerts."""
    stream_dir = _folder(spark, output_dir, "alert_suppression")
    job = alerts.AlertSuppression(spark, stream_dir, timedelta(hours=wait_hours))
    return _process_backlog(job, data_dir, "alert_envelopes")


def stream_alert_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    quiet_hours: float = 6,
) -> DataFrame:
    """Sessionize each account's alerts into incidents so a burst needs only one follow-up."""
    stream_dir = _folder(spark, output_dir, "alert_incidents")
    job = alerts.AlertIncidents(spark, stream_dir, timedelta(hours=quiet_hours))
    return _process_backlog(job, data_dir, "alert_envelopes")


def stream_alert_followup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Track each account's bookings in the ``within_days`` days after a high-severity alert."""
    job = alerts.AlertFollowup(
        spark, _folder(spark, output_dir, "alert_followup"), within_days
    )
    return _process_backlog(job, data_dir, "alert_envelopes", "signal_envelopes")


def stream_regional_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the regional forecast as bookings and snapshots arrive."""
    job = reports.RegionalForecast(
        spark, _folder(spark, output_dir, "regional_forecast"), policy
    )
    return _process_backlog(job, data_dir, "daily_bookings", "opportunity_snapshots")


def stream_account_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain the latest usage record and renewal-risk flag for each account."""
    stream_dir = _folder(spark, output_dir, "account_health")
    job = reports.AccountHealth(
        spark, stream_dir, SourceTables(spark, data_dir).contracts, policy
    )
    return _process_backlog(job, data_dir, "product_usage")
