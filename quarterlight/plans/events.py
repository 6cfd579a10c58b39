"""Batch jobs that process inbound signals and alerts."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarterlight.functions.numbers import total
from quarterlight.operators import alerts, signals
from quarterlight.sources.stored import MergeOnReadTable, append_unseen, overwrite_table
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

_RECORD_KEY = ("envelope_id", "record_no")
_DAY_KEY = ["account_id", "booking_date"]
_LEDGER_SCHEMA = """
    account_id string, booking_date date, bookings_usd double, row_count bigint, origin string
"""


def ingest_signals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean booking and usage events and stage the valid ones, partitioned by target table."""
    observation = Observation()
    validated = signals.validate_records(SourceTables(spark, data_dir).signal_envelopes)
    accepted = signals.accepted_signals(
        validated.observe(observation, *signals.status_counts())
    )
    staging_path = f"{resolve_output_dir(spark, output_dir)}/staged_signals"
    staged = overwrite_table(accepted, staging_path, split_by=["target_table"])
    log.info("Signals: %(accepted)d accepted, %(rejected)d rejected.", observation.get)
    return staged


def signal_batch_receipts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a receipt per signal envelope and quarantine rejected records with the reason."""
    inspected = materialize(
        signals.inspect_envelopes(SourceTables(spark, data_dir).signal_envelopes)
    )
    quarantine_path = (
        f"{resolve_output_dir(spark, output_dir)}/quarantine/signal_records"
    )
    append_unseen(signals.quarantined_records(inspected), quarantine_path, _RECORD_KEY)
    return signals.batch_receipts(inspected)


def reconcile_booking_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between booking signals and the booking feed, per account and date."""
    tables = SourceTables(spark, data_dir)
    booking_signals = signals.booking_signals(tables.signal_envelopes).distinct()
    return signals.reconcile_bookings(booking_signals, tables.bookings)


def update_ledger(
    bookings: DataFrame, envelopes: DataFrame, contracts: DataFrame, base_dir: str
) -> DataFrame:
    """Upsert daily feed totals, insert missing days from signals, and return the updated ledger."""
    ledger = MergeOnReadTable(
        bookings.sparkSession, f"{base_dir}/booking_ledger", _LEDGER_SCHEMA
    )
    feed_totals = signals.aggregate_daily_ledger(
        bookings, "booking_date", total("booking_amount_usd"), "feed"
    )
    ledger.revise(ledger.read(feed_totals.select(*_DAY_KEY)), feed_totals)

    booking_signals = signals.booking_signals(envelopes).distinct()
    validated = signals.validate_booking_signals(booking_signals, contracts)
    is_rejected = F.col("refusal").isNotNull()
    append_unseen(
        validated.filter(is_rejected),
        f"{base_dir}/quarantine/booking_signals",
        _RECORD_KEY,
    )
    total_value = signals.combine_value_parts(F.sum("amount"), F.sum("outsized"))
    signal_totals = signals.aggregate_daily_ledger(
        validated.filter(~is_rejected), "day", total_value, "signal"
    )
    inserts = signal_totals.join(
        ledger.read(signal_totals.select(*_DAY_KEY)), _DAY_KEY, "left_anti"
    )
    ledger.revise(inserts.limit(0), inserts)
    return ledger.read()


def merge_signals_into_bookings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a daily ledger per account, using signals for days missing from the booking feed.

    Late-arriving feed rows restate their day's total. Signals never update an existing ledger row.
    """
    tables = SourceTables(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    return update_ledger(
        tables.bookings, tables.signal_envelopes, tables.contracts, base_dir
    )


def route_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a ready-to-send notification for every inbound alert."""
    observation = Observation()
    routed = alerts.route_alerts(SourceTables(spark, data_dir).alert_envelopes)
    observed = routed.observe(observation, F.count("*").alias("notifications"))
    stored = overwrite_table(
        observed, f"{resolve_output_dir(spark, output_dir)}/routed_alerts"
    )
    log.info("Alerts: %(notifications)d notifications.", observation.get)
    return stored
