"""Tests for streaming checkpoint recovery, late-arriving data and idempotent batch replay."""

import logging
import os
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from quarterlight.plans import events_sql, forecast_sql, streams, streams_sql
from quarterlight.session import session_settings
from quarterlight.streaming.alerts import AlertIncidents, AlertRouting
from quarterlight.streaming.feeds import BATCH_BYTES_SETTING, read_feed
from quarterlight.streaming.reports import RegionalForecast
from tests.awkward import generate_edge_case_tables
from tests.building import (
    alert,
    booking,
    columns,
    append_rows,
    envelope,
    event,
    reading,
)
from tests.comparing import assert_matches_sql
from tests.measuring import rows_out_of

FACT_FEEDS = ("daily_bookings", "opportunity_snapshots", "product_usage")
FEEDS = (*FACT_FEEDS, "signal_envelopes", "alert_envelopes")

EXPECTED_SQL_BY_STREAM = {
    streams.stream_ingest_signals: events_sql.ACCEPTED_SIGNALS,
    streams.stream_daily_signal_totals: streams_sql.DAILY_SIGNAL_TOTALS,
    streams.stream_silent_accounts: streams_sql.SILENT_ACCOUNTS,
    streams.stream_route_alerts: events_sql.ROUTED_ALERTS,
    streams.stream_alert_suppression: streams_sql.NOTIFIED_ALERTS,
    streams.stream_alert_incidents: streams_sql.ALERT_INCIDENTS,
    streams.stream_alert_followup: streams_sql.ALERT_FOLLOWUPS,
    streams.stream_regional_forecast: forecast_sql.REGIONAL_FORECAST,
    streams.stream_account_health: streams_sql.ACCOUNT_HEALTH,
}


def simulate_crash_before_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash right after a batch is written."""
    (commits_dir,) = Path(output_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_crash_recovery_does_not_lose_or_duplicate_rows(spark, data_of, out, job):
    tables = generate_edge_case_tables(seed=2)
    data = data_of(**{**tables, **{feed: tables[feed][::2] for feed in FEEDS}})
    job(spark, data, output_dir=out)
    simulate_crash_before_commit(out)
    for feed in FEEDS:
        append_rows(data, feed, tables[feed][1::2])
    assert_matches_sql(
        job(spark, data, output_dir=out).drop("ingested_at"),
        data,
        EXPECTED_SQL_BY_STREAM[job],
    )


def test_single_file_is_processed_exactly_once_in_micro_batches(
    spark, small_data, out, caplog
):
    with caplog.at_level(logging.INFO, "quarterlight"):
        row_count = streams.stream_route_alerts(
            spark, small_data, output_dir=out
        ).count()
    counts = batch_counts(caplog)
    assert len(counts) == 3 and sum(counts) == row_count
    assert (
        streams.stream_route_alerts(spark, small_data, output_dir=out).count()
        == row_count
    )


def test_cluster_uses_disk_backed_state_store(spark, awkward_data, out, monkeypatch):
    monkeypatch.setattr(
        "quarterlight.streaming.jobs.runs_on_one_machine", lambda session: False
    )
    original_conf = spark.conf.getAll
    totals_df = streams.stream_daily_signal_totals(spark, awkward_data, output_dir=out)
    assert_matches_sql(totals_df, awkward_data, streams_sql.DAILY_SIGNAL_TOTALS)
    assert list(Path(out).glob("streams/*/checkpoint/state/*/*/*.changelog"))
    assert spark.conf.getAll == original_conf


def alerts_at(*timestamps):
    """Build one alert envelope per "MM DD HH" timestamp in 2026, using the digits as its ID."""
    return [
        envelope(
            int(ts.replace(" ", "")), f"2026-{ts[:2]}-{ts[3:]}:00", alerts=[alert()]
        )
        for ts in timestamps
    ]


def test_appending_to_single_file_processes_only_new_rows(
    spark, data_of, tmp_path, out
):
    for timestamps in (["01 10 00"], ["01 10 00", "01 10 00", "01 11 00"]):
        feed_dir = Path(
            data_of(alert_envelopes=alerts_at(*timestamps)), "alert_envelopes.parquet"
        )
        (tmp_path / feed_dir.name).write_bytes(
            (feed_dir / "part-000.parquet").read_bytes()
        )
        outbox_df = streams.stream_route_alerts(spark, str(tmp_path), output_dir=out)
        assert outbox_df.count() == len(timestamps)


def test_file_with_old_modification_time_is_not_skipped(spark, data_of, out):
    data = data_of(alert_envelopes=alerts_at("01 10 00"))
    streams.stream_route_alerts(spark, data, output_dir=out)
    append_rows(data, "alert_envelopes", alerts_at("01 11 00"))
    os.utime(f"{data}/alert_envelopes.parquet/part-001.parquet", (10**9, 10**9))
    assert streams.stream_route_alerts(spark, data, output_dir=out).count() == 2


def test_late_alert_merges_incidents_across_month_boundary(spark, data_of, out):
    data = data_of(alert_envelopes=alerts_at("01 31 18", "02 01 06"))
    assert streams.stream_alert_incidents(spark, data, output_dir=out).count() == 2
    append_rows(data, "alert_envelopes", alerts_at("02 01 00"))
    assert streams.stream_alert_incidents(spark, data, output_dir=out).collect() == [
        ("A", datetime(2026, 1, 31, 18), datetime(2026, 2, 1, 6), 3, 3)
    ]


def test_late_alert_recomputes_subsequent_notifications(spark, data_of, out):
    def run_suppression():
        outbox_df = streams.stream_alert_suppression(spark, data, output_dir=out)
        return sorted(columns(outbox_df, "envelope_id", "suppressed_count"))

    data = data_of(
        alert_envelopes=alerts_at("01 10 00", "02 01 06", "02 01 20", "02 02 06")
    )
    assert run_suppression() == [(11000, 0), (20106, 1), (20206, 0)]
    append_rows(data, "alert_envelopes", alerts_at("01 31 20"))
    assert run_suppression() == [(11000, 0), (13120, 1), (20120, 1)]
    append_rows(data, "alert_envelopes", alerts_at("02 01 07"))
    assert run_suppression() == [(11000, 0), (13120, 2), (20120, 1)]


ALERT_STREAMS = (
    streams.stream_alert_suppression,
    streams.stream_alert_incidents,
    streams.stream_alert_followup,
)


def alerts_hours_ago(hours, account="A"):
    timestamps = {
        hour: datetime(2026, 3, 18, 12) - timedelta(hours=hour) for hour in hours
    }
    return [
        envelope(hour, str(ts), alerts=[alert(account)])
        for hour, ts in timestamps.items()
    ]


@pytest.mark.parametrize("job", ALERT_STREAMS)
def test_rows_scanned_per_batch_do_not_grow_with_history(spark, data_of, tmp_path, job):
    def count_scanned_rows(weeks):
        output_dir = str(tmp_path / str(weeks))
        week_hours = 7 * 24
        data = data_of(
            alert_envelopes=alerts_hours_ago(
                range(week_hours, weeks * week_hours, week_hours)
            )
        )
        job(spark, data, output_dir=output_dir)
        late_alerts = alerts_hours_ago([99 * week_hours], account="B")
        append_rows(data, "alert_envelopes", alerts_hours_ago([0]) + late_alerts)
        with rows_out_of(spark, "Scan parquet") as scan_row_counts:
            result_df = job(spark, data, output_dir=output_dir)
        assert_matches_sql(result_df, data, EXPECTED_SQL_BY_STREAM[job])
        return sum(scan_row_counts)

    assert 0 < count_scanned_rows(weeks=4) == count_scanned_rows(weeks=40)


@pytest.mark.parametrize("job", ALERT_STREAMS)
def test_batch_does_not_broadcast_account_tables(spark, data_of, out, job):
    def build_account_alerts(envelope_id, ts):
        return [
            envelope(
                envelope_id, ts, alerts=[alert(f"A{account}") for account in range(30)]
            )
        ]

    data = data_of(alert_envelopes=build_account_alerts(1, "2026-01-05 06:00"))
    job(spark, data, output_dir=out)
    append_rows(data, "alert_envelopes", build_account_alerts(2, "2026-01-04 23:00"))
    with rows_out_of(spark, "BroadcastExchange") as broadcast_row_counts:
        result_df = job(spark, data, output_dir=out)
    assert_matches_sql(result_df, data, EXPECTED_SQL_BY_STREAM[job])
    assert sum(broadcast_row_counts) == 0


@pytest.mark.parametrize("job", ALERT_STREAMS[:2])
def test_late_alert_cascades_through_weeks_of_continuous_alerts(
    spark, data_of, out, job
):
    data = data_of(alert_envelopes=alerts_hours_ago(range(0, 1_300, 13)))
    job(spark, data, output_dir=out)
    append_rows(data, "alert_envelopes", alerts_hours_ago([1_300]))
    assert_matches_sql(
        job(spark, data, output_dir=out), data, EXPECTED_SQL_BY_STREAM[job]
    )


def test_followup_batch_scans_stored_activity_once(spark, data_of, out):
    stored_events = [event("2026-02-11", f"A{account}") for account in range(200)]
    data = data_of(
        alert_envelopes=[envelope(1, alerts=[alert("A0"), alert(None)]), envelope(2)],
        signal_envelopes=[envelope(1, records=stored_events)],
    )
    streams.stream_alert_followup(spark, data, output_dir=out)
    new_envelope = envelope(
        2, records=[stored_events[0], event("2026-02-11", None), event(None, "A0")]
    )
    append_rows(data, "signal_envelopes", [new_envelope, new_envelope])
    with rows_out_of(spark, "Scan parquet") as scan_row_counts:
        result_df = streams.stream_alert_followup(spark, data, output_dir=out)
    assert sorted(result_df.collect()) == [
        ("A0", date(2026, 2, 10), 1, 2, 20.0, date(2026, 2, 11)),
        ("unknown", date(2026, 2, 10), 1, 0, 0.0, None),
    ]
    assert len(stored_events) < sum(scan_row_counts) < 2 * len(stored_events)


def test_late_signal_removes_inactivity_period(spark, data_of, out):
    def build_usage_envelopes(*days):
        return [envelope(1, records=[event(day, kind="usage") for day in days])]

    data = data_of(signal_envelopes=build_usage_envelopes("2026-01-01", "2026-02-12"))
    inactivity_df = streams.stream_silent_accounts(spark, data, output_dir=out)
    assert inactivity_df.collect() == [("A", date(2026, 1, 1), date(2026, 2, 12), 42)]
    append_rows(data, "signal_envelopes", build_usage_envelopes("2026-01-22"))
    assert streams.stream_silent_accounts(spark, data, output_dir=out).isEmpty()


def test_stream_handles_extreme_dates_and_values(spark, data_of):
    extreme_events = [
        event("0001-01-01"),
        event("9999-12-31"),
        event("2026-02-11", value=1e300),
    ]
    data = data_of(
        signal_envelopes=[envelope(1, records=extreme_events)],
        alert_envelopes=[envelope(1, alerts=[alert()])],
    )
    for job in (streams.stream_alert_followup, streams.stream_daily_signal_totals):
        assert_matches_sql(job(spark, data), data, EXPECTED_SQL_BY_STREAM[job])


def test_running_stream_rolls_over_to_new_quarter(spark, data_of, out):
    data = data_of(daily_bookings=[booking("2026-03-31", region="NA")])
    job = RegionalForecast(spark, out)
    feeds = [read_feed(spark, data, table, out) for table in FACT_FEEDS[:2]]
    query = job.start(*feeds, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert columns(job.result(), "region_code") == [("NA",)]
        append_rows(data, "daily_bookings", [booking("2026-04-01", region="EU")])
        query.processAllAvailable()
        assert columns(job.result(), "region_code") == [("EU",)]
    finally:
        query.stop()


def batch_counts(caplog):
    log_args = (
        record.args
        for record in caplog.records
        if "AlertRouting" in record.getMessage()
    )
    return [counts["notifications"] for _, _, counts in log_args]


def test_stream_logs_batch_metrics_while_active(spark, data_of, out, caplog):
    feed = read_feed(
        spark, data_of(alert_envelopes=alerts_at("01 10 00")), "alert_envelopes", out
    )
    with caplog.at_level(logging.INFO, "quarterlight"):
        query = AlertRouting(spark, out).start(feed, every="100 milliseconds")
        try:
            deadline = time.monotonic() + 60
            while not batch_counts(caplog) and time.monotonic() < deadline:
                time.sleep(0.1)
            assert batch_counts(caplog) == [1] and query.isActive
        finally:
            query.stop()


def test_batch_size_respects_byte_limit(spark, data_of, caplog):
    data = data_of(
        alert_envelopes=alerts_at(*(f"01 1{day} 00" for day in range(7))), files=7
    )
    with session_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        with caplog.at_level(logging.INFO, "quarterlight"):
            streams.stream_route_alerts(spark, data)
    assert batch_counts(caplog) == [1] * 7


def test_deduplication_state_has_one_row_per_envelope_id(spark, data_of, out):
    data = data_of(alert_envelopes=alerts_at("01 10 00", "01 11 00") * 9, files=3)
    query = AlertIncidents(spark, out).start(
        read_feed(spark, data, "alert_envelopes", out)
    )
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 2


@pytest.mark.parametrize(
    ("job", "table", "late"),
    [
        (streams.stream_alert_suppression, "outbox", "2026-01-05 23:30"),
        (streams.stream_alert_incidents, "incidents", "2026-01-05 23:30"),
        (streams.stream_alert_followup, "followups", "2026-01-05 23:30"),
        (streams.stream_silent_accounts, "silences", "2026-01-06"),
        (streams.stream_account_health, "health", "2026-01-06"),
    ],
)
def test_late_event_writes_only_changed_rows(spark, data_of, out, job, table, late):
    def build_feeds(days, accounts):
        cases = [
            (hash((day, account)), day, account) for day in days for account in accounts
        ]
        return {
            "alert_envelopes": [
                envelope(n, day, alerts=[alert(account)]) for n, day, account in cases
            ],
            "signal_envelopes": [
                envelope(n, records=[event(day[:10], account, kind="usage")])
                for n, day, account in cases
            ],
            "product_usage": [
                reading(account=account, users=int(day[8:10]))
                for _, day, account in cases
            ],
        }

    def list_output_files():
        return set(Path(out).glob(f"streams/*/{table}/**/*.parquet"))

    data = data_of(
        **build_feeds(
            ["2026-01-05 23:00", "2026-02-05 23:00", "2026-03-05 23:00"], "AB"
        )
    )
    job(spark, data, output_dir=out)
    files_before = list_output_files()
    for feed, rows in build_feeds([late], "A").items():
        append_rows(data, feed, rows)
    assert_matches_sql(
        job(spark, data, output_dir=out), data, EXPECTED_SQL_BY_STREAM[job]
    )
    assert files_before < list_output_files()
    written_df = spark.read.parquet(*map(str, list_output_files() - files_before))
    assert sorted(columns(written_df, "account_id", "sign")) == [("A", -1), ("A", 1)]
