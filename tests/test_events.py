"""Tests for signal and alert envelope ingestion. The malformed payloads are synthetic."""

import logging
from pathlib import Path

import pytest

from quarterlight.plans import events, streams
from quarterlight.plans.events_sql import ACCEPTED_SIGNALS
from tests.building import (
    alert,
    booking,
    collect_by_key,
    columns,
    contract,
    append_rows,
    envelope,
    event,
)
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", [events.ingest_signals, streams.stream_ingest_signals])
def test_staged_signals_match_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    staged = job(spark, data_dir)
    assert staged.filter(r"ingested_at NOT RLIKE '^[0-9-]{10}T[0-9:.]{8,}Z$'").isEmpty()
    assert_matches_sql(staged.drop("ingested_at"), data_dir, ACCEPTED_SIGNALS)


def test_records_are_cleaned_routed_and_counted(spark, data_of, out, caplog):
    records = [
        event(kind="\t booking ", value="2.675"),
        {
            "event_type": "usage",
            "account_id": 12,
            "event_date": "soon",
            "extra": {"a": [1]},
        },
        event(kind="Booking"),
        event(account=" "),
        event(day=None),
        event(value="abc"),
    ]
    data = data_of(signal_envelopes=[envelope(1, records=records)])
    with caplog.at_level(logging.INFO, "quarterlight"):
        staged = events.ingest_signals(spark, data, output_dir=out)
    assert sorted(row[1:6] for row in staged.collect()) == [
        (1, "fact_daily_bookings", "A", "2026-02-10", 2.67),
        (2, "fact_product_usage", "12", "soon", 0.0),
    ]
    assert "2 accepted, 4 rejected" in caplog.text
    assert len(list(Path(out).glob("staged_signals/*/target_table=*"))) == 2


def test_payload_must_be_single_complete_json_object(spark, data_of):
    valid_json = (
        '{"records": [{"event_type": "usage", "account_id": "A", "event_date": "d"}]}'
    )
    payloads = {
        f"\n {valid_json}\n": (True, 1),
        '{"records": {"event_type": "usage"}}': (True, 0),
        '{"records": ["text", 5, [], null]}': (True, 4),
        f"{valid_json} and more": (False, 0),
        f"{valid_json}}}": (False, 0),
        valid_json[:-1]: (False, 0),
        f'{valid_json},"retry":1': (False, 0),
        f'{valid_json},"sealed":true}} junk': (False, 0),
        f"{valid_json},{valid_json}": (False, 0),
        f"{valid_json},{{}}]}} junk": (False, 0),
        "null": (False, 0),
        f"[{valid_json}]": (False, 0),
        valid_json.replace('"', "'"): (False, 0),
    }
    data = data_of(
        signal_envelopes=[envelope(n, payload=text) for n, text in enumerate(payloads)]
    )
    receipts = events.signal_batch_receipts(spark, data).orderBy("envelope_id")
    assert columns(receipts, "readable", "record_count") == list(payloads.values())


def test_rejected_records_are_quarantined_once(spark, data_of, out):
    dupes = [
        envelope(1, records=[event(), event(kind="refund", value="?"), event(day="")])
    ] * 2
    data = data_of(signal_envelopes=[*dupes, envelope(2, payload="timed out")])
    for _ in range(2):
        events.signal_batch_receipts(spark, data, output_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine/signal_records")
    rows_by_key = collect_by_key(quarantine, "envelope_id", "record_no")
    assert {key: row.reason for key, row in rows_by_key.items()} == {
        (1, 2): "bad_value",
        (1, 3): "no_date",
        (2, 0): "unreadable",
    }
    assert (
        "refund" in rows_by_key[1, 2].content
        and rows_by_key[2, 0].content == "timed out"
    )


def test_ledger_merge_preserves_feed_rows_and_is_idempotent(spark, data_of, out):
    records = [
        event("2026-02-10", value=999),
        event("2026-02-11", value=0.1),
        event("2026-02-11", value=0.2),
        event("11/02/2026"),
        event(account="stranger"),
    ]
    data = data_of(
        customer_contracts=[contract()],
        daily_bookings=[booking("2026-02-10")],
        signal_envelopes=[envelope(1, records=records)] * 2,
    )
    first_run = events.merge_signals_into_bookings(
        spark, data, output_dir=out
    ).collect()
    assert [row[2:] for row in sorted(first_run)] == [
        (100, 1, "feed"),
        (0.3, 2, "signal"),
    ]
    second_run = events.merge_signals_into_bookings(spark, data, output_dir=out)
    assert_same_rows(second_run.collect(), first_run)
    reject_reasons = columns(
        spark.read.parquet(f"{out}/quarantine/booking_signals"), "refusal"
    )
    assert sorted(reject_reasons) == [("bad_date",), ("unknown_account",)]


def test_alert_defaults_and_count(spark, data_of, caplog):
    inbound = [
        {},
        {"severity": "groß", "account_id": 7, "message": " hi\n"},
        {"severity": ""},
    ]
    data = data_of(
        alert_envelopes=[envelope(1, alerts=inbound), envelope(2, payload="{}")]
    )
    with caplog.at_level(logging.INFO, "quarterlight"):
        routed = events.route_alerts(spark, data).orderBy("alert_no")
    assert columns(routed, "subject", "body") == [
        ("[MEDIUM] Forecast signal for unknown", ""),
        ("[GROSS] Forecast signal for 7", " hi\n"),
        ("[] Forecast signal for unknown", ""),
    ]
    assert "3 notifications" in caplog.text


def test_late_arriving_feed_rows_restate_ledger(spark, data_of, out):
    data = data_of(
        customer_contracts=[contract()],
        daily_bookings=[booking("2026-02-10", amount=100)],
        signal_envelopes=[envelope(1, records=[event("2026-02-11", value=7)])],
    )
    events.merge_signals_into_bookings(spark, data, output_dir=out)
    late_rows = [booking("2026-02-10", amount=50), booking("2026-02-11", amount=8)]
    append_rows(data, "daily_bookings", late_rows)
    ledger = events.merge_signals_into_bookings(spark, data, output_dir=out)
    assert [row[2:] for row in sorted(ledger.collect())] == [
        (150, 2, "feed"),
        (8, 1, "feed"),
    ]


def test_sums_include_values_that_overflow_decimal(spark, data_of):
    values = {
        "2026-02-10": [100, 1e27],
        "2026-02-11": [1e27],
        "2026-03-01": [1e27, 0.01, -1e27],
    }
    records = [
        event(day, value=value) for day, amounts in values.items() for value in amounts
    ]
    data = data_of(
        customer_contracts=[contract()],
        daily_bookings=[booking("2026-02-10", amount=100)],
        signal_envelopes=[envelope(1, records=records)],
        alert_envelopes=[envelope(1, "2026-02-10 12:00", alerts=[alert()])],
    )
    differences = events.reconcile_booking_signals(spark, data).orderBy("booking_date")
    assert [row[2:] for row in differences.collect()] == [
        ("amount_differs", 2, 1e27, 1, 100, 1e27),
        ("signal_only", 1, 1e27, 0, 0, 1e27),
        ("signal_only", 3, 0.01, 0, 0, 0.01),
    ]
    ledger = events.merge_signals_into_bookings(spark, data).orderBy("booking_date")
    assert columns(ledger, "bookings_usd") == [(100,), (1e27,), (0.01,)]
    totals = streams.stream_daily_signal_totals(spark, data).orderBy("event_date")
    assert columns(totals, "value_total") == [(1e27,), (1e27,), (0.01,)]
    assert columns(streams.stream_alert_followup(spark, data), "bookings_usd") == [
        (1e27,)
    ]
