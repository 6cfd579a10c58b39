"""Tests for feed monitoring, using small tables with hand-calculated results."""

from datetime import date

from quarterlight.plans import events, feeds, warehouse
from tests.building import (
    assert_rows,
    booking,
    contract,
    deal,
    envelope,
    event,
    reading,
)


def test_audit_counts_violations_per_constraint(spark, data_of):
    region = {"region_code": "NA", "region_name": "North", "planning_group": "AMER"}
    data = data_of(
        dim_region=[{"region_id": 1, **region}, {"region_id": 2, **region}],
        customer_contracts=[
            contract("A", account_name=""),
            contract("B", "na", value=None),
        ],
        daily_bookings=[
            *[booking(account="?", region="XX", amount=None)] * 3,
            booking(),
        ],
        opportunity_snapshots=[deal(), deal(region_code="EU ")],
        product_usage=[reading(account="a")],
    )
    audit = warehouse.audit_constraints(spark, data)
    assert audit.count() == 46
    assert_rows(
        audit.filter("violations > 0"),
        ("dim_region", "unique", "region_code", 1),
        ("customer_contracts", "not_null", "contract_value_usd", 1),
        ("customer_contracts", "foreign_key", "region_code", 1),
        ("daily_bookings", "not_null", "booking_amount_usd", 3),
        ("daily_bookings", "primary_key", "booking_date,account_id,product_family", 2),
        ("daily_bookings", "foreign_key", "region_code", 3),
        ("daily_bookings", "foreign_key", "account_id", 3),
        ("opportunity_snapshots", "primary_key", "snapshot_date,opportunity_id", 1),
        ("opportunity_snapshots", "foreign_key", "region_code", 1),
        ("product_usage", "foreign_key", "account_id", 1),
    )


def test_feed_gaps_use_latest_dates_across_all_accounts(spark, data_of):
    data = data_of(
        customer_contracts=[contract("A"), contract("idle")],
        daily_bookings=[booking("2026-01-01", region="EU", amount=None)] * 2,
        opportunity_snapshots=[
            deal("2026-02-25", region_code="na"),
            deal(account="stranger"),
        ],
        product_usage=[reading()],
    )
    assert_rows(
        feeds.account_feed_gaps(spark, data),
        (
            "A",
            date(2026, 1, 1),
            date(2026, 2, 25),
            date(2026, 3, 22),
            True,
            False,
            True,
            3,
        ),
        ("idle", None, None, None, False, False, False, 0),
    )


def test_row_is_late_when_load_lag_exceeds_one_day(spark, data_of):
    loads = {"03-10": "03-09", "03-31": "04-01", "03-01": "03-03", "03-22": "04-01"}
    rows = [
        booking(f"2026-{day}", loaded_at=f"2026-{load}") for day, load in loads.items()
    ]
    result = feeds.feed_lateness(spark, data_of(daily_bookings=rows))
    assert_rows(result, ("daily_bookings", date(2026, 3, 1), 4, 2, 1, 1, 10, 10))


def test_reconciliation_lists_only_mismatches_within_signal_date_range(spark, data_of):
    signal_amounts = [("10", 0.1), ("10", 0.2), ("12", 5), ("13", 7)]
    feed = {"09": 1, "10": 0.3, "11": None, "12": 5.01}
    records = [event(f"2026-02-{day}", value=value) for day, value in signal_amounts]
    data = data_of(
        signal_envelopes=[envelope(1, records=records)] * 2,
        daily_bookings=[
            booking(f"2026-02-{day}", amount=amount) for day, amount in feed.items()
        ],
    )
    assert_rows(
        events.reconcile_booking_signals(spark, data),
        ("A", date(2026, 2, 11), "feed_only", 0, 0, 1, 0, 0),
        ("A", date(2026, 2, 12), "amount_differs", 1, 5, 1, 5.01, -0.01),
        ("A", date(2026, 2, 13), "signal_only", 1, 7, 0, 0, 7),
    )
