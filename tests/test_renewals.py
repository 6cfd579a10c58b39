"""Tests for the renewal and usage reports, using tables small enough to verify by hand."""

from datetime import date, timedelta

from quarterlight.plans import renewals
from tests.building import assert_rows, contract, decision, reading

TODAY = date(2026, 3, 22)


def days_ago(days):
    return str(TODAY - timedelta(days))


def test_exposure_covers_next_two_quarters_and_counts_each_contract_once(
    spark, data_of
):
    due_dates = {
        "now": "2026-03-31",
        "ill": "2026-04-01",
        "fine": "2026-06-30",
        "quiet": "2026-09-30",
    }
    due_dates |= {"far": "2026-10-01", "undated": None}
    data_dir = data_of(
        customer_contracts=[
            contract(name, value=10, renewal=day) for name, day in due_dates.items()
        ],
        product_usage=[
            *[reading(account="ill", tickets=12, satisfaction=None)] * 2,
            reading(account="fine", tickets=11, satisfaction=76),
            reading(days_ago(7), "quiet", tickets=99),
        ],
    )
    assert_rows(
        renewals.renewal_exposure(spark, data_dir),
        ("NA", date(2026, 4, 1), 2, 20, 1, 10, 0, 0),
        ("NA", date(2026, 7, 1), 1, 10, 0, 0, 1, 10),
    )


def test_usage_trend_compares_consecutive_28_day_windows(spark, data_of):
    users = [(56, 999), (55, 10), (28, 30), (27, 50), (5, None), (0, 5), (0, 15)]
    data_dir = data_of(
        product_usage=[reading(days_ago(days), users=count) for days, count in users]
    )
    assert_rows(
        renewals.usage_trend(spark, data_dir).filter(
            f"usage_date IN ('{TODAY}', '{days_ago(56)}')"
        ),
        ("A", TODAY, 10, 30, 20, 1.5),
        ("A", TODAY - timedelta(56), 999, 999, None, None),
    )


def test_only_a_healthy_reading_breaks_a_streak(spark, data_of):
    scores = {
        90: 70,
        89: 60,
        40: 75.99,
        30: 76,
        20: 50,
        19: 50,
        10: None,
        3: 70,
        2: 70,
        0: 90,
    }
    rows = [
        reading(days_ago(days), satisfaction=score) for days, score in scores.items()
    ]
    data_dir = data_of(
        product_usage=[
            *rows,
            reading(tickets=12),
            reading(days_ago(19), satisfaction=50),
        ]
    )
    assert_rows(
        renewals.unhealthy_usage_streaks(spark, data_dir),
        ("A", TODAY - timedelta(90), TODAY - timedelta(40), 3, 60, 1, False),
        ("A", TODAY - timedelta(3), TODAY, 3, 70, 12, True),
    )


def test_backtest_counts_only_warnings_in_observation_window(spark, data_of):
    churn_labels = {
        "warned": 1,
        "too late": 1,
        "false alarm": 0,
        "stale": 0,
        "undecided": None,
    }
    data_dir = data_of(
        renewal_outcomes=[
            {"account_id": name, "decision_date": TODAY, "churned": churned}
            for name, churned in churn_labels.items()
        ],
        product_usage=[
            reading(days_ago(30), "warned", satisfaction=70),
            reading(days_ago(57), "too late"),
            reading(days_ago(29), "too late", satisfaction=70),
            reading(days_ago(40), "false alarm", tickets=12),
            reading(days_ago(58), "stale", tickets=12),
        ],
    )
    assert_rows(
        renewals.renewal_rule_backtest(spark, data_dir),
        ("low_satisfaction", 4, 1, 1, 1 / 3, 0.5),
        ("many_tickets", 4, 1, 0, 2 / 3, 0),
        ("either", 4, 2, 0.5, 0.5, 0.5),
        ("unmonitored", 4, 1, 0, 2 / 3, 0),
    )


def test_retention_deduplicates_decisions_and_uses_per_term_value(spark, data_of):
    data_dir = data_of(
        customer_contracts=[contract("A", value=999), contract("idle", "EU")],
        renewal_decisions=[
            decision(1, "2025-12-31", value=0),
            *[decision(2, "2026-01-01", value=300)] * 2,
            decision(3, "2026-03-01", value=None),
            decision(4, "2026-03-02", churned=1),
            decision(5, "2026-03-31", churned=None, due=None),
            decision(6, account="stranger", churned=1, value=7),
            decision(7, account="stranger", churned=2),
        ],
    )
    assert_rows(
        renewals.renewal_retention(spark, data_dir),
        ("NA", date(2025, 10, 1), 1, 0, 0, 1, 0, 0, 0, 1, None),
        ("NA", date(2026, 1, 1), 4, 1, 1, 2, 1, 300, 100, 2 / 3, 0.75),
        (None, date(2026, 1, 1), 2, 0, 1, 0, 1, 0, 7, 0, 0),
    )
