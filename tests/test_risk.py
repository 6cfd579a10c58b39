"""Tests for risk scoring, ranking, and the persisted score history."""

from datetime import date

import pytest

from quarterlight.plans import publishing, renewals, risk
from tests.building import (
    BOUNDARY_TABLES,
    collect_by_key,
    columns,
    contract,
    deal,
    reading,
)


def test_scores_and_actions_at_the_thresholds(spark, data_of):
    scores = collect_by_key(
        risk.account_risk_scores(spark, data_of(**BOUNDARY_TABLES)), "account_id"
    )
    actual = {
        name: (row.risk_score, row.recommended_action[:7])
        for name, row in scores.items()
    }
    assert actual == {
        "A1": (62.0, "Escalat"),
        "A2": (44.0, "Run ren"),
        "A4": (None, "Monitor"),
    }


def test_alerts_include_low_and_missing_scores(spark, data_of):
    alerts = publishing.forecast_alerts(spark, data_of(**BOUNDARY_TABLES))
    assert columns(alerts, "alert_rank", "severity", "message") == [
        (0, "high", "Current-quarter forecast gap remains $486,000."),
        (1, "high", "A1 Ltd is carrying elevated forecast risk with score 62.0."),
        (2, "medium", "A2 Ltd is carrying elevated forecast risk with score 44.0."),
        (3, "medium", "A4 Ltd is carrying elevated forecast risk with score nan."),
    ]


def test_ranks_by_rounded_score_then_open_pipeline_value(spark, data_of):
    accounts = {
        "first": (0.299, 4, 21, 75.27, 10),
        "busiest": (0.481, 3, 35, 87.25, 10),
        "smaller": (0.485, 3, 17, 79.98, 10),
        "the_larger": (0.425, 3, 17, 88.16, 20),
    }
    data_dir = data_of(
        opportunity_snapshots=[
            deal(account=name, odds=probability, slippage="high", value=value)
            for name, (probability, deal_count, _, _, value) in accounts.items()
            for _ in range(deal_count)
        ],
        product_usage=[
            reading(account=name, tickets=tickets, satisfaction=satisfaction)
            for name, (_, _, tickets, satisfaction, _) in accounts.items()
        ],
    )
    assert columns(
        risk.top_risk_accounts(spark, data_dir), "account_id", "risk_score"
    ) == [
        ("first", 94.3),
        ("busiest", 78.6),
        ("the_larger", 71.3),
        ("smaller", 71.3),
    ]


@pytest.mark.parametrize(("limit", "rows"), [(-3, 1), (7, 7), (99, 50)])
def test_limit_is_clamped_between_1_and_50(spark, data_of, limit, rows):
    data_dir = data_of(
        opportunity_snapshots=[deal(account=f"A{n:02d}") for n in range(60)]
    )
    top_df = risk.top_risk_accounts(spark, data_dir, limit=limit)
    assert columns(top_df, "risk_rank", "account_id") == [
        (n + 1, f"A{n:02d}") for n in range(rows)
    ]


def test_zero_tickets_and_mismatched_region_produce_nulls(spark, data_of):
    data_dir = data_of(
        customer_contracts=[contract(region="EU")],
        opportunity_snapshots=[deal()],
        product_usage=[reading(tickets=0)],
    )
    scores = risk.account_risk_scores(spark, data_dir)
    assert columns(scores, "account_name", "satisfaction_score", "risk_score") == [
        (None, 90, None)
    ]


def test_rerunning_a_snapshot_replaces_only_its_rows(spark, data_of, out):
    days = ["2026-01-25", "2026-02-25", "2026-03-25"]
    initial_dir = data_of(opportunity_snapshots=[deal(day, value=1) for day in days])
    updated_dir = data_of(
        opportunity_snapshots=[deal(day, value=2) for day in days[:2]]
    )
    risk.risk_score_history(spark, initial_dir, output_dir=out)
    rerun_dates = [date(2026, 2, 25), date(2026, 3, 25)]
    history = risk.risk_score_history(
        spark, updated_dir, output_dir=out, snapshot_dates=rerun_dates
    )
    assert sorted(columns(history, "snapshot_date", "weighted_pipeline_usd")) == [
        (date(2026, 1, 25), 1),
        (date(2026, 2, 25), 2),
    ]


def test_usage_decline_threshold_uses_exact_arithmetic(spark, data_of):
    # 28/3 is exactly 0.8 times 35/3, but not in floating-point arithmetic.
    recent = {"exact": (9, 9, 10), "above": (9, 10, 10)}
    usage = [
        reading("2026-03-22", a, 12, users=n)
        for a, users in recent.items()
        for n in users
    ]
    usage += [
        reading("2026-02-22", account, users=n)
        for account in recent
        for n in (11, 12, 12)
    ]
    contracts = [contract(account) for account in recent]
    data_dir = data_of(customer_contracts=contracts, product_usage=usage)
    assert columns(renewals.intervention_queue(spark, data_dir), "account_id") == [
        ("exact",)
    ]
