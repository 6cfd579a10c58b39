"""Tests for gap and target allocation against iterative reference implementations."""

from collections import Counter
from datetime import date

import pytest

from quarterlight.plans import bookings
from quarterlight.plans.forecast_sql import LATEST_OPPORTUNITIES, REGIONAL_FORECAST
from tests.building import booking, columns, contract, deal, read_tables
from tests.comparing import assert_same_rows, sql_rows

CAPPED_ACCOUNTS = f"""
SELECT region_code, account_id, contract_value_usd::DOUBLE,
       (0.92 * sum(weighted_pipeline_usd))::DOUBLE AS cap
FROM customer_contracts JOIN ({LATEST_OPPORTUNITIES}) USING (account_id, region_code)
WHERE contract_value_usd > 0 GROUP BY ALL HAVING cap > 0
"""


def reference_capped_allocation(gap, accounts):
    goals = {}
    while unallocated := {
        name: terms for name, terms in accounts.items() if name not in goals
    }:
        rate = (gap - sum(goals.values())) / sum(
            value for value, _ in unallocated.values()
        )
        capped_goals = {
            name: cap
            for name, (value, cap) in unallocated.items()
            if rate * value > cap
        }
        goals |= capped_goals or {
            name: rate * value for name, (value, _) in unallocated.items()
        }
    return goals


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_gap_allocation_matches_reference(spark, request, as_if_large, data):
    data_dir = request.getfixturevalue(data)
    account_caps = sql_rows(data_dir, CAPPED_ACCOUNTS)
    expected = []
    for region, *_, gap in sql_rows(data_dir, REGIONAL_FORECAST):
        accounts = {
            name: terms
            for code, name, *terms in account_caps
            if code == region and gap > 0
        }
        goals = reference_capped_allocation(gap, accounts)
        expected += [
            (name, region, accounts[name][1], goal) for name, goal in goals.items()
        ]
    assert_same_rows(
        bookings.allocate_gap_to_accounts(spark, data_dir).collect(), expected
    )


def test_allocation_above_cap_is_redistributed(spark, data_of):
    pipeline_usd = {"tight": 100, "middling": 400, "roomy": 5000}
    data = data_of(
        customer_contracts=[contract(name) for name in pipeline_usd],
        opportunity_snapshots=[
            deal(account=name, value=usd) for name, usd in pipeline_usd.items()
        ],
        daily_bookings=[booking(amount=0, target=1440)],
    )
    goals = columns(
        bookings.allocate_gap_to_accounts(spark, data), "account_id", "goal_usd"
    )
    assert dict(goals) == pytest.approx({"tight": 92, "middling": 368, "roomy": 540})


def reference_balanced_targets(rows, passes):
    rows = [
        r
        for r in rows
        if min(r["booking_amount_usd"] or 0, r["target_amount_usd"] or 0) > 0
    ]
    latest_date = max((row["booking_date"] for row in rows), default=date.min)
    quarter_start = latest_date.replace(
        month=latest_date.month - (latest_date.month - 1) % 3, day=1
    )
    history = Counter()
    marginal_targets = (Counter(), Counter())
    for row in rows:
        key = row["account_id"], row["product_family"]
        history[key] += float(row["booking_amount_usd"])
        if row["booking_date"] >= quarter_start:
            for axis in (0, 1):
                marginal_targets[axis][key[axis]] += float(row["target_amount_usd"])
    cells = {
        k: usd
        for k, usd in history.items()
        if k[0] in marginal_targets[0] and k[1] in marginal_targets[1]
    }
    for axis in (1, 0) * passes:
        sums = Counter()
        for key, usd in cells.items():
            sums[key[axis]] += usd
        cells = {
            k: usd * marginal_targets[axis][k[axis]] / sums[k[axis]]
            for k, usd in cells.items()
        }
    return [(*key, history[key], usd) for key, usd in cells.items()]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_target_balancing_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = reference_balanced_targets(
        read_tables(data_dir)["daily_bookings"], passes=20
    )
    assert_same_rows(
        bookings.balance_quarter_targets(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("families", [3, 40])
def test_target_balancing_with_few_and_many_product_families(
    spark, data_of, as_if_large, families
):
    rows = [
        booking(
            account=f"A{n % 7}",
            product_family=f"F{n % families}",
            amount=n + 1,
            target=n % 9,
        )
        for n in range(150)
    ]
    rows += [booking("2025-05-05", "lapsed", product_family="F1")]
    rows += [booking("2025-05-05", "A1", product_family="retired")]
    data = data_of(daily_bookings=rows)
    expected = reference_balanced_targets(
        read_tables(data)["daily_bookings"], passes=20
    )
    assert_same_rows(bookings.balance_quarter_targets(spark, data).collect(), expected)


def test_monthly_targets_respect_end_month_and_month_count(spark, data_of):
    data = data_of(customer_contracts=[contract(value=1000, segment="mid-market")])
    targets_df = bookings.monthly_targets(
        spark, data, end_month=date(2027, 1, 20), months=2
    )
    assert targets_df.collect() == [
        ("A", date(2026, 12, 1), 38, 1.04),
        ("A", date(2027, 1, 1), 38, 0.88),
    ]
    with pytest.raises(ValueError):
        bookings.monthly_targets(spark, data, months=0)
