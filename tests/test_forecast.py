"""Tests for the forecast and its scenarios, using hand-calculated results."""

from dataclasses import replace

import pytest

from quarterlight import DEFAULT_POLICY
from quarterlight.plans import forecast, publishing, renewals
from tests.building import (
    BOUNDARY_TABLES,
    booking,
    collect_by_key,
    columns,
    contract,
    deal,
    reading,
)


def test_summary_at_thresholds(spark, data_of):
    summary = forecast.forecast_summary(spark, data_of(**BOUNDARY_TABLES))
    assert summary.collect() == [(4, 200_000, 700_000, 28.6, 175_000, 550_000, 486_000)]


def test_renewal_risk_at_thresholds(spark, data_of):
    at_risk = renewals.renewal_risk(spark, data_of(**BOUNDARY_TABLES))
    reasons = columns(
        at_risk, "account_id", "low_satisfaction", "many_tickets", "renewal_near"
    )
    assert sorted(reasons) == [("A1", False, False, True), ("A3", False, True, False)]


def test_regional_forecast_lists_booking_regions_in_report_order(spark, data_of):
    assert forecast.regional_forecast(spark, data_of(**BOUNDARY_TABLES)).collect() == [
        ("NA", 100_000, 600_000, 100_000, 16.7, 18.0, 492_000),
        ("AP", 10_000, 20_000, 0, 50.0, 50.0, 10_000),
        ("EU", 90_000, 80_000, 50_000, 112.5, 117.5, 0),
    ]


def test_policy_sets_conversion_factor(spark, data_of):
    custom_policy = replace(DEFAULT_POLICY, conversion_factor=0.5)
    summary = forecast.forecast_summary(
        spark, data_of(**BOUNDARY_TABLES), policy=custom_policy
    )
    assert summary.first().forecast_gap_usd == 412_500


def test_forecast_with_realistic_quarterly_amounts(spark, data_of):
    data = data_of(
        customer_contracts=[contract(value=34_741_211)],
        daily_bookings=[booking(amount=10_358_305.65, target=13_625_346.51)],
        opportunity_snapshots=[deal(value=27_318_768.12)],
        product_usage=[reading(tickets=12)],
    )
    summary = forecast.forecast_summary(spark, data)
    assert columns(summary, "attainment_pct", "forecast_gap_usd") == [
        (76.0, 1_081_539.41)
    ]
    assert [row[:3] for row in forecast.forecast_scenarios(spark, data).collect()] == [
        ("baseline_plus_conversion", 819_563.04, 98.1),
        ("renewal_recovery", 2_779_296.88, 112.5),
        ("combined_play", 3_598_859.92, 118.5),
    ]
    gap_alert = collect_by_key(publishing.forecast_alerts(spark, data), "alert_rank")[0]
    assert gap_alert.message == "Current-quarter forecast gap remains $1,081,539."


def test_zero_target_gives_zero_attainment_in_summary_and_null_elsewhere(
    spark, data_of
):
    data = data_of(daily_bookings=[booking(target=0)])
    assert forecast.forecast_summary(spark, data).first().attainment_pct == 0
    assert forecast.regional_forecast(spark, data).first().attainment_pct is None
    assert (
        publishing.executive_highlights(spark, data).first().top_regions_text
        == "NA|$100|$0|n/a"
    )


@pytest.mark.parametrize(
    ("gap", "severities"),
    [(0, []), (400_000, [("medium",)]), (400_000.01, [("high",)])],
)
def test_gap_alert_severity(spark, data_of, gap, severities):
    data = data_of(daily_bookings=[booking(amount=0, target=gap)])
    assert columns(publishing.forecast_alerts(spark, data), "severity") == severities


def test_coverage_is_compared_exactly(spark, data_of):
    remaining = {
        "just_makes_it": 0.24,
        "just_misses": 0.25,
        "just_covered": 1,
        "thin": 1.01,
    }
    data = data_of(
        daily_bookings=[
            booking(amount=0, target=usd, region=r) for r, usd in remaining.items()
        ],
        opportunity_snapshots=[
            deal(value=3, region_code=region) for region in remaining
        ],
    )
    flagged = forecast.regional_miss_risk(spark, data).filter("misses_despite_coverage")
    assert set(collect_by_key(flagged, "region_code")) == {
        "just_misses",
        "just_covered",
    }
