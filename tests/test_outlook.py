"""Tests for forecast and risk score reports, using hand-calculated results for four accounts."""

from datetime import date

import pytest

from quarterlight.plans import forecast, publishing, risk
from tests.building import BOUNDARY_TABLES, assert_rows, booking, deal, reading

QUARTER = date(2026, 1, 1)
SNAPSHOT = date(2026, 3, 25)
READING = date(2026, 3, 22)


@pytest.fixture
def data(data_of):
    regions = [
        {
            "region_id": i,
            "region_code": code,
            "region_name": code,
            "planning_group": "WEST",
        }
        for i, code in enumerate(("NA", "EU"))
    ]
    return data_of(**BOUNDARY_TABLES, dim_region=regions)


def test_surplus_offsets_shortfall_only_in_net_gap(spark, data):
    assert_rows(
        forecast.planning_group_rollup(spark, data),
        ("region", "WEST", "NA", 100_000, 600_000, 100_000, 18, 492_000, 492_000),
        ("region", "WEST", "EU", 90_000, 80_000, 50_000, 117.5, 0, 0),
        ("region", "unassigned", "AP", 10_000, 20_000, 0, 50, 10_000, 10_000),
        (
            "group",
            "WEST",
            "all",
            190_000,
            680_000,
            150_000,
            202 / 6.8,
            478_000,
            492_000,
        ),
        ("group", "unassigned", "all", 10_000, 20_000, 0, 50, 10_000, 10_000),
        ("total", "all", "all", 200_000, 700_000, 150_000, 212 / 7, 488_000, 502_000),
    )


def test_backtest_forecast_uses_only_data_loaded_by_snapshot_date(spark, data_of):
    bookings = [
        booking("2025-11-25", amount=100),
        booking("2025-11-01", amount=40, loaded_at="2025-11-26"),
        booking("2025-12-31", amount=60),
        booking("2026-01-01", amount=None, region="EU"),
    ]
    data = data_of(
        daily_bookings=bookings, opportunity_snapshots=[deal("2025-11-25"), deal()]
    )
    assert_rows(
        forecast.forecast_backtest(spark, data),
        (date(2025, 11, 25), "NA", 100, 1000, 180, 200, -20, -0.1, True),
        (SNAPSHOT, "EU", 0, 0, 0, 0, 0, None, False),
    )


def test_scenario_grid_applies_each_parameter_to_its_base_metric(spark, data):
    grid = forecast.scenario_grid(spark, data)
    assert grid.count() == 3 * 48
    assert_rows(
        grid.filter(
            "booking_lift_pct = 5 AND conversion_lift_pct = 3 AND renewal_recovery_pct = 12"
        ),
        ("NA", 5, 3, 12, 68_000, 176 / 6, 424_000),
        ("EU", 5, 3, 12, 6_000, 125, 0),
        ("AP", 5, 3, 12, 6_500, 82.5, 3_500),
    )


def test_scenario_lookup_requires_exact_name_match(spark, data):
    assert_rows(
        publishing.scenario_lookup(spark, data),
        ("combined_play", True, 49_250, 37.6),
        ("renewal_recovery", True, 44_000, 36.9),
        ("Combined_Play", False, None, None),
        ("price_rise", False, None, None),
    )


def test_current_period_slices_use_latest_date_per_table(spark, data):
    assert_rows(
        forecast.current_period_slices(spark, data).filter(
            "account_id IN ('A1', 'A4')"
        ),
        ("daily_bookings", "A1", QUARTER, 1, 100_000),
        ("opportunity_snapshots", "A1", SNAPSHOT, 2, 100_000),
        ("opportunity_snapshots", "A4", SNAPSHOT, 1, 25_000),
        ("product_usage", "A1", READING, 1, 50),
    )


def test_risk_export_round_trip_preserves_types_nulls_and_na_region_code(spark, data):
    reloaded = publishing.reload_risk_export(spark, data).filter("account_id != 'A2'")
    text_columns = ("account_name", "segment", "product_family", "recommended_action")
    assert_rows(
        reloaded.drop(*text_columns),
        ("A1", "NA", 100_000, 0.2, 2, 500_000, date(2026, 7, 20), 50, 0, 80, 62),
        ("A4", "LA", 25_000, 0.3, 1, 300_000, date(2026, 4, 1), None, None, None, None),
    )


def test_action_lists_show_score_components_and_exclude_unscored_accounts(spark, data):
    assert_rows(
        risk.regional_action_lists(spark, data).drop(
            "account_name", "recommended_action"
        ),
        ("NA", 1, "A1", 62, 32, 24, 0, 6, "commit"),
        ("EU", 1, "A2", 44, 18.8, 0, 18, 7.2, "commit"),
    )


def test_action_list_breaks_ties_by_value_and_id_and_keeps_top_25(spark, data_of):
    accounts = [f"A{i:02d}" for i in range(30)]
    data = data_of(
        opportunity_snapshots=[
            deal(account=name, value=1 + (name == "A29")) for name in accounts
        ],
        product_usage=[reading(account=name) for name in accounts],
    )
    result = risk.regional_action_lists(spark, data).select("account_id", "region_rank")
    assert_rows(result, *zip(["A29", *accounts], range(1, 26)))


def test_risk_by_tier_counts_null_scores_and_excludes_them_from_mean(spark, data):
    cube = risk.risk_concentration(spark, data)
    assert cube.count() == 12
    assert_rows(
        cube.filter("segment IS NULL AND product_family IS NULL").drop(
            "segment", "product_family"
        ),
        ("large", 2, 1, 1, 125_000, 100_000, 62, 1),
        ("medium", 1, 0, 0, 50_000, 0, 44, 0),
        (None, 3, 1, 1, 175_000, 100_000, 53, 1),
    )


def test_risk_band_migration_tracks_account_entries_and_exits(spark, data_of):
    snapshots = [
        *BOUNDARY_TABLES["opportunity_snapshots"],
        deal("2026-02-25", "gone", "A3"),
    ]
    data = data_of(**BOUNDARY_TABLES | {"opportunity_snapshots": snapshots})
    assert_rows(
        risk.risk_band_migration(spark, data),
        (SNAPSHOT, "unscored", "escalate", 1, 100_000),
        (SNAPSHOT, "absent", "recover", 1, 50_000),
        (SNAPSHOT, "absent", "unscored", 1, 25_000),
        (SNAPSHOT, "unscored", "absent", 1, 0),
    )
