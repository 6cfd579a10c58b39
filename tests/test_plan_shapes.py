"""Tests that query plans include the optimizations jobs need to scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from quarterlight.operators import signals
from quarterlight.plans import (
    bookings,
    forecast,
    forecast_sql,
    models,
    opportunities,
    publishing,
    risk,
    warehouse,
)
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import materialize
from quarterlight.streaming.feeds import deduplicate_envelopes
from tests.building import alert, envelope
from tests.comparing import assert_matches_sql
from tests.measuring import rows_out_of


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        forecast.forecast_summary,
        forecast.forecast_backtest,
        forecast.scenario_grid,
        publishing.executive_highlights,
        publishing.forecast_alerts,
        bookings.bookings_growth,
        bookings.plan_vs_actual,
        opportunities.opportunity_waterfall,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_data, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_query_plan(job(spark, small_data))
    )


def test_regional_forecast_prunes_unused_columns(spark, small_data):
    plan = get_query_plan(forecast.regional_forecast(spark, small_data))
    assert not re.search("account_id|opportunity_id|loaded_at|slippage_risk", plan)


def test_latest_period_filter_prunes_date_partitions(spark, awkward_data, out):
    tables = SourceTables(spark, awkward_data)
    tables.snapshots.write.parquet(
        f"{out}/opportunity_snapshots.parquet", partitionBy="snapshot_date"
    )
    tables.bookings.write.parquet(f"{out}/daily_bookings.parquet")
    regions = forecast.regional_forecast(spark, out)
    assert re.search(
        r"PartitionFilters: .*snapshot_date#\d+ = Subquery", get_query_plan(regions)
    )
    assert_matches_sql(regions, awkward_data, forecast_sql.REGIONAL_FORECAST)


@pytest.mark.parametrize(
    "job", [risk.regional_action_lists, opportunities.account_concentration]
)
def test_top_n_per_region_is_applied_before_shuffle(spark, small_data, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, small_data))
    )


def test_top_risk_accounts_avoids_global_sort(spark, small_data):
    assert "TakeOrderedAndProject" in get_query_plan(
        risk.top_risk_accounts(spark, small_data)
    )


def test_payload_is_parsed_once_and_each_field_is_stripped_once(spark, small_data):
    booking_signals = signals.booking_signals(
        SourceTables(spark, small_data).signal_envelopes
    )
    assert get_query_plan(booking_signals).count('":true}]}') == 1
    assert get_query_plan(booking_signals).count("regexp_replace") == 4


def test_redeliveries_are_deduplicated_by_id_before_shuffle(spark, data_of):
    rows = [envelope(i % 3, alerts=[alert()]) for i in range(900)]
    deduped = deduplicate_envelopes(
        SourceTables(spark, data_of(alert_envelopes=rows))["alert_envelopes"]
    )
    assert re.search(r"is_first_in_batch\(envelope_id#\d+L\)", get_query_plan(deduped))
    with rows_out_of(spark, "Filter") as output_row_counts:
        assert sorted(row.envelope_id for row in deduped.collect()) == [0, 1, 2]
    assert sum(output_row_counts) == 3


def test_audit_scans_each_fact_table_twice(spark, small_data):
    plan = get_query_plan(warehouse.audit_constraints(spark, small_data))
    for date_col in ("booking_date", "snapshot_date", "usage_date"):
        assert len(re.findall(f"ReadSchema: struct<{date_col}", plan)) == 2


@pytest.mark.parametrize(
    ("job", "module", "days"),
    [
        (models.predict_renewal_churn, "churn", ["usage_date", "booking_date"]),
        (
            models.predict_account_bookings,
            "account_bookings",
            ["usage_date", "snapshot_date"],
        ),
    ],
)
def test_models_push_down_date_range_filters(
    spark, small_data, monkeypatch, job, module, days
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        f"quarterlight.models.{module}.materialize", capture_plan_and_materialize
    )
    job(spark, small_data)
    for date_col in days:
        pushed = re.findall(rf"(.*)\nReadSchema: struct<{date_col}", plans[0])
        assert pushed and all(
            f"GreaterThanOrEqual({date_col},20" in filters for filters in pushed
        )
