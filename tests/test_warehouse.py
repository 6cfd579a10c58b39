"""Tests for warehouse bootstrap, load and refresh, including idempotency."""

from datetime import date
from pathlib import Path

from quarterlight.operators.constraints import audit_constraints
from quarterlight.plans import contracts, opportunities, warehouse
from quarterlight.plans.opportunities_sql import DEDUPLICATED_SNAPSHOTS
from quarterlight.plans.warehouse_sql import (
    REFRESHED_QUARTERLY_PERFORMANCE,
    WAREHOUSE_OBJECTS,
)
from quarterlight.sources.tables import SourceTables
from tests.building import (
    BOUNDARY_TABLES,
    booking,
    columns,
    contract,
    deal,
    append_rows,
    update,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def test_warehouse_is_queryable_by_name_and_views_reflect_table_changes(
    spark, data_of, out
):
    data = data_of(**BOUNDARY_TABLES)
    warehouse_dir = f"{out}/the team's warehouse"
    warehouse.bootstrap_warehouse(
        spark, data, output_dir=warehouse_dir, database="planning"
    )
    performance_sql = """
        SELECT region_code, attainment_ratio FROM planning.vw_regional_forecast
        ORDER BY quarter_start DESC, region_code
    """
    ratios = spark.sql(performance_sql).collect()
    assert ratios == [("AP", 0.5), ("EU", 1.125), ("NA", 0.1667), ("NA", 1)]
    slippage_sql = (
        "SELECT account_id FROM planning.vw_pipeline_risk WHERE slippage_risk = 'high'"
    )
    assert spark.sql(slippage_sql).collect() == [("A4",)]

    spark.sql("""
        INSERT INTO planning.fact_daily_bookings
        VALUES (DATE '2026-03-01', 'AP', 'A3', 'kit', 10000, 0, 0, 'direct')
    """)
    assert spark.sql(performance_sql).first() == ("AP", 1)

    rerun_df = warehouse.bootstrap_warehouse(
        spark, data, output_dir=warehouse_dir, database="planning"
    )
    assert_matches_sql(rerun_df, data, WAREHOUSE_OBJECTS)
    assert spark.sql(performance_sql).first() == ("AP", 0.5)


def test_kpis_with_and_without_duplicate_contracts(spark, data_of, out):
    data = data_of(**BOUNDARY_TABLES)
    warehouse.executive_kpis(spark, data, output_dir=out)
    kpis_df = warehouse.executive_kpis(
        spark, data, output_dir=out, as_of=date(2026, 4, 1)
    )
    assert kpis_df.collect() == [
        (date(2026, 4, 1), 4, 1_550_000, 73.2, 1, 1_050_000, 1)
    ]


def test_slippage_by_severity_finds_accounts_missed_by_alphabetical_order(
    spark, data_of
):
    accounts_df = warehouse.high_slippage_accounts(
        spark, data_of(**BOUNDARY_TABLES), by_severity=True
    )
    assert columns(accounts_df, "account_id") == [("A1",), ("A4",)]


def test_attainment_rounds_exact_quotient_half_away_from_zero(spark, data_of):
    amounts = {
        "up": (1, 20_000),
        "down": (-1, 20_000),
        "under": (49999999.99, 999999999800.01),
    }
    data = data_of(
        daily_bookings=[
            booking(amount=b, target=t, region=r) for r, (b, t) in amounts.items()
        ]
    )
    performance_df = warehouse.quarterly_performance(spark, data)
    ratios = columns(performance_df, "region_code", "attainment_ratio")
    assert ratios == [("down", -0.0001), ("under", 0), ("up", 0.0001)]


def test_seed_regions_is_idempotent(spark, awkward_data, out):
    first_run = warehouse.seed_regions(spark, awkward_data, output_dir=out).collect()
    inserted_regions = sorted(row[:2] for row in first_run if row.inserted)
    assert inserted_regions == [(10, "AP"), (11, "LA"), (12, "ME"), (13, "AF")]
    assert_same_rows(
        warehouse.seed_regions(spark, awkward_data, output_dir=out).collect(), first_run
    )


def test_load_enforces_constraints_without_losing_rows(
    spark, awkward_data, as_if_large, out
):
    first_run, second_run = (
        warehouse.load_warehouse(
            spark, awkward_data, output_dir=out, database="strict"
        ).collect()
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)

    loaded_tables = {"dim_region": spark.table("strict.dim_region")}
    for source, name in warehouse.WAREHOUSE_TABLES.items():
        source_df = SourceTables(spark, awkward_data)[source].drop("loaded_at")
        loaded_tables[source] = spark.table(f"strict.{name}")
        quarantined_df = spark.table(f"strict.{name}_quarantine").drop(
            "loaded_at", "status"
        )
        assert_same_rows(
            loaded_tables[source].union(quarantined_df).collect(), source_df.collect()
        )
    assert audit_constraints(loaded_tables).filter("violations > 0").collect() == []


def test_load_keeps_earliest_valid_row_per_key(spark, data_of, as_if_large, out):
    rows = [
        booking(amount=h or None, loaded_at=f"2026-02-11 {h:02d}:00") for h in range(20)
    ]
    data = data_of(
        customer_contracts=[contract()], daily_bookings=rows[::-1] * 2, files=3
    )
    warehouse.bootstrap_warehouse(spark, data, output_dir=out, database="reloaded")
    warehouse.load_warehouse(spark, data, output_dir=out, database="reloaded")
    assert columns(spark.table("reloaded.vw_regional_forecast"), "bookings_usd") == [
        (1,)
    ]


def test_repeated_refresh_does_not_double_count(spark, awkward_data, out):
    warehouse.refresh_quarterly_performance(spark, awkward_data, output_dir=out)
    rerun_df = warehouse.refresh_quarterly_performance(
        spark, awkward_data, output_dir=out
    )
    assert_matches_sql(rerun_df, awkward_data, REFRESHED_QUARTERLY_PERFORMANCE)


def test_refresh_includes_new_rows_regardless_of_load_time(spark, data_of, out):
    def append_and_refresh(amount, loaded_at):
        append_rows(
            data, "daily_bookings", [booking(amount=amount, loaded_at=loaded_at)]
        )
        performance_df = warehouse.refresh_quarterly_performance(
            spark, data, output_dir=out
        )
        return columns(
            performance_df, "bookings_usd", "previous_bookings_usd", "change_type"
        )

    data = data_of()
    assert append_and_refresh(100, "2026-02-11") == [(100, None, "new")]
    assert append_and_refresh(50, "2026-02-11") == [(150, None, "new")]
    assert append_and_refresh(1, "2026-02-12") == [(151, None, "new")]
    assert len(list(Path(out, "quarterly_figures_at_cut").iterdir())) == 1
    assert append_and_refresh(9, "2025-12-31 23:59") == [(160, 9, "restated")]


def test_refresh_reflects_corrected_historical_booking(spark, data_of, out):
    for amount in (100, 1_100):
        historical_booking = booking(
            "2025-11-03", amount=amount, loaded_at="2025-11-04"
        )
        data = data_of(daily_bookings=[historical_booking, booking(amount=7)])
        performance_df = warehouse.refresh_quarterly_performance(
            spark, data, output_dir=out
        )
        assert sorted(columns(performance_df, "bookings_usd")) == [(7,), (amount,)]


def test_snapshot_merge_is_order_independent_and_idempotent(spark, awkward_data, out):
    snapshots_df = SourceTables(spark, awkward_data).snapshots
    for predicate in (
        "loaded_at >= '2026-01-01'",
        "loaded_at < '2026-02-01'",
        "stage_name = 'commit'",
    ):
        merged_df = opportunities.merge_snapshot_load(
            snapshots_df.filter(predicate), out
        )
    assert_matches_sql(merged_df, awkward_data, DEDUPLICATED_SNAPSHOTS)


def test_snapshot_merge_rewrites_only_affected_date_partitions(spark, data_of, out):
    for days in (["2026-02-25", "2026-03-25"], ["2026-03-25"]):
        batch_df = SourceTables(
            spark, data_of(opportunity_snapshots=[deal(day) for day in days])
        ).snapshots
        opportunities.merge_snapshot_load(batch_df, out)
    rewritten_partitions = Path(out, "settled_snapshots/v000002").glob("period=*")
    assert [partition.name for partition in rewritten_partitions] == [
        "period=2026-03-25"
    ]


def test_upsert_does_not_overwrite_newer_update_with_stale_one(spark, data_of, out):
    newer = update(1, "2026-02-01", value=None)
    older = update(2, "2026-01-01", value=5)
    for updates in ([newer], [older], [older, newer]):
        data = data_of(customer_contracts=[contract()], contract_updates=updates)
        accounts_df = contracts.upsert_contract_updates(spark, data, output_dir=out)
        actual = columns(
            accounts_df, "contract_value_usd", "last_update_id", "change_type"
        )
        assert actual == [(None, 1, "updated")]


def test_account_without_updates_reflects_source_contract(spark, data_of, out):
    for value in (9, 5):
        data = data_of(customer_contracts=[contract(value=value)])
        accounts_df = contracts.upsert_contract_updates(spark, data, output_dir=out)
        assert columns(accounts_df, "contract_value_usd", "change_type") == [
            (value, "unchanged")
        ]
