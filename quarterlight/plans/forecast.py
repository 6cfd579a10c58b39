"""Jobs for the quarterly forecast and what-if scenarios."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.operators import forecast, periods, renewals, scenarios
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.tables import SourceTables


def forecast_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the quarter's bookings, target, open pipeline, renewal risk and gap in one row."""
    tables = SourceTables(spark, data_dir)
    return forecast.forecast_summary(
        tables.contracts, tables.bookings, tables.snapshots, tables.usage, policy
    )


def regional_forecast(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the current quarter's forecast per region, sorted by descending gap to target."""
    tables = SourceTables(spark, data_dir)
    region_forecasts = forecast.regional_forecast(
        tables.bookings, tables.snapshots, policy
    )
    return region_forecasts.orderBy(*forecast.region_order())


def regional_miss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    strong_coverage: float = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Identify regions projected to miss target despite strong pipeline coverage.

    Includes the conversion rate each region needs to reach its target.
    """
    tables = SourceTables(spark, data_dir)
    return forecast.regional_miss_risk(
        tables.bookings, tables.snapshots, strong_coverage, policy
    )


def planning_group_rollup(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the regional forecast with subtotals per planning group and a grand total."""
    tables = SourceTables(spark, data_dir)
    return forecast.planning_group_rollup(
        tables.regions, tables.bookings, tables.snapshots, policy
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the regional forecast error at each historical snapshot."""
    tables = SourceTables(spark, data_dir)
    return forecast.forecast_backtest(tables.bookings, tables.snapshots, policy)


def forecast_scenarios(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the quarter's uplift from higher conversion, recovered renewals, or both."""
    summary = forecast_summary(spark, data_dir, policy=policy)
    return scenarios.forecast_scenarios(summary, policy=policy)


def scenario_grid(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast each region under 48 combinations of booking, conversion and renewal uplift."""
    tables = SourceTables(spark, data_dir)
    return scenarios.scenario_grid(
        forecast.regional_forecast(tables.bookings, tables.snapshots, policy),
        renewals.value_at_risk(tables.contracts, tables.usage, policy),
        policy=policy,
    )


def current_period_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-account contributions to the current quarter, latest snapshot and latest usage."""
    tables = SourceTables(spark, data_dir)
    return periods.current_period_slices(
        tables.bookings, tables.snapshots, tables.usage
    )
