"""Jobs for booking history analysis and target planning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterlight.operators import balancing, bookings, forecast, outliers, targets
from quarterlight.operators.targets import PLAN_END, PLAN_MONTHS
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.tables import SourceTables


def quarter_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's quarter-to-date bookings with a linearly prorated target, by day."""
    return bookings.quarter_pacing(SourceTables(spark, data_dir).bookings)


def bookings_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per region and product family."""
    return bookings.bookings_growth(SourceTables(spark, data_dir).bookings)


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of discounts per quarter, product family and sales channel."""
    return bookings.discount_leakage(SourceTables(spark, data_dir).bookings)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and dollar retention for each quarterly acquisition cohort."""
    return bookings.cohort_retention(SourceTables(spark, data_dir).bookings)


def account_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by bookings and assign ABC tiers covering 80%, 15% and 5% of the total."""
    return bookings.account_value_tiers(SourceTables(spark, data_dir).bookings)


def booking_outliers(
    spark: SparkSession, data_dir: str, *, min_rows: int = 8, deviations: float = 6
) -> DataFrame:
    """Return bookings that are outliers for their account and need review before reporting."""
    return outliers.booking_outliers(
        SourceTables(spark, data_dir).bookings, min_rows, deviations
    )


def monthly_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    end_month: date = PLAN_END,
    months: int = PLAN_MONTHS
) -> DataFrame:
    """Return the booking target and seasonality factor per account and month."""
    return targets.monthly_targets(
        SourceTables(spark, data_dir).contracts, end_month, months
    )


def plan_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    end_month: date = PLAN_END,
    months: int = PLAN_MONTHS
) -> DataFrame:
    """Compute each account's monthly and quarter-to-date booking variance against plan."""
    tables = SourceTables(spark, data_dir)
    return targets.plan_vs_actual(tables.contracts, tables.bookings, end_month, months)


def allocate_gap_to_accounts(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Allocate each region's forecast gap to its accounts, capped at their unprojected pipeline."""
    tables = SourceTables(spark, data_dir)
    regional_forecast = forecast.regional_forecast(
        tables.bookings, tables.snapshots, policy
    )
    return targets.allocate_gap_to_accounts(
        regional_forecast, tables.contracts, tables.snapshots, policy
    )


def balance_quarter_targets(
    spark: SparkSession, data_dir: str, *, passes: int = 20
) -> DataFrame:
    """Allocate the quarter's target by account and product family, matching the totals of both."""
    return balancing.balance_quarter_targets(
        SourceTables(spark, data_dir).bookings, passes
    )
