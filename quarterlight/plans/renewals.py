"""Customer health jobs covering renewal risk and product usage."""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.operators import outcomes, renewals, usage
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.tables import SourceTables


def renewal_risk(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return contracts at risk from low satisfaction, high ticket volume or an upcoming renewal."""
    tables = SourceTables(spark, data_dir)
    return renewals.renewal_risk(tables.contracts, tables.usage, policy)


def renewal_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    quarters: int = 2,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the total, unhealthy and unmonitored value up for renewal in upcoming quarters."""
    tables = SourceTables(spark, data_dir)
    return renewals.renewal_exposure(tables.contracts, tables.usage, quarters, policy)


def renewal_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by contract term count and value for each region and past quarter."""
    tables = SourceTables(spark, data_dir)
    return outcomes.renewal_retention(tables.renewal_decisions, tables.contracts)


def renewal_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    notice_days: int = 30,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest whether the satisfaction and ticket rules flagged churned accounts early enough."""
    tables = SourceTables(spark, data_dir)
    return outcomes.renewal_rule_backtest(
        tables.renewal_outcomes, tables.usage, notice_days, policy=policy
    )


def intervention_queue(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank accounts with multiple risk signals by outreach priority."""
    tables = SourceTables(spark, data_dir)
    return renewals.intervention_queue(tables.contracts, tables.usage, policy=policy)


def usage_trend(
    spark: SparkSession, data_dir: str, *, period_days: int = 28
) -> DataFrame:
    """Compare each account's active users in the last ``period_days`` days to the prior period."""
    return usage.usage_trend(SourceTables(spark, data_dir).usage, period_days)


def unhealthy_usage_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 3,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find streaks of consecutive readings with low satisfaction or high ticket volume."""
    return usage.unhealthy_usage_streaks(
        SourceTables(spark, data_dir).usage, min_readings, policy
    )
