"""Model training jobs. Jobs with a holdout evaluation log the metrics and write them as JSON."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.models import (
    account_bookings,
    churn,
    deals,
    outcome_range,
    policy_tuning,
    profiles,
    stage_odds,
    trends,
)
from quarterlight.models.fitting import FitResult
from quarterlight.operators import forecast, opportunities
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.exports import write_json
from quarterlight.sources.tables import SourceTables
from quarterlight.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _write_fit_report(
    model_name: str, fit: FitResult, output_dir: str | None
) -> DataFrame:
    spark = fit.rows.sparkSession
    log.info("%s: %s", model_name, dict(fit.report))
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in fit.report.items()
    ]
    report = spark.range(1, numPartitions=1).select(*metric_cols)
    write_json(
        report, f"{resolve_output_dir(spark, output_dir)}/model_reports/{model_name}"
    )
    return fit.rows


def regional_forecast_range(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 30_000,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate each region's low, mid and high quarterly outcomes and its miss probability."""
    tables = SourceTables(spark, data_dir)
    regional = forecast.regional_forecast(tables.bookings, tables.snapshots, policy)
    return outcome_range.regional_forecast_range(
        regional, tables.snapshots, trials, policy=policy
    )


def stage_commit_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching commit from each stage, using observed transitions."""
    transitions = opportunities.stage_transitions(
        SourceTables(spark, data_dir).snapshots
    )
    return stage_odds.stage_commit_odds(transitions)


def smooth_account_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Exponentially smooth each account's monthly bookings and forecast the next three months."""
    bookings = SourceTables(spark, data_dir).bookings
    return account_bookings.smooth_account_bookings(
        bookings, level_weight, trend_weight
    )


def fit_conversion_factor(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each region's conversion factor on closed quarters and compare it to the policy value."""
    tables = SourceTables(spark, data_dir)
    return trends.fit_conversion_factor(tables.bookings, tables.snapshots, policy)


def fit_seasonal_forecast(
    spark: SparkSession, data_dir: str, *, months_ahead: int = 3
) -> DataFrame:
    """Forecast monthly bookings per region and product family from trend and quarter-end lift."""
    return trends.fit_seasonal_forecast(
        SourceTables(spark, data_dir).bookings, months_ahead
    )


def calibrate_commit_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate seller-entered commit probabilities against observed win rates."""
    tables = SourceTables(spark, data_dir)
    return deals.calibrate_commit_probability(
        tables.snapshots, tables.opportunity_outcomes
    )


def predict_opportunity_wins(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the win probability of each deal in the current quarter's snapshots."""
    tables = SourceTables(spark, data_dir)
    fit = deals.predict_opportunity_wins(
        tables.snapshots, tables.opportunity_outcomes, tables.contracts
    )
    return _write_fit_report("opportunity_wins", fit, output_dir)


def predict_close_slippage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of close date slippage for deals in the latest two snapshots."""
    fit = deals.predict_close_slippage(SourceTables(spark, data_dir).snapshots)
    return _write_fit_report("close_slippage", fit, output_dir)


def predict_renewal_churn(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each account's churn probability, for past renewal decisions and as of today."""
    tables = SourceTables(spark, data_dir)
    fit = churn.predict_renewal_churn(
        tables.renewal_outcomes, tables.contracts, tables.usage, tables.bookings
    )
    return _write_fit_report("renewal_churn", fit, output_dir)


def predict_account_bookings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each account's current-quarter bookings using data from before the quarter began."""
    tables = SourceTables(spark, data_dir)
    fit = account_bookings.predict_account_bookings(
        tables.contracts, tables.bookings, tables.snapshots, tables.usage
    )
    return _write_fit_report("account_bookings", fit, output_dir)


def cluster_account_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster accounts into usage profiles so that customer success teams can plan by profile."""
    fit = profiles.cluster_account_health(SourceTables(spark, data_dir).usage, clusters)
    return _write_fit_report("account_health", fit, output_dir)


def tune_risk_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Tune risk weights and action thresholds on past losses; return tuned and current values."""
    tables = SourceTables(spark, data_dir)
    fit = policy_tuning.tune_risk_policy(
        tables.contracts,
        tables.snapshots,
        tables.usage,
        tables.renewal_outcomes,
        tables.opportunity_outcomes,
        policy,
    )
    return _write_fit_report("risk_policy", fit, output_dir)
