"""Booking targets, plan-versus-actual variance, and forecast gap allocation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.dates import (
    is_quarter_end_month,
    month_series,
    month_start,
    quarter_start,
)
from quarterlight.functions.numbers import (
    as_double,
    cast_decimals_to_double,
    exact,
    coalesce_zero,
    safe_divide,
    round_binary,
)
from quarterlight.operators.ordering import GroupOrder, apply_ordered_in_slices
from quarterlight.operators.periods import latest_opportunities
from quarterlight.operators.skew import salted_left_join
from quarterlight.policy import DEFAULT_POLICY, Policy

# Monthly booking target as a fraction of contract value, by segment.
MONTHLY_RATES = {"enterprise": 0.025, "mid-market": 0.038}
OTHER_MONTHLY_RATE = 0.045

# Seasonality factors: expected monthly bookings as a multiple of the target.
QUARTER_END_SEASONALITY = 1.04
OTHER_SEASONALITY = 0.88

# Default planning period.
PLAN_END = date(2026, 3, 1)
PLAN_MONTHS = 18


def _plan_start(end_month: date, months: int) -> Column:
    if months < 1:
        raise ValueError("A plan needs at least one month.")
    return F.add_months(month_start(F.lit(end_month)), 1 - months)


def monthly_rate() -> Column:
    """Return the monthly target for the row's ``segment`` as a fraction of contract value."""
    segment_rates = (
        F.when(F.col("segment") == name, rate) for name, rate in MONTHLY_RATES.items()
    )
    return F.coalesce(*segment_rates, F.lit(OTHER_MONTHLY_RATE))


def _with_plan(accounts: DataFrame, end_month: date, months: int) -> DataFrame:
    target = round_binary(as_double("contract_value_usd") * monthly_rate(), 2)
    plan_months = month_series(_plan_start(end_month, months), F.lit(end_month))
    seasonality = F.when(is_quarter_end_month("month_start"), QUARTER_END_SEASONALITY)
    return (
        accounts.withColumn("monthly_target_usd", target)
        .withColumn("month_start", F.explode(plan_months))
        .withColumn("seasonality", seasonality.otherwise(OTHER_SEASONALITY))
    )


def monthly_targets(
    contracts: DataFrame, end_month: date = PLAN_END, months: int = PLAN_MONTHS
) -> DataFrame:
    """Return each account's target and seasonality for ``months`` months through ``end_month``."""
    return _with_plan(contracts, end_month, months).select(
        "account_id", "month_start", "monthly_target_usd", "seasonality"
    )


def plan_vs_actual(
    contracts: DataFrame,
    bookings: DataFrame,
    end_month: date = PLAN_END,
    months: int = PLAN_MONTHS,
) -> DataFrame:
    """Compare each account's monthly target with actuals, including months with no bookings."""
    in_plan_period = F.col("booking_date").between(
        _plan_start(end_month, months), F.last_day(F.lit(end_month))
    )
    # Aggregate to one row per account so the plan months are exploded only after the join.
    actuals = (
        bookings.filter(in_plan_period)
        .groupBy("account_id", month_start("booking_date").alias("month"))
        .agg(F.sum("booking_amount_usd").alias("amount"))
        .groupBy("account_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "amount"))).alias(
                "by_month"
            )
        )
    )
    quarter_to_date_window = Window.partitionBy("account_id", "quarter").orderBy(
        "month_start"
    )
    target = F.col("monthly_target_usd")
    return cast_decimals_to_double(
        _with_plan(contracts.join(actuals, "account_id", "left"), end_month, months)
        .withColumn(
            "bookings_usd", coalesce_zero(F.col("by_month")[F.col("month_start")])
        )
        .withColumn(
            "variance_usd", F.col("bookings_usd") - target.cast("decimal(14,2)")
        )
        .withColumn("quarter", quarter_start("month_start"))
        .select(
            "account_id",
            "month_start",
            target,
            (target * F.col("seasonality")).alias("expected_usd"),
            "bookings_usd",
            "variance_usd",
            F.sum("variance_usd")
            .over(quarter_to_date_window)
            .alias("quarter_variance_usd"),
        )
    )


def allocate_gap_to_accounts(
    regional_forecast: DataFrame,
    contracts: DataFrame,
    snapshots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Allocate each region's forecast gap to its accounts in proportion to contract value.

    Uses water-filling: each goal is ``min(cap, level * contract value)``, where the cap is the
    account's unprojected open pipeline and the level is constant within a region. Accounts reach
    their caps in order of cap-to-contract-value ratio. For each account in that order, solve for
    a candidate level assuming that exactly the preceding accounts are capped. An incorrect
    assumption underestimates the level, so the maximum is correct and no iteration is needed.
    """
    join_keys = ["account_id", "region_code"]
    unprojected_fraction = 1 - exact(policy.conversion_factor)
    open_pipeline = F.col("open_usd")
    contract_value = F.col("contract_value_usd")
    accounts = (
        latest_opportunities(snapshots)
        .groupBy(*join_keys)
        .agg(F.sum("weighted_pipeline_usd").alias("open_usd"))
        .join(contracts.select(*join_keys, contract_value), join_keys)
        .filter((open_pipeline > 0) & (contract_value > 0))
    )
    gaps = regional_forecast.filter(F.col("forecast_gap_usd") > 0).select(
        "region_code", "forecast_gap_usd"
    )

    def add_allocation_level(df: DataFrame, group_order: GroupOrder) -> DataFrame:
        region_totals = df.groupBy("region_code").agg(
            F.sum(contract_value).alias("all_contracts")
        )
        running_totals = group_order.running_sums(
            df, open_so_far=open_pipeline, contracts_so_far=contract_value
        )
        capped_amount = (
            as_double(F.col("open_so_far") - open_pipeline) * unprojected_fraction
        )
        uncapped_weight = (
            F.col("all_contracts") - F.col("contracts_so_far") + contract_value
        )
        levels = (
            salted_left_join(
                running_totals,
                region_totals.join(gaps, "region_code"),
                "region_code",
                sized_by=df,
            )
            .groupBy("region_code")
            .agg(
                F.max(
                    safe_divide(
                        F.col("forecast_gap_usd") - capped_amount, uncapped_weight
                    )
                ).alias("level")
            )
        )
        return salted_left_join(df, levels, "region_code").filter(
            F.col("level").isNotNull()
        )

    sort_keys = [safe_divide(open_pipeline, contract_value), "account_id"]
    cap = as_double(open_pipeline * unprojected_fraction)
    return apply_ordered_in_slices(
        accounts, ["region_code"], sort_keys, add_allocation_level
    ).select(
        *join_keys,
        cap.alias("cap_usd"),
        F.least(cap, F.col("level") * as_double(contract_value)).alias("goal_usd"),
    )
