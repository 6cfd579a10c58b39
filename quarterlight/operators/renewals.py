"""Renewal risk flags and contract value at risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import (
    cast_decimals_to_double,
    exact,
    coalesce_false,
    safe_divide,
    total,
)
from quarterlight.operators.ordering import running_sums
from quarterlight.operators.periods import latest_usage, newest, latest_quarter_start
from quarterlight.operators.skew import salted_left_join
from quarterlight.policy import DEFAULT_POLICY, Policy


def low_satisfaction(policy: Policy) -> Column:
    """Return whether the satisfaction score is below the policy threshold; false if null."""
    return coalesce_false(
        F.col("satisfaction_score") < exact(policy.low_satisfaction_below)
    )


def many_tickets(policy: Policy) -> Column:
    """Return whether the support ticket count is at least the policy threshold; false if null."""
    return coalesce_false(F.col("support_tickets") >= policy.many_tickets_from)


def unhealthy(policy: Policy) -> Column:
    """Return whether a usage reading has low satisfaction or a high support ticket count."""
    return low_satisfaction(policy) | many_tickets(policy)


def renewal_near(policy: Policy) -> Column:
    """Return whether ``renewal_date`` is overdue or within the horizon as of ``usage_date``."""
    return coalesce_false(
        F.col("renewal_date") <= F.date_add("usage_date", policy.renewal_horizon_days)
    )


def renewal_risk(
    contracts: DataFrame, usage: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest usage readings that indicate renewal risk, with a flag for each reason."""
    readings = latest_usage(usage).select(
        "account_id", "usage_date", "support_tickets", "satisfaction_score"
    )
    contract_terms = contracts.select(
        "account_id", "contract_value_usd", "renewal_date"
    )
    flagged = salted_left_join(readings, contract_terms, "account_id").withColumns(
        {
            "low_satisfaction": low_satisfaction(policy),
            "many_tickets": many_tickets(policy),
            "renewal_near": renewal_near(policy),
        }
    )
    return cast_decimals_to_double(
        flagged.filter("low_satisfaction OR many_tickets OR renewal_near")
    )


def value_at_risk(
    contracts: DataFrame, usage: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``region_code`` and the exact ``at_risk_usd`` for each monitored contract.

    The contract value counts once per ``renewal_risk`` row. Readings are aggregated before the join.
    """
    account_counts = (
        latest_usage(usage).groupBy("account_id").agg(*reading_counts(policy))
    )
    return value_at_risk_from_counts(contracts, account_counts, policy)


def reading_counts(policy: Policy) -> list[Column]:
    """Return the aggregations over an account's latest readings that value at risk requires."""
    return [
        F.max("usage_date").alias("usage_date"),
        F.count("*").alias("readings"),
        F.count_if(unhealthy(policy)).alias("unhealthy"),
    ]


def value_at_risk_from_counts(
    contracts: DataFrame, account_counts: DataFrame, policy: Policy
) -> DataFrame:
    """Compute ``value_at_risk`` from each account's pre-aggregated ``reading_counts``."""
    flagged_count = F.when(renewal_near(policy), F.col("readings")).otherwise(
        F.col("unhealthy")
    )
    at_risk = (F.col("contract_value_usd") * flagged_count).cast("decimal(24,2)")
    monitored_contracts = account_counts.join(contracts, "account_id")
    return monitored_contracts.select("region_code", at_risk.alias("at_risk_usd"))


def renewal_exposure(
    contracts: DataFrame,
    usage: DataFrame,
    quarters: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute total, unhealthy and unmonitored contract value renewing in the next ``quarters``."""
    health = (
        latest_usage(usage)
        .groupBy("account_id")
        .agg(F.max(unhealthy(policy)).alias("ailing"))
    )
    current_quarter = latest_quarter_start(usage, "usage_date")
    upcoming_renewals = contracts.withColumn(
        "renewal_quarter", quarter_start("renewal_date")
    ).filter(
        F.col("renewal_quarter").between(
            F.add_months(current_quarter, 3),
            F.add_months(current_quarter, 3 * quarters),
        )
    )
    is_unhealthy = F.col("ailing")
    is_unmonitored = F.col("ailing").isNull()
    return cast_decimals_to_double(
        upcoming_renewals.join(health, "account_id", "left")
        .groupBy("region_code", "renewal_quarter")
        .agg(
            F.count("*").alias("contracts"),
            total("contract_value_usd").alias("renewing_usd"),
            F.count_if(is_unhealthy).alias("unhealthy_contracts"),
            total("contract_value_usd", where=is_unhealthy).alias("unhealthy_usd"),
            F.count_if(is_unmonitored).alias("unmonitored_contracts"),
            total("contract_value_usd", where=is_unmonitored).alias("unmonitored_usd"),
        )
    )


def _sum_and_count(measure: str, condition: Column) -> Column:
    """Return a measure's conditional sum and count as decimals, so means can be compared exactly."""
    value = F.when(condition, F.col(measure))
    return F.struct(
        F.sum(value).cast("decimal(19,0)").alias("sum"),
        F.count(value).cast("decimal(13,0)").alias("count"),
    )


def intervention_queue(
    contracts: DataFrame,
    usage: DataFrame,
    recent_days: int = 28,
    baseline_days: int = 84,
    max_usage_ratio: float = 0.8,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank contracts with at least two of: declining usage, high support load and a near renewal.

    Usage has declined if mean active users over the last ``recent_days`` is at most
    ``max_usage_ratio`` times the mean over the preceding ``baseline_days``.
    """
    as_of_date = newest(usage, "usage_date")
    lookback_cutoff = usage.select(
        F.date_sub(F.max("usage_date"), recent_days + baseline_days)
    ).scalar()
    usage_stats = (
        usage.filter(F.col("usage_date") > lookback_cutoff)
        .withColumn("is_recent", F.datediff(as_of_date, "usage_date") < recent_days)
        .groupBy("account_id")
        .agg(
            _sum_and_count("active_users", F.col("is_recent")).alias("recent"),
            _sum_and_count("active_users", ~F.col("is_recent")).alias("earlier"),
            _sum_and_count("support_tickets", F.col("is_recent")).alias("tickets"),
        )
    )
    recent = F.col("recent")
    baseline = F.col("earlier")
    tickets = F.col("tickets")
    has_declined = recent["sum"] * baseline["count"] <= baseline["sum"] * recent[
        "count"
    ] * exact(max_usage_ratio)
    flags = {
        "usage_decline": coalesce_false((baseline["sum"] > 0) & has_declined),
        "support_drag": coalesce_false(
            tickets["sum"] >= tickets["count"] * policy.many_tickets_from
        ),
        "renewal_near": renewal_near(policy),
    }
    flag_count = sum(F.col(flag).cast("int") for flag in flags)
    queue = (
        contracts.join(usage_stats, "account_id")
        .withColumn("usage_date", as_of_date)
        .select(
            "account_id",
            "contract_value_usd",
            safe_divide(recent["sum"], recent["count"]).alias("recent_users"),
            safe_divide(baseline["sum"], baseline["count"]).alias("earlier_users"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .filter(flag_count >= 2)
    )
    value = F.col("contract_value_usd")
    priority_order = [-flag_count, value.isNull(), -value, "account_id"]
    ranked = running_sums(queue, [], priority_order, queue_rank=F.lit(1))
    return cast_decimals_to_double(
        ranked.select("account_id", "queue_rank", *queue.columns[1:])
    )
