"""Historical analysis of closed deals and renewal decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import (
    cast_decimals_to_double,
    mean,
    coalesce_false,
    safe_divide,
    total,
)
from quarterlight.operators.opportunities import deduplicate_snapshots
from quarterlight.operators.renewals import low_satisfaction, many_tickets, unhealthy
from quarterlight.operators.skew import repartition_unless_skewed
from quarterlight.policy import DEFAULT_POLICY, Policy


def deal_win_rates(snapshots: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute win rates by count and value, and mean days to close, per region and close quarter.

    Each deal takes its region and value from its last snapshot on or before the close date.
    """
    closed_deals = (
        deduplicate_snapshots(snapshots, through="weighted_pipeline_usd")
        .join(outcomes.filter(F.col("won").isin(0, 1)), "opportunity_id")
        .filter(F.col("snapshot_date") <= F.col("closed_date"))
        .groupBy("opportunity_id", "closed_date", "won")
        .agg(
            F.max_by("region_code", "snapshot_date").alias("region_code"),
            F.max_by("weighted_pipeline_usd", "snapshot_date").alias("value"),
            F.datediff("closed_date", F.min("snapshot_date")).alias("days_open"),
        )
    )
    is_won = F.col("won") == 1
    return cast_decimals_to_double(
        closed_deals.groupBy(
            "region_code", quarter_start("closed_date").alias("quarter_start")
        ).agg(
            F.count("*").alias("closed_deals"),
            mean("won").alias("win_rate"),
            total("value", where=is_won).alias("won_usd"),
            safe_divide(total("value", where=is_won), total("value")).alias(
                "value_win_rate"
            ),
            mean(F.when(is_won, F.col("days_open"))).alias("days_to_win"),
            mean(F.when(~is_won, F.col("days_open"))).alias("days_to_lose"),
        )
    )


def renewal_retention(decisions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute renewal rates by count and value per region and decision quarter.

    Decisions are deduplicated and use the contract value from before the decision. Labels other
    than 0 or 1 count as ``undecided`` and are excluded from all rates and amounts. The region is
    the account's current one, or null if it has no contract.
    """
    is_renewed = F.col("churned") == 0
    is_churned = F.col("churned") == 1
    aggregations = {
        "decisions": F.count("*"),
        "decided_late": F.count_if(F.col("decision_date") > F.col("renewal_date")),
        "undecided": F.count_if(~coalesce_false(is_renewed | is_churned)),
        "renewed": F.count_if(is_renewed),
        "lost": F.count_if(is_churned),
        "renewed_usd": total("contract_value_usd", where=is_renewed),
        "lost_usd": total("contract_value_usd", where=is_churned),
    }
    rates = {
        "renewal_rate": safe_divide("renewed", F.col("renewed") + F.col("lost")),
        "value_renewal_rate": safe_divide(
            "renewed_usd", F.col("renewed_usd") + F.col("lost_usd")
        ),
    }
    return cast_decimals_to_double(
        decisions.distinct()
        .groupBy("account_id", quarter_start("decision_date").alias("quarter_start"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(contracts.select("account_id", "region_code"), "account_id", "left")
        .groupBy("region_code", "quarter_start")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumns(rates)
    )


def renewal_rule_backtest(
    outcomes: DataFrame,
    usage: DataFrame,
    notice_days: int = 30,
    stale_after_days: int = 28,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest how well each usage rule predicts churn ``notice_days`` before the decision.

    Each decision is joined to the account's latest reading as of that cutoff. Accounts with no
    reading in the ``stale_after_days`` up to the cutoff count as ``unmonitored``.
    """
    readings = (
        repartition_unless_skewed(usage, "account_id")
        .groupBy(F.col("account_id").alias("monitored"), "usage_date")
        .agg(
            F.min("satisfaction_score").alias("satisfaction_score"),
            F.max("support_tickets").alias("support_tickets"),
        )
    )
    age_days = F.datediff("decision_date", "usage_date") - notice_days
    join_condition = (
        (F.col("monitored") == F.col("account_id"))
        & (age_days >= 0)
        & (age_days < stale_after_days)
    )
    reading_cols = ("usage_date", "satisfaction_score", "support_tickets")
    decisions = (
        outcomes.filter(F.col("churned").isin(0, 1))
        .join(readings, join_condition, "left")
        .groupBy("account_id", "churned")
        .agg(*(F.max_by(name, "usage_date").alias(name) for name in reading_cols))
    )
    rules = {
        "low_satisfaction": low_satisfaction(policy),
        "many_tickets": many_tickets(policy),
        "either": unhealthy(policy),
        "unmonitored": F.isnull("usage_date"),
    }
    warned = F.col("warned")
    churned = F.col("churned")
    return (
        decisions.withColumns(rules)
        .unpivot("churned", list(rules), "rule", "warned")
        .groupBy("rule")
        .agg(
            F.count("*").alias("decisions"),
            F.count_if(warned).alias("warnings"),
            mean(F.when(warned, churned)).alias("churn_rate_if_warned"),
            mean(F.when(~warned, churned)).alias("churn_rate_otherwise"),
            safe_divide(total(churned, where=warned), total(churned)).alias(
                "churn_caught"
            ),
        )
    )
