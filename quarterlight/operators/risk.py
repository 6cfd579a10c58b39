"""Account risk scoring, and the rankings and breakdowns derived from it.

The score is a weighted sum of four signals: the probability that open deals do not commit, the
number of deals likely to slip, support tickets relative to the maximum among scored accounts,
and dissatisfaction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import (
    as_double,
    cast_decimals_to_double,
    mean,
    safe_divide,
    round_scaled,
    total,
)
from quarterlight.functions.text import first_matching_label
from quarterlight.operators.frames import ranked_first_rows
from quarterlight.operators.periods import latest_opportunities, latest_usage
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.workspace import materialize

# Recommended actions for the account team, from the highest risk band to the lowest.
ESCALATE_ACTION = "Escalate commercial review and tighten close plan"
RECOVER_ACTION = "Run renewal recovery plan and inspect stage slippage"
MONITOR_ACTION = "Monitor account momentum and update scenario assumptions"

MAX_TOP_ACCOUNTS = 50

_REPORT_COLUMNS = (
    "account_id",
    "region_code",
    "weighted_pipeline_usd",
    "avg_commit_probability",
    "high_risk_flags",
    "account_name",
    "segment",
    "product_family",
    "contract_value_usd",
    "renewal_date",
    "active_users",
    "support_tickets",
    "satisfaction_score",
    "risk_score",
    "recommended_action",
)


def deal_measures() -> list[Column]:
    """Return the opportunity aggregate expressions used for risk scoring."""
    return [
        total("weighted_pipeline_usd").alias("weighted_pipeline_usd"),
        mean("commit_probability").alias("avg_commit_probability"),
        F.count_if(F.col("slippage_risk") == "high").alias("high_risk_flags"),
    ]


def usage_measures() -> list[Column]:
    """Return aggregate expressions for the mean of each usage metric."""
    metrics = ("active_users", "support_tickets", "satisfaction_score")
    return [mean(name).alias(name) for name in metrics]


def risk_signals() -> dict[str, Column]:
    """Return the four unweighted signals, keyed by the policy field that holds each weight."""
    return {
        "commit_weight": 1 - F.col("avg_commit_probability"),
        "slippage_weight": as_double("high_risk_flags"),
        "ticket_weight": safe_divide("support_tickets", "most_tickets"),
        "satisfaction_weight": (100 - F.col("satisfaction_score")) / 100,
    }


def _risk_points(policy: Policy) -> list[Column]:
    return [signal * getattr(policy, field) for field, signal in risk_signals().items()]


def risk_score(policy: Policy) -> Column:
    """Return the risk score rounded to one decimal place, or null if any signal is missing."""
    commit, slippage, tickets, satisfaction = _risk_points(policy)
    return round_scaled(commit + slippage + tickets + satisfaction, 1)


def risk_band(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Classify a score as ``escalate``, ``recover`` or ``monitor``, or ``unscored`` if null."""
    return first_matching_label(
        (score.isNull(), "unscored"),
        (score >= policy.escalate_from, "escalate"),
        (score >= policy.recover_from, "recover"),
        otherwise="monitor",
    )


def recommended_action(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Map a score to its recommended action. Null scores default to monitoring."""
    return first_matching_label(
        (score >= policy.escalate_from, ESCALATE_ACTION),
        (score >= policy.recover_from, RECOVER_ACTION),
        otherwise=MONITOR_ACTION,
    )


def risk_order() -> list[Column]:
    """Return the report sort keys: highest risk score first, then largest weighted pipeline."""
    score = F.col("risk_score")
    tiebreakers = [F.col("account_id"), F.col("region_code")]
    return [score.isNull(), -score, -F.col("weighted_pipeline_usd"), *tiebreakers]


def open_deals(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``deal_measures`` by account and region for the latest snapshot."""
    grouped = latest_opportunities(snapshots).groupBy("account_id", "region_code")
    return grouped.agg(*deal_measures())


def account_health(usage: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the latest usage by account with ``usage_measures`` and any ``extra_aggs``."""
    return latest_usage(usage).groupBy("account_id").agg(*usage_measures(), *extra_aggs)


def _scored_accounts(
    contracts: DataFrame, deals: DataFrame, health: DataFrame, policy: Policy
) -> DataFrame:
    max_tickets = health.join(deals, "account_id", "left_semi").agg(
        F.max("support_tickets")
    )
    # Using account_id as the only join key lets both joins share one partitioning.
    contract_structs = contracts.select(
        "account_id", F.struct(*contracts.columns).alias("contract")
    )
    region_matches = F.col("contract.region_code") == F.col("region_code")
    detail_cols = [name for name in contracts.columns if name not in deals.columns]
    return (
        deals.join(health, "account_id", "left")
        .join(contract_structs, "account_id", "left")
        .withColumns(
            {
                name: F.when(region_matches, F.col("contract")[name])
                for name in detail_cols
            }
        )
        .withColumn("most_tickets", max_tickets.scalar())
        .withColumn("risk_score", risk_score(policy))
        .withColumn(
            "recommended_action", recommended_action(F.col("risk_score"), policy)
        )
    )


def account_risk_scores(
    contracts: DataFrame,
    snapshots: DataFrame,
    usage: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the score and action per account and region with open deals in the latest snapshot.

    Contract columns are null unless the row's region matches the contract's.
    """
    return score_accounts(
        contracts, open_deals(snapshots), account_health(usage), policy
    )


def score_accounts(
    contracts: DataFrame, deals: DataFrame, health: DataFrame, policy: Policy
) -> DataFrame:
    """Compute account risk scores from the outputs of ``open_deals`` and ``account_health``."""
    scored = _scored_accounts(contracts, deals, health, policy)
    return cast_decimals_to_double(scored.select(*_REPORT_COLUMNS))


def top_risk_accounts(scores: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-risk accounts, with ``limit`` clamped between 1 and 50."""
    selected = scores.select(
        "account_id",
        "region_code",
        "account_name",
        "weighted_pipeline_usd",
        "risk_score",
        "recommended_action",
    )
    clamped_limit = min(max(limit, 1), MAX_TOP_ACCOUNTS)
    return ranked_first_rows(selected, risk_order(), clamped_limit, "risk_rank")


def regional_action_lists(
    contracts: DataFrame,
    snapshots: DataFrame,
    usage: DataFrame,
    limit_per_region: int = 25,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each region's highest-risk accounts with their score components and main driver.

    Spark applies the rank filter in every task before the shuffle, so no single task has to
    receive all of a region's rows.
    """
    commit, slippage, tickets, satisfaction = _risk_points(policy)
    max_points = F.greatest(commit, slippage, tickets, satisfaction)
    rank = F.row_number().over(Window.partitionBy("region_code").orderBy(*risk_order()))
    return (
        _scored_accounts(
            contracts, open_deals(snapshots), account_health(usage), policy
        )
        .filter(F.col("risk_score").isNotNull())
        .withColumn("region_rank", rank)
        .filter(F.col("region_rank") <= limit_per_region)
        .select(
            "region_code",
            "region_rank",
            "account_id",
            "account_name",
            "risk_score",
            "recommended_action",
            commit.alias("commit_points"),
            slippage.alias("slippage_points"),
            tickets.alias("ticket_points"),
            satisfaction.alias("satisfaction_points"),
            first_matching_label(
                (commit == max_points, "commit"),
                (slippage == max_points, "slippage"),
                (tickets == max_points, "tickets"),
                otherwise="satisfaction",
            ).alias("main_driver"),
        )
    )


def risk_concentration(
    scores: DataFrame,
    large_threshold_usd: float = 250_000,
    medium_threshold_usd: float = 75_000,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate risk metrics over a cube of segment, product family and account tier."""
    dimensions = ["segment", "product_family", "account_tier"]
    contract_value = F.col("contract_value_usd")
    tier = first_matching_label(
        (contract_value >= large_threshold_usd, "large"),
        (contract_value >= medium_threshold_usd, "medium"),
        (contract_value.isNotNull(), "small"),
    )
    is_escalated = F.col("risk_score") >= policy.escalate_from
    base_totals = materialize(
        scores.withColumn("account_tier", tier)
        .withColumn("open_usd", F.col("weighted_pipeline_usd").cast("decimal(24,2)"))
        .fillna("unknown", dimensions)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("account_rows"),
            F.count("risk_score").alias("scored_rows"),
            F.count_if(is_escalated).alias("escalated_rows"),
            total("open_usd").alias("weighted_pipeline_usd"),
            total("open_usd", where=is_escalated).alias("escalated_usd"),
            total(F.col("risk_score").cast("decimal(18,1)")).alias("score_sum"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in base_totals.columns
        if name not in dimensions
    ]
    total_escalated_usd = base_totals.agg(F.sum("escalated_usd")).scalar()
    return cast_decimals_to_double(
        base_totals.cube(*dimensions)
        .agg(*sums)
        .select(
            *dimensions,
            "account_rows",
            (F.col("account_rows") - F.col("scored_rows")).alias("unscored_rows"),
            "escalated_rows",
            "weighted_pipeline_usd",
            "escalated_usd",
            safe_divide("score_sum", "scored_rows").alias("avg_risk_score"),
            safe_divide("escalated_usd", total_escalated_usd).alias("escalated_share"),
        )
    )
