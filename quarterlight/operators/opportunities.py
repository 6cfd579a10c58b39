"""Opportunity pipeline metrics and changes between snapshots.

Restated rows are deduplicated first. That leaves at most one row per opportunity and snapshot
date, so per-opportunity window partitions stay small however often a row was redelivered.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import (
    as_double,
    cast_decimals_to_double,
    exact,
    coalesce_false,
    coalesce_zero,
    safe_divide,
    total,
)
from quarterlight.functions.text import first_matching_label
from quarterlight.operators.frames import greatest_per_key
from quarterlight.operators.periods import latest_opportunities, with_adjacent_snapshots
from quarterlight.operators.skew import repartition_unless_skewed

# Exclusive upper bounds on commit probability for each stage and slippage band.
STAGE_BOUNDS = {"discover": 0.25, "solution-fit": 0.5, "proposal": 0.75}
FINAL_STAGE = "commit"
SLIPPAGE_BOUNDS = {"high": 0.35, "medium": 0.58}
LEAST_SLIPPAGE = "low"

NO_STAGE = "(none)"
EXITED = "(exited)"

# Keep the most recently loaded row; break ties by the greatest values in this column order.
_DEDUP_ORDER = (
    "loaded_at",
    "account_id",
    "region_code",
    "stage_name",
    "weighted_pipeline_usd",
    "commit_probability",
    "expected_close_date",
    "slippage_risk",
)


def settle_restatements(
    snapshots: DataFrame, through: str = _DEDUP_ORDER[-1]
) -> DataFrame:
    """Keep the most recently loaded row for each opportunity and snapshot date.

    Columns after ``through`` in ``_DEDUP_ORDER`` cannot affect the values kept for earlier ones,
    so callers that do not need them can prune them from the scan and the shuffle.
    """
    order_cols = _DEDUP_ORDER[: _DEDUP_ORDER.index(through) + 1]
    deduplicated = greatest_per_key(
        snapshots, ["opportunity_id", "snapshot_date"], order_cols
    )
    return deduplicated.select(
        *(name for name in snapshots.columns if name in deduplicated.columns)
    )


def deduplicate_snapshots(
    snapshots: DataFrame, through: str = _DEDUP_ORDER[-1]
) -> DataFrame:
    """Deduplicate snapshots, repartitioning by opportunity for windows and joins unless skewed."""
    return settle_restatements(
        repartition_unless_skewed(snapshots, "opportunity_id"), through
    )


def opportunity_window() -> WindowSpec:
    """Return a window over each opportunity's deduplicated rows, ordered by snapshot date."""
    return Window.partitionBy("opportunity_id").orderBy("snapshot_date")


def next_snapshot_value(value: Column) -> Column:
    """Return ``value`` on the ``next_snapshot`` date, or null if the opportunity is absent then."""
    in_next_snapshot = F.lead("snapshot_date").over(opportunity_window()) == F.col(
        "next_snapshot"
    )
    return F.when(in_next_snapshot, F.lead(value).over(opportunity_window()))


def _previous_snapshot_value(value: Column) -> Column:
    in_previous_snapshot = F.lag("snapshot_date").over(opportunity_window()) == F.col(
        "previous_snapshot"
    )
    return F.when(in_previous_snapshot, F.lag(value).over(opportunity_window()))


def _band(probability: Column, bounds: dict[str, float], top_label: str) -> Column:
    cases = [(probability < exact(bound), label) for label, bound in bounds.items()]
    return first_matching_label(*cases, (probability.isNotNull(), top_label))


def classify_opportunities(snapshots: DataFrame) -> DataFrame:
    """Derive stage and slippage from commit probability and compare them with the source labels."""
    probability = F.col("commit_probability")
    stage = _band(probability, STAGE_BOUNDS, FINAL_STAGE)
    slippage = _band(probability, SLIPPAGE_BOUNDS, LEAST_SLIPPAGE)
    return snapshots.select(
        "snapshot_date",
        "opportunity_id",
        as_double(probability).alias("commit_probability"),
        stage.alias("derived_stage"),
        slippage.alias("derived_slippage"),
        (F.col("stage_name") == stage).alias("stage_agrees"),
        (F.col("slippage_risk") == slippage).alias("slippage_agrees"),
    )


def close_calendar(snapshots: DataFrame) -> DataFrame:
    """Aggregate the latest open pipeline by region and days-to-close bucket."""
    days_to_close = F.datediff("expected_close_date", "snapshot_date")
    bucket = first_matching_label(
        (days_to_close.isNull(), "undated"),
        (days_to_close < 0, "overdue"),
        (days_to_close <= 30, "days_0_30"),
        (days_to_close <= 60, "days_31_60"),
        (days_to_close <= 120, "days_61_120"),
        otherwise="later",
    )
    value = F.col("weighted_pipeline_usd")
    is_high_slippage = F.col("slippage_risk") == "high"
    region_total = F.sum(value).over(Window.partitionBy("region_code"))
    return cast_decimals_to_double(
        settle_restatements(latest_opportunities(snapshots))
        .groupBy("region_code", bucket.alias("close_bucket"))
        .agg(
            F.count("*").alias("opportunities"),
            total(value).alias("weighted_pipeline_usd"),
            total(value, where=is_high_slippage).alias("high_slippage_usd"),
        )
        .withColumn("region_share", safe_divide(value, region_total))
    )


def account_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute the largest accounts' share of open pipeline per snapshot and region."""
    group_cols = ["snapshot_date", "region_code"]
    value = F.col("value")
    account_totals = (
        snapshots.groupBy(*group_cols, "account_id")
        .agg(F.sum("weighted_pipeline_usd").alias("value"))
        .filter(value > 0)
    )
    region_totals = account_totals.groupBy(*group_cols).agg(
        F.count("*").alias("accounts"),
        F.sum(value).alias("all_usd"),
        F.sum(as_double(value) * as_double(value)).alias("squares"),
    )
    # Spark applies the rank filter in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(value.desc(), "account_id")
    )
    top_accounts = (
        account_totals.withColumn("rank", rank)
        .filter(F.col("rank") <= 10)
        .groupBy(*group_cols)
        .agg(
            F.min_by("account_id", "rank").alias("top_account_id"),
            F.max(value).alias("top_usd"),
            F.sum(value).alias("top_ten_usd"),
        )
    )
    return region_totals.join(top_accounts, group_cols).select(
        *group_cols,
        "accounts",
        as_double("all_usd").alias("weighted_pipeline_usd"),
        "top_account_id",
        safe_divide("top_usd", "all_usd").alias("top_share"),
        safe_divide("top_ten_usd", "all_usd").alias("top_ten_share"),
        safe_divide("squares", as_double("all_usd") * as_double("all_usd")).alias(
            "concentration_index"
        ),
    )


def opportunity_waterfall(snapshots: DataFrame) -> DataFrame:
    """Compute the pipeline added, increased, decreased and removed per region between snapshots."""
    region = F.col("region_code")
    value = F.col("value")
    previous_value = F.col("value_before")
    deduplicated = deduplicate_snapshots(
        snapshots, through="weighted_pipeline_usd"
    ).select(
        "snapshot_date",
        "opportunity_id",
        region,
        coalesce_zero("weighted_pipeline_usd").alias("value"),
    )
    changes = with_adjacent_snapshots(deduplicated, snapshots).withColumns(
        {
            "value_before": F.when(
                _previous_snapshot_value(region) == region,
                _previous_snapshot_value(value),
            ),
            "stays": coalesce_false(next_snapshot_value(region) == region),
        }
    )
    totals = changes.groupBy(
        "region_code", "previous_snapshot", "snapshot_date", "next_snapshot"
    ).agg(
        total(value).alias("held"),
        total(value, where=previous_value.isNull()).alias("added"),
        total(value - previous_value, where=value > previous_value).alias("increased"),
        total(previous_value - value, where=value < previous_value).alias("decreased"),
        total(value, where=~F.col("stays")).alias("removed"),
    )
    # A snapshot's total is the closing balance of one step and the opening balance of the next.
    components = ("opening", "added", "increased", "decreased", "removed", "closing")

    def build_step(step_date: Column, **amounts: Column) -> Column:
        return F.struct(
            step_date.alias("step"),
            *(amounts.get(name, F.lit(0)).alias(name) for name in components),
        )

    current_step_date = F.when(
        F.col("previous_snapshot").isNotNull(), F.col("snapshot_date")
    )
    change_amounts = {name: F.col(name) for name in ("added", "increased", "decreased")}
    steps = F.array(
        build_step(current_step_date, **change_amounts, closing=F.col("held")),
        build_step(
            F.col("next_snapshot"), opening=F.col("held"), removed=F.col("removed")
        ),
    )
    return (
        totals.select("region_code", F.inline(steps))
        .filter(F.col("step").isNotNull())
        .groupBy(F.col("step").alias("snapshot_date"), "region_code")
        .agg(*(as_double(F.sum(name)).alias(f"{name}_usd") for name in components))
    )


def stage_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute snapshot-to-snapshot stage transition rates per region, including no change and exit."""
    deduplicated = deduplicate_snapshots(
        snapshots, through="weighted_pipeline_usd"
    ).withColumn("from_stage", F.coalesce("stage_name", F.lit(NO_STAGE)))
    from_stage_total = F.sum("moves").over(
        Window.partitionBy("region_code", "from_stage")
    )
    return (
        with_adjacent_snapshots(deduplicated, snapshots)
        .withColumn(
            "to_stage",
            F.coalesce(next_snapshot_value(F.col("from_stage")), F.lit(EXITED)),
        )
        .filter(F.col("next_snapshot").isNotNull())
        .groupBy("region_code", "from_stage", "to_stage")
        .agg(
            F.count("*").alias("moves"),
            as_double(total("weighted_pipeline_usd")).alias("weighted_pipeline_usd"),
        )
        .withColumn("transition_rate", safe_divide("moves", from_stage_total))
    )


def close_date_slippage(snapshots: DataFrame) -> DataFrame:
    """Return opportunities whose expected close date slipped, with push counts and days slipped."""
    close_date = F.col("expected_close_date")
    previous_close_date = F.col("close_before")
    return (
        deduplicate_snapshots(snapshots, through="expected_close_date")
        .filter(close_date.isNotNull())
        .withColumn("close_before", F.lag(close_date).over(opportunity_window()))
        .groupBy("opportunity_id")
        .agg(
            F.max_by("account_id", "snapshot_date").alias("account_id"),
            F.min_by(close_date, "snapshot_date").alias("first_close_date"),
            F.max_by(close_date, "snapshot_date").alias("last_close_date"),
            F.count_if(close_date > previous_close_date).alias("pushes"),
            total(
                F.datediff(close_date, previous_close_date),
                where=close_date > previous_close_date,
            ).alias("days_pushed"),
            F.count_if(quarter_start(close_date) > previous_close_date).alias(
                "quarter_pushes"
            ),
        )
        .filter(F.col("pushes") > 0)
        .withColumn("net_slip_days", F.datediff("last_close_date", "first_close_date"))
    )


def stalled_opportunities(snapshots: DataFrame, min_days: int = 90) -> DataFrame:
    """Return open opportunities that have been in their current stage for at least ``min_days``."""
    snapshot_date = F.col("snapshot_date")
    stage = F.col("stage_name")
    state = F.struct("account_id", "region_code", "stage_name", "weighted_pipeline_usd")
    open_ids = latest_opportunities(snapshots).select("opportunity_id").distinct()
    return cast_decimals_to_double(
        deduplicate_snapshots(snapshots, through="weighted_pipeline_usd")
        .join(open_ids, "opportunity_id", "left_semi")
        .withColumn("moved", ~stage.eqNullSafe(F.lag(stage).over(opportunity_window())))
        .groupBy("opportunity_id")
        .agg(
            F.max_by(state, snapshot_date).alias("latest"),
            F.min(snapshot_date).alias("first_seen"),
            F.max(snapshot_date).alias("last_seen"),
            F.coalesce(
                F.max(F.when(F.col("moved"), snapshot_date)), F.min(snapshot_date)
            ).alias("stage_since"),
        )
        .select(
            "opportunity_id",
            "latest.*",
            "stage_since",
            F.datediff("last_seen", "stage_since").alias("days_in_stage"),
            F.datediff("last_seen", "first_seen").alias("age_days"),
        )
        .filter(F.col("days_in_stage") >= min_days)
    )
