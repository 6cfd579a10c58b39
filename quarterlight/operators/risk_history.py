"""Point-in-time risk scores for every historical snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, total
from quarterlight.operators.periods import distinct_dates, with_adjacent_snapshots
from quarterlight.operators.risk import (
    deal_measures,
    risk_band,
    risk_score,
    usage_measures,
)
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.workspace import materialize


def risk_input_history(snapshots: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute the risk score inputs per snapshot date, account and region.

    Each snapshot uses the latest table-wide usage date on or before it. Accounts with no reading
    on that date do not fall back to an older one.
    """
    usage_dates = distinct_dates(usage, "usage_date").scalar()
    eligible_dates = F.filter("usage_dates", lambda day: day <= F.col("snapshot_date"))
    # Safe to broadcast: at most one row per calendar day.
    as_of_dates = F.broadcast(
        materialize(
            snapshots.select("snapshot_date")
            .distinct()
            .withColumn("usage_dates", usage_dates)
            .select("snapshot_date", F.array_max(eligible_dates).alias("usage_date"))
        )
    )
    # Collect the dates as literals so that the filter is pushed down to the usage scan.
    required_dates = distinct_dates(as_of_dates, "usage_date").first().dates
    health = (
        usage.filter(F.col("usage_date").isin(required_dates))
        .join(as_of_dates, "usage_date")
        .groupBy("snapshot_date", "account_id")
        .agg(*usage_measures())
        .drop("active_users")
    )
    inputs = materialize(
        snapshots.groupBy("snapshot_date", "account_id", "region_code")
        .agg(*deal_measures())
        .join(health, ["snapshot_date", "account_id"], "left")
    )
    max_tickets = inputs.groupBy("snapshot_date").agg(
        F.max("support_tickets").alias("most_tickets")
    )
    return inputs.join(F.broadcast(max_tickets), "snapshot_date").join(
        as_of_dates, "snapshot_date"
    )


def risk_score_history(
    snapshots: DataFrame, usage: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the score, band and exact pipeline value per snapshot date, account and region."""
    return (
        risk_input_history(snapshots, usage)
        .select(
            "snapshot_date",
            "account_id",
            "region_code",
            "usage_date",
            "weighted_pipeline_usd",
            risk_score(policy).alias("risk_score"),
        )
        .withColumn("risk_band", risk_band(F.col("risk_score"), policy))
    )


def _band_transition(
    date_col: str, from_band: Column, to_band: Column, value: Column
) -> Column:
    return F.struct(
        F.col(date_col).alias("snapshot_date"),
        from_band.alias("from_band"),
        to_band.alias("to_band"),
        value.alias("value"),
    )


def risk_band_migration(history: DataFrame) -> DataFrame:
    """Count risk band transitions between consecutive snapshots of a score history.

    An account missing from one of the two snapshots transitions from or to ``absent``.
    """
    window = Window.partitionBy("account_id", "region_code").orderBy("snapshot_date")
    absent = F.lit("absent")
    in_previous = F.lag("snapshot_date").over(window) == F.col("previous_snapshot")
    with_adjacent = with_adjacent_snapshots(history, history).withColumns(
        {
            "band_before": F.when(
                in_previous, F.lag("risk_band").over(window)
            ).otherwise(absent),
            "leaves": ~F.lead("snapshot_date")
            .over(window)
            .eqNullSafe(F.col("next_snapshot")),
        }
    )
    band = F.col("risk_band")
    entry_transition = _band_transition(
        "snapshot_date", F.col("band_before"), band, F.col("weighted_pipeline_usd")
    )
    exit_transition = _band_transition("next_snapshot", band, absent, F.lit(0))
    transitions = F.array(
        F.when(F.col("previous_snapshot").isNotNull(), entry_transition),
        F.when(F.col("leaves"), exit_transition),
    )
    return (
        with_adjacent.select(F.inline(transitions))
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date", "from_band", "to_band")
        .agg(
            F.count("*").alias("account_rows"),
            as_double(total("value")).alias("weighted_pipeline_usd"),
        )
    )
