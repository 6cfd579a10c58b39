"""Action cases: runs of consecutive snapshots that assign an at-risk account to the same team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, coalesce_false
from quarterlight.operators.frames import union_all
from quarterlight.operators.periods import with_adjacent_snapshots
from quarterlight.operators.renewals import unhealthy
from quarterlight.operators.risk import risk_band, risk_score
from quarterlight.operators.risk_history import risk_input_history
from quarterlight.policy import DEFAULT_POLICY, Policy

CASES_SCHEMA = """
    account_id string, region_code string, opened_date date, team string, snapshots bigint,
    peak_risk_score double, weighted_pipeline_usd double, closed_date date, status string
"""

_ACCOUNT_KEY = ("account_id", "region_code")
_OPEN = "open"


def routed_scores(
    snapshots: DataFrame, usage: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the risk score history with the assigned ``team``, if any.

    Escalations go to commercial leadership. Recoveries go to customer success if usage is
    unhealthy, and otherwise to sales operations, since the risk then comes from the deals.
    """
    band = F.col("risk_band")
    recovery_team = F.when(unhealthy(policy), "customer_success").otherwise(
        "sales_operations"
    )
    team = F.when(band == "escalate", "commercial_leadership").when(
        band == "recover", recovery_team
    )
    pipeline = as_double("weighted_pipeline_usd").alias("weighted_pipeline_usd")
    return (
        risk_input_history(snapshots, usage)
        .withColumn("risk_score", risk_score(policy))
        .withColumn("risk_band", risk_band(F.col("risk_score"), policy))
        .select(
            "snapshot_date",
            *_ACCOUNT_KEY,
            pipeline,
            "risk_score",
            band,
            team.alias("team")
        )
    )


def open_cases(cases: DataFrame) -> DataFrame:
    """Return the cases that are still open."""
    return cases.filter(F.col("status") == _OPEN)


def advance_cases(active_cases: DataFrame, scores: DataFrame) -> DataFrame:
    """Update open cases and create new ones from the routed scores of subsequent snapshots.

    A case closes on the first snapshot that does not assign its account to its team, with status
    ``handed_over``, ``recovered``, ``unscored`` or ``absent``. An account has one row per snapshot,
    so window partition size is bounded by the number of snapshot dates.
    """
    first_snapshot_date = scores.agg(F.min("snapshot_date")).scalar()
    initial_case_cols = {
        "opened_date": F.col("snapshot_date"),
        "snapshots": F.lit(1),
        "peak_risk_score": F.col("risk_score"),
    }
    # An open case has a null snapshot date, so it sorts first in its window partition.
    history = union_all(
        [
            active_cases.withColumn("next_snapshot", first_snapshot_date),
            with_adjacent_snapshots(scores, scores).withColumns(initial_case_cols),
        ]
    )
    window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("snapshot_date")
    is_consecutive = F.lag("next_snapshot").over(window) == F.col("snapshot_date")
    is_same_case = coalesce_false(
        is_consecutive & (F.lag("team").over(window) == F.col("team"))
    )
    next_row = F.lead(F.struct("snapshot_date", "team", "risk_band")).over(window)
    status = (
        F.when(F.col("next_snapshot").isNull(), _OPEN)
        .when(~next_row["snapshot_date"].eqNullSafe(F.col("next_snapshot")), "absent")
        .when(next_row["team"].isNotNull(), "handed_over")
        .when(next_row["risk_band"] == "monitor", "recovered")
        .otherwise("unscored")
    )
    case_state = F.struct(
        "snapshot_date", "weighted_pipeline_usd", "closed_date", "status"
    )
    return (
        history.withColumns(
            {
                "opens": ~is_same_case,
                "closed_date": F.col("next_snapshot"),
                "status": status,
            }
        )
        .withColumn("case_no", F.count_if("opens").over(window))
        .filter(F.col("team").isNotNull())
        .groupBy(*_ACCOUNT_KEY, "team", "case_no")
        .agg(
            F.min("opened_date").alias("opened_date"),
            F.sum("snapshots").alias("snapshots"),
            F.max("peak_risk_score").alias("peak_risk_score"),
            F.max(case_state).alias("last"),
        )
        .select(
            *_ACCOUNT_KEY,
            "opened_date",
            "team",
            "snapshots",
            "peak_risk_score",
            "last.*"
        )
        .drop("snapshot_date")
    )
