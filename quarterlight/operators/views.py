"""Warehouse views that can be registered in the catalog or applied directly to DataFrames."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import as_double, safe_divide, total
from quarterlight.functions.text import first_matching_label

# Round the exact quotient half away from zero to four decimal places. Integer division avoids
# the intermediate rounding that decimal division would introduce.
_ATTAINMENT_RATIO = """
    if((booked < 0) = (target < 0), 1, -1)
    * ((abs(booked) * 20000 + abs(target)) div (abs(nullif(target, 0)) * 2)) / 10000D
"""

QUARTERLY_PERFORMANCE_VIEW = f"""
SELECT region_code, quarter_start,
       double(booked) AS bookings_usd,
       double(target) AS target_usd,
       {_ATTAINMENT_RATIO} AS attainment_ratio
FROM (
    SELECT region_code, trunc(booking_date, 'quarter') AS quarter_start,
           sum(booking_amount_usd) AS booked, sum(target_amount_usd) AS target
    FROM {{bookings}}
    GROUP BY ALL
)
"""

# Group by the label first so Spark uses a hash aggregate on the fact table. Taking max() of a
# string column directly would force a sort aggregate.
OPPORTUNITY_ROLLUP_VIEW = """
SELECT region_code, account_id,
       max(last_seen) AS latest_snapshot_date,
       double(sum(open_usd)) AS weighted_pipeline_usd,
       try_divide(double(sum(odds)), sum(rated)) AS avg_commit_probability,
       max(label) AS slippage_risk,
       CASE WHEN any(label = 'high') THEN 'high'
            WHEN any(label = 'medium') THEN 'medium'
            WHEN any(label = 'low') THEN 'low'
       END AS worst_slippage_risk
FROM (
    SELECT region_code, account_id, slippage_risk AS label,
           max(snapshot_date) AS last_seen, sum(weighted_pipeline_usd) AS open_usd,
           sum(commit_probability) AS odds, count(commit_probability) AS rated
    FROM {snapshots}
    GROUP BY ALL
)
GROUP BY account_id, region_code
"""


def quarterly_performance(bookings: DataFrame) -> DataFrame:
    """Return bookings, target and attainment per region and quarter for the full history."""
    return bookings.sparkSession.sql(QUARTERLY_PERFORMANCE_VIEW, bookings=bookings)


def account_opportunity_rollup(snapshots: DataFrame) -> DataFrame:
    """Aggregate pipeline, commit probability and slippage risk per region and account.

    All snapshots are included. For compatibility with existing warehouse queries,
    ``slippage_risk`` is the lexicographic maximum, so ``medium`` takes precedence over ``high``.
    ``worst_slippage_risk`` is the most severe label.
    """
    return snapshots.sparkSession.sql(OPPORTUNITY_ROLLUP_VIEW, snapshots=snapshots)


def high_slippage_accounts(
    rollup: DataFrame, limit: int = 25, by_severity: bool = False
) -> DataFrame:
    """Return the top accounts by weighted pipeline whose rolled-up slippage risk is ``high``.

    With ``by_severity``, a single high-risk opportunity is enough for an account to qualify.
    """
    risk_label = F.col("worst_slippage_risk" if by_severity else "slippage_risk")
    return (
        rollup.filter(risk_label == "high")
        .select(
            "account_id",
            "region_code",
            "weighted_pipeline_usd",
            "avg_commit_probability",
            risk_label.alias("slippage_risk"),
        )
        .orderBy(
            F.desc_nulls_last("weighted_pipeline_usd"), "account_id", "region_code"
        )
        .limit(limit)
    )


def executive_kpis(
    contracts: DataFrame, usage: DataFrame, rollup: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one KPI row dated ``as_of`` (default today), or no rows if there are no contracts.

    The legacy metrics include join fan-out, counting a contract once per pair of its usage and
    rollup rows. The ``once`` metrics count each contract once. The fan-out is computed by
    multiplying row counts, so the pairs are never materialized.
    """
    usage_stats = usage.groupBy("account_id").agg(
        F.count("*").alias("readings"),
        F.count("satisfaction_score").alias("scores"),
        F.sum("satisfaction_score").alias("score_sum"),
    )
    region_counts = rollup.groupBy("account_id").agg(
        F.count("*").alias("regions"),
        F.count_if(F.col("slippage_risk") == "high").alias("high_regions"),
    )
    snapshot_date = F.current_date() if as_of is None else F.lit(as_of)
    contract_value = F.col("contract_value_usd")
    num_regions = F.col("regions")
    fan_out = F.col("readings") * num_regions
    return (
        contracts.join(usage_stats, "account_id", "left")
        .join(region_counts, "account_id", "left")
        .fillna(1, ["readings", "regions"])
        .agg(
            snapshot_date.alias("snapshot_date"),
            F.count("*").alias("accounts_in_scope"),
            as_double(F.sum(contract_value * fan_out)).alias(
                "total_contract_value_usd"
            ),
            safe_divide(
                F.sum(F.col("score_sum") * num_regions),
                F.sum(F.col("scores") * num_regions),
            ).alias("avg_satisfaction_score"),
            total(F.col("high_regions") * F.col("readings")).alias(
                "high_pipeline_accounts"
            ),
            as_double(F.sum(contract_value)).alias("contract_value_once_usd"),
            F.count_if(F.col("high_regions") > 0).alias("high_accounts_once"),
        )
        .filter(F.col("accounts_in_scope") > 0)
    )


def quarterly_increment(bookings: DataFrame) -> DataFrame:
    """Aggregate newly loaded bookings to match the schema of the stored quarterly totals."""
    quarter = quarter_start("booking_date").alias("quarter_start")
    return bookings.groupBy("region_code", quarter).agg(
        F.sum("booking_amount_usd").alias("booked"),
        F.sum("target_amount_usd").alias("target"),
        F.lit(None).cast("decimal(24,2)").alias("booked_before"),
        F.lit(None).cast("string").alias("change_type"),
    )


def merge_quarterly_totals(combined_totals: DataFrame) -> DataFrame:
    """Merge stored and incremental totals, marking each quarter as new, restated or unchanged."""
    is_stored = F.col("change_type").isNotNull()
    change_type = first_matching_label(
        (F.every(is_stored), "unchanged"),
        (F.some(is_stored), "restated"),
        otherwise="new",
    )
    return combined_totals.groupBy("region_code", "quarter_start").agg(
        F.sum("booked").alias("booked"),
        F.sum("target").alias("target"),
        F.max(F.when(is_stored, F.col("booked"))).alias("booked_before"),
        change_type.alias("change_type"),
    )


def report_quarterly_totals(quarterly_totals: DataFrame) -> DataFrame:
    """Format stored totals like ``quarterly_performance``, with changes from the last refresh."""
    return quarterly_totals.select(
        "region_code",
        "quarter_start",
        as_double("booked").alias("bookings_usd"),
        as_double("target").alias("target_usd"),
        F.expr(_ATTAINMENT_RATIO).alias("attainment_ratio"),
        as_double("booked_before").alias("previous_bookings_usd"),
        "change_type",
    )
