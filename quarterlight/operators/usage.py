"""Product usage trends and unhealthy usage streaks.

Usage is first aggregated to one row per account and date, so the size of each window partition
is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, mean, safe_divide
from quarterlight.operators.renewals import unhealthy
from quarterlight.operators.skew import repartition_unless_skewed
from quarterlight.policy import DEFAULT_POLICY, Policy


def usage_trend(usage: DataFrame, period_days: int = 28) -> DataFrame:
    """Compare the rolling average of active users with the prior period, per account and date."""
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    recent_window = account_window.rangeBetween(1 - period_days, 0)
    prior_window = account_window.rangeBetween(1 - 2 * period_days, -period_days)
    return (
        repartition_unless_skewed(usage, "account_id")
        .groupBy("account_id", "usage_date")
        .agg(mean("active_users").alias("active_users"))
        .withColumn("day_number", F.unix_date("usage_date"))
        .withColumns(
            {
                "recent_users": F.avg("active_users").over(recent_window),
                "prior_users": F.avg("active_users").over(prior_window),
            }
        )
        .withColumn("trend_ratio", safe_divide("recent_users", "prior_users"))
        .drop("day_number")
    )


def unhealthy_usage_streaks(
    usage: DataFrame, min_readings: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find streaks of at least ``min_readings`` consecutive unhealthy readings per account.

    Missing dates do not end a streak.
    """
    account_window = Window.partitionBy("account_id").orderBy("usage_date")
    return (
        repartition_unless_skewed(usage, "account_id")
        .groupBy("account_id", "usage_date")
        .agg(
            F.min("satisfaction_score").alias("satisfaction_score"),
            F.max("support_tickets").alias("support_tickets"),
        )
        .withColumn("ailing", unhealthy(policy))
        .withColumns(
            {
                "healthy_so_far": F.count_if(~F.col("ailing")).over(account_window),
                "is_last": F.lead("usage_date").over(account_window).isNull(),
            }
        )
        .filter("ailing")
        .groupBy("account_id", "healthy_so_far")
        .agg(
            F.min("usage_date").alias("start_date"),
            F.max("usage_date").alias("end_date"),
            F.count("*").alias("readings"),
            as_double(F.min("satisfaction_score")).alias("lowest_satisfaction"),
            F.max("support_tickets").alias("peak_tickets"),
            F.max("is_last").alias("ongoing"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("healthy_so_far")
    )
