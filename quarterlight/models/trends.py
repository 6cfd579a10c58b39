"""Least-squares fits per region, solved in closed form from aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.dates import (
    is_quarter_end_month,
    month_start,
    calendar_months_between,
)
from quarterlight.functions.numbers import as_double, coalesce_zero, safe_divide, total
from quarterlight.operators.forecast import bookings_at_snapshots, open_value_history
from quarterlight.operators.frames import fill_calendar
from quarterlight.operators.periods import months_spanned, newest, latest_quarter_start
from quarterlight.policy import DEFAULT_POLICY, Policy

# Minimum history needed to distinguish trend and quarter-end lift from noise.
_FEWEST_MONTHS = 4


def fit_conversion_factor(
    bookings: DataFrame, snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit each region's share of open pipeline booked by quarter end, using closed quarters.

    The result includes the RMSE of both the fitted factor and the policy's factor.
    """
    past_snapshots = snapshots.filter(
        F.col("snapshot_date") < latest_quarter_start(bookings, "booking_date")
    )
    outcomes = bookings_at_snapshots(bookings, past_snapshots, F.col("booking_date"))
    x = F.col("open")
    y = F.col("booked_later")
    window = Window.partitionBy("region_code")

    def rmse(factor: Column) -> Column:
        return F.sqrt(F.avg((y - factor * x) ** 2))

    return (
        open_value_history(past_snapshots)
        .join(outcomes, ["snapshot_date", "region_code"], "left")
        .select(
            "region_code",
            as_double("weighted_pipeline_usd").alias("open"),
            as_double(coalesce_zero(F.col("final_usd") - F.col("so_far_usd"))).alias(
                "booked_later"
            ),
        )
        .withColumn(
            "factor", safe_divide(F.sum(x * y).over(window), F.sum(x * x).over(window))
        )
        .groupBy("region_code")
        .agg(
            F.count("*").alias("observations"),
            F.max("factor").alias("conversion_factor"),
            rmse(F.col("factor")).alias("fitted_rmse_usd"),
            rmse(F.lit(policy.conversion_factor)).alias("default_rmse_usd"),
        )
    )


def fit_seasonal_forecast(bookings: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast monthly bookings per region and product family from a trend and quarter-end lift."""
    group_keys = ["region_code", "product_family"]
    monthly = bookings.groupBy(
        *group_keys, month_start("booking_date").alias("month_start")
    ).agg(total("booking_amount_usd").alias("booked"))
    # Regressors: t is the offset from the last observed month; e is the quarter-end indicator.
    is_quarter_end = as_double(is_quarter_end_month("month_start"))
    series = fill_calendar(
        monthly, group_keys, "month_start", months_spanned(bookings, "booking_date")
    )
    series = series.withColumns(
        {
            "t": calendar_months_between(
                "month_start", newest(bookings, "booking_date")
            ),
            "e": is_quarter_end,
            "y": as_double("booked"),
        }
    )
    var_t = F.var_pop("t")
    var_e = F.var_pop("e")
    cov_te = F.covar_pop("t", "e")
    cov_ty = F.covar_pop("t", "y")
    cov_ey = F.covar_pop("e", "y")
    trend = safe_divide(
        cov_ty * var_e - cov_ey * cov_te, var_t * var_e - cov_te * cov_te
    )
    lift = safe_divide(
        cov_ey * var_t - cov_ty * cov_te, var_t * var_e - cov_te * cov_te
    )
    coefficients = series.groupBy(*group_keys).agg(
        F.count("*").alias("months"),
        F.max("month_start").alias("last_month"),
        trend.alias("monthly_trend_usd"),
        lift.alias("quarter_end_lift_usd"),
        (F.avg("y") - trend * F.avg("t") - lift * F.avg("e")).alias("base"),
    )
    forecast = (
        F.col("base")
        + F.col("monthly_trend_usd") * F.col("t")
        + F.col("quarter_end_lift_usd") * is_quarter_end
    )
    return (
        coefficients.filter(F.col("months") >= _FEWEST_MONTHS)
        .withColumn("t", F.explode(F.lit(list(range(1, months_ahead + 1)))))
        .withColumn("month_start", F.add_months("last_month", "t"))
        .withColumn("forecast_usd", forecast)
        .select(
            *group_keys,
            "month_start",
            "monthly_trend_usd",
            "quarter_end_lift_usd",
            "forecast_usd"
        )
    )
