"""Next-quarter bookings forecasts per account."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import (
    month_start,
    calendar_months_between,
    quarter_start,
)
from quarterlight.functions.numbers import (
    as_double,
    clamp_non_negative,
    mean,
    coalesce_zero,
    safe_divide,
    total,
)
from quarterlight.models.fitting import FitResult, repeatable
from quarterlight.operators.frames import union_all
from quarterlight.operators.periods import newest
from quarterlight.operators.targets import monthly_rate
from quarterlight.sources.workspace import materialize

_AMOUNT = "booking_amount_usd"
# Strength of the prior that an account books its run rate, as an equivalent number of examples.
_PRIOR_EXAMPLES = 10
_TYPICAL_SATISFACTION = 80


def smooth_account_bookings(
    bookings: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Forecast each account's next three months of bookings with Holt's linear smoothing."""

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level_usd"), trend.alias("trend_usd"))

    def update_state(prev: Column, age: Column) -> Column:
        booked = coalesce_zero(F.col("by_age")[age])
        level = level_weight * booked + (1 - level_weight) * (
            prev["level_usd"] + prev["trend_usd"]
        )
        trend = (
            trend_weight * (level - prev["level_usd"])
            + (1 - trend_weight) * prev["trend_usd"]
        )
        return make_state(level, trend)

    max_age = F.col("oldest")
    initial_state = make_state(F.col("by_age")[max_age], F.lit(0.0))
    remaining_ages = F.slice(F.sequence(max_age, F.lit(0), F.lit(-1)), 2, max_age)
    return (
        bookings.groupBy("account_id", month_start("booking_date").alias("month"))
        .agg(as_double(total(_AMOUNT)).alias("booked"))
        .withColumn(
            "age", calendar_months_between(newest(bookings, "booking_date"), "month")
        )
        .groupBy("account_id")
        .agg(
            F.max("age").alias("oldest"),
            F.map_from_entries(F.collect_list(F.struct("age", "booked"))).alias(
                "by_age"
            ),
        )
        .withColumn(
            "smoothed", F.aggregate(remaining_ages, initial_state, update_state)
        )
        .select("account_id", (max_age + 1).alias("months"), "smoothed.*")
        .withColumn(
            "next_quarter_usd",
            clamp_non_negative(3 * F.col("level_usd") + 6 * F.col("trend_usd")),
        )
    )


def _monthly_account_activity(
    bookings: DataFrame, snapshots: DataFrame, usage: DataFrame
) -> DataFrame:
    """Aggregate activity by account and month.

    Month 0 is the first month of the latest quarter; earlier months are negative.
    """
    cutoff = F.lit(bookings.agg(quarter_start(F.max("booking_date"))).first()[0]).cast(
        "date"
    )

    def aggregate_monthly(df: DataFrame, date_col: str, *measures: Column) -> DataFrame:
        totals = df.groupBy("account_id", month_start(date_col).alias("start")).agg(
            *measures
        )
        return totals.withColumn(
            "month", calendar_months_between("start", cutoff)
        ).drop("start")

    def filter_pre_quarter_months(df: DataFrame, date_col: str) -> DataFrame:
        precedes_latest, precedes_previous = (
            (F.col(date_col) >= F.add_months(cutoff, month))
            & (F.col(date_col) < F.add_months(cutoff, month + 1))
            for month in (-1, -4)
        )
        return df.filter(precedes_latest | precedes_previous)

    return union_all(
        [
            aggregate_monthly(bookings, "booking_date", total(_AMOUNT).alias("booked")),
            aggregate_monthly(
                filter_pre_quarter_months(snapshots, "snapshot_date"),
                "snapshot_date",
                total("weighted_pipeline_usd").alias("open"),
            ),
            aggregate_monthly(
                filter_pre_quarter_months(usage, "usage_date"),
                "usage_date",
                F.count("*").alias("readings"),
                mean("satisfaction_score").alias("satisfaction"),
            ),
        ]
    )


def _build_quarter_examples(
    contracts: DataFrame, monthly_activity: DataFrame
) -> DataFrame:
    """Build two examples per contract: the latest quarter (``opens`` 0) and the previous one (-3).

    Each has the target ``actual_usd`` and features as of the start of that quarter.
    """
    age = F.col("opens") - F.col("month")
    booked = F.col("booked")
    in_last_year = age.between(1, 12)
    in_last_month = age == 1
    history_months = F.max(F.when(in_last_year & booked.isNotNull(), age))
    plan = coalesce_zero(3 * as_double("contract_value_usd") * monthly_rate())
    return (
        contracts.select("account_id", plan.alias("plan"))
        .join(monthly_activity, "account_id", "left")
        .withColumn("opens", F.explode(F.lit([0, -3])))
        .groupBy("account_id", "opens")
        .agg(
            as_double(total(booked, where=age.between(1, 3))).alias(
                "previous_quarter_usd"
            ),
            as_double(total(booked, where=age.between(-2, 0))).alias("actual_usd"),
            coalesce_zero(
                3 * safe_divide(total(booked, where=in_last_year), history_months)
            ).alias("run_rate"),
            F.max("plan").alias("plan"),
            as_double(total("open", where=in_last_month)).alias("open"),
            F.max(F.when(in_last_month, F.col("satisfaction"))).alias("satisfaction"),
            (F.count(F.when(in_last_month, F.coalesce("readings", booked))) > 0).alias(
                "is_active"
            ),
        )
    )


def _fit_ridge_blend(examples: DataFrame) -> Column:
    """Fit a linear blend of several estimates of quarterly bookings, all in USD.

    Ridge regression fits corrections to the run rate, so small samples stay close to that baseline.
    """
    active = as_double("is_active")
    run_rate = F.col("run_rate")
    satisfaction_delta = coalesce_zero(
        F.col("satisfaction") / _TYPICAL_SATISFACTION - 1
    )
    estimates = {
        "by_last_quarter": active * F.col("previous_quarter_usd"),
        "by_run_rate": active * run_rate,
        "by_plan": active * F.col("plan"),
        "by_open_deals": F.col("open"),
        "by_mood": active * run_rate * satisfaction_delta,
        "by_dormant_rate": (1 - active) * run_rate,
    }
    features = list(estimates.values())
    residual = F.col("actual_usd") - estimates["by_run_rate"]
    # Large accounts have higher variance; down-weight them so one reseller cannot dominate the fit.
    weight = 1 / F.greatest(F.abs(run_rate), F.abs("plan"), F.lit(1_000.0))
    cross_products = (
        F.array(*(total(weight * left * right) for right in [*features, residual]))
        for left in features
    )
    n_examples, *sums = examples.agg(F.count("*"), *cross_products).first()
    gram = np.array(sums)[:, :-1]
    rhs = np.array(sums)[:, -1]
    ridge = np.diag(gram.diagonal() * _PRIOR_EXAMPLES / max(n_examples, 1) + 1)
    coefs = np.linalg.solve(gram + ridge, rhs)
    corrections = (feature * repeatable(coef) for feature, coef in zip(features, coefs))
    return sum(corrections, estimates["by_run_rate"])


def predict_account_bookings(
    contracts: DataFrame, bookings: DataFrame, snapshots: DataFrame, usage: DataFrame
) -> FitResult:
    """Predict each contract's bookings in the latest quarter from data available before it began.

    The model is trained on the same prediction task for the previous quarter.
    """
    examples = materialize(
        _build_quarter_examples(
            contracts, _monthly_account_activity(bookings, snapshots, usage)
        )
    )
    prediction = clamp_non_negative(
        _fit_ridge_blend(examples.filter(F.col("opens") < 0))
    )
    scored = examples.filter(F.col("opens") == 0).select(
        "account_id",
        "previous_quarter_usd",
        "actual_usd",
        prediction.alias("predicted_usd"),
    )
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted_usd") - F.col("actual_usd"))).alias(
            "model_mae_usd"
        ),
        F.avg(F.abs(F.col("previous_quarter_usd") - F.col("actual_usd"))).alias(
            "baseline_mae_usd"
        ),
    )
    return FitResult(scored, metrics.first().asDict())
