"""Predict which accounts will churn at their next renewal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import quarter_start
from quarterlight.functions.numbers import as_double, mean, safe_divide
from quarterlight.functions.text import first_matching_label
from quarterlight.models.fitting import FitResult, clamp, fit_logistic
from quarterlight.models.ranking import ScoreHistogram
from quarterlight.operators.frames import union_all
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import materialize

# Feature windows, in days before the as-of date: the full lookback and its most recent part.
_LOOKBACK_DAYS = 112
_RECENT_DAYS = 28

_EXAMPLE_COLUMNS = ("account_id", "row_role", "as_of_date", "churned")


def _build_examples(
    outcomes: DataFrame, contracts: DataFrame, last_usage_date: Column
) -> DataFrame:
    """Build train and test rows from renewal decisions, plus an unlabelled row per contract."""
    is_train = F.col("decision_date") < quarter_start(last_usage_date)
    labelled = outcomes.select(
        "account_id",
        first_matching_label((is_train, "train"), otherwise="test").alias("row_role"),
        F.col("decision_date").alias("as_of_date"),
        "churned",
    )
    current = contracts.select(
        "account_id",
        F.lit("current").alias("row_role"),
        F.date_add(last_usage_date, 1).alias("as_of_date"),
    )
    return union_all([labelled, current])


def _activity(
    usage: DataFrame, bookings: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Union the usage and bookings in the lookback of any as-of date from ``start`` to ``end``."""
    bounds = F.date_sub(start, _LOOKBACK_DAYS), F.date_sub(end, 1)
    usage_events = usage.filter(F.col("usage_date").between(*bounds)).withColumnRenamed(
        "usage_date", "day"
    )
    booking_events = bookings.filter(F.col("booking_date").between(*bounds)).select(
        "account_id",
        F.col("booking_date").alias("day"),
        "booking_amount_usd",
        "target_amount_usd",
    )
    usage_events = usage_events.drop("loaded_at")
    return union_all(
        [
            usage_events.withColumn("reading", F.lit(1)),
            booking_events.withColumn("order", F.lit(1)),
        ]
    )


def _activity_features(age_days: Column) -> dict[str, Column]:
    """Return feature aggregates over activity dated ``age_days`` before the as-of date."""
    is_recent = age_days <= _RECENT_DAYS

    def log_mean_users(condition: Column) -> Column:
        return F.log1p(F.abs(mean(F.when(condition, F.col("active_users")))))

    attainment = safe_divide(F.sum("booking_amount_usd"), F.sum("target_amount_usd"))
    return {
        "user_trend": log_mean_users(is_recent) - log_mean_users(~is_recent),
        "recent_satisfaction": mean(F.when(is_recent, F.col("satisfaction_score"))),
        "mean_satisfaction": mean("satisfaction_score"),
        "tickets_per_user": safe_divide(
            F.sum("support_tickets"), F.sum("active_users")
        ),
        "sessions_per_user": safe_divide(
            F.sum("weekly_sessions"), F.sum("active_users")
        ),
        "gone_quiet": F.count(F.when(is_recent, F.col("reading"))) == 0,
        "log_orders": F.log1p(F.count("order")),
        "attainment": clamp(attainment, 0, 3),
    }


def _contract_features() -> dict[str, Column]:
    return {
        "is_enterprise": F.col("segment") == "enterprise",
        "is_mid_market": F.col("segment") == "mid-market",
        "log_contract": F.log1p(F.abs(as_double("contract_value_usd"))),
    }


def predict_renewal_churn(
    outcomes: DataFrame, contracts: DataFrame, usage: DataFrame, bookings: DataFrame
) -> FitResult:
    """Predict a churn probability for every past renewal decision and current contract.

    Decisions before the latest usage quarter form the training set; the rest form the test set.
    To prevent target leakage, features exclude the renewal date and anything dated on or after
    the decision.
    """
    dates = (
        *usage.agg(F.max("usage_date")).first(),
        *outcomes.agg(F.min("decision_date"), F.max("decision_date")).first(),
    )
    last_usage_date, *decision_range = (F.lit(day).cast("date") for day in dates)
    examples = _build_examples(outcomes, contracts, last_usage_date)
    scoring_date = F.date_add(last_usage_date, 1)

    # Current contracts share one as-of date, so their activity is aggregated without a join.
    current_activity = _activity(
        usage, bookings, scoring_date, scoring_date
    ).withColumns({"row_role": F.lit("current"), "as_of_date": scoring_date})
    decisions = examples.filter(F.col("row_role") != "current").drop("churned")
    past_activity = salted_left_join(
        _activity(usage, bookings, *decision_range), decisions, "account_id"
    )
    age_days = F.datediff("as_of_date", "day")
    activity_features = _activity_features(age_days)
    contract_features = _contract_features()
    account_activity = (
        union_all([past_activity, current_activity])
        .filter(age_days.between(1, _LOOKBACK_DAYS))
        .groupBy("account_id", "row_role")
        .agg(*(expr.alias(name) for name, expr in activity_features.items()))
    )
    dataset = materialize(
        examples.join(contracts.withColumns(contract_features), "account_id", "left")
        .join(account_activity, ["account_id", "row_role"], "left")
        .fillna({"gone_quiet": True, "log_orders": 0})
        .select(*_EXAMPLE_COLUMNS, *activity_features, *contract_features)
    )
    train_df = dataset.filter(
        (F.col("row_role") == "train") & F.col("churned").isin(0, 1)
    )
    model = fit_logistic(train_df, "churned", [*activity_features, *contract_features])
    scored = dataset.select(
        *_EXAMPLE_COLUMNS, model.probability().alias("churn_probability")
    )
    test_df = scored.filter(F.col("row_role") == "test")
    histogram = ScoreHistogram.of(test_df, "churned", F.col("churn_probability"))
    return FitResult(scored, {"held_out_auc": histogram.area_under_curve()})
