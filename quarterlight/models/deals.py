"""Predict whether open opportunities will be won and whether their close dates will slip.

Features come from each row and its opportunity's earlier snapshots. They are deliberately
discretized so that any number of rows aggregates to a bounded number of distinct training examples.
"""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, coalesce_false, safe_divide
from quarterlight.models.fitting import FitResult, clamp, fit_logistic
from quarterlight.models.ranking import ScoreHistogram
from quarterlight.operators.opportunities import (
    next_snapshot_value,
    deduplicate_snapshots,
    opportunity_window,
)
from quarterlight.operators.periods import (
    distinct_dates,
    latest_quarter_start,
    with_adjacent_snapshots,
)
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import materialize

_ROW_KEY = ("snapshot_date", "opportunity_id")


def _quantize(value: Column, steps_per_unit: float) -> Column:
    return F.rint(value * steps_per_unit) / steps_per_unit


def _slippage_features() -> dict[str, Column]:
    """Return features shared by both models: reported slippage risk and close date push count."""
    slippage = F.lower(F.trim("slippage_risk"))
    close_date = F.col("expected_close_date")
    is_pushed = coalesce_false(
        close_date > F.lag(close_date).over(opportunity_window())
    )
    return {
        "medium_slippage": slippage == "medium",
        "high_slippage": slippage == "high",
        "high_slippage_share": _quantize(
            F.avg(as_double(slippage == "high")).over(opportunity_window()), 4
        ),
        "pushes": F.least(
            F.sum(is_pushed.cast("int")).over(opportunity_window()), F.lit(5)
        ),
    }


def _progress_features() -> dict[str, Column]:
    """Return features for the seller-reported commit probability and sales stage."""
    stage = F.lower(F.trim("stage_name"))
    return {
        "odds": _quantize(clamp(as_double("commit_probability"), 0, 1), 20),
        "in_discovery": stage == "discover",
        "in_proposal": stage == "proposal",
        "in_commit": stage == "commit",
    }


def _timing_features() -> dict[str, Column]:
    """Return features for an opportunity's age and time to its expected close date."""
    days_to_close = F.datediff("expected_close_date", "snapshot_date")
    return {
        "snapshots_seen": F.least(F.row_number().over(opportunity_window()), F.lit(6)),
        "months_to_close": clamp(F.ceil(days_to_close / 30), -1, 6),
        "overdue": days_to_close < 0,
        "due_soon": days_to_close <= 30,
        "parked": days_to_close > 365,
    }


def predict_opportunity_wins(
    snapshots: DataFrame, outcomes: DataFrame, contracts: DataFrame
) -> FitResult:
    """Predict win probabilities for the latest quarter, training on deals closed before it."""
    account_features = {
        "is_enterprise": F.col("segment") == "enterprise",
        "contract_digits": F.ceil(F.log10("contract_value_usd")),
    }
    deal_features = _slippage_features() | _progress_features()
    feature_cols = [*deal_features, *account_features]
    accounts = contracts.withColumns(account_features).select(
        "account_id", *account_features
    )
    deals = (
        deduplicate_snapshots(snapshots)
        .withColumns(deal_features)
        .join(outcomes, "opportunity_id", "left")
        .select(
            *_ROW_KEY,
            "account_id",
            "commit_probability",
            "won",
            "closed_date",
            *deal_features,
        )
    )
    cutoff = latest_quarter_start(snapshots, "snapshot_date")
    closed_date = F.col("closed_date")
    has_label = F.col("won").isin(0, 1)
    dataset = materialize(
        salted_left_join(deals, accounts, "account_id", sized_by=snapshots)
        .withColumn(
            "is_example",
            has_label
            & (closed_date < cutoff)
            & (F.col("snapshot_date") <= closed_date),
        )
        .withColumn("is_current", F.col("snapshot_date") >= cutoff)
        .drop("account_id", "closed_date")
    )
    model = fit_logistic(dataset.filter("is_example"), "won", feature_cols)
    scored = dataset.filter("is_current").withColumn(
        "win_probability", model.probability()
    )

    win_rate = (
        outcomes.filter(has_label & (closed_date < cutoff)).agg(F.avg("won")).scalar()
    )
    predictions = {
        "model_squared_error": F.col("win_probability"),
        "seller_squared_error": F.coalesce(as_double("commit_probability"), F.lit(0.5)),
        "win_rate_squared_error": F.col("win_rate"),
    }
    test_df = scored.filter(has_label).withColumn("win_rate", win_rate)
    metrics = test_df.agg(
        F.count("*").alias("held_out_rows"),
        *(
            F.avg((pred - F.col("won")) ** 2).alias(name)
            for name, pred in predictions.items()
        ),
    )
    return FitResult(
        scored.select(*_ROW_KEY, "won", "win_probability"), metrics.first().asDict()
    )


def predict_close_slippage(snapshots: DataFrame) -> FitResult:
    """Predict the probability that a deal's close date moves later in the next snapshot.

    The last two snapshots are held out from training and scored. The earlier of the two is used
    for evaluation.
    """
    features = _slippage_features() | _timing_features()
    close_date = F.col("expected_close_date")
    holdout_start = distinct_dates(snapshots, "snapshot_date").select(
        F.coalesce(F.try_element_at("dates", F.lit(-2)), F.get("dates", 0))
    )
    dataset = materialize(
        with_adjacent_snapshots(deduplicate_snapshots(snapshots), snapshots)
        .withColumns(
            {
                **features,
                "slipped": (next_snapshot_value(close_date) > close_date).cast("int"),
            }
        )
        .select(*_ROW_KEY, "slipped", *features)
        .withColumn("held_out", F.col("snapshot_date") >= holdout_start.scalar())
    )
    train_df = dataset.filter("NOT held_out AND slipped IS NOT NULL")
    model = fit_logistic(train_df, "slipped", list(features))
    scored = dataset.filter("held_out").select(
        *_ROW_KEY, "slipped", model.probability().alias("slip_probability")
    )
    histogram = ScoreHistogram.of(scored, "slipped", F.col("slip_probability"))
    return FitResult(scored, {"held_out_auc": histogram.area_under_curve()})


def calibrate_commit_probability(
    snapshots: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Calibrate commit probabilities against observed win rates using isotonic regression.

    Probabilities have three decimals, so the curve is fitted to at most 1001 weighted points.
    """
    labelled_outcomes = outcomes.filter(F.col("won").isin(0, 1))
    win_counts = materialize(
        deduplicate_snapshots(snapshots, through="commit_probability")
        .filter(F.col("commit_probability").between(0, 1))
        .join(labelled_outcomes, "opportunity_id")
        .filter(F.col("closed_date") >= F.col("snapshot_date"))
        .groupBy("commit_probability")
        .agg(F.count("*").alias("examples"), F.sum("won").alias("wins"))
    )
    win_rates = win_counts.withColumns(
        {
            "features": as_double("commit_probability"),
            "label": safe_divide("wins", "examples"),
        }
    )
    if win_counts.isEmpty():
        curve = win_rates.withColumn("prediction", F.col("label"))
    else:
        curve = (
            IsotonicRegression(weightCol="examples").fit(win_rates).transform(win_rates)
        )
    return curve.select(
        *win_counts.columns, F.col("prediction").alias("calibrated_probability")
    )
