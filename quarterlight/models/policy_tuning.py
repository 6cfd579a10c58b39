"""Tune the risk score's weights and thresholds on historical deal and renewal losses."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.literals import struct_array_literal
from quarterlight.models.fitting import FitResult, fit_logistic
from quarterlight.models.ranking import ScoreHistogram
from quarterlight.operators.frames import union_all
from quarterlight.operators.opportunities import deduplicate_snapshots
from quarterlight.operators.periods import latest_quarter_start, with_adjacent_snapshots
from quarterlight.operators.risk import risk_score, risk_signals
from quarterlight.operators.risk_history import risk_input_history
from quarterlight.policy import DEFAULT_POLICY, Policy
from quarterlight.sources.workspace import materialize

_SCORE_KEY = ["snapshot_date", "account_id", "region_code"]


class _TunedParameter(NamedTuple):
    parameter: str
    current_value: float
    tuned_value: float


def _is_latest_snapshot_as_of(date_col: str) -> Column:
    """Check whether the row's snapshot is the latest one on or before ``date_col``."""
    before_next = F.col("next_snapshot").isNull() | (
        F.col(date_col) < F.col("next_snapshot")
    )
    return (F.col(date_col) >= F.col("snapshot_date")) & before_next


def _build_labelled_examples(
    contracts: DataFrame,
    snapshots: DataFrame,
    usage: DataFrame,
    renewal_outcomes: DataFrame,
    deal_outcomes: DataFrame,
) -> DataFrame:
    """Label each snapshot's scored accounts that have an outcome before the next snapshot.

    An example is ``lost`` if most of its outcomes were losses. It counts once regardless of its
    number of deals, so a reseller with thousands of them cannot dominate the fitted weights.
    """
    signals = risk_signals()
    holdout_start = latest_quarter_start(snapshots, "snapshot_date")
    history = risk_input_history(snapshots, usage)
    deduplicated = deduplicate_snapshots(snapshots, through="region_code")
    deals = (
        with_adjacent_snapshots(deduplicated, history)
        .join(deal_outcomes.filter(F.col("won").isin(0, 1)), "opportunity_id")
        .filter(_is_latest_snapshot_as_of("closed_date"))
        .select(*_SCORE_KEY, (1 - F.col("won")).alias("loss"))
    )
    renewals = (
        with_adjacent_snapshots(history.select(*_SCORE_KEY), history)
        .join(
            contracts.select("account_id", "region_code"), ["account_id", "region_code"]
        )
        .join(renewal_outcomes.filter(F.col("churned").isin(0, 1)), "account_id")
        .filter(_is_latest_snapshot_as_of("decision_date"))
        .select(*_SCORE_KEY, F.col("churned").alias("loss"))
    )
    return (
        union_all([deals, renewals])
        .groupBy(*_SCORE_KEY)
        .agg((F.avg("loss") > 0.5).cast("int").alias("lost"))
        .join(history.withColumns(signals), _SCORE_KEY)
        .withColumn("held_out", F.col("snapshot_date") >= holdout_start)
        .dropna(subset=list(signals))
    )


def _fit_weights(train_df: DataFrame, policy: Policy) -> Policy:
    """Fit weights proportional to each signal's effect on losses, preserving the total weight."""
    names = list(risk_signals())
    model = fit_logistic(train_df, "lost", names, rising=True)
    effects = {
        name: model.weights[name] / scale.deviation
        for name, scale in model.scales.items()
    }
    if sum(effects.values()) <= 0:
        return policy
    multiplier = sum(getattr(policy, name) for name in names) / sum(effects.values())
    return replace(
        policy, **{name: round(effects.get(name, 0) * multiplier, 2) for name in names}
    )


def _score_histogram(examples: DataFrame, policy: Policy) -> ScoreHistogram:
    return ScoreHistogram.of(examples, "lost", risk_score(policy))


def _fit_thresholds(train_df: DataFrame, policy: Policy) -> Policy:
    """Fit the recovery threshold, then the escalation threshold on scores at or above it."""
    histogram = _score_histogram(train_df, policy)
    recover_from = histogram.best_cut()
    if recover_from is None:
        return policy
    escalate_from = histogram.from_score(recover_from).best_cut() or recover_from
    return replace(policy, recover_from=recover_from, escalate_from=escalate_from)


def tune_risk_policy(
    contracts: DataFrame,
    snapshots: DataFrame,
    usage: DataFrame,
    renewal_outcomes: DataFrame,
    deal_outcomes: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> FitResult:
    """Return one row per tuned ``Policy`` field with its current and tuned values.

    Snapshots from the latest quarter are held out. Every row includes both policies' holdout
    metrics: the AUC and the loss rate among escalated accounts.
    """
    examples = materialize(
        _build_labelled_examples(
            contracts, snapshots, usage, renewal_outcomes, deal_outcomes
        )
    )
    train_df = examples.filter("NOT held_out")
    test_df = examples.filter("held_out")
    tuned_policy = _fit_thresholds(train_df, _fit_weights(train_df, policy))
    candidates = {"current": policy, "tuned": tuned_policy}
    report = {
        f"{name}_auc": _score_histogram(test_df, candidate).area_under_curve()
        for name, candidate in candidates.items()
    }
    parameters = [
        _TunedParameter(
            name,
            *(float(getattr(candidate, name)) for candidate in candidates.values()),
        )
        for name in (*risk_signals(), "recover_from", "escalate_from")
    ]
    metrics = test_df.agg(
        F.count("*").alias("held_out_rows"),
        *(F.lit(auc).cast("double").alias(name) for name, auc in report.items()),
        *(
            F.avg(
                F.when(risk_score(candidate) >= candidate.escalate_from, F.col("lost"))
            ).alias(f"{name}_escalated_loss_rate")
            for name, candidate in candidates.items()
        ),
    )
    return FitResult(
        metrics.select(F.inline(struct_array_literal(parameters)), "*"), report
    )
