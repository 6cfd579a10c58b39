"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

import json
import math
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from quarterlight import DEFAULT_POLICY
from quarterlight.plans import models, risk
from quarterlight.plans.opportunities_sql import DEDUPLICATED_SNAPSHOTS
from quarterlight.plans.risk_sql import CONSECUTIVE_SNAPSHOT_DATES
from tests.building import (
    BOUNDARY_TABLES,
    collect_by_key,
    columns,
    read_tables,
    reading,
)
from tests.comparing import assert_same_rows, sql_rows

CUTOFF_DATE = date(2026, 1, 1)

# Reference SQL for each job's non-prediction columns.
KNOWN_COLUMNS = {
    models.predict_opportunity_wins: f"""
        SELECT snapshot_date, opportunity_id, won
        FROM ({DEDUPLICATED_SNAPSHOTS}) LEFT JOIN opportunity_outcomes USING (opportunity_id)
        WHERE snapshot_date >= '{CUTOFF_DATE}'
    """,
    models.predict_close_slippage: f"""
        WITH settled AS ({DEDUPLICATED_SNAPSHOTS})
        SELECT a.snapshot_date, a.opportunity_id,
               (b.expected_close_date > a.expected_close_date)::INT
        FROM settled a LEFT JOIN ({CONSECUTIVE_SNAPSHOT_DATES}) ON a.snapshot_date = from_date
        LEFT JOIN settled b ON b.snapshot_date = to_date AND b.opportunity_id = a.opportunity_id
        QUALIFY dense_rank() OVER (ORDER BY a.snapshot_date DESC) <= 2
    """,
    models.predict_renewal_churn: f"""
        SELECT account_id, if(decision_date < '{CUTOFF_DATE}', 'train', 'test'), decision_date, churned
        FROM renewal_outcomes
        UNION ALL
        SELECT account_id, 'current', (SELECT max(usage_date) + 1 FROM product_usage), NULL
        FROM customer_contracts
    """,
    models.predict_account_bookings: f"""
        SELECT account_id,
               coalesce(sum(booking_amount_usd) FILTER (quarters_back = 1), 0)::DOUBLE,
               coalesce(sum(booking_amount_usd) FILTER (quarters_back = 0), 0)::DOUBLE
        FROM customer_contracts LEFT JOIN (
            SELECT *, date_diff('quarter', booking_date, DATE '{CUTOFF_DATE}') AS quarters_back
            FROM daily_bookings
        ) USING (account_id)
        GROUP BY ALL
    """,
    models.cluster_account_health: """
        SELECT account_id, sum(weekly_sessions) / sum(active_users),
               sum(support_tickets) / sum(active_users), avg(satisfaction_score)
        FROM product_usage
        WHERE active_users > 0 AND weekly_sessions + support_tickets + satisfaction_score NOT NULL
        GROUP BY ALL
    """,
}


def pairwise_auc(rows):
    """Compute AUC over all positive/negative pairs. Each row must end with (label, score)."""
    positive, negative = (
        np.array([row[-1] for row in rows if row[-2] == y]) for y in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def read_report(output_dir):
    (file,) = Path(output_dir).glob("model_reports/*/v000001/part-*")
    return json.loads(file.read_text())


def edit_and_reverse_tables(data_dir, **edits):
    """Read the tables, apply each table's edit function to its rows, and reverse the row order."""
    tables = read_tables(data_dir)
    for table, edit in edits.items():
        tables[table] = [row | (edit(row) or {}) for row in tables[table]]
    return {table: rows[::-1] for table, rows in tables.items()}


@pytest.mark.parametrize("data", ["awkward", "unlabelled", "empty"])
@pytest.mark.parametrize("job", KNOWN_COLUMNS)
def test_every_row_gets_a_prediction(
    spark, data_of, awkward_data, empty_data, job, data
):
    data_dirs = {"awkward": awkward_data, "empty": empty_data}
    data_dir = data_dirs.get(data) or data_of(**BOUNDARY_TABLES)
    rows = job(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], sql_rows(data_dir, KNOWN_COLUMNS[job]))
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


def test_win_model_beats_baselines_without_label_leakage(
    spark, medium_data, data_of, out
):
    rows = models.predict_opportunity_wins(spark, medium_data, output_dir=out).collect()
    assert all(0 < row.win_probability < 1 for row in rows)
    brier = np.mean(
        [(row.win_probability - row.won) ** 2 for row in rows if row.won is not None]
    )
    win_rate_sql = (
        f"SELECT avg(won) FROM opportunity_outcomes WHERE closed_date < '{CUTOFF_DATE}'"
    )
    baselines_sql = f"""
        SELECT avg((coalesce(commit_probability, 0.5) - won) ^ 2),
               avg((({win_rate_sql}) - won) ^ 2)
        FROM ({DEDUPLICATED_SNAPSHOTS}) JOIN opportunity_outcomes USING (opportunity_id)
        WHERE snapshot_date >= '{CUTOFF_DATE}'
    """
    ((seller_brier, win_rate_brier),) = sql_rows(medium_data, baselines_sql)
    assert brier < min(seller_brier, win_rate_brier)
    assert list(read_report(out).values())[1:] == pytest.approx(
        [brier, seller_brier, win_rate_brier]
    )

    tables = edit_and_reverse_tables(
        medium_data,
        opportunity_outcomes=lambda row: row["closed_date"] >= CUTOFF_DATE
        and {"won": 1},
    )
    rerun_df = models.predict_opportunity_wins(spark, data_of(**tables, files=3)).drop(
        "won"
    )
    assert_same_rows(rerun_df.collect(), [(*row[:2], row[3]) for row in rows])


def test_slippage_model_meets_min_auc_without_leakage(spark, medium_data, data_of, out):
    rows = models.predict_close_slippage(spark, medium_data, output_dir=out).collect()
    assert pairwise_auc(rows) >= 0.63
    assert read_report(out)["held_out_auc"] == pytest.approx(
        pairwise_auc(rows), abs=1e-3
    )

    last_date = max(row.snapshot_date for row in rows)
    overrides = {
        "expected_close_date": last_date + timedelta(days=400),
        "slippage_risk": "high",
    }
    tables = edit_and_reverse_tables(
        medium_data,
        opportunity_snapshots=lambda row: row["snapshot_date"] == last_date
        and overrides,
    )
    rerun_rows = models.predict_close_slippage(
        spark, data_of(**tables, files=3)
    ).collect()
    before, after = (
        [(*r[:2], r[3]) for r in run if r[0] < last_date] for run in (rows, rerun_rows)
    )
    assert_same_rows(after, before)


def test_churn_model_meets_min_auc_without_leakage(spark, medium_data, data_of, out):
    rows = models.predict_renewal_churn(spark, medium_data, output_dir=out).collect()
    auc = pairwise_auc([row for row in rows if row.row_role == "test"])
    assert auc >= 0.7
    assert read_report(out)["held_out_auc"] == pytest.approx(auc, abs=1e-3)

    decision_dates = {
        row.account_id: row.as_of_date for row in rows if row.row_role != "current"
    }

    def override_since_decision(date_col, **values):
        return (
            lambda row: row[date_col] >= decision_dates.get(row["account_id"], date.max)
            and values
        )

    tables = edit_and_reverse_tables(
        medium_data,
        renewal_outcomes=lambda row: row["decision_date"] >= CUTOFF_DATE
        and {"churned": 1},
        customer_contracts=lambda row: {"renewal_date": None},
        product_usage=override_since_decision(
            "usage_date", satisfaction_score=1, active_users=1
        ),
        daily_bookings=override_since_decision("booking_date", booking_amount_usd=0),
    )
    rerun_rows = models.predict_renewal_churn(
        spark, data_of(**tables, files=3)
    ).collect()
    before, after = (
        [(*r[:2], r[4]) for r in run if r[1] != "current"] for run in (rows, rerun_rows)
    )
    assert_same_rows(after, before)


def test_bookings_model_beats_prior_quarter_without_leakage(
    spark, medium_data, data_of, out
):
    rows = models.predict_account_bookings(spark, medium_data, output_dir=out).collect()
    previous, actual, predicted = np.array([row[1:] for row in rows]).T
    errors = [np.abs(forecast - actual).mean() for forecast in (predicted, previous)]
    assert errors[0] < errors[1]
    assert list(read_report(out).values()) == pytest.approx(errors)

    def override_since_cutoff(date_col, **values):
        return lambda row: row[date_col] >= CUTOFF_DATE and values

    tables = edit_and_reverse_tables(
        medium_data,
        customer_contracts=lambda row: {"renewal_date": None},
        daily_bookings=override_since_cutoff(
            "booking_date", booking_amount_usd=1, target_amount_usd=1
        ),
        opportunity_snapshots=override_since_cutoff(
            "snapshot_date", weighted_pipeline_usd=1
        ),
        product_usage=override_since_cutoff(
            "usage_date", satisfaction_score=1, active_users=1
        ),
    )
    rerun_df = models.predict_account_bookings(spark, data_of(**tables, files=3))
    assert_same_rows(
        columns(rerun_df, "account_id", "predicted_usd"), [(r[0], r[3]) for r in rows]
    )


def test_clusters_are_compact_and_deterministic(spark, medium_data, data_of, out):
    rows = models.cluster_account_health(spark, medium_data, output_dir=out).collect()
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows]) - 1
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.4 * (scaled**2).sum()
    assert read_report(out)["cluster_1_accounts"] == np.sum(labels == 0)

    rerun_df = models.cluster_account_health(
        spark, data_of(**edit_and_reverse_tables(medium_data), files=3)
    )
    assert_same_rows(rerun_df.collect(), rows)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, data_of):
    usage = [reading(account=f"A{n}", satisfaction=60 + 10 * (n % 2)) for n in range(4)]
    clusters = models.cluster_account_health(spark, data_of(product_usage=usage))
    assert set(columns(clusters, "avg_satisfaction", "cluster_no")) == {
        (60, 1),
        (70, 2),
    }


def test_outliers_do_not_cause_empty_clusters(spark, data_of):
    usage = [
        reading(account=f"A{n}", tickets=n, weekly_sessions=n * 37 % 100)
        for n in range(100)
    ]
    usage += [
        reading(account=f"X{n}", tickets=n, weekly_sessions=n) for n in (10**6, 10**9)
    ]
    clusters = models.cluster_account_health(spark, data_of(product_usage=usage))
    assert set(columns(clusters, "cluster_no")) == {(n,) for n in range(1, 6)}


def test_tuned_policy_is_valid_and_improves_holdout_auc(spark, medium_data):
    settings = collect_by_key(models.tune_risk_policy(spark, medium_data), "parameter")
    tuned = replace(
        DEFAULT_POLICY, **{name: row.tuned_value for name, row in settings.items()}
    )
    weights = [
        row.tuned_value for name, row in settings.items() if name.endswith("_weight")
    ]
    assert (
        len(weights) == 4
        and min(weights) >= 0
        and sum(weights) == pytest.approx(100, abs=0.05)
    )
    assert tuned.recover_from < tuned.escalate_from
    metrics = settings["escalate_from"]
    assert metrics.tuned_auc > metrics.current_auc
    assert metrics.tuned_escalated_loss_rate > metrics.current_escalated_loss_rate
    scores = risk.account_risk_scores(spark, medium_data, policy=tuned)
    assert scores.select("recommended_action").distinct().count() == 3


def test_tuning_without_outcomes_keeps_default_policy(spark, data_of):
    settings = models.tune_risk_policy(spark, data_of(**BOUNDARY_TABLES)).collect()
    assert [row.tuned_value for row in settings] == [40, 12, 18, 30, 44, 62]


def test_tuning_handles_edge_case_rows(spark, awkward_data, as_if_large):
    settings = models.tune_risk_policy(spark, awkward_data).collect()
    assert len(settings) == 6 and all(
        math.isfinite(row.tuned_value) for row in settings
    )
