"""Tests comparing models that have exact solutions with naive reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from quarterlight.models.ranking import ScoreHistogram
from quarterlight.plans import models
from quarterlight.plans.bookings_sql import MONTHLY_SERIES
from quarterlight.plans.opportunities_sql import (
    DEDUPLICATED_SNAPSHOTS,
    STAGE_TRANSITIONS,
)
from tests.building import booking, collect_by_key, contract, deal
from tests.comparing import assert_same_rows, sql_rows

WINS_BY_PROBABILITY = f"""
SELECT commit_probability, count(*), sum(won)
FROM ({DEDUPLICATED_SNAPSHOTS}) JOIN opportunity_outcomes USING (opportunity_id)
WHERE commit_probability BETWEEN 0 AND 1 AND won IN (0, 1) AND closed_date >= snapshot_date
GROUP BY ALL ORDER BY ALL
"""


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_seasonal_forecast_matches_numpy_least_squares(spark, data_dir):
    expected = []
    series = sql_rows(data_dir, f"{MONTHLY_SERIES} ORDER BY ALL")
    for key, rows in itertools.groupby(series, key=lambda row: row[:2]):
        totals = {row[2].year * 12 + row[2].month - 1: float(row[3]) for row in rows}
        horizon = [max(totals) + step for step in (1, 2, 3)]
        features = np.array(
            [[1, m - min(totals), m % 3 == 2] for m in [*totals, *horizon]]
        )
        coefs = np.linalg.lstsq(features[:-3], list(totals.values()))[0]
        for m, forecast in zip(horizon, features[-3:] @ coefs):
            expected.append((*key, date(m // 12, m % 12 + 1, 1), *coefs[1:], forecast))
    assert_same_rows(models.fit_seasonal_forecast(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(("first_day", "rows"), [("2026-01-01", 0), ("2025-12-31", 3)])
def test_seasonal_forecast_requires_four_months(spark, data_of, first_day, rows):
    data = data_of(daily_bookings=[booking(first_day), booking("2026-03-31")])
    assert models.fit_seasonal_forecast(spark, data).count() == rows


def test_calibration_matches_isotonic_max_min_formula(spark, data_dir):
    points = sql_rows(data_dir, WINS_BY_PROBABILITY)
    cum_counts, cum_wins = (
        np.cumsum([0, *(point[i] for point in points)]) for i in (1, 2)
    )

    def compute_isotonic_estimate(k):
        return max(
            (
                (cum_wins[k + 1 :] - cum_wins[i])
                / (cum_counts[k + 1 :] - cum_counts[i])
            ).min()
            for i in range(k + 1)
        )

    expected = [
        (*point, compute_isotonic_estimate(k)) for k, point in enumerate(points)
    ]
    assert_same_rows(
        models.calibrate_commit_probability(spark, data_dir).collect(), expected
    )


def test_commit_odds_match_markov_chain_iteration(spark, data_dir):
    counts, rates = Counter(), defaultdict(dict)
    for region, origin, destination, count, _, rate in sql_rows(
        data_dir, STAGE_TRANSITIONS
    ):
        counts[region, origin] += count
        rates[region, origin][region, destination] = rate

    def compute_commit_probs(steps):
        absorbing = {(region, "commit"): 1.0 for region, _ in counts}
        probs = absorbing
        for _ in range(steps):
            next_probs = {
                s: sum(p * probs.get(t, 0) for t, p in rates[s].items()) for s in counts
            }
            probs = next_probs | absorbing
        return probs

    three_step = compute_commit_probs(3)
    eventual = compute_commit_probs(1000)
    expected = [
        (*stage, counts[stage], three_step[stage], eventual[stage]) for stage in counts
    ]
    assert_same_rows(models.stage_commit_odds(spark, data_dir).collect(), expected)


def test_stages_in_closed_cycle_never_commit(spark, data_of):
    days = ["2026-01-25", "2026-02-25", "2026-03-25"]
    paths = {"O1": ["ping", "pong", "ping"], "O2": ["slow", "slow", "commit"]}
    rows = [
        deal(d, name, stage_name=s)
        for name, path in paths.items()
        for d, s in zip(days, path)
    ]
    data = data_of(opportunity_snapshots=rows)
    odds = collect_by_key(models.stage_commit_odds(spark, data), "stage_name")
    assert {stage: row[3:] for stage, row in odds.items()} == {
        "ping": (0, 0),
        "pong": (0, 0),
        "slow": (0.875, 1),
    }


def test_commit_odds_when_stage_count_exceeds_matrix_limit(spark, data_of):
    transitions = [(f"typo{n}", "a") for n in range(1100)]
    transitions += [
        ("a", "b"),
        ("b", "c"),
        ("c", "commit"),
        ("c", "lost"),
        ("ping", "ping"),
    ]
    rows = [
        deal(day, f"O{i}", stage_name=stage)
        for i, transition in enumerate(transitions)
        for day, stage in zip(["2026-02-25", "2026-03-25"], transition)
    ]
    odds = models.stage_commit_odds(spark, data_of(opportunity_snapshots=rows))
    expected = [("NA", f"typo{n}", 1, 0.0, 0.5) for n in range(1100)]
    expected += [
        ("NA", "a", 1, 0.5, 0.5),
        ("NA", "b", 1, 0.5, 0.5),
        ("NA", "c", 2, 0.5, 0.5),
    ]
    assert_same_rows(odds.collect(), [*expected, ("NA", "ping", 1, 0.0, 0.0)])


def test_commit_odds_converge_with_many_cyclic_stages_and_dominant_self_loop(
    spark, data_of
):
    typos = [f"typo{n}" for n in range(1001)]
    transitions = [("a", typo) for typo in typos] + [(typo, "a") for typo in typos]
    transitions += [("a", "a")] * 9_000 + [("a", "commit")] * 3 + [("a", "lost")]
    rows = [
        deal(day, f"O{i}", stage_name=stage)
        for i, transition in enumerate(transitions)
        for day, stage in zip(["2026-02-25", "2026-03-25"], transition)
    ]
    odds = models.stage_commit_odds(
        spark, data_of(opportunity_snapshots=rows)
    ).collect()
    assert [row.commit_ever for row in odds] == pytest.approx([0.75] * 1002, abs=1e-12)


def exact_outcome_distribution(values):
    """Return the range of whole-dollar totals from converted deals and their probabilities."""
    pmf = np.ones(1)
    min_total = sum(value for value in values if value < 0)
    for value in sorted(values, key=abs):
        shifted = np.pad(pmf, (abs(value), 0))
        unshifted = np.pad(pmf, (0, abs(value)))
        pmf = (
            0.08 * shifted + 0.92 * unshifted
            if value > 0
            else 0.92 * shifted + 0.08 * unshifted
        )
    return min_total + np.arange(len(pmf)), pmf


def test_forecast_range_is_within_two_percent_of_exact_distribution(spark, data_of):
    rng = random.Random(9)
    regions = {
        "none": [],
        "one": [500],
        "two_alike": [500, 501, 0],
        "refunds": [-300, -300, 200, 7],
        "copies": [3] * 2000,
        "whale": [20_000, *(rng.randrange(1, 9) for _ in range(300))],
        "many": [*range(-650, 700), *[1] * 3000],
    }
    target = {
        name: 1000 + math.floor(0.08 * sum(values)) for name, values in regions.items()
    }
    tables = {
        "daily_bookings": [
            booking(amount=1000, target=target[r], region=r) for r in regions
        ],
        "opportunity_snapshots": [
            deal(value=usd, region_code=region)
            for region, values in regions.items()
            for usd in [*values, None]
        ],
    }
    result = collect_by_key(
        models.regional_forecast_range(spark, data_of(**tables)), "region_code"
    )
    for region, values in regions.items():
        row, (converted_usd, pmf) = result[region], exact_outcome_distribution(values)
        outcomes = 1000 + converted_usd
        assert row.expected_usd == pytest.approx(outcomes @ pmf)
        miss_probability = pmf[outcomes < target[region]].sum()
        assert row.miss_probability == pytest.approx(miss_probability, abs=0.02)
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[5:]):
            assert pmf[outcomes <= estimate + 0.01].sum() >= quantile - 0.02
            assert pmf[outcomes < estimate - 0.01].sum() <= quantile + 0.02

    multi_file_result = models.regional_forecast_range(
        spark, data_of(**tables, files=3)
    )
    assert collect_by_key(multi_file_result, "region_code") == result


def test_forecast_range_matches_monte_carlo_on_large_heavy_tailed_input(spark, data_of):
    rng = np.random.default_rng(3)
    values = np.unique(np.round(1_000 * rng.pareto(1.1, 70_000) + 1, 2))[-50_000:]
    simulated = np.array(
        [
            rng.choice(values, n, replace=False).sum()
            for n in rng.binomial(50_000, 0.08, 15_000)
        ]
    )
    target = round(0.08 * values.sum())
    data = data_of(
        daily_bookings=[booking(amount=0, target=target)],
        opportunity_snapshots=[deal(value=usd) for usd in values.tolist()],
    )
    row = models.regional_forecast_range(spark, data).first()
    empirical_cdf = [np.mean(simulated < usd) for usd in (target, *row[5:])]
    assert empirical_cdf == pytest.approx(
        [row.miss_probability, 0.1, 0.5, 0.9], abs=0.02
    )


def test_score_histogram_ranks_large_scores(spark):
    df = spark.createDataFrame(
        [(0, 62.0), (0, 1_200.0), (1, 1_200.1), (1, 8.95e7)], "lost int, score double"
    )
    histogram = ScoreHistogram.of(df, "lost", df["score"])
    assert (histogram.area_under_curve(), histogram.best_cut()) == (1, 1_200.1)


def test_score_histogram_preserves_precision_and_counts_ties_as_half(spark):
    scores = [
        (0, 10_000.1),
        (1, 10_000.2),
        (0, 0.5),
        (1, 0.5),
        (0, 0.499_999),
        (1, None),
    ]
    df = spark.createDataFrame(scores, "lost int, score double")
    histogram = ScoreHistogram.of(df, "lost", df["score"])
    assert (histogram.area_under_curve(), histogram.best_cut()) == (4.5 / 6, 10_000.2)
    assert histogram.from_score(10_000.2).area_under_curve() is None


def test_small_training_set_shifts_prediction_from_run_rate(spark, data_of):
    # Each account booked twice its run rate of 300 last quarter, raising the run rate to 450.
    amounts = {"2025-07-01": 200, "2025-09-01": 100, "2025-12-01": 600, "2026-01-01": 0}
    data = data_of(
        customer_contracts=[contract(name) for name in "ABCDE"],
        daily_bookings=[
            booking(day, name, usd) for name in "ABCDE" for day, usd in amounts.items()
        ],
    )
    predictions = models.predict_account_bookings(spark, data).collect()
    assert len(predictions) == 5 and all(
        500 < row.predicted_usd < 900 for row in predictions
    )


def test_forecast_range_is_empty_without_bookings(spark, empty_data):
    assert models.regional_forecast_range(spark, empty_data).isEmpty()
