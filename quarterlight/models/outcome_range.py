"""Monte Carlo simulation of each region's quarterly bookings, converting open deals at random.

A region's distinct deal values are ranked by size and grouped into geometric bins, each spanning
2% of the rank. The largest deals, which drive the variance, get a bin each, and a billion values
need fewer than a thousand bins per sign. Each bin is sampled as equal-sized deals with the same sum
and, to the nearest deal, the same sum of squares. Trials run in seeded blocks, one task per block.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import as_double, coalesce_zero, safe_divide
from quarterlight.operators.forecast import projection
from quarterlight.operators.ordering import running_sums
from quarterlight.operators.periods import latest_opportunities
from quarterlight.policy import DEFAULT_POLICY, Policy

_BIN_GROWTH = 1.02
_TRIALS_PER_BLOCK = 2_500
_REGION_COLUMNS = ["region_code", "bookings_usd", "target_usd", "expected_usd"]
_TRIALS_SCHEMA = """
    region_code string, bookings_usd double, target_usd double, expected_usd double, outcome double
"""


def _deal_bins(snapshots: DataFrame) -> DataFrame:
    """Bin open deals per region, approximating each bin as ``deals`` deals worth ``cents`` each."""
    value, deal_count = F.col("value"), F.col("count")
    histogram = (
        latest_opportunities(snapshots)
        .where(F.col("weighted_pipeline_usd") != 0)
        .groupBy("region_code", F.col("weighted_pipeline_usd").alias("value"))
        .count()
    )
    return (
        running_sums(histogram, ["region_code"], [-F.abs(value), value], rank=F.lit(1))
        .groupBy("region_code", value > 0, F.floor(F.log(_BIN_GROWTH, "rank")))
        .agg(
            F.sum(value * deal_count).alias("sum"),
            F.sum(value * value * deal_count).alias("squares"),
        )
        .withColumn(
            "deals", F.round(safe_divide(as_double("sum") ** 2, "squares")).cast("long")
        )
        .select(
            "region_code", "deals", (safe_divide("sum", "deals") * 100).alias("cents")
        )
    )


def regional_forecast_range(
    regional: DataFrame,
    snapshots: DataFrame,
    trials: int = 30_000,
    seed: int = 1,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate each regional forecast's P10, P50, P90 and probability of missing the target."""
    win_probability = policy.conversion_factor

    def simulate_block(bins: pd.DataFrame) -> pd.DataFrame:
        region = bins.iloc[0]
        block_size = min(
            _TRIALS_PER_BLOCK, trials - region["block"] * _TRIALS_PER_BLOCK
        )
        rng = np.random.default_rng([seed, region["block"]])
        outcomes = np.full(block_size, np.rint(region["bookings_usd"] * 100))
        for cents, deal_count in sorted(zip(bins["cents"], bins["deals"])):
            outcomes += cents * rng.binomial(deal_count, win_probability, block_size)
        return pd.DataFrame(
            {**region[_REGION_COLUMNS], "outcome": np.rint(outcomes) / 100}
        )

    block_ids = F.sequence(F.lit(0), F.lit(math.ceil(trials / _TRIALS_PER_BLOCK) - 1))
    quantiles = (
        F.expr(
            f"percentile_disc({level / 100}) WITHIN GROUP (ORDER BY outcome) AS p{level}_usd"
        )
        for level in (10, 50, 90)
    )
    missed_target = as_double(F.col("outcome") < F.col("target_usd"))
    return (
        regional.withColumn("expected_usd", projection(policy))
        .join(_deal_bins(snapshots), "region_code", "left")
        .select(
            *_REGION_COLUMNS,
            *(coalesce_zero(name).alias(name) for name in ("deals", "cents")),
        )
        .withColumn("block", F.explode(block_ids))
        # Fix the partition count so AQE won't coalesce these few, expensive rows into one task.
        .repartition(
            regional.sparkSession.sparkContext.defaultParallelism,
            "region_code",
            "block",
        )
        .groupBy("region_code", "block")
        .applyInPandas(simulate_block, _TRIALS_SCHEMA)
        .groupBy(*_REGION_COLUMNS)
        .agg(F.avg(missed_target).alias("miss_probability"), *quantiles)
    )
