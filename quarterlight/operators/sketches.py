"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.dates import month_start
from quarterlight.functions.numbers import as_double
from quarterlight.operators.frames import union_all
from quarterlight.operators.opportunities import NO_STAGE

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters per possible heavy hitter; keeps the count error under a fifth of the share threshold.
_COUNTERS_PER_HEAVY_ACCOUNT = 15
# Per-task sketches are merged in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 512


def monthly_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of deals and accounts per region and month."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return snapshots.groupBy(
        "region_code", month_start("snapshot_date").alias("month_start")
    ).agg(
        F.count("*").alias("snapshot_rows"),
        F.hll_sketch_agg(F.xxhash64("opportunity_id"), _REGISTER_BITS).alias(
            "opportunities"
        ),
        F.hll_sketch_agg(F.xxhash64("account_id"), _REGISTER_BITS).alias("accounts"),
    )


def distinct_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct deals and accounts per region for each quarter, each year and all time."""
    year = F.year("month_start").cast("string")
    labels = F.array(
        F.concat(year, F.lit("-Q"), F.quarter("month_start")), year, F.lit("all")
    )
    return (
        sketches.withColumn("period_label", F.explode(labels))
        .groupBy("region_code", "period_label")
        .agg(
            F.sum("snapshot_rows").alias("snapshot_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("opportunities")).alias(
                "approx_opportunities"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        )
    )


def deal_size_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 deal size per snapshot, region and stage."""
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    value = F.col("weighted_pipeline_usd")
    estimates = F.percentile_approx(
        as_double(value), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(value.isNotNull())
        .fillna({"stage_name": NO_STAGE})
        .groupBy("snapshot_date", "region_code", "stage_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def heavy_accounts(feeds: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all accounts with at least ``share`` of a feed's rows.

    Accounts with less than half that share are never returned. Uses a single pass with a
    frequent-items sketch, so only sketches are shuffled.
    """
    counters = F.lit(int(_COUNTERS_PER_HEAVY_ACCOUNT / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("account_id"), counters)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), counters)
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / share))
    )
    partial_sketches = union_all(
        df.select("account_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            sketch.alias("sketch"),
        )
        for name, df in feeds.items()
    )
    return (
        partial_sketches.groupBy("table_name")
        .agg(F.sum("rows").alias("feed_rows"), merged.alias("sketch"))
        .select("*", F.inline(top_k).alias("account_id", "approx_rows"))
        .filter(F.col("approx_rows") >= F.col("feed_rows") * (0.75 * share))
        .select("table_name", "account_id", "feed_rows", "approx_rows")
    )
