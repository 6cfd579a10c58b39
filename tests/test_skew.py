"""Tests that skew handling matches plain windows and joins and spreads hot keys over partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quarterlight.operators.ordering import (
    GroupOrder,
    apply_ordered_by_group,
    apply_ordered_in_slices,
)
from quarterlight.operators.skew import (
    apply_by_group_size,
    find_hot_keys,
    salted_left_join,
)
from quarterlight.operators.suppression import suppress_repeats
from quarterlight.session import session_settings
from quarterlight.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.measuring import rows_out_of

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_rows(spark):
    """Build a DataFrame where key 0 has 90% of the rows and every other key has two rows."""
    key = F.when(F.col("id") < 1800, 0).otherwise(F.floor(F.col("id") / 2))
    return spark.range(2000, numPartitions=32).select(
        key.alias("key"), F.hash("id").alias("at")
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def neighbours_and_sums(rows, ordered):
    with_previous = ordered.previous(rows, "at", "before")
    # The filter empties entire slices, so the next row can be several slices away.
    filtered_df = with_previous.filter(F.abs("at") > 2**30)
    with_sums = ordered.running_sums(filtered_df, rank=F.lit(1), so_far=F.col("at"))
    return ordered.following(with_sums, "at", "after")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_plain_window(spark, keys):
    df = skewed_rows(spark)
    expected_df = neighbours_and_sums(df, GroupOrder(keys, ["at"]))
    actual_df = apply_ordered_in_slices(df, keys, ["at"], neighbours_and_sums)
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


def test_hot_group_is_ordered_across_multiple_partitions(spark):
    df = skewed_rows(spark)
    expected_df = neighbours_and_sums(df, GroupOrder(["key"], ["at"]))
    actual_df = materialize(
        apply_ordered_by_group(df, ["key"], ["at"], neighbours_and_sums, sized_by=df)
    )
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert max_partition_size(actual_df) < 0.6 * actual_df.count()


def test_only_frequent_keys_are_hot(spark):
    df = skewed_rows(spark)
    assert df.filter(find_hot_keys(df, ["key"])).count() == 1800
    assert find_hot_keys(df.filter("key > 0"), ["key"]) is None


def test_detects_every_key_larger_than_average_partition(spark, monkeypatch):
    monkeypatch.setattr("quarterlight.operators.skew._LEAST_ROOM", 2)
    key = F.when(F.col("id") < 6_000, F.col("id") % 6).otherwise(
        F.floor(F.col("id") / 10)
    )
    df = spark.range(6_500).select(key.alias("key"))
    hot_keys = {
        key for (key,) in df.filter(find_hot_keys(df, ["key"])).distinct().collect()
    }
    assert set(range(6)) < hot_keys and len(hot_keys) == 8


@pytest.mark.parametrize(("rows_per_key", "gathered_keys"), [(20, 3), (500, 0)])
def test_groups_beyond_hot_key_limit_use_one_task_only_if_small_enough(
    spark, monkeypatch, rows_per_key, gathered_keys
):
    monkeypatch.setattr("quarterlight.operators.skew._most_hot_keys", lambda session: 2)
    routed_df = apply_by_group_size(
        spark.range(5 * rows_per_key).select(
            F.floor(F.col("id") / rows_per_key).alias("key")
        ),
        ["key"],
        in_one_task=lambda rows: rows.withColumn("gathered", F.lit(True)),
        across_tasks=lambda rows: rows.withColumn("gathered", F.lit(False)),
    )
    assert routed_df.count() == 5 * rows_per_key
    assert routed_df.filter("gathered").distinct().count() == gathered_keys


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    fact_df = skewed_rows(spark).drop("at")
    lookup_df = spark.range(0, 1000, 3).select(
        F.col("id").alias("key"), F.hash("id").alias("value")
    )
    joined_df = materialize(salted_left_join(fact_df, lookup_df, "key"))
    assert_same_rows(
        joined_df.collect(), fact_df.join(lookup_df, "key", "left").collect()
    )
    assert max_partition_size(joined_df) < 800


def test_hot_key_suppression_matches_sequential_reference(spark):
    rng = random.Random(5)
    cooldown = timedelta(hours=2)
    alerts = sorted(
        (
            datetime(2026, 1, 1) + timedelta(minutes=10 * rng.randrange(700)),
            envelope_id,
            rng.choice(["flood", "flood", "stream", f"trickle{rng.randrange(80)}"]),
        )
        for envelope_id in range(900)
    )
    expected, last_notified = [], {}
    for sent_at, envelope_id, account in alerts:
        if account in last_notified and sent_at < last_notified[account][4] + cooldown:
            last_notified[account][5] += 1
        else:
            last_notified[account] = [envelope_id, 1, account, "HIGH", sent_at, 0]
            expected.append(last_notified[account])
    schema = "sent_at timestamp_ntz, envelope_id long, account_id string"
    df = spark.createDataFrame(alerts, schema)
    df = materialize(df.withColumns({"alert_no": F.lit(1), "severity": F.lit("HIGH")}))
    assert_same_rows(suppress_repeats(df, cooldown).collect(), expected)


def test_hot_key_suppression_does_not_broadcast_alert_chain(spark):
    alerts = [
        (hour, 1, "flood", "HIGH", datetime(2026, 1, 1, hour)) for hour in range(24)
    ]
    schema = "envelope_id long, alert_no int, account_id string, severity string, sent_at timestamp_ntz"
    df = materialize(spark.createDataFrame(alerts, schema))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        with rows_out_of(spark, "BroadcastExchange") as broadcast_row_counts:
            notified = suppress_repeats(df, timedelta(hours=10)).collect()
    assert_same_rows(notified, [(*alerts[0], 9), (*alerts[10], 9), (*alerts[20], 3)])
    # Spark may choose a broadcast only for the join against the one-row-per-slice summary.
    assert len(broadcast_row_counts) <= 1
