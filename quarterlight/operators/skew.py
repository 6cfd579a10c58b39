"""Skew handling: distribute a hot key's rows across tasks when they cannot be pre-aggregated.

Hot keys are detected in the input DataFrame, or in ``sized_by`` if given: an upstream table that
is cheaper to scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: the row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS_SETTING = "spark.quarterlight.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Minimum capacity of the hot key list, regardless of the partition count.
_LEAST_ROOM = 1_000
_MAX_SALTS = 1_024
_SAMPLES_PER_HOT_KEY = 100
# A single task can still process a group of up to this multiple of the hot key threshold.
_SINGLE_TASK_MARGIN = 50

Step = Callable[[DataFrame], DataFrame]


def hot_key_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold for hot keys."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _most_hot_keys(spark: SparkSession) -> int:
    """Return the hot key limit, sized so any omitted key has fewer rows than an average task."""
    return max(_LEAST_ROOM, _partitions(spark))


def _frequent_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hashes of the hottest keys to row counts estimated from a random sample."""
    threshold = hot_key_rows(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    return dict(
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys))
        .agg((F.count("*") / sample_fraction).alias("rows"))
        .filter(F.col("rows") >= threshold)
        .orderBy(F.desc("rows"))
        .take(_most_hot_keys(df.sparkSession))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with a hot key, or None if there are no hot keys.

    Triggers a Spark job over the key columns. The estimate only affects how rows are routed;
    every row is processed, and results are the same either way.
    """
    hot_key_counts = _frequent_keys(df, keys)
    return F.xxhash64(*keys).isin(*hot_key_counts) if hot_key_counts else None


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    in_one_task: Step,
    across_tasks: Step,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply the cheaper ``in_one_task`` to regular groups and ``across_tasks`` to hot groups.

    If very large groups fill the hot key list, all groups go through ``across_tasks``.
    """
    hot_key_counts = _frequent_keys(df if sized_by is None else sized_by, keys)
    if not hot_key_counts:
        return in_one_task(df)
    max_rows_per_task = _SINGLE_TASK_MARGIN * hot_key_rows(df.sparkSession)
    at_capacity = len(hot_key_counts) == _most_hot_keys(df.sparkSession)
    if at_capacity and min(hot_key_counts.values()) > max_rows_per_task:
        return across_tasks(df)
    is_hot = F.xxhash64(*keys).isin(*hot_key_counts)
    return in_one_task(df.filter(~is_hot)).unionByName(across_tasks(df.filter(is_hot)))


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition for an aggregation by ``key`` and date followed by windows over ``key``.

    Partitioning by the key alone lets both steps share one shuffle. Skewed input is returned
    unchanged, so that the aggregation reduces the hot key's rows before the window's shuffle
    moves them to one partition.
    """
    return df.repartition(key) if find_hot_keys(df, [key]) is None else df


def _salt_count(spark: SparkSession) -> int:
    return min(_MAX_SALTS, _partitions(spark))


def salt(df: DataFrame, is_hot: Column) -> Column:
    """Return a salt that distributes hot key rows, even exact duplicates, and is 0 for other rows.

    The salt depends on row values and partition ID, not row order, so it is stable across task
    retries.
    """
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
    return F.when(
        is_hot, F.pmod(row_hash, F.lit(_salt_count(df.sparkSession)))
    ).otherwise(0)


def salted_left_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Left-join possibly skewed facts to a lookup table with one row per join key.

    Only lookup rows for hot keys are replicated per salt. Whether the lookup table is small
    enough to broadcast is left to Spark's own size check.
    """
    is_hot = find_hot_keys(facts if sized_by is None else sized_by, keys)
    if is_hot is None:
        return facts.join(lookup, list(keys), "left")
    max_salt = F.when(is_hot, _salt_count(facts.sparkSession) - 1).otherwise(0)
    replicated = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), max_salt)))
    salted = facts.withColumn("salt", salt(facts, is_hot))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")
