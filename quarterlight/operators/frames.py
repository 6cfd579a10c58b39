"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, coalesce_zero, total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    measures = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in measures))


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast.

    Use this for tables that grow with the input. Spark estimates size from compressed files, so it
    may collect a table on the driver even if its uncompressed size far exceeds the broadcast
    threshold.
    """
    return df.hint("merge")


def fingerprint(df: DataFrame) -> str:
    """Return a string with the row count and an order-independent checksum. Runs a Spark job."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)")
    count, checksum = df.agg(F.count("*"), total(row_hash)).first()
    return f"{count}rows{int(checksum) % 2**64:016x}"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns per key, with nulls lowest.

    Using an aggregate lets Spark reduce hot keys map-side, before the shuffle.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("winner"))
    return max_per_key.select(*keys, "winner.*")


def first_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return one row whose ``rows`` array holds the first ``n`` rows by ascending ``order_by``."""
    keyed_row = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.agg(F.sort_array(F.collect_list(keyed_row))["row"].alias("rows"))


def ranked_first_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, numbered from 1 in ``rank_col``."""
    top_rows = first_rows(df, order_by, n).select(
        F.posexplode("rows").alias("position", "row")
    )
    return top_rows.select((F.col("position") + 1).alias(rank_col), "row.*")


def fill_calendar(
    totals: DataFrame, keys: Sequence[str], date_col: str, calendar: Column
) -> DataFrame:
    """Return one row per key and date in ``calendar``, filling missing periods with zeros.

    ``totals`` must have one row per key and ``date_col``, so group size is bounded by the number
    of dates. ``calendar`` is an array of dates and may depend on the keys.
    """
    measures = [name for name in totals.columns if name not in (*keys, date_col)]
    by_period = F.map_from_entries(
        F.collect_list(F.struct(date_col, F.struct(*measures)))
    )
    return (
        totals.groupBy(*keys)
        .agg(by_period.alias("by_period"))
        .withColumn("calendar", calendar)
        .select(*keys, "by_period", F.explode("calendar").alias(date_col))
        .withColumn("found", F.col("by_period")[F.col(date_col)])
        .select(
            *keys,
            date_col,
            *(coalesce_zero(f"found.{name}").alias(name) for name in measures),
        )
    )
