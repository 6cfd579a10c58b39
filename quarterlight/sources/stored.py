"""Parquet tables with overwrite, merge and append operations that tolerate failures and reruns."""

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.functions.dates import week_start
from quarterlight.operators.frames import sum_by_key, never_broadcast
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.folders import SUCCESS_MARKER_OPTIONS, Folder, VersionedOutput

CombineFn = Callable[[DataFrame], DataFrame]

_PERIOD_COLUMN = "period"
_SIGN_COLUMN = "sign"
_IN_RANGE = "reached"
_REVISION = "revision"
_FULL_SNAPSHOT = "whole"


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read ``paths``; if there are none, return an empty DataFrame that Spark optimizes away."""
    if not paths:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(0).select(*null_cols).limit(0)
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def append(
    rows: DataFrame, path: str, split_by: Sequence[str] = (), **options: int
) -> None:
    """Append rows to a Parquet directory.

    Hadoop commits all task output in the attempt's staging directory, including files left by a
    killed job. A random attempt ID ensures that each write commits only its own rows.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    rows.write.options(**attempt_options, **options).partitionBy(*split_by).parquet(
        path, mode="append"
    )


def append_unseen(
    rows: DataFrame, path: str, keys: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Append rows whose keys are not yet in the table at ``path``, and return the full table.

    Existing rows take precedence, so a repeated or interrupted load is safe to rerun. If only some
    existing rows can match, pass the predicate ``among`` to filter them before the anti join.
    """
    spark = rows.sparkSession
    new_df = rows
    if Folder(spark, path).exists():
        existing_df = read_parquet(spark, rows.schema, [path])
        candidates_df = existing_df if among is None else existing_df.filter(among)
        new_df = rows.join(candidates_df, list(keys), "left_anti")
    append(new_df.select(*rows.columns), path)
    return read_parquet(spark, rows.schema, [path])


def overwrite_table(
    rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path``, partitioned by ``split_by``, and read it back."""
    table = OverwriteTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, split_by=split_by)
    return table.read()


def _list_period_partitions(folder: Folder) -> list[date]:
    entries = (name.partition("=") for name in folder.names())
    return [
        date.fromisoformat(value) for key, _, value in entries if key == _PERIOD_COLUMN
    ]


def _rebalance_by_period(rows: DataFrame, period: Column) -> DataFrame:
    """Rebalance by period to avoid small files; Spark splits large periods across tasks."""
    return rows.withColumn(_PERIOD_COLUMN, period).hint("rebalance", _PERIOD_COLUMN)


def _current_paths_by_period(versions: VersionedOutput) -> dict[date, str]:
    """Map each stored period to the path of the version that holds its current rows."""
    oldest_first = reversed(list(versions.finished()))
    return {
        period: version.path
        for version in oldest_first
        for period in _list_period_partitions(version)
    }


def _current_version_paths(versions: VersionedOutput) -> list[str]:
    """Return the paths of the latest full snapshot and all subsequent deltas."""
    paths = []
    for version in versions.finished():
        paths.append(version.path)
        if f"-{_REVISION}" not in version.path.rpartition("/")[2]:
            break
    return paths


def _current_paths_by_week(versions: VersionedOutput) -> dict[date, dict[str, str]]:
    """Map each week to the paths of its latest snapshot and later deltas, keyed by version path."""
    paths_by_week = defaultdict(dict)
    for version in reversed(list(versions.finished())):
        for is_snapshot in ("true", "false"):
            folder = version / f"{_FULL_SNAPSHOT}={is_snapshot}"
            for week in _list_period_partitions(folder):
                if is_snapshot == "true":
                    paths_by_week[week].clear()
                paths_by_week[week][
                    version.path
                ] = f"{folder.path}/{_PERIOD_COLUMN}={week}"
    return paths_by_week


def _signed_changes(
    before_df: DataFrame, after_df: DataFrame, schema: StructType
) -> DataFrame:
    inserts_df, deletes_df = (
        df.to(schema).withColumn(_SIGN_COLUMN, F.lit(sign))
        for df, sign in ((after_df, 1), (before_df, -1))
    )
    return inserts_df.unionByName(deletes_df)


def _net_signed_changes(signed: DataFrame) -> DataFrame:
    net_df = signed.groupBy(*signed.drop(_SIGN_COLUMN).columns).agg(
        F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN)
    )
    return net_df.filter(F.col(_SIGN_COLUMN) != 0)


def unused_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of fully superseded table versions, for a retention job."""
    versions = VersionedOutput(spark, path)
    active_paths = {
        *_current_paths_by_period(versions).values(),
        *_current_version_paths(versions),
    }
    active_paths.update(*_current_paths_by_week(versions).values())
    return [
        version.path
        for version in versions.finished()
        if version.path not in active_paths
    ]


class OverwriteTable:
    """A versioned table that is fully overwritten on every write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self.versions = VersionedOutput(spark, path)

    def _paths_in_use(self) -> list[str]:
        return _current_version_paths(self.versions)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._paths_in_use())

    def read(self) -> DataFrame:
        """Read the current rows; the result is empty before the first write."""
        return read_parquet(self._spark, self._schema, self._paths_in_use())

    def replace(
        self, rows: DataFrame, label: str | None = None, split_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``rows``, unless the last commit has the same ``label``."""
        if label and self.versions.is_at(label):
            return
        self.versions.discard_own(set(self._paths_in_use()))
        writer = (
            rows.select(*self._schema.names)
            .to(self._schema)
            .write.options(**SUCCESS_MARKER_OPTIONS)
        )
        writer.partitionBy(*split_by).parquet(self.versions.begin(label).path)

    def merge(
        self, changes_df: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> None:
        """Union the existing rows with ``changes_df``, apply ``combine_fn`` and overwrite."""
        self.replace(combine_fn(self.read().unionByName(changes_df)), label)


class MergeOnReadTable:
    """A table of distinct rows that stores each write as a delta.

    A delta holds inserted rows with sign +1 and deleted rows with sign -1; reads sum the signs.
    After ``compact_after`` deltas, the next write compacts the table into a full snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, compact_after: int = 16
    ):
        self._schema = StructType.fromDDL(columns)
        self._signed = OverwriteTable(
            spark, path, StructType.fromDDL(f"{columns}, {_SIGN_COLUMN} bigint")
        )
        self._compact_after = compact_after

    def label(self) -> str:
        """Return the label of the last commit, or an empty string before the first write."""
        return self._signed.versions.label().removeprefix(f"{_REVISION}-")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys_df`` on all of its columns."""
        signed = self._signed.read()
        if keys_df is not None:
            signed = signed.join(keys_df.distinct(), keys_df.columns, "left_semi")
        return _net_signed_changes(signed).select(*self._schema.names)

    def revise(
        self, before_df: DataFrame, after_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the existing rows in ``before_df`` with ``after_df``.

        No-op if the last commit has the same ``label``.
        """
        if label and self._signed.versions.is_at(label):
            return
        changes_df = _signed_changes(before_df, after_df, self._schema)
        if len(_current_version_paths(self._signed.versions)) > self._compact_after:
            self._signed.replace(
                _net_signed_changes(self._signed.read().unionByName(changes_df)), label
            )
        else:
            delta_label = f"{_REVISION}-{label or secrets.token_hex(4)}"
            self._signed.replace(_net_signed_changes(changes_df), delta_label)


class DatePartitionedTable:
    """A table partitioned by day, where each write overwrites only the affected partitions.

    Each partition is read from the latest committed version that contains it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ):
        self._spark = spark
        self._schema = schema
        self._period = F.col(date_col).cast("date")
        self.versions = VersionedOutput(spark, path)

    def periods_of(self, rows: DataFrame) -> list[date]:
        """Collect the distinct partition dates in ``rows``; the date range bounds their number."""
        return [period for (period,) in rows.select(self._period).distinct().collect()]

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        version_paths = _current_paths_by_period(self.versions)
        selected_periods = (
            version_paths.keys()
            if periods is None
            else version_paths.keys() & set(periods)
        )
        paths = [
            f"{version_paths[period]}/{_PERIOD_COLUMN}={period}"
            for period in sorted(selected_periods)
        ]
        return read_parquet(self._spark, self._schema, paths)

    def replace_periods(
        self, rows: DataFrame, also_clear: Iterable[date] = (), label: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others in ``also_clear``.

        No-op if the last commit has the same ``label``.
        """
        if label and self.versions.is_at(label):
            return
        self.versions.discard_own(set(_current_paths_by_period(self.versions).values()))
        version = self.versions.begin(label)
        for period in also_clear:
            (version / f"{_PERIOD_COLUMN}={period}").create()
        rebalanced_df = _rebalance_by_period(
            rows.select(*self._schema.names).to(self._schema), self._period
        )
        rebalanced_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            version.path, "append", partitionBy=_PERIOD_COLUMN
        )

    def merge(
        self, changes_df: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> None:
        """Union affected partitions with ``changes_df``, apply ``combine_fn`` and rewrite them."""
        existing_df = self.read(self.periods_of(changes_df))
        self.replace_periods(
            combine_fn(existing_df.unionByName(changes_df)), label=label
        )


class KeyWeekRanges:
    """The distinct (key, week) pairs covered by each row's ``first`` to ``last`` date range."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], first: Column, last: Column
    ):
        week_starts = F.sequence(
            week_start(first), week_start(last), F.lit(timedelta(weeks=1))
        )
        self._cells = rows.select(
            *keys, F.explode(week_starts).alias(_PERIOD_COLUMN)
        ).distinct()
        # Safe to collect: the date range bounds the number of distinct weeks.
        self.weeks = {
            week for (week,) in self._cells.select(_PERIOD_COLUMN).distinct().collect()
        }

    def within(self, rows: DataFrame, date_col: str) -> DataFrame:
        """Filter ``rows`` to those whose (key, week) pair is in range."""
        with_week_df = rows.withColumn(_PERIOD_COLUMN, week_start(date_col))
        key_weeks_df = never_broadcast(self._cells)
        return with_week_df.join(
            key_weeks_df, key_weeks_df.columns, "left_semi"
        ).select(*rows.columns)

    def within_skewed(self, rows: DataFrame, date_col: str) -> DataFrame:
        """Like ``within``, but salt the join to handle (key, week) pairs too large for one task."""
        with_week_df = rows.withColumn(_PERIOD_COLUMN, week_start(date_col))
        key_weeks_df = never_broadcast(self._cells.withColumn(_IN_RANGE, F.lit(True)))
        return (
            salted_left_join(with_week_df, key_weeks_df, *self._cells.columns)
            .filter(_IN_RANGE)
            .select(*rows.columns)
        )


class WeeklyMergeOnReadTable:
    """Like ``MergeOnReadTable``, but each weekly partition is read and compacted independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        date_col: str,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._versions = VersionedOutput(spark, path)
        self._schema = StructType.fromDDL(columns)
        self._signed_schema = StructType.fromDDL(f"{columns}, {_SIGN_COLUMN} bigint")
        self._dated_by = date_col
        self._compact_after = compact_after

    def _signed(self, weekly_paths: Iterable[dict[str, str]]) -> DataFrame:
        paths = [
            path
            for paths_by_version in weekly_paths
            for path in paths_by_version.values()
        ]
        return read_parquet(self._spark, self._signed_schema, paths)

    def read(self, ranges: KeyWeekRanges | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``ranges`` with partition pruning."""
        paths_by_week = _current_paths_by_week(self._versions)
        if ranges is None:
            return _net_signed_changes(self._signed(paths_by_week.values())).drop(
                _SIGN_COLUMN
            )
        signed = self._signed(paths_by_week[week] for week in ranges.weeks)
        return _net_signed_changes(ranges.within(signed, self._dated_by)).drop(
            _SIGN_COLUMN
        )

    def revise(self, ranges: KeyWeekRanges, update_fn: CombineFn, label: str) -> None:
        """Replace the rows within ``ranges`` with the result of applying ``update_fn`` to them.

        No-op if the last commit has the same ``label``.
        """
        if self._versions.is_at(label):
            return
        before_df = self.read(ranges)
        self._write(
            _signed_changes(before_df, update_fn(before_df), self._schema),
            _net_signed_changes,
            ranges.weeks,
            label,
        )

    def _write(
        self, changes_df: DataFrame, combine_fn: CombineFn, weeks: set[date], label: str
    ) -> None:
        """Write signed changes, and compact any of ``weeks`` that have too many deltas."""
        paths_by_week = _current_paths_by_week(self._versions)
        weeks_to_compact = [
            week for week in weeks if len(paths_by_week[week]) > self._compact_after
        ]
        signed = combine_fn(
            changes_df.unionByName(
                self._signed(paths_by_week[week] for week in weeks_to_compact)
            )
        )

        version = self._versions.begin(label)
        for week in weeks_to_compact:
            (version / f"{_FULL_SNAPSHOT}=true/{_PERIOD_COLUMN}={week}").create()
        is_snapshot = (
            F.col(_PERIOD_COLUMN)
            .cast("string")
            .isin([week.isoformat() for week in weeks_to_compact])
        )
        rebalanced_df = _rebalance_by_period(
            signed, week_start(self._dated_by)
        ).withColumn(_FULL_SNAPSHOT, is_snapshot)
        writer = rebalanced_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            _FULL_SNAPSHOT, _PERIOD_COLUMN
        )
        writer.parquet(version.path, "append")
        self._versions.discard_own({version.path}.union(*paths_by_week.values()))


class WeeklyAggregateTable(WeeklyMergeOnReadTable):
    """A ``WeeklyMergeOnReadTable`` with one row per ``key`` and date, whose other columns are sums.

    Adding rows requires no lookup of existing data: each write stores partial sums, which are
    aggregated by key and date on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        date_col: str,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, columns, date_col, compact_after)
        self._key = key

    def _summed(self, signed: DataFrame) -> DataFrame:
        keys = [self._key, self._dated_by]
        is_delete = F.col(_SIGN_COLUMN) < 0
        signed_measures = [
            F.when(is_delete, -F.col(name)).otherwise(F.col(name)).alias(name)
            for name in self._schema.names
            if name not in keys
        ]
        totals_df = sum_by_key(signed.select(*keys, *signed_measures), keys)
        return totals_df.withColumn(_SIGN_COLUMN, F.lit(1)).to(self._signed_schema)

    def read(self, ranges: KeyWeekRanges | None = None) -> DataFrame:
        """Read the totals, optionally filtered to ``ranges`` with partition pruning."""
        paths_by_week = _current_paths_by_week(self._versions)
        if ranges is None:
            signed = self._signed(paths_by_week.values())
        else:
            signed = self._signed(paths_by_week[week] for week in ranges.weeks)
            signed = ranges.within(signed, self._dated_by)
        # Repartition by key so this aggregation and any window over a key's dates share one
        # shuffle. The date range and compaction bound the number of rows per key.
        return self._summed(signed.repartition(self._key)).drop(_SIGN_COLUMN)

    def add(self, rows: DataFrame, weeks: set[date], label: str) -> None:
        """Add ``rows``, which must fall within ``weeks``, to the totals.

        No-op if the last commit has the same ``label``.
        """
        if not self._versions.is_at(label):
            self._write(
                rows.withColumn(_SIGN_COLUMN, F.lit(1)), self._summed, weeks, label
            )


class WeeklyAppendLog:
    """An append-only table partitioned by week. Repeating a write duplicates its rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_col: str
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._dated_by = date_col

    def add(self, rows: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        append(
            _rebalance_by_period(rows, week_start(self._dated_by)),
            self._folder.path,
            split_by=[_PERIOD_COLUMN],
        )

    def weeks(self) -> set[date]:
        """Return the start date (Monday) of each week that has data."""
        return set(_list_period_partitions(self._folder))

    def read(self, ranges: KeyWeekRanges) -> DataFrame:
        """Read the rows within ``ranges``, scanning only the matching weekly partitions."""
        paths = [
            f"{self._folder.path}/{_PERIOD_COLUMN}={week}"
            for week in ranges.weeks & self.weeks()
        ]
        rows = read_parquet(self._folder.spark, self._schema, paths)
        return ranges.within_skewed(rows, self._dated_by)
