"""Tests that table writes are atomic, idempotent, and preserve files from other writers."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlight.sources.folders import VersionedOutput
from quarterlight.sources.stored import (
    DatePartitionedTable,
    KeyWeekRanges,
    MergeOnReadTable,
    OverwriteTable,
    WeeklyAppendLog,
    WeeklyMergeOnReadTable,
    WeeklyAggregateTable,
    append_unseen,
    unused_versions,
)
from quarterlight.sources.workspace import (
    Scratch,
    materialize,
    materialize_as_table,
    resolve_output_dir,
    get_shared_dir,
)

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("day date, n int")


@pytest.fixture
def rows(spark, schema):
    return lambda *values: spark.createDataFrame(list(values), schema).coalesce(1)


def version_names(path):
    return sorted(entry.name for entry in Path(path).iterdir())


def test_failed_write_leaves_table_unchanged(spark, schema, rows, out):
    OverwriteTable(spark, out, schema).replace(rows((JAN, 1)))
    with pytest.raises(PySparkException):
        failing_df = rows((JAN, 2)).withColumn(
            "n", F.raise_error("executor lost").cast("int")
        )
        OverwriteTable(spark, out, schema).replace(failing_df, "second")
    table = OverwriteTable(spark, out, schema)
    assert table.read().collect() == [(JAN, 1)]
    table.replace(rows((JAN, 2)), "second")
    assert table.read().collect() == [(JAN, 2)]


def test_append_ignores_uncommitted_files_from_aborted_write(spark, rows, out):
    rows((JAN, 1)).write.parquet(f"{out}/_temporary/0/task_202601010000_0001_m_000000")
    assert append_unseen(rows((JAN, 1)), out, ["day"]).collect() == [(JAN, 1)]


def test_write_with_same_label_is_idempotent(spark, schema, rows, out):
    table = OverwriteTable(spark, f"{out}/table", schema)
    partitioned_table = DatePartitionedTable(spark, f"{out}/periods", schema, "day")
    for label in ("batch1", "batch11", "batch11"):
        table.merge(rows((JAN, 1)), lambda combined_df: combined_df, label)
        partitioned_table.merge(rows((JAN, 1)), lambda combined_df: combined_df, label)
    assert [target.read().count() for target in (table, partitioned_table)] == [2, 2]


def test_only_superseded_versions_of_the_same_run_are_removed(spark, schema, rows, out):
    OverwriteTable(spark, out, schema).replace(rows((JAN, 0)))
    Path(out, "notes").mkdir()
    table = OverwriteTable(spark, out, schema)
    for n in range(4):
        table.replace(rows((JAN, n)))
    assert version_names(out) == ["notes", "v000001", "v000004", "v000005"]


def test_partitions_are_overwritten_and_cleared_independently(spark, schema, rows, out):
    table = DatePartitionedTable(spark, out, schema, "day")
    table.replace_periods(rows((JAN, 1), (FEB, 1), (MAR, 1)))
    table.replace_periods(rows((FEB, 2)), also_clear=[FEB, MAR])
    for n in (3, 4, 5):
        table.replace_periods(rows((FEB, n)))
    assert sorted(table.read().collect()) == [(JAN, 1), (FEB, 5)]
    assert table.read([JAN, MAR]).collect() == [(JAN, 1)]
    assert version_names(out) == ["v000001", "v000002", "v000004", "v000005"]
    assert unused_versions(spark, out) == [f"{out}/v000004"]


def weeks_between(spark, start_date, end_date):
    return KeyWeekRanges(spark.range(1), [], F.lit(start_date), F.lit(end_date))


def test_weekly_partitions_start_on_monday(spark, schema, rows, out):
    log = WeeklyAppendLog(spark, out, schema, "day")
    log.add(rows((JAN, 1), (FEB, 1)))
    assert log.read(weeks_between(spark, date(2026, 1, 26), MAR)).collect() == [
        (FEB, 1)
    ]
    assert log.read(weeks_between(spark, date(2026, 2, 2), MAR)).isEmpty()


def test_revisions_store_only_changed_rows_and_are_compacted(spark, rows, out):
    table = MergeOnReadTable(spark, out, "day date, n int", compact_after=2)
    for n in (1, 2, 2, None):
        table.revise(table.read(), rows((JAN, 0), (FEB, n)), f"batch{n}")
    latest_revision = spark.read.parquet(f"{out}/v000003-revision-batchNone")
    assert set(latest_revision.collect()) == {(FEB, 2, -1), (FEB, None, 1)}
    assert unused_versions(spark, out) == []
    for n in (4, 5):
        table.revise(
            table.read(rows((FEB, n)).select("day")), rows((FEB, n)), f"batch{n}"
        )
    assert sorted(table.read().collect()) == [(JAN, 0), (FEB, 5)]
    assert version_names(out) == ["v000004-batch4", "v000005-revision-batch5"]


def test_weekly_partitions_are_compacted_independently(spark, rows, out):
    table = WeeklyMergeOnReadTable(
        spark, out, "day date, n int", "day", compact_after=1
    )
    january, february = (weeks_between(spark, day, day) for day in (JAN, FEB))
    table.revise(
        weeks_between(spark, JAN, FEB), lambda _: rows((JAN, 0), (FEB, 0)), "batch0"
    )
    january_files = table.read(january).inputFiles()
    for label in ("batch1", "batch2", "batch2", "batch3"):
        table.revise(february, lambda df: df.withColumn("n", F.col("n") + 1), label)
    assert sorted(table.read().collect()) == [(JAN, 0), (FEB, 3)]
    assert len(table.read(february).inputFiles()) == 2
    table.revise(february, lambda df: df.limit(0), "batch4")
    assert (
        table.read().collect() == [(JAN, 0)]
        and table.read().inputFiles() == january_files
    )
    assert unused_versions(spark, out) == [
        f"{out}/v000004-batch3",
        f"{out}/v000003-batch2",
    ]


TOTALS_SCHEMA = "account_id string, day date, n bigint"


def test_aggregate_table_sums_duplicates_and_null_keys_but_skips_replays(spark, out):
    table = WeeklyAggregateTable(
        spark, out, TOTALS_SCHEMA, "account_id", "day", compact_after=1
    )
    batch_rows = [("A", FEB, 1), ("A", FEB, 1), (None, FEB, 5), ("B", FEB, None)]
    february = weeks_between(spark, FEB, FEB)
    assert table.read().isEmpty()
    for label in ("batch0", "batch1", "batch1", "batch2"):
        table.add(
            spark.createDataFrame(batch_rows, TOTALS_SCHEMA), february.weeks, label
        )
    assert set(table.read().collect()) == {
        ("A", FEB, 6),
        (None, FEB, 15),
        ("B", FEB, 0),
    }
    assert unused_versions(spark, out) == [
        f"{out}/v000002-batch1",
        f"{out}/v000001-batch0",
    ]


def test_aggregate_table_resumes_from_merge_on_read_table(spark, out):
    def make_df(n):
        return spark.createDataFrame([("A", FEB, n)], TOTALS_SCHEMA)

    table = WeeklyMergeOnReadTable(spark, out, TOTALS_SCHEMA, "day")
    february = weeks_between(spark, FEB, FEB)
    for n in (2, 3):
        table.revise(february, lambda _, n=n: make_df(n), f"batch{n}")
    totals = WeeklyAggregateTable(spark, out, TOTALS_SCHEMA, "account_id", "day")
    totals.add(make_df(4), february.weeks, "batch4")
    assert totals.read(february).collect() == [("A", FEB, 7)]


def test_scratch_cleans_up_intermediate_results(spark):
    with Scratch(spark) as scratch:
        df = scratch.keep(spark.range(3))
        for _ in range(3):
            df = scratch.keep(df.withColumn("id", F.col("id") + 1), instead_of=df)
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
        assert (
            sorted(df.collect()) == [(3,), (4,), (5,)]
            and len(version_names(scratch_dir)) == 1
        )
    assert version_names(scratch_dir) == []


def test_reading_unpublished_output_raises(spark, out):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        VersionedOutput(spark, out).current()


def test_scratch_data_uses_shared_dir(spark):
    assert resolve_output_dir(spark, None).startswith(get_shared_dir(spark))
    assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)
    assert materialize(spark.range(3)).count() == 3


def test_iterative_self_joins_do_not_inflate_size_estimate(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(4):
        df = materialize_as_table(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
