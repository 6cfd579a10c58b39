"""Streaming jobs that consume signal envelopes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quarterlight.operators import signals
from quarterlight.operators.frames import sum_by_key
from quarterlight.operators.spans import gaps_between_spans, silences, merge_spans
from quarterlight.sources.stored import MergeOnReadTable, OverwriteTable, read_parquet
from quarterlight.streaming.feeds import deduplicate_envelopes
from quarterlight.streaming.jobs import MergingJob, StreamJob

_STAGED_SIGNALS_SCHEMA = """
    envelope_id bigint, record_no int, target_table string, account_id string, event_date string,
    value double, ingested_at string
"""
_TOTALS_SCHEMA = """
    event_date date, target_table string, region_code string, signal_count bigint,
    amount decimal(38,2), outsized double
"""
_ACTIVE_PERIODS_SCHEMA = "account_id string, first_day date, last_day date"
_INACTIVE_PERIODS_SCHEMA = "account_id string, last_seen_date date, resumed_date date"


class SignalIngest(StreamJob):
    """Appends accepted signals to staging exactly once, partitioned by target table."""

    def writer(self, envelopes: DataFrame) -> DataStreamWriter:
        validated = signals.validate_records(envelopes).observe(
            "signals", *signals.status_counts()
        )
        stream_writer = signals.accepted_signals(validated).writeStream.partitionBy(
            "target_table"
        )
        return stream_writer.format("parquet").option(
            "path", f"{self.folder}/staged_signals"
        )

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(_STAGED_SIGNALS_SCHEMA)
        return read_parquet(self.spark, schema, [f"{self.folder}/staged_signals"])


class DailySignalTotals(MergingJob):
    """Maintains signal counts and total values by day, target table and account region."""

    _KEY = ("event_date", "target_table", "region_code")

    def __init__(self, spark: SparkSession, folder: str, contracts: DataFrame):
        super().__init__(spark, folder)
        self._regions = contracts.select("account_id", "region_code")
        self._totals = OverwriteTable(
            spark, f"{folder}/totals", StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def changes(self, envelopes: DataFrame) -> DataFrame:
        dated_signals = signals.dated_signals(deduplicate_envelopes(envelopes)).filter(
            F.col("day").isNotNull()
        )
        event_date = F.col("day").alias("event_date")
        return dated_signals.select(
            "account_id", event_date, "target_table", "amount", "outsized"
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        with_counts = changes.withColumn("signal_count", F.lit(1))
        totals_with_region = (
            sum_by_key(with_counts, ["account_id", "event_date", "target_table"])
            .join(self._regions, "account_id", "left")
            .fillna({"region_code": "unknown"})
            .drop("account_id")
        )
        self._totals.merge(
            totals_with_region, lambda df: sum_by_key(df, self._KEY), label
        )

    def result(self) -> DataFrame:
        value_total = signals.combine_value_parts("amount", "outsized").alias(
            "value_total"
        )
        return self._totals.read().select(*self._KEY, "signal_count", value_total)


class SilentAccounts(MergingJob):
    """Tracks periods longer than ``quiet_days`` in which an account sent no usage signals.

    An open inactive period grows whenever any account reports, so its duration is computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str, quiet_days: int = 21):
        super().__init__(spark, folder)
        self._quiet_days = quiet_days
        self._spells = MergeOnReadTable(
            spark, f"{folder}/spells", _ACTIVE_PERIODS_SCHEMA
        )
        self._pauses = MergeOnReadTable(
            spark, f"{folder}/silences", _INACTIVE_PERIODS_SCHEMA
        )

    def changes(self, envelopes: DataFrame) -> DataFrame:
        day = F.col("day")
        return (
            signals.dated_signals(envelopes)
            .filter((F.col("target_table") == signals.USAGE_TABLE) & day.isNotNull())
            .select("account_id", day.alias("first_day"), day.alias("last_day"))
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        account_ids = changes.select("account_id")
        max_gap = F.lit(self._quiet_days)
        existing_periods = self._spells.read(account_ids)
        merged_periods = merge_spans(
            existing_periods.unionByName(changes.distinct()),
            "first_day",
            "last_day",
            max_gap,
        )
        self._spells.revise(existing_periods, merged_periods, label)
        self._pauses.revise(
            self._pauses.read(account_ids),
            gaps_between_spans(self._spells.read(account_ids)),
            label,
        )

    def result(self) -> DataFrame:
        return silences(self._pauses.read(), self._quiet_days)
