"""Base classes for streaming jobs: storage location, checkpointing and query lifecycle."""

import logging
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from quarterlight.session import session_settings
from quarterlight.sources.stored import OverwriteTable
from quarterlight.sources.workspace import runs_on_one_machine

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_QUERY_START_LOCK = threading.Lock()
_FINAL_REPORT_TIMEOUT_SECONDS = 30


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings for a new query. Its checkpoint then pins them permanently."""
    if runs_on_one_machine(spark):
        # Each state partition writes files every batch, so more than one per core adds overhead.
        cores = spark.sparkContext.defaultParallelism
        return {
            _SHUFFLE_PARTITIONS_SETTING: str(
                min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
            )
        }
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None):
        return {}
    # Use RocksDB because state holding every envelope ID would outgrow the executor heaps.
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }


class _BatchMetricsListener(StreamingQueryListener):
    """Logs one query's metrics after each batch, and unregisters when the query terminates."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._streams = spark.streams
        self._job = job_name
        self._run_id = None
        self.query_name = f"{job_name}-{uuid.uuid4().hex[:8]}"
        self.finished = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id:
            metrics = {"input_rows": progress.numInputRows}
            for observed in progress.observedMetrics.values():
                metrics.update(observed.asDict())
            log.info("%s batch %d: %s", self._job, progress.batchId, metrics)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)
            self.finished.set()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        """Build the job's query over the streaming ``feeds`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def _launch(
        self, feeds: Sequence[DataFrame], **trigger: str | bool
    ) -> tuple[StreamingQuery, _BatchMetricsListener]:
        writer = self.writer(*feeds).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        listener = _BatchMetricsListener(self.spark, type(self).__name__)
        self.spark.streams.addListener(listener)
        try:
            with _QUERY_START_LOCK, session_settings(
                self.spark, _state_store_settings(self.spark)
            ):
                return (
                    writer.queryName(listener.query_name).trigger(**trigger).start(),
                    listener,
                )
        except Exception:
            self.spark.streams.removeListener(listener)
            raise

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``.

        Metrics are logged as soon as each batch completes.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return self._launch(feeds, **trigger)[0]

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data, log each batch's metrics, and return the output table."""
        query, listener = self._launch(feeds, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            listener.finished.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
        return self.result()


class MergingJob(StreamJob):
    """A streaming job that merges each micro-batch into stored tables.

    No watermark is set, because late rows must never be dropped.
    """

    output_mode = "append"

    @abstractmethod
    def changes(self, *feeds: DataFrame) -> DataFrame:
        """Return the streaming DataFrame of rows to merge."""

    @abstractmethod
    def merge(self, changes: DataFrame, label: str) -> None:
        """Merge a non-empty batch. It may be replayed with the same ``label`` after a restart."""

    def writer(self, *feeds: DataFrame) -> DataStreamWriter:
        changes = self.changes(*feeds)
        # Staging a batch runs the stateful operators exactly once, however often the merge
        # reads it, and lets the merge be planned adaptively from the batch's actual size.
        staging_table = OverwriteTable(
            self.spark, f"{self.folder}/inbox", changes.schema
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            staging_table.replace(batch_df)
            staged_df = staging_table.read()
            if not staged_df.isEmpty():
                self.merge(staged_df, f"batch{batch_id}")

        return changes.writeStream.outputMode(self.output_mode).foreachBatch(
            merge_batch
        )
