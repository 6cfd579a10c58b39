"""Helpers for streaming source tables and deduplicating redelivered envelopes."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.sources.folders import Folder
from quarterlight.sources.stored import append, read_parquet
from quarterlight.sources.tables import SourceTables

# Session setting: maximum input bytes per micro-batch. A single larger file can exceed the limit.
BATCH_BYTES_SETTING = "spark.quarterlight.batchBytes"
DEFAULT_BATCH_BYTES = 32 << 30


def read_feed(
    spark: SparkSession, data_dir: str, table: str, work_dir: str, min_batches: int = 1
) -> DataFrame:
    """Stream a source table, splitting its backlog into at least ``min_batches`` micro-batches.

    A Parquet directory is streamed in place, so files added later are picked up.
    Spark cannot stream a single file, so its rows are staged in a directory under ``work_dir``, in
    batch-sized files; subsequent calls copy only newly added rows.
    """
    sources = SourceTables(spark, data_dir)
    source_df = sources[table]
    path = sources.parquet_path(table)
    if not Folder(spark, path).is_folder():
        path = f"{work_dir}/pieces/{table}"
        if Folder(spark, path).exists():
            source_df = source_df.exceptAll(
                read_parquet(spark, source_df.schema, [path])
            )
        append(
            source_df,
            path,
            maxRecordsPerFile=math.ceil(source_df.count() / min_batches),
        )

    # By default, Spark ignores newly arrived files whose timestamp is over a week old.
    reader = spark.readStream.schema(source_df.schema).option("maxFileAge", "36500d")
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    if min_batches > 1:
        batch_bytes = min(batch_bytes, Folder(spark, path).size() // min_batches + 1)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def deduplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Deduplicate a stream by envelope ID. State never expires, so late duplicates are dropped too.

    Streaming deduplication has no map-side step before the shuffle. Each task therefore applies a
    stateless pre-filter, so that a heavily duplicated envelope cannot overload a single task. Only
    the IDs are sent to Python; the payloads stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    prefiltered = envelopes.filter(
        is_first_in_batch.asNondeterministic()("envelope_id")
    )
    return prefiltered.dropDuplicates(["envelope_id"])
