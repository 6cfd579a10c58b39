"""Pre-aggregate per-chunk counts in Arrow before converting them to Spark rows.

Chunks of a corpus share most of their keys, and emitting a row per chunk and key costs more than
the counting itself. Instead, each chunk hash-partitions its counts into a few compressed payloads,
and payloads from the same bucket and task group are summed in Arrow. Task groups have a fixed size,
so at any corpus size each bucket receives about one task's output and hot keys cannot cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarterlight.llm.text_arrays import iter_chunks, run_bounds, value_hashes

_COMBINE_GROUP_SIZE = 64
_PAYLOAD_SCHEMA = "team bigint, bucket bigint, parcel binary"
_COMBINE_BUFFER_BYTES = 4 << 20

# Maps a task's record batches to tables of bounded size whose last column is a count.
BatchCounter = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.Table]]


def pack_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return zstandard.compress(sink.getvalue(), level=1)


def unpack_table(parcel: pa.Scalar) -> pa.Table:
    """Deserialize a payload produced by ``pack_table``."""
    return pa.ipc.open_stream(zstandard.decompress(parcel.as_buffer())).read_all()


def _partition_counts(
    counts: pa.Table, key: str, group_id: int, n_buckets: int
) -> pa.RecordBatch:
    buckets = (value_hashes(counts[key]) % n_buckets).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    counts, buckets = counts.take(order), buckets[order].astype(np.int64)
    bounds = run_bounds(buckets)
    payloads = [
        pack_table(counts[start:end]) for start, end in pairwise(bounds.tolist())
    ]
    group_ids = [group_id] * len(payloads)
    return pa.record_batch(
        {"team": group_ids, "bucket": buckets[bounds[:-1]], "parcel": payloads}
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "parcel", _COMBINE_BUFFER_BYTES):
        counts = pa.concat_tables(map(unpack_table, chunk["parcel"]))
        *keys, count_col = counts.column_names
        sums = counts.group_by(keys, use_threads=False).aggregate([(count_col, "sum")])
        yield from sums.select(keys).append_column(
            count_col, sums[f"{count_col}_sum"]
        ).to_batches()


def partial_totals(
    df: DataFrame,
    count_fn: BatchCounter,
    schema: str,
    key: str,
    group_size: int = _COMBINE_GROUP_SIZE,
) -> DataFrame:
    """Apply ``count_fn`` to each partition and combine the counts into fewer rows of ``schema``.

    ``key`` names the non-null string or binary column to partition by. The aggregation is partial:
    a key may appear in several rows, so the caller must still compute the final sums.
    """

    def emit_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_id = TaskContext.get().partitionId() // group_size
        return (
            _partition_counts(counts, key, group_id, group_size)
            for counts in count_fn(batches)
            if len(counts)
        )

    return (
        df.mapInArrow(emit_payloads, _PAYLOAD_SCHEMA)
        .groupBy("team", "bucket")
        .applyInArrow(_summed, schema)
    )
