"""Group texts into blocks of a few megabytes and aggregate their hash counts across the corpus.

A corpus has too many n-grams to afford a row for each, and nearly all occur only once. Instead, a
block sends its sorted hashes as one compressed payload (``parcel``) per hash range, and the reducer
(``stop``) for that range responds with only the frequent ones. Payloads would shrink as the number
of ranges grows, so a large corpus is aggregated in several hops. An intermediate reducer sums its
input and forwards requests just as a block does, which also prevents a hot hash that appears in
every block from overloading a single reducer.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.functions.numbers import total
from quarterlight.llm.text_arrays import iter_chunks, run_bounds, mix64
from quarterlight.session import session_settings
from quarterlight.sources.workspace import Scratch

# Session settings: bytes of text per block, and the maximum payloads sent per block or reducer.
BLOCK_BYTES_SETTING = "spark.quarterlight.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
FAN_OUT_SETTING = "spark.quarterlight.fanOut"
DEFAULT_FAN_OUT = 2_048

REQUEST_SCHEMA = "stop bigint, sender bigint, entries bigint, parcel binary"
_RESPONSE_SCHEMA = "block bigint, entries bigint, parcel binary"
_PLANE_FLUSH_MODE = zstandard.COMPRESSOBJ_FLUSH_BLOCK

# Splits one row into several, each with roughly the given number of bytes of text.
BatchSplitter = Callable[[pa.RecordBatch, int], Iterable[pa.RecordBatch]]


@contextmanager
def lean_scratch(
    spark: SparkSession, batch_bytes: int = DEFAULT_BLOCK_BYTES
) -> Iterator[Scratch]:
    """Yield a ``Scratch`` that frees shuffle files early, while limiting the Arrow batch size."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    with session_settings(spark, arrow_conf), Scratch(
        spark, free_shuffles=True
    ) as scratch:
        yield scratch


def _get_block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def in_blocks(df: DataFrame, splitter: BatchSplitter | None = None) -> DataFrame:
    """Return one row per ``block``, with ``n_bytes`` of ``text`` and each input column as an array.

    A text larger than a block is kept whole unless ``splitter`` splits it across several. Blocks
    depend on row order, so materialize the result.
    """
    block_bytes = _get_block_bytes(df.sparkSession)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", block_bytes):
            # An oversized text is always the last row of its chunk.
            if splitter and chunk["text"][-1].as_buffer().size > block_bytes:
                if len(chunk) > 1:
                    yield chunk[:-1]
                yield from splitter(chunk[-1:], block_bytes)
            else:
                yield chunk

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_offset = TaskContext.get().partitionId() << 32
        for block_index, chunk in enumerate(split_batches(batches), partition_offset):
            block_id = mix64(np.array([block_index], np.uint64)).view(np.int64)
            list_arrays = [
                pa.ListArray.from_arrays([0, len(chunk)], col) for col in chunk.columns
            ]
            names = ["block", "n_bytes", *chunk.column_names]
            yield pa.record_batch(
                [block_id, [chunk["text"].nbytes], *list_arrays], names
            )

    array_cols = (F.array(name).alias(name) for name in df.columns)
    metadata_cols = (
        F.lit(None).cast("long").alias(name) for name in ("block", "n_bytes")
    )
    return df.mapInArrow(
        build_blocks, df.select(*metadata_cols, *array_cols).schema.toNullable()
    )


def read_block_column(block: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    """Return an input column's values from a single row of ``in_blocks`` output."""
    return block[name][0].values


def _packed(
    entries: np.ndarray, bounds: np.ndarray, **routing_cols: np.ndarray
) -> pa.Table:
    """Compress the entries into one payload per non-empty range in ``bounds``.

    The first field is XOR-delta encoded against the previous entry, which leaves few bits set for
    sorted hashes. Each field is then split into byte planes, which are compressed in turn.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise(bounds):
        segment = entries[:, start:end].copy()
        segment[0, 1:] ^= segment[0, :-1]
        stream = compressor.compressobj(segment.nbytes)
        planes = (
            field[i::8].tobytes() for field in segment.view(np.uint8) for i in range(8)
        )
        compressed = [
            stream.compress(plane) + stream.flush(_PLANE_FLUSH_MODE) for plane in planes
        ]
        payloads.append(b"".join([*compressed, stream.flush()]))
    payload_cols = {
        "entries": np.diff(bounds),
        "parcel": pa.array(payloads, pa.binary()),
    }
    return pa.table(routing_cols | payload_cols).filter(np.diff(bounds) > 0)


def unpack_entries(payloads: pa.Table, n_fields: int) -> np.ndarray:
    """Decompress all payloads into a matrix of entries with one row per field."""
    bounds = np.append(0, np.cumsum(payloads["entries"].to_numpy()))
    entries = np.empty((n_fields, bounds[-1]), np.uint64)
    decompress = zstandard.ZstdDecompressor().decompress
    for (start, end), payload in zip(pairwise(bounds), payloads["parcel"]):
        planes = np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(
            n_fields, 8, -1
        )
        segment = entries[:, start:end]
        for i in range(8):
            segment.view(np.uint8)[:, i::8] = planes[:, i]
        np.bitwise_xor.accumulate(segment[0], out=segment[0])
    return entries


def _summed(entries: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order, with their summed counts."""
    order = np.argsort(entries[0], kind="stable")
    hashes = entries[0][order]
    run_starts = run_bounds(hashes)[:-1]
    return np.stack(
        [hashes[run_starts], np.add.reduceat(entries[1][order], run_starts)]
    )


@dataclass(frozen=True)
class FrequentHashCounter:
    """Find the entries whose hash has a total count of ``least`` or more across all blocks.

    Entries are a uint64 matrix with one row of hashes and one row of their counts in the block.
    Responses contain the frequent hashes and their totals. If ``with_pointers`` is set, a third row
    holds each entry's position, and responses contain the pointers and per-block counts instead.
    """

    least: int
    with_pointers: bool
    hops: int
    fan_out: int

    def ask(self, sender: int, entries: np.ndarray, hop: int = 1) -> pa.Table:
        """Partition a block's entries by hash range into ``REQUEST_SCHEMA`` rows."""
        entries = entries.take(np.argsort(entries[0], kind="stable"), axis=1)
        hash_range = ((entries[0] >> 32) * self.fan_out**hop >> 32).view(np.int64)
        bounds = run_bounds(hash_range)
        reducers_per_range = self.fan_out ** (self.hops - hop)
        reducer_ids = (
            hash_range[bounds[:-1]] * reducers_per_range + sender % reducers_per_range
        )
        return _packed(
            entries, bounds, stop=reducer_ids, sender=np.full(len(reducer_ids), sender)
        )

    def reply(
        self, requests: pa.Table, entries: np.ndarray, hash_totals: np.ndarray
    ) -> pa.Table:
        """Build responses with each request's frequent entries, given sorted ``hash_totals``."""
        hashes, totals = hash_totals[:, hash_totals[1] >= self.least]
        idx = hashes.searchsorted(entries[0])
        matches = np.flatnonzero(
            (idx < len(hashes)) & (np.pad(hashes, (0, 1))[idx] == entries[0])
        )
        bounds = matches.searchsorted(
            np.append(0, np.cumsum(requests["entries"].to_numpy()))
        )
        matched_hashes, counts, *pointers = entries[:, matches]
        response = (
            [*pointers, counts] if pointers else [matched_hashes, totals[idx[matches]]]
        )
        return _packed(np.stack(response), bounds, block=requests["sender"].to_numpy())


def build_hash_counter(
    blocks: DataFrame, least: int, with_pointers: bool = False
) -> FrequentHashCounter:
    """Size a counter for the materialized ``blocks`` so each reducer gets about a block's output."""
    spark = blocks.sparkSession
    n_reducers = blocks.agg(total("n_bytes")).first()[0] // _get_block_bytes(spark) + 1
    max_fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT)))
    hops = max(1, math.ceil(math.log(n_reducers, max_fan_out)))
    return FrequentHashCounter(
        least, with_pointers, hops, math.ceil(n_reducers ** (1 / hops))
    )


def resolve_count_requests(
    counter: FrequentHashCounter, requests_df: DataFrame, scratch: Scratch, hop: int = 1
) -> DataFrame:
    """Return a materialized table of responses, each holding frequent entries for its ``block``."""
    n_fields = 3 if counter.with_pointers and hop == 1 else 2

    def aggregate_and_reply(requests: pa.Table) -> pa.Table:
        entries = unpack_entries(requests, n_fields)
        return counter.reply(requests, entries, _summed(entries))

    def forward_requests(requests: pa.Table) -> pa.Table:
        return counter.ask(
            requests["stop"][0].as_py(),
            _summed(unpack_entries(requests, n_fields)),
            hop + 1,
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return counter.reply(
            requests,
            unpack_entries(requests, n_fields),
            _summed(unpack_entries(responses, 2)),
        )

    if hop == counter.hops:
        return scratch.keep(
            requests_df.groupBy("stop").applyInArrow(
                aggregate_and_reply, _RESPONSE_SCHEMA
            )
        )
    requests_df = scratch.keep(requests_df)
    next_hop_df = resolve_count_requests(
        counter,
        requests_df.groupBy("stop").applyInArrow(forward_requests, REQUEST_SCHEMA),
        scratch,
        hop + 1,
    )
    cogrouped = requests_df.groupBy("stop").cogroup(next_hop_df.groupBy("block"))
    responses_df = scratch.keep(
        cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA)
    )
    scratch.drop(requests_df, next_hop_df)
    return responses_df
