"""Store token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory containing ``records/`` and ``index/``. All numbers are little-endian.

    record  = length: u64, masked CRC-32 of length: u32, payload, masked CRC-32 of payload: u32
    payload = has_id: u8, doc_id: i64, bytes per token id: u8 (2 or 4), token ids

Each task attempt writes uniquely named record files, and Spark commits the index rows of only one
attempt. The Parquet index therefore lists exactly the valid files; orphaned files from a lost
executor are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterlight.functions.numbers import coalesce_zero
from quarterlight.llm.columns import readable
from quarterlight.llm.text_arrays import iter_chunks
from quarterlight.llm.token_encoding import Encoder
from quarterlight.sources.folders import Folder

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<?qB"
_MASK_OFFSET = 0xA282EAD8

_INDEX_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [
        (name, pa.int64())
        for name in ("doc_id", "offset", "length", "n_tokens", "part", "before")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
)

_CHUNK_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset to stay reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF)


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of the length and the payload."""
    length = struct.pack(_LENGTH, len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def unframe_record(record: bytes) -> bytes:
    """Return a record's payload, raising ``ValueError`` on a length or checksum mismatch."""
    checksum_bytes = struct.calcsize(_CHECKSUM)
    payload = record[struct.calcsize(_LENGTH) + checksum_bytes : -checksum_bytes]
    if frame_record(payload) != record:
        raise ValueError(
            "A token record is damaged: its length or a checksum does not match."
        )
    return payload


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(*batch.slice(start, 256).to_pydict().values())


def _encode_records(
    encoder: Encoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield each document's id, token count and framed record."""
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            header = struct.pack(
                _HEADER, doc_id is not None, doc_id or 0, encoder.width
            )
            yield doc_id, len(ids) // encoder.width, frame_record(header + ids)


def _get_worker_encoder(recipe: Broadcast) -> Encoder:
    """Return this worker's encoder, creating it on first use.

    Workers retain broadcast values between tasks, so the encoder and its cache are reused.
    """
    worker_state = recipe.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(
            worker_state["tokenizer_json"], worker_state["end_id"]
        )
    return worker_state["encoder"]


def _write_partition(
    recipe: Broadcast, folder: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records, rolling files at ``file_bytes``, and yield their index rows."""
    fs, root = FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    records = _encode_records(_get_worker_encoder(recipe), batches)
    token_offset = 0
    for file_index, first_record in enumerate(records):
        name = f"part-{partition_id:06d}-{file_index:05d}-{attempt_id}.rec"
        entries = []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as file:
            offset = 0
            for doc_id, n_tokens, record in chain([first_record], records):
                length = file.write(record)
                entries.append(
                    (name, doc_id, offset, length, n_tokens, partition_id, token_offset)
                )
                offset += length
                token_offset += n_tokens
                if offset >= file_bytes:
                    break
        yield pa.record_batch(list(map(list, zip(*entries))), _INDEX_SCHEMA)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new dataset at ``path``.

    Records are sorted by ascending ``doc_id`` across files in filename order; a file is closed once
    it reaches ``file_bytes``. Null ids come first, and ties are broken by a hash of the text. Every
    row produces a record, including duplicates; for null or empty text it contains only the end id.
    Other columns are ignored, and empty input produces an empty index. ``path`` must be on a shared
    file system accessible to both Spark and Arrow.
    """
    # Broadcast only plain data, since a worker could not import a class to unpickle an instance.
    recipe = {
        "tokenizer_json": Path(tokenizer_file).read_text("utf-8"),
        "end_id": end_id,
    }
    spark = docs.sparkSession
    folder = Folder(spark, f"{path}/records")
    write = partial(
        _write_partition, spark.sparkContext.broadcast(recipe), folder.uri(), file_bytes
    )
    # The "lane" tiebreaker lets Spark split a long run of identical rows across range partitions.
    order = ("doc_id", "text_hash", "lane")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        readable("text").alias("text"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("lane"),
    )
    ordered = (
        texts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    ordered.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset's index, with one row per record.

    Columns are ``doc_id``, ``file``, byte ``offset`` and ``length``, ``n_tokens`` and ``start``.
    ``start`` is the global token offset: the number of token ids in all preceding records.
    """
    entries = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{path}/index"
    )
    # This unpartitioned window processes only one row per write task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        entries.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", coalesce_zero(F.sum("tokens").over(preceding)).alias("base"))
    )
    start = (F.col("base") + F.col("before")).alias("start")
    joined = entries.join(partition_offsets, "part")
    return joined.select("doc_id", "file", "offset", "length", "n_tokens", start)


def _read_partition(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    sequences, buffered_bytes = [], 0
    for name, entries in groupby(_iter_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{root}/{name}") as file:
            for _, offset, length, start in entries:
                payload = unframe_record(file.read_at(length, offset))
                has_id, doc_id, width = struct.unpack_from(_HEADER, payload)
                ids = np.frombuffer(
                    payload, f"<u{width}", offset=struct.calcsize(_HEADER)
                )
                sequences.append(
                    (doc_id if has_id else None, start, ids.astype("<u4").tobytes())
                )
                buffered_bytes += length
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(
                        list(map(list, zip(*sequences))), _SEQUENCE_SCHEMA
                    )
                    sequences, buffered_bytes = [], 0
    if sequences:
        yield pa.record_batch(list(map(list, zip(*sequences))), _SEQUENCE_SCHEMA)


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify every record: ``doc_id``, ``start``, and ``ids`` as little-endian u32 bytes.

    If ``shuffle_seed`` is set, records are returned in a reproducible random order. Only the index
    is shuffled; each record is then read from its offset.
    """
    index = read_index(spark, path)
    if shuffle_seed is None:
        index = index.sortWithinPartitions("start")
    else:
        index = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"), "start")
    read = partial(_read_partition, Folder(spark, f"{path}/records").uri())
    locations = index.select("file", "offset", "length", "start")
    return locations.mapInArrow(read, from_arrow_schema(_SEQUENCE_SCHEMA))
