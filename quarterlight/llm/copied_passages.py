"""Deduplicate long passages across documents, keeping the copy in the earliest document.

``recompression`` assigns each window of words a core: a high-level symbol shared by identical
windows. Adjacent windows usually have the same core, and the words covered by such a run form a
segment. Three passes over the corpus progressively narrow the candidates:

1. Filter by core. A window whose core appears in no other document cannot be a copy.
2. Match segments. If an earlier document has an identical segment, all its windows are copies.
3. Match windows. Where segments with the same core differ, as at the ends of a copied passage, the
   earliest copy of each is compared window by window.

Every pass is an aggregation, so even a passage found in a third of all documents is never collected
in one task or compared pairwise. Cores only generate candidates; SHA-256 digests decide equality.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_false
from quarterlight.llm.blocks import lean_scratch
from quarterlight.llm.columns import (
    SPACED_WORD,
    left_join_lookup,
    wrap_row,
    readable,
    unwrap_row,
)
from quarterlight.llm.recompression import window_cores
from quarterlight.llm.runs import RUN_BOUND_COLUMNS, covered_spans, merge_runs
from quarterlight.llm.text_arrays import (
    byte_class,
    iter_chunks,
    find_words,
    flat_bytes,
    append_separator,
    concat_ranges,
    run_bounds,
    value_hashes,
)
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import Scratch, materialize_as_table

_IS_WORD_BYTE = byte_class(SPACED_WORD.encode())
_CHUNK_BYTES = 1 << 18
_WINDOWS_PER_BATCH = 1 << 16

_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
_DIGEST_COLUMNS = ("digest_high", "digest_low")
_SEGMENT_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in (*_DOCUMENT_KEY_COLUMNS, *RUN_BOUND_COLUMNS, *_DIGEST_COLUMNS)
)


class _Chunk:
    """A batch of documents flattened into one sequence of words, each followed by one space."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        words = find_words(batch["text"], _IS_WORD_BYTE)
        self._documents = batch.select(_DOCUMENT_KEY_COLUMNS)
        self._window = window
        self._words = append_separator(words.strings(), " ")
        self.bounds = words.bounds
        self._data, self._offsets = flat_bytes(self._words)

    def _owners(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(positions, "right") - 1

    def core_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the first window, last window and core of each run. Runs never span documents.

        A core depends only on its own window, so the sequence can be split at any position.
        """
        window = self._window
        start_limits = self.bounds[1:] - self._window + 1
        for start in range(0, len(self._words) - window + 1, _WINDOWS_PER_BATCH):
            words = self._words.slice(start, _WINDOWS_PER_BATCH + window - 1)
            cores = window_cores(value_hashes(words), window).view(np.int64)
            boundaries = np.concatenate(
                [run_bounds(cores) + start, self.bounds, start_limits]
            )
            splits = np.unique(boundaries.clip(start, start + len(cores)))
            within_doc = splits[:-1] < start_limits[self._owners(splits[:-1])]
            first = splits[:-1][within_doc]
            end = splits[1:][within_doc]
            yield first, end - 1, cores[first - start]

    def clips(self, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        """Build one ``_SEGMENT_SCHEMA`` row for each run of windows."""
        data = memoryview(self._data)
        doc_indices = self._owners(first)
        spans = zip(
            self._offsets[first].tolist(), self._offsets[last + self._window].tolist()
        )
        digests = b"".join([sha256(data[start:end]).digest() for start, end in spans])
        digest_parts = np.frombuffer(digests, "<i8").reshape(-1, 4).T[:2]
        relative_bounds = (
            first - self.bounds[doc_indices],
            last - self.bounds[doc_indices],
        )
        columns = [
            *self._documents.take(doc_indices).columns,
            *relative_bounds,
            *digest_parts,
        ]
        return pa.record_batch(
            columns, [*_DOCUMENT_KEY_COLUMNS, *RUN_BOUND_COLUMNS, *_DIGEST_COLUMNS]
        )


def _extract_core_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        chunk = _Chunk(batch, window)
        for first, last, cores in chunk.core_runs():
            yield chunk.clips(first, last).append_column("core", pa.array(cores))


def _extract_window_segments(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one segment per window in each document's ``runs``."""
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        chunk, runs = _Chunk(batch, window), batch["runs"]
        first, last = (
            runs.flatten().field(name).to_numpy() for name in RUN_BOUND_COLUMNS
        )
        doc_offsets = chunk.bounds[:-1].repeat(runs.value_lengths().to_numpy())
        starts = concat_ranges(doc_offsets + first, last - first + 1)
        for batch_starts in np.split(
            starts, range(_WINDOWS_PER_BATCH, len(starts), _WINDOWS_PER_BATCH)
        ):
            yield chunk.clips(batch_starts, batch_starts)


def _has_multiple_values(name: str) -> Column:
    return F.min(name) != F.max(name)


def _find_shared_core_segments(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep segments whose core is in several documents; ``vary`` flags cores with mixed digests."""
    digests_differ = _has_multiple_values(_DIGEST_COLUMNS[0]) | _has_multiple_values(
        _DIGEST_COLUMNS[1]
    )
    cores = segments.groupBy("core").agg(
        _has_multiple_values("doc_id").alias("is_shared"), digests_differ.alias("vary")
    )
    shared = salted_left_join(
        segments, scratch.keep(cores.filter("is_shared")), "core"
    ).filter("is_shared")
    return scratch.keep(shared.drop("core", "is_shared"), instead_of=segments)


def _flag_copied_segments(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``is_copy`` to materialized segments: true if a lower ``doc_id`` has the same words."""
    origins = (
        segments.groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("origin"),
            _has_multiple_values("doc_id").alias("is_shared"),
        )
        .filter("is_shared")
    )
    is_copy = coalesce_false(F.col("origin") < F.col("doc_id"))
    flagged = salted_left_join(
        segments, scratch.keep(origins), *_DIGEST_COLUMNS
    ).withColumn("is_copy", is_copy)
    return flagged.drop(*_DIGEST_COLUMNS, "origin", "is_shared")


def _find_copied_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the maximal ``removed_spans`` for each document that contains copied text."""
    with lean_scratch(texts.sparkSession) as scratch:
        core_segments = texts.mapInArrow(
            partial(_extract_core_segments, window), f"{_SEGMENT_SCHEMA}, core bigint"
        )
        segments = scratch.keep(
            _flag_copied_segments(
                _find_shared_core_segments(scratch.keep(core_segments), scratch),
                scratch,
            )
        )

        unresolved_runs = scratch.keep(
            merge_runs(segments.filter("vary AND NOT is_copy"), _DOCUMENT_KEY_COLUMNS)
        )
        unresolved_texts = left_join_lookup(
            texts, unresolved_runs, *_DOCUMENT_KEY_COLUMNS
        ).filter(F.col("runs").isNotNull())
        windows = scratch.keep(
            unresolved_texts.mapInArrow(
                partial(_extract_window_segments, window), _SEGMENT_SCHEMA
            )
        )

        copies = (
            segments.drop("vary")
            .unionByName(_flag_copied_segments(windows, scratch))
            .filter("is_copy")
        )
        spans = covered_spans(F.col("runs"), window).alias("removed_spans")
        return materialize_as_table(
            merge_runs(copies, _DOCUMENT_KEY_COLUMNS).select(
                *_DOCUMENT_KEY_COLUMNS, spans
            )
        )


def _remove_spans(words: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.size(words))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
    )
    return F.flatten(parts)


def remove_copied_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` (word ``start``, ``end``) and ``kept_text`` to every row.

    These replace input columns of the same name. Words are split on ASCII whitespace and compared
    without normalization. A word is removed if it falls in a sequence of ``window_words`` words
    that also appears in a document with a lower ``doc_id``. The rest are joined by single spaces.

    Passages are not deduplicated within a text or between rows with the same id, including
    duplicate rows. Rows with a null id cannot be ordered, so they neither lose words nor cause
    removals elsewhere. Null and empty texts have no words. Very long texts are processed in slices
    without affecting the result. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    text = readable("row.text")
    keyed_docs = wrap_row(
        docs, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text")
    )
    texts = keyed_docs.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY_COLUMNS, text.alias("text")
    )
    kept_text = F.concat_ws(" ", _remove_spans(F.col("words"), F.col("removed_spans")))
    deduplicated = (
        left_join_lookup(
            keyed_docs, _find_copied_spans(texts, window_words), *_DOCUMENT_KEY_COLUMNS
        )
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn("words", F.regexp_extract_all(text, F.lit(SPACED_WORD), 0))
        .withColumns({"n_words": F.size("words").cast("long"), "kept_text": kept_text})
    )
    return unwrap_row(deduplicated, "n_words", "removed_spans", "kept_text")
