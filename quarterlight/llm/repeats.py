"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

A Burrows-Wheeler transform of the whole corpus does not fit in one task, so windows are first
partitioned into small blocks in a way that guarantees equal windows are compared:

1. A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings. Equal
   windows have equal anchors, and adjacent windows usually share one, so each row covers a run of
   windows.
2. Runs with a unique anchor cannot repeat and are dropped. The rest are partitioned by their
   anchor's bucket key, ``home``. The key is derived from one location of the anchor, so that a
   copied passage is shuffled as one contiguous segment.
3. Identical segments are deduplicated and counted before their bytes are shuffled. A bucket that
   is still too large is split across blocks by a salt, ``lane``. Each block finds its local
   repeats and emits one copy of every distinct window, and those are searched recursively with
   longer anchors. The longest anchor is the whole window, which leaves one segment per bucket, so
   the recursion terminates.

Hashes are used only for partitioning; ``burrows_wheeler`` finds the exact repeats in each block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.blocks import lean_scratch
from quarterlight.llm.burrows_wheeler import classify_windows
from quarterlight.llm.columns import (
    left_join_lookup,
    wrap_row,
    broadcast_if_small,
    digest,
    let,
    coalesce_empty,
    unwrap_row,
)
from quarterlight.llm.runs import RUN_BOUND_COLUMNS, adjoin, covered_spans, merge_runs
from quarterlight.llm.text_arrays import (
    iter_chunks,
    flat_bytes,
    slice_by_size,
    concat_ranges,
    span_hashes,
)
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import Scratch, materialize_as_table

# Windows per cell. Runs and segments end at cell boundaries, so a long text spans many buckets.
_CELL_WINDOWS = 1 << 16
# Bytes processed at a time, sized to fit in the CPU cache.
_WORKING_BYTES = 1 << 17

_RUN_SCHEMA = "piece binary, first bigint, last bigint"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_runs_in_cells(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Find the anchor runs in cells of ``counts`` windows beginning at ``starts``.

    Returns each run's cell, first and last window offsets, anchor, and whether the anchor recurs.
    """
    size = window - slack
    hashes = span_hashes(data, slice(len(data) - size + 1), slice(size, None)).view(
        np.int64
    )
    anchors = _sliding_minimum(hashes, slack + 1)

    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.unique(np.concatenate([changes, starts, starts + counts]))
    cell = np.searchsorted(starts, bounds[:-1], "right") - 1
    in_cell = bounds[:-1] < (starts + counts)[cell]
    cell = cell[in_cell]
    first = bounds[:-1][in_cell]
    end = bounds[1:][in_cell]

    # A run may contain its own repeats if its anchor re-enters the window.
    entries = np.flatnonzero(hashes[slack:] == anchors)
    recurs = np.searchsorted(entries, end) > np.searchsorted(entries, first, "right")
    return cell, first - starts[cell], end - 1 - starts[cell], anchors[first], recurs


def _find_anchor_runs(
    window: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of window starts that share an anchor of ``window - slack`` bytes.

    Pieces are hashed in overlapping cells, so memory use does not grow with their length.
    """
    for chunk in iter_chunks(batches, "data", _WORKING_BYTES):
        data, offsets = flat_bytes(chunk["data"])
        n_windows = np.diff(offsets) - window + 1
        n_cells = -(-n_windows // _CELL_WINDOWS)
        cell_rows = np.arange(len(chunk)).repeat(n_cells)
        cell_offsets = concat_ranges(np.zeros_like(n_cells), n_cells) * _CELL_WINDOWS
        starts = offsets[cell_rows] + cell_offsets
        counts = np.minimum(n_windows[cell_rows] - cell_offsets, _CELL_WINDOWS)
        for cells in slice_by_size(counts + window, _WORKING_BYTES):
            start = starts[cells][0]
            end = (starts + counts)[cells][-1] + window - 1
            cell, first, last, anchors, recurs = _find_runs_in_cells(
                data[start:end], starts[cells] - start, counts[cells], window, slack
            )
            run_rows = cell_rows[cells][cell]
            base_offsets = cell_offsets[cells][cell]
            yield pa.record_batch(
                {
                    "piece": chunk["piece"].take(run_rows),
                    "first": base_offsets + first,
                    "last": base_offsets + last,
                    "anchor": anchors,
                    "copies": chunk["copies"].to_numpy()[run_rows] + recurs,
                }
            )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Pack sorted segments into blocks without splitting a ``(home, lane)`` group."""
    rows = (
        row
        for chunk in iter_chunks(batches, "data", _WORKING_BYTES)
        for row in chunk.to_pylist()
    )
    block, size = [], 0
    for _, segments in groupby(rows, itemgetter("home", "lane")):
        group = list(segments)
        group_size = sum(len(segment["data"]) * segment["copies"] for segment in group)
        if block and size + group_size > 2 * _WORKING_BYTES:
            yield block
            block, size = [], 0
        block += group
        size += group_size
    if block:
        yield block


def _search_blocks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs that repeat within their block, and those still to compare across salts."""
    for block in _blocks(batches):
        duplicates = [segment for segment in block if segment["copies"] > 1]
        repeats, distinct = classify_windows(
            [row["data"] for row in block + duplicates], window
        )
        pieces = pa.array([segment["piece"] for segment in block])
        is_salted = np.array([segment["lane"] is not None for segment in block])
        for is_repeat, runs, mask in (
            (True, repeats, repeats.owner < len(block)),
            (False, distinct, is_salted[distinct.owner]),
        ):
            indices, first, last = (values[mask] for values in runs)
            columns = [
                pieces.take(indices),
                first,
                last,
                np.full(len(indices), is_repeat),
            ]
            yield pa.record_batch(columns, ["piece", "first", "last", "is_repeat"])


def _can_merge_runs(run: Column, following: Column) -> Column:
    same_cell = following["first"] % _CELL_WINDOWS != 0
    return adjoin(run, following) & same_cell & (following["home"] == run["home"])


def _deduplicate_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per distinct segment, with a representative ``serial`` instead of its data."""
    return segments.groupBy("piece", "size", *extra_keys).agg(
        F.least(F.sum("copies"), F.lit(2)).alias("copies"),
        F.min("serial").alias("serial"),
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Repeat search over ``pieces``: byte strings in ``data``, with ``copies`` capped at 2."""

    window: int
    block_bytes: int
    scratch: Scratch

    def _routes(self, pieces: DataFrame, slack: int, home: Column) -> DataFrame:
        """Return each piece's runs of windows that may repeat, with their bucket key ``home``."""
        schema = f"{_RUN_SCHEMA}, anchor bigint, copies bigint"
        anchor_runs = pieces.mapInArrow(
            partial(_find_anchor_runs, self.window, slack), schema
        )
        runs = self.scratch.keep(anchor_runs)
        buckets = self.scratch.keep(
            runs.groupBy("anchor")
            .agg(F.sum("copies").alias("occurrences"), F.min(home).alias("home"))
            .filter(F.col("occurrences") > 1)
        )
        candidates = salted_left_join(runs, buckets, "anchor").filter(
            F.col("home").isNotNull()
        )
        routes = self.scratch.keep(
            merge_runs(candidates, ["piece"], _can_merge_runs, ["home"])
        )
        self.scratch.drop(runs, buckets)
        return routes

    def _stretches(self, pieces: DataFrame, routes: DataFrame) -> DataFrame:
        """Extract each routed run's segment as a new piece, with its ``parent`` and ``offset``."""
        size = (F.col("last") - F.col("first") + self.window).cast("int")
        data = F.substring("data", (F.col("first") + 1).cast("int"), size)
        return self.scratch.keep(
            left_join_lookup(pieces, routes, "piece")
            .select(F.col("piece").alias("parent"), "data", "copies", F.inline("runs"))
            .withColumns({"data": data, "size": size, "offset": F.col("first")})
            .withColumns(
                {"piece": digest("data"), "serial": F.monotonically_increasing_id()}
            )
            .drop(*RUN_BOUND_COLUMNS)
        )

    def _with_data(self, distinct: DataFrame, segments: DataFrame) -> DataFrame:
        representatives = broadcast_if_small(self.scratch.keep(distinct))
        return (
            segments.select("serial", "data")
            .join(representatives, "serial")
            .drop("serial")
        )

    def _searched(self, segments: DataFrame, may_split: bool) -> DataFrame:
        """Partition and search the segments. The salt ``lane`` is null unless a bucket is split."""
        distinct = _deduplicate_segments(segments, "home")
        n_salts = F.ceil(
            F.sum(F.col("size") * F.col("copies")) / self.block_bytes
        ).alias("lanes")
        oversized = (
            distinct.groupBy("home")
            .agg(n_salts)
            .filter((F.col("lanes") > 1) & may_split)
        )
        salted = left_join_lookup(
            distinct, self.scratch.keep(oversized), "home"
        ).select(
            "serial",
            "piece",
            "copies",
            "home",
            F.pmod(F.xxhash64("piece"), "lanes").alias("lane"),
        )
        return self.scratch.keep(
            self._with_data(salted, segments)
            .repartition("home", "lane")
            .sortWithinPartitions("home", "lane", "piece")
            .mapInArrow(
                partial(_search_blocks, self.window),
                f"{_RUN_SCHEMA}, is_repeat boolean",
            )
        )

    def repeated_runs(
        self, pieces: DataFrame, slacks: Sequence[int], home: Column
    ) -> DataFrame:
        """Return maximal ``runs`` (``first`` to ``last``) of repeated window starts per piece."""
        slack, *remaining_slacks = slacks
        segments = self._stretches(pieces, self._routes(pieces, slack, home))
        runs = self._searched(segments, may_split=bool(remaining_slacks))
        repeated = runs.filter("is_repeat").drop("is_repeat")
        pending = runs.filter("NOT is_repeat")
        if not pending.isEmpty():
            routes = self.scratch.keep(merge_runs(pending, ["piece"]))
            pending_segments = _deduplicate_segments(segments).join(
                routes, "piece", "semi"
            )
            subsegments = self._stretches(
                self._with_data(pending_segments, segments), routes
            )
            next_pieces = self._with_data(
                _deduplicate_segments(subsegments), subsegments
            )
            cross_block = self.repeated_runs(
                next_pieces, remaining_slacks, home=F.col("anchor")
            )
            repeated = repeated.union(_map_runs_to_parents(subsegments, cross_block))
        return merge_runs(
            _map_runs_to_parents(segments, merge_runs(repeated, ["piece"])), ["piece"]
        )


def _map_runs_to_parents(segments: DataFrame, merged_runs: DataFrame) -> DataFrame:
    """Explode each segment's ``runs`` into rows with offsets relative to its parent piece."""
    shifted = (
        (F.col("offset") + F.col(bound)).alias(bound) for bound in RUN_BOUND_COLUMNS
    )
    joined = salted_left_join(
        segments.select("parent", "offset", "piece"), merged_runs, "piece"
    )
    runs = joined.select(F.col("parent").alias("piece"), "offset", F.inline("runs"))
    return runs.select("piece", *shifted)


def _find_repeated_spans(
    contents: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the maximal ``removed_spans`` of each ``piece`` that contains repeats."""
    pieces = contents.filter(F.length("data") >= window).withColumn(
        "copies", F.lit(1).cast("long")
    )
    slacks = sorted({window // 2, window // 8, window // 64, 0}, reverse=True)
    bucket = F.xxhash64("piece", F.floor(F.col("first") / _CELL_WINDOWS))
    spans = covered_spans(F.col("runs"), window).alias("removed_spans")
    with lean_scratch(contents.sparkSession) as scratch:
        runs = _RepeatSearch(window, block_bytes, scratch).repeated_runs(
            pieces, slacks, home=bucket
        )
        return materialize_as_table(runs.select("piece", spans))


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    # Casts between binary and string preserve the bytes, even for partial UTF-8 characters.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", parts).cast("binary")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = 1 << 19
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte ``start`` and ``end``) and ``kept_bytes`` to every row.

    These replace input columns of the same name. A byte is removed if it lies in a substring of
    ``min_bytes`` bytes that also occurs at another position, in the same text or another, including
    overlaps. All occurrences are removed, so duplicate texts of at least that length become empty.
    Matches never cross text boundaries, and ids are ignored. Null text is treated as empty. A span
    may start or end inside a character; use ``make_valid_utf8`` to convert ``kept_bytes`` back to
    text. Empty input returns an empty result.

    Very long texts are hashed and searched in overlapping cells. ``block_bytes`` is the approximate
    limit on the bytes a task searches at once, using 60 bytes of memory per input byte. Neither the
    cell size nor the block size affects the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    data = coalesce_empty("row.text").cast("binary")
    rows = wrap_row(docs).withColumn("piece", digest(data))
    spans = _find_repeated_spans(
        rows.select("piece", data.alias("data")), min_bytes, block_bytes
    )
    deduplicated = (
        left_join_lookup(rows, spans, "piece")
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "kept_bytes",
            let(data, lambda raw: _remove_spans(raw, F.col("removed_spans"))),
        )
    )
    return unwrap_row(deduplicated, "removed_spans", "kept_bytes")
