"""Collocation mining with Rabin-Karp fingerprints.

1. Within a block of texts, polynomial prefix hashes over the words give every n-gram a fingerprint
   (Karp and Rabin, 1987). Occurrences with the same fingerprint are compared word by word, and
   each distinct n-gram becomes one entry: its fingerprint, its count and a pointer to it.
2. A shuffle sums the counts by fingerprint and returns pointers to the frequent n-grams.
3. Only those n-grams are read from the text and re-aggregated by their string value.

A hash collision can only inflate a total in step 2, and step 3 resolves it, so counts are exact.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import exact, coalesce_zero, scaled_quotient, total
from quarterlight.llm.blocks import (
    REQUEST_SCHEMA,
    FrequentHashCounter,
    resolve_count_requests,
    read_block_column,
    in_blocks,
    lean_scratch,
    build_hash_counter,
    unpack_entries,
)
from quarterlight.llm.columns import left_join_lookup, readable
from quarterlight.llm.text_arrays import (
    binary_slices,
    byte_class,
    find_words,
    flat_bytes,
    append_separator,
    concat_ranges,
    run_bounds,
    mix64,
    span_hashes,
    value_hashes,
)
from quarterlight.operators.frames import sum_by_key
from quarterlight.operators.skew import salted_left_join
from quarterlight.session import session_settings
from quarterlight.sources.workspace import Scratch, materialize_as_table

UNKNOWN_LANGUAGE = "und"

_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_BYTES = re.compile(b"[^ \t%b]*" % _DELIMITERS)
_IS_DELIMITER_BYTE = byte_class(b"[%b]" % _DELIMITERS)
_IS_WORD_BYTE = byte_class(_WORD_BYTES.pattern)
# Extra fingerprint bits beyond those needed to index every byte in the corpus.
_SPARE_BITS = 4
# A score is the Dice coefficient, 2a / (l + r), in millionths.
_SCORE_SCALE = 2_000_000


@dataclass(frozen=True)
class PhraseConfig:
    """Thresholds that control which phrases are reported.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is
    dropped if a longer candidate containing it has at least ``absorbing_share`` of its count.
    """

    max_words: int = 4
    min_count: int = 30
    absorbing_share: float = 0.8

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A phrase needs two words and one occurrence at least.")


def _cells(overlap: int, row: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Split a long text at word boundaries into chunks that overlap by up to ``overlap`` words."""
    text = memoryview(row["text"][0].as_buffer())
    start = 0
    overlap_words = []
    while start < len(text):
        end = _WORD_BYTES.match(text, min(start + size, len(text))).end()
        chunk = b" ".join(overlap_words) + text[start:end]
        yield pa.record_batch([row["lang"], [chunk], [len(overlap_words)]], row.schema)
        trailing_segment = chunk[max(map(chunk.rfind, _DELIMITERS)) + 1 :]
        start = end
        overlap_words = trailing_segment.rsplit(None, overlap)[-overlap:]


class _Block:
    """A tokenized block. An n-gram pointer is ``max_words * first word index + n - 1``.

    An n-gram that ends in an overlap (``carried``) word was already counted in an earlier chunk.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, max_words: int):
        self._max_words = max_words
        self._words = find_words(
            pc.ascii_lower(read_block_column(row, "text")), _IS_WORD_BYTE
        )
        langs = read_block_column(row, "lang").dictionary_encode()
        self._langs = langs.dictionary
        self._lang_of = langs.indices.to_numpy()[self._words.owners()]
        overlap_counts = read_block_column(row, "carried").to_numpy()
        self._is_own = np.ones(len(self._lang_of), bool)
        self._is_own[concat_ranges(self._words.bounds[:-1], overlap_counts)] = False

    def entries(self, bits: int) -> np.ndarray:
        """Return the fingerprint, count and pointer of each distinct n-gram per language."""
        encoded_words = self._words.strings().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        word_keys = word_ids.astype(np.int64) * len(self._langs) + self._lang_of
        hashes = value_hashes(encoded_words.dictionary)[word_ids]
        hashes += mix64(value_hashes(self._langs) + 1)[self._lang_of]
        segment_ids = np.flatnonzero(_IS_DELIMITER_BYTE[self._words.data]).searchsorted(
            self._words.starts
        )

        entry_batches = [np.empty((3, 0), np.uint64)]
        unused_bits = 64 - bits
        for n in range(1, min(self._max_words, len(segment_ids)) + 1):
            in_same_segment = (
                segment_ids[n - 1 :] == segment_ids[: len(segment_ids) - n + 1]
            )
            starts = np.flatnonzero(in_same_segment & self._is_own[n - 1 :])
            fingerprints = (
                span_hashes(hashes, starts, starts + n) >> unused_bits << unused_bits
            )
            for fingerprint, count, start in _count_distinct_ngrams(
                word_keys, starts, n, fingerprints
            ):
                fields = fingerprint, count, start * self._max_words + n - 1
                entry_batches.append(
                    np.stack([field.view(np.uint64) for field in fields])
                )
        return np.hstack(entry_batches)

    def spelled_out(self, pointers: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Resolve pointers to phrases, adding each language's word count under the empty phrase."""
        data, offsets = flat_bytes(append_separator(self._words.strings(), " "))
        starts, n_extra_words = np.divmod(pointers, self._max_words)
        sizes = offsets[starts + n_extra_words + 1] - offsets[starts] - 1
        bounds = np.cumsum(np.pad(sizes, (1, len(self._langs))))
        phrases = binary_slices(
            data[concat_ranges(offsets[starts], sizes)], bounds
        ).view(pa.string())
        langs = pa.concat_arrays([self._langs.take(self._lang_of[starts]), self._langs])
        n_words = np.bincount(self._lang_of[self._is_own], minlength=len(self._langs))
        return pa.table(
            {"lang": langs, "phrase": phrases, "count": np.append(counts, n_words)}
        )


def _count_distinct_ngrams(
    words: np.ndarray, starts: np.ndarray, n: int, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the fingerprint, count and one start index of each distinct n-gram, in batches.

    An occurrence that differs from the first with its fingerprint (a hash collision) is deferred
    to the next batch.
    """
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    starts = starts[order]
    while len(starts):
        bounds = run_bounds(fingerprints)
        heads, counts = bounds[:-1], np.diff(bounds)
        tails = concat_ranges(heads + 1, counts - 1)
        head_starts = starts[heads].repeat(counts - 1)
        tail_starts = starts[tails]
        is_collision = np.zeros(len(tails), bool)
        for offset in range(n):
            is_collision |= words[tail_starts + offset] != words[head_starts + offset]
        collisions = tails[is_collision]
        np.subtract.at(counts, heads.searchsorted(collisions) - 1, 1)
        yield fingerprints[heads], counts, starts[heads]
        fingerprints = fingerprints[collisions]
        starts = starts[collisions]


def _build_count_requests(
    tally: FrequentHashCounter,
    max_words: int,
    bits: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            requests = tally.ask(
                block_id, _Block(batch.slice(i, 1), max_words).entries(bits)
            )
            yield from requests.to_batches()


def _count_phrases(
    docs: DataFrame, config: PhraseConfig, bits: int | None, scratch: Scratch
) -> DataFrame:
    """Count frequent words and phrases per ``lang``; phrase ``''`` holds the total word count."""

    def resolve_phrases(row: pa.Table, responses: pa.Table) -> pa.Table:
        pointers, counts = unpack_entries(responses, 2).view(np.int64)
        return _Block(row, config.max_words).spelled_out(pointers, counts)

    lang = readable(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).alias("lang")
    texts = docs.select(lang, readable("text").alias("text"), F.lit(0).alias("carried"))
    blocks = scratch.keep(in_blocks(texts, partial(_cells, config.max_words - 1)))
    bits = bits or blocks.agg(total("n_bytes")).first()[0].bit_length() + _SPARE_BITS
    counter = build_hash_counter(blocks, config.min_count, with_pointers=True)
    requests_df = blocks.mapInArrow(
        partial(_build_count_requests, counter, config.max_words, bits), REQUEST_SCHEMA
    )
    responses_df = resolve_count_requests(counter, requests_df, scratch)
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
    block_counts = cogrouped.applyInArrow(
        resolve_phrases, "lang string, phrase string, count bigint"
    )
    counts = scratch.keep(
        sum_by_key(block_counts, ["lang", "phrase"]).filter(
            F.col("count") >= config.min_count
        )
    )
    scratch.drop(blocks, responses_df)
    return counts


def _n_words() -> Column:
    return F.size(F.split("phrase", " "))


def _slice_phrase(count: Column) -> Column:
    """Return the phrase's first ``count`` words, or its last ``-count`` words if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _drop_subsumed_phrases(counts: DataFrame, threshold: float) -> DataFrame:
    # A phrase is never more frequent than its subphrases, so checking one-word extensions suffices.
    subphrase = F.explode(
        F.array(_slice_phrase(_n_words() - 1), _slice_phrase(1 - _n_words()))
    )
    extension_counts = (
        counts.filter(_n_words() > 2)
        .select("lang", subphrase.alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    candidates = counts.filter(_n_words() > 1).join(
        extension_counts, ["lang", "phrase"], "left"
    )
    return candidates.filter(
        coalesce_zero("longer") < exact(threshold) * F.col("count")
    ).drop("longer")


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, scratch: Scratch
) -> DataFrame:
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), _n_words() - 1))
    )
    for name, n_words in (
        ("left_count", F.col("cut")),
        ("right_count", F.col("cut") - _n_words()),
    ):
        parts = scratch.keep(splits.withColumn("part", _slice_phrase(n_words)))
        splits = salted_left_join(
            parts, counts.toDF("lang", "part", name), "lang", "part"
        )
    score = scaled_quotient(
        _SCORE_SCALE, "count", F.col("left_count") + F.col("right_count")
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    scored = splits.groupBy(*candidates.columns).agg(weakest_split.alias("weakest"))
    return scored.select(*candidates.columns, "weakest.*")


def _top_phrases_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Rank the ``top_k`` phrases per language in two stages, so no task reads every partition."""
    n_buckets = math.isqrt(
        int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    ranked = scored.withColumn("heat", F.spark_partition_id() % n_buckets)
    for keys in (["lang", "heat"], ["lang"]):
        window = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top_k
        )
    return ranked.drop("heat")


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2_000,
    config: PhraseConfig = PhraseConfig(),
    fingerprint_bits: int | None = None,
) -> DataFrame:
    """Return the ``top_k`` phrases per ``lang``, with their ``rank``, ``count`` and ``score``.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, and then into
    words at spaces and tabs. A phrase is scored at its weakest split point (``cut``), taking the
    first on ties: ``2,000,000 * count // (left_count + right_count)``. Ranking ties are broken by
    count, then by ``phrase`` in byte order. ``lang_words`` is the language's total word count.

    A null language becomes ``und``; null and empty texts have no words. Duplicate rows are each
    counted. Very long texts are counted in full, in overlapping block-sized chunks. Other columns
    are ignored, and empty input produces empty output. ``fingerprint_bits`` affects only
    performance, never the result; by default it grows with the corpus size.
    """
    spark = docs.sparkSession
    # Push the limit down so that each task keeps only its local top phrases before the shuffle.
    limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)}
    with lean_scratch(spark) as scratch, session_settings(spark, limit_conf):
        counts = _count_phrases(docs, config, fingerprint_bits, scratch)
        scored = _score_weakest_splits(
            _drop_subsumed_phrases(counts, config.absorbing_share), counts, scratch
        )
        lang_totals = counts.filter("phrase = ''").select(
            "lang", F.col("count").alias("lang_words")
        )
        return materialize_as_table(
            left_join_lookup(
                _top_phrases_per_language(scored, top_k), lang_totals, "lang"
            )
        )
