"""Tests for exact substring deduplication."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import jobs
from quarterlight.llm.burrows_wheeler import (
    classify_windows,
    build_lcp_array,
    build_suffix_array,
)
from quarterlight.llm.repeats import _find_anchor_runs, remove_repeats
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    read_table_rows,
    with_colliding_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"ab \x00\xff"), max_size=60).map(bytes)


def find_repeat_offsets(strings, length):
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in strings
    ]
    counts = Counter(window for string_windows in windows for window in string_windows)
    return [
        [i for i, window in enumerate(string_windows) if counts[window] > 1]
        for string_windows in windows
    ]


def reference_repeat_removal(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    strings = [(text or "").encode() for text in texts]
    for data, starts in zip(strings, find_repeat_offsets(strings, length)):
        removal_mask = bytearray(len(data))
        for start in starts:
            removal_mask[start : start + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_removal_matches_reference(spark, texts, length, **options):
    docs_df = with_colliding_columns(documents(spark, enumerate(texts)))
    result = remove_repeats(docs_df, length, **options).orderBy("doc_id").collect()
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in result]
    assert actual == list(reference_repeat_removal(texts, length))


@settings(deadline=None, database=None, max_examples=150)
@given(BYTE_STRINGS, st.integers(1, 20))
def test_lcp_array_matches_naive_suffix_sort(data, limit):
    symbols = [byte + 1 for byte in data] + [0]
    suffixes = sorted(symbols[i:] for i in range(len(symbols)))
    expected = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    symbol_array = np.array(symbols, np.uint16)
    bwt = symbol_array[build_suffix_array(symbol_array, limit) - 1]
    assert build_lcp_array(bwt, limit).tolist() == [0, *expected, 0]


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=5), st.integers(1, 9))
def test_classify_windows_matches_reference(strings, length):
    repeats, representatives = (
        [
            (string_idx, i)
            for string_idx, first, last in zip(*runs)
            for i in range(first, last + 1)
        ]
        for runs in classify_windows(strings, length)
    )
    expected_offsets = find_repeat_offsets(strings, length)
    assert repeats == [
        (string_idx, i)
        for string_idx, starts in enumerate(expected_offsets)
        for i in starts
    ]
    windows = {
        data[i : i + length] for data in strings for i in range(len(data) - length + 1)
    }
    assert sorted(
        strings[string_idx][i : i + length] for string_idx, i in representatives
    ) == sorted(windows)


def test_removal_stats_and_digests_match_reference(spark, any_corpus):
    source_rows = read_table_rows(any_corpus, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        source_rows, reference_repeat_removal([row[1] for row in source_rows], 400)
    ):
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_passages(spark, any_corpus).collect(), expected)


def test_handles_boundaries_overlaps_and_long_texts(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=1_500))
    long_text = prose(25_000, "long")
    texts = [
        *(f"{delimiter}{letters[:400]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[400:799]}{delimiter}" for delimiter in "34"),
        letters[800:1_000],
        letters[1_000:1_300],
        letters[800:1_300],
        "x" * 400,
        "y" * 401,
        "period" * 70,
        prose(45, "turn") * 3,
        f"ä{prose(90, 'split')}é",
        f"Ĥ{prose(90, 'split')}è",
        long_text,
        replace_words(long_text, 3, 10_000, 10_030),
    ]
    assert_removal_matches_reference(spark, texts, 400)


def test_skewed_passage_is_split_across_blocks_without_losing_matches(
    spark, as_if_large
):
    rng, passage = random.Random(1), prose(12, "hot")

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    texts = [
        generate_padding() + passage[: rng.randrange(40, 80)] + generate_padding()
        for _ in range(300)
    ]
    periodic_texts = [
        ("tick tock " * 30)[start : start + rng.randrange(60, 200)]
        for start in range(40)
    ]
    assert_removal_matches_reference(
        spark, texts + texts[:20] + periodic_texts, 64, block_bytes=300
    )


def test_anchor_search_peak_memory_is_below_16_mb_input_size():
    size = 16 << 20
    data = random.Random(0).randbytes(size)
    batch = pa.record_batch({"piece": [b""], "data": [data], "copies": [1]})
    tracemalloc.start()
    try:
        runs = pa.Table.from_batches(_find_anchor_runs(400, 200, [batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < size
    assert [*runs["first"].to_numpy(), size - 399] == [0, *runs["last"].to_numpy() + 1]
