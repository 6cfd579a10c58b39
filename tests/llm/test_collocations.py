"""Tests for collocation mining."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarterlight.llm import collocations, jobs, jobs_sql
from quarterlight.llm.blocks import in_blocks
from quarterlight.llm.collocations import PhraseConfig, mine_collocations
from quarterlight.session import session_settings
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_colliding_columns
from tests.measuring import rows_out_of

TEXTS_SCHEMA = "lang string, text string"
REPORT_COLUMNS = (
    "lang rank phrase count cut left_count right_count lang_words score".split()
)


def reference_collocations(rows, top_k, config):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for n in range(1, config.max_words + 1):
                ngrams = (words[i : i + n] for i in range(len(words) - n + 1))
                counts["und" if lang is None else lang].update(ngrams)
    for lang, freq in counts.items():
        candidates = [
            ngram
            for ngram in freq
            if len(ngram) > 1 and freq[ngram] >= config.min_count
        ]
        subsumed = {
            longer[i : i + n]
            for longer in candidates
            for n in range(2, len(longer))
            for i in range(len(longer) - n + 1)
            if 100 * freq[longer] >= 80 * freq[longer[i : i + n]]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            splits = (
                (k, freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
            )
            score, *split = min(
                (2_000_000 * freq[ngram] // (s[1] + s[2]), *s) for s in splits
            )
            scored.append((-score, -freq[ngram], b" ".join(ngram), split))
        words = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        for rank, (score, count, phrase, split) in enumerate(sorted(scored)[:top_k], 1):
            yield lang, rank, phrase.decode(), -count, *split, words, -score


def generate_random_texts(count):
    rng = random.Random(6)
    parts = [
        "new york city",
        "New York",
        "la la la",
        "É",
        "é",
        "😀",
        "￮",
        "x y",
        "\x00",
    ]
    parts += [f"w{i}" for i in range(40)]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    for _ in range(count):
        length = rng.randrange(80)
        text = "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(length)
        )
        yield rng.choice(["en", "en", "de", "", "und", None]), text or None


def test_report_matches_sql(spark, any_corpus):
    report = jobs.phrase_collocations(spark, any_corpus)
    assert_matches_sql(report, any_corpus, jobs_sql.PHRASE_COLLOCATIONS)


@pytest.mark.parametrize("bits", [None, 5])
def test_counts_are_exact_across_blocks_and_shuffles_despite_fingerprint_collisions(
    spark, without_broadcasts, tiny_blocks, bits
):
    rows = list(generate_random_texts(500))
    config = PhraseConfig(max_words=5, min_count=4)
    docs = with_colliding_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    expected = list(reference_collocations(rows, 300, config))
    assert len(expected) > 600
    actual = mine_collocations(docs, 300, config, bits)
    assert_same_rows(actual.select(REPORT_COLUMNS).collect(), expected)


def test_long_texts_are_split_into_small_blocks_and_fully_counted(
    spark, tiny_blocks, monkeypatch
):
    block_sizes = []

    def spy_in_blocks(*args):
        blocks = in_blocks(*args)
        block_sizes.extend(size for (size,) in blocks.select("n_bytes").collect())
        return blocks

    monkeypatch.setattr(collocations, "in_blocks", spy_in_blocks)
    long_text = " ".join(text or "" for _, text in generate_random_texts(150))
    config = PhraseConfig(min_count=2)
    rows = [
        *generate_random_texts(5),
        ("en", long_text),
        ("de", re.sub(r"[.,!?\n\v]", " ", long_text)),
        ("far", ("one" + " " * 9_000 + "two\t" + "é" * 200 + " ") * 3),
        (None, "o " * 9_000),
        ("mute", "." * 9_000),
    ]
    actual = mine_collocations(spark.createDataFrame(rows, TEXTS_SCHEMA), 5_000, config)
    assert_same_rows(
        actual.select(REPORT_COLUMNS).collect(),
        reference_collocations(rows, 5_000, config),
    )
    assert max(block_sizes) < 5_000 < len(long_text) / 4


def test_final_ranking_receives_only_partial_top_k_rows(spark, as_if_large):
    rows = [("en", text) for _, text in generate_random_texts(100)]
    config = PhraseConfig(min_count=2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        with rows_out_of(spark, "WindowGroupLimit") as row_counts:
            actual = mine_collocations(
                spark.createDataFrame(rows, TEXTS_SCHEMA), 5, config
            )
    assert_same_rows(
        actual.select(REPORT_COLUMNS).collect(), reference_collocations(rows, 5, config)
    )
    *downstream_counts, map_side_count = sorted(row_counts)
    assert (
        map_side_count == 9 * 5
        and len(downstream_counts) == 3
        and max(downstream_counts) == 3 * 5
    )


def test_thresholds_overlaps_and_ties_match_hand_computed_values(spark):
    texts = (
        ["a b c"] * 32 + ["a b"] * 8 + ["b c"] * 9 + ["x y"] * 29 + ["x. y", "o " * 32]
    )
    docs = spark.createDataFrame([(None, text) for text in texts], TEXTS_SCHEMA)
    assert mine_collocations(docs).select(REPORT_COLUMNS).sort("rank").collect() == [
        ("und", 1, "o o o", 30, 1, 32, 31, 222, 952_380),
        ("und", 2, "b c", 41, 1, 49, 41, 222, 911_111),
        ("und", 3, "a b c", 32, 1, 40, 41, 222, 790_123),
    ]
