"""Tests for removing passages duplicated from earlier documents."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterlight.llm import jobs, jobs_sql
from quarterlight.llm.copied_passages import remove_copied_passages
from quarterlight.llm.recompression import window_cores
from quarterlight.llm.text_arrays import mix64
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, replace_words, prose, with_colliding_columns


def reference_passage_removal(rows, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(tuple(words[i : i + window_size]), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for i in range(len(words) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[tuple(words[i : i + window_size])] < doc_id:
                removed.update(range(i, i + window_size))
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), list(zip(starts, ends)), kept_text.decode()


def assert_removal_matches_reference(spark, rows, window_size):
    result = remove_copied_passages(
        with_colliding_columns(documents(spark, rows)), window_size
    ).collect()
    assert {row.words for row in result} == {"mine"}
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.removed_spans)), r.kept_text)
        for r in result
    ]
    assert_same_rows(actual, reference_passage_removal(rows, window_size))


def hash_word_ids(word_ids):
    return mix64(np.array(word_ids, np.uint64) + 1)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=90), st.integers(1, 60))
def test_window_core_is_independent_of_surrounding_text(word_ids, window_size):
    window_size = min(window_size, len(word_ids))
    isolated_cores = [
        window_cores(hash_word_ids(word_ids[i : i + window_size]), window_size)[0]
        for i in range(len(word_ids) - window_size + 1)
    ]
    assert window_cores(hash_word_ids(word_ids), window_size).tolist() == isolated_cores


def test_cores_are_long_and_shared_by_many_windows():
    cores = window_cores(hash_word_ids(range(20_000)), 50)
    assert np.mean(cores >> 58) > 7
    assert len(set(cores)) < len(cores) / 8


def test_digests_match_sql(spark, any_corpus):
    assert_matches_sql(
        jobs.first_copies(spark, any_corpus), any_corpus, jobs_sql.FIRST_COPIES
    )


def test_handles_window_boundaries_periodic_text_id_edge_cases_and_long_texts(spark):
    passage = prose(50, "passage")
    long_text = prose(70_000, "long")
    # Distinct words whose polynomial hashes collide modulo 2**64.
    colliding_words = [
        "".join(pair[i.bit_count() % 2] for i in range(2_048)) for pair in ("ab", "ba")
    ]
    rows = [
        (5, f"before {passage} after"),
        (5, passage),
        (6, passage.replace(" ", " \t\n")),
        (7, passage.rpartition(" ")[0]),
        (8, passage.upper()),
        (None, passage),
        (9, f"{passage} between {passage}"),
        (9, f"{passage} between {passage}"),
        (-3, f"{prose(60, 'own')} " * 3),
        (10, "la " * 50),
        (11, "do " + "la " * 400 + "re"),
        (12, "tick tock " * 25),
        (13, "tock tick " * 25),
        (14, "tock " + "tick tock " * 99),
        (15, replace_words(long_text, 3, 65_530, 65_600, 69_960)),
        (16, long_text),
        *((17 + i, f"{word} " * 50) for i, word in enumerate(colliding_words)),
    ]
    assert_removal_matches_reference(spark, rows, 50)


def test_handles_hot_passage_and_random_repeats(spark, without_broadcasts):
    rng = random.Random(7)
    passage = prose(30, "hot").split()

    def make_padding():
        return rng.choices("abc", k=rng.randrange(40))

    texts = [
        " ".join(make_padding() + passage[rng.randrange(25) :] + make_padding())
        for _ in range(400)
    ]
    assert_removal_matches_reference(
        spark, list(zip(rng.sample(range(999), 450), texts + texts[:50])), 12
    )
