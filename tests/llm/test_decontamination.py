"""Tests for detecting benchmark contamination in documents."""

import hashlib
import re

from quarterlight.llm import jobs
from quarterlight.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    read_table_rows,
    with_colliding_columns,
)
from tests.measuring import rows_out_of

ITEM = prose(14, "item")
BENCHMARK = [
    (9, ITEM),
    (10, f"{prose(3, 'lead')} {ITEM}"),
    (10, "Solitary"),
    (11, "two words"),
    (12, "la " * 10),
    (None, "nameless little item here"),
    (13, "?!"),
]
TEXTS = [
    ITEM,
    f"{prose(5_000, 'long')} {ITEM.replace(' ', ', ').replace('a', 'A')}",
    ITEM.upper(),
    " ".join(ITEM.split()[:9]),
    " ".join(ITEM.split()[4:]),
    replace_words(ITEM, 7),
    "a SOLITARY word, two-words and two",
    "la " * 9,
    "la " * 25,
    "the nameless little item here",
]


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(data):
    item_ids_by_ngram = {}
    for item_id, text in read_table_rows(data, "benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[i : i + 10], set()).add(item_id)
    for doc_id, text in read_table_rows(data, "documents", "doc_id", "text"):
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(words[i : i + size]):
                    hit_positions.update(range(i, i + size))
                    item_ids |= matched_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        )


def test_hits_match_brute_force_reference(spark, any_corpus):
    assert_same_rows(
        jobs.benchmark_contamination(spark, any_corpus).collect(),
        reference_contamination(any_corpus),
    )


def test_handles_short_items_overlaps_and_near_misses_without_broadcast_joins(
    spark, corpus_of, without_broadcasts
):
    data = corpus_of(documents=enumerate(TEXTS), benchmark=BENCHMARK)
    assert_same_rows(
        jobs.benchmark_contamination(spark, data).collect(),
        reference_contamination(data),
    )


def test_reports_hit_word_positions_and_item_ids(spark):
    items = spark.createDataFrame(
        [("q1", "b c d"), ("q2", "x")], "item_id string, text string"
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b c e c d x")]), items, 2
    ).collect()
    assert (row.hit_words, row.item_ids) == ([1, 2, 4, 5, 6], ["q1", "q2"])


def test_preserves_clean_rows_that_share_an_id_with_contaminated_rows(spark):
    rows = [(1, ITEM), (1, "clean"), (None, ITEM), (None, "clean"), (None, None)]
    docs = with_colliding_columns(documents(spark, rows))
    items = spark.createDataFrame(BENCHMARK, "item_id bigint, text string")
    expected = [row for row in docs.collect() if row.text != ITEM]
    assert_same_rows(
        drop_contaminated(docs, with_colliding_columns(items)).collect(), expected
    )


def test_prompt_shared_by_all_items_does_not_cause_join_explosion(spark, corpus_of):
    prompt = prose(30, "prompt")
    items = [(item_id, f"{prompt} {prose(12, item_id)}") for item_id in range(1_000)]
    text = " ".join(f"{prompt} {prose(5, i)}" for i in range(200))
    data = corpus_of(documents=[(1, text), (2, "clean")], benchmark=items)
    with rows_out_of(spark, "Join") as join_row_counts:
        result = jobs.benchmark_contamination(spark, data).collect()
    assert_same_rows(result, reference_contamination(data))
    assert 4_000 < max(join_row_counts) < 110_000
