"""Tests for the source divergence audit."""

import random
import re
from collections import Counter

from quarterlight.llm import iceberg_terms, jobs, jobs_sql
from quarterlight.llm.combining import partial_totals
from quarterlight.llm.divergence import TileConfig, audit_sources
from quarterlight.llm.iceberg_terms import find_frequent_terms
from quarterlight.sources.workspace import Scratch
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_colliding_columns

TEXTS_SCHEMA = "lang string, source string, text string"
REPORT_COLUMNS = ["lang", "source", "item", "value", "rank"]


def tokenize_terms(text):
    return [
        term.decode() for term in re.findall(rb"[a-z\x80-\xFF]+", text.encode().lower())
    ]


def gap(p, q):
    return (p - q) ** 2 // (p + q)


def smoothed_term_frequencies(counts, vocab):
    total = sum(counts[term] for term in vocab) + 2 * len(vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}


def rank_items(lang, source, values):
    sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
    return [
        (lang, source, item, values[item], rank)
        for rank, item in enumerate(sorted_items, 1)
    ]


def reference_divergence_audit(rows, min_documents):
    rows, pairs, overused = [[value or "" for value in row] for row in rows], [], []
    for lang in {row[0] for row in rows}:
        texts = [
            (source, tokenize_terms(text))
            for row_lang, source, text in rows
            if row_lang == lang
        ]
        doc_freq = Counter(term for _, terms in texts for term in set(terms))
        vocab = [term for term in doc_freq if doc_freq[term] >= min_documents]
        counts = {source: Counter() for source, _ in texts}
        for source, terms in texts:
            counts[source].update(terms)
        q = smoothed_term_frequencies(sum(counts.values(), Counter()), vocab)
        p_by_source = {
            source: smoothed_term_frequencies(tf, vocab)
            for source, tf in counts.items()
        }
        for source, p in p_by_source.items():
            others = p_by_source.keys() - {source}
            divergences = {
                other: sum(gap(p[term], p_by_source[other][term]) for term in vocab)
                for other in others
            }
            overuse_scores = {
                t: gap(p[t], q[t]) for t in vocab if counts[source][t] and p[t] > q[t]
            }
            pairs += rank_items(lang, source, divergences)
            overused += rank_items(lang, source, overuse_scores)[:10]
    return pairs, overused


def test_report_matches_sql(spark, any_corpus):
    report = jobs.source_divergence(spark, any_corpus)
    assert_matches_sql(report, any_corpus, jobs_sql.SOURCE_DIVERGENCE)


def test_audit_with_small_tiles_matches_reference(spark, without_broadcasts):
    rng = random.Random(8)

    def make_text():
        terms = ("".join(rng.choices("aAbé😀", k=rng.randint(1, 5))) for _ in range(40))
        return rng.choice(" 7_-").join(terms)

    sources = [None, "", "é", *["hot"] * 8, *(f"s{i}" for i in range(10))]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(sources), make_text())
        for _ in range(300)
    ]
    rows += [
        ("en", "mute", None),
        ("xx", "a", "rare"),
        ("xx", "b", ""),
        *[("solo", "a", "b")] * 5,
    ]
    docs = with_colliding_columns(spark.createDataFrame(rows, TEXTS_SCHEMA))
    audit = audit_sources(docs, min_documents=4, tiling=TileConfig(sources=4, terms=16))
    for actual, expected in zip(audit, reference_divergence_audit(rows, 4)):
        assert_same_rows(actual.select(REPORT_COLUMNS).collect(), expected)


def test_term_must_meet_min_document_frequency_even_if_its_prefixes_do(spark):
    long_term = "z" * 300
    shared = f"abc abcd abcde abcdefgh abcé {long_term}"
    texts = [
        f"{shared} abcdefghx {long_term}x",
        f"{shared} abcdefghy {long_term}y",
        "often " * 50,
    ]
    rows = [("en", text) for text in texts] + [("de", "often abc")]
    with Scratch(spark) as scratch:
        actual = find_frequent_terms(
            spark.createDataFrame(rows, "lang string, text string"), 2, scratch
        )
        assert_same_rows(actual.collect(), [("en", term, 2) for term in shared.split()])


def test_extensions_of_pruned_prefix_are_not_shuffled(spark, monkeypatch):
    shuffled_prefixes = []

    def spy_partial_totals(*args):
        totals = partial_totals(*args)
        shuffled_prefixes.append(
            {(lang, bytes(prefix)) for lang, prefix, _ in totals.collect()}
        )
        return totals

    monkeypatch.setattr(iceberg_terms, "partial_totals", spy_partial_totals)
    rows = [("en", "common seldom"), ("en", "commit"), ("de", "common")]
    with Scratch(spark) as scratch:
        texts = spark.createDataFrame(rows, "lang string, text string")
        assert find_frequent_terms(texts, 2, scratch).isEmpty()
    first_pass, second_pass = shuffled_prefixes
    assert first_pass == {("en", b"comm"), ("en", b"seld"), ("de", b"comm")}
    assert second_pass == {("en", b"common"), ("en", b"commit")}
