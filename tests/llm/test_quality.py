"""Tests for document quality rules."""

import re
from collections import Counter

from quarterlight.llm import jobs
from quarterlight.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    prose,
    read_table_rows,
    with_colliding_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_metrics_match_reference(spark, data_dir):
    result = jobs.quality_verdicts(spark, data_dir).collect()
    source_rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in source_rows
    ]
    assert_same_rows([row[:7] for row in result], expected)
    assert not any(row.kept and row.base_failed for row in result)


def test_metrics_match_reference(spark, any_corpus):
    assert_metrics_match_reference(spark, any_corpus)


def test_metrics_match_reference_at_boundaries(spark, corpus_of):
    passage = prose(15, "passage")
    texts = [
        *("a " * count for count in (7, 8, 9, 19, 20)),
        *(
            f"{passage} {prose(filler_length, 'filler')} {passage}"
            for filler_length in (69, 70)
        ),
        f"{prose(8, 'near')} {replace_words(prose(8, 'near'), 3)}",
        "one\none\n\n \n \none\r\none \n#*$%&|<>",
    ]
    assert_metrics_match_reference(spark, corpus_of(documents=enumerate(texts)))


def test_each_quality_defect_fails_only_its_own_rule(spark):
    clean_text = prose(60, "clean")
    lines = [prose(6, seed) for seed in range(10)]
    failing_text_by_rule = {
        "symbols": clean_text.replace("a ", "a### "),
        "capitals": clean_text.upper(),
        "few_stop_words": clean_text.replace(" the", ""),
        "words_without_letters": f"{clean_text} {' '.join(map(str, range(100, 140)))}",
        "word_length": f"{clean_text} {'x' * 900}",
        "repeated_lines": clean_text + "\nmenu" * 5,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    rows = [
        (None, clean_text, None),
        *((None, text, name) for name, text in failing_text_by_rule.items()),
    ]
    for row in evaluate_quality(documents(spark, rows)).collect():
        assert (row.failed_rules, row.kept) == (
            ([row.source], False) if row.source else ([], True)
        )


def test_verdicts_agree_with_quality_labels(spark, medium_data):
    labels = dict(read_table_rows(medium_data, "labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in jobs.quality_verdicts(spark, medium_data).collect()
        if row[0] in labels
    ]
    assert all(
        row.kept or row.base_failed for row in labeled_rows if labels[row.doc_id]
    )
    low_quality_kept_flags = [
        row.kept for row in labeled_rows if not labels[row.doc_id]
    ]
    assert sum(low_quality_kept_flags) < 0.05 * len(low_quality_kept_flags)


def test_custom_rules_preserve_passing_rows_without_python_udfs_or_shuffle(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    )
    filtered_df = drop_low_quality(docs_df, [QualityRule("long", "n_words", at_most=2)])
    assert_same_rows(filtered_df.collect(), docs_df.filter("doc_id != 2").collect())
    assert not re.search(
        "Python|Arrow|Exchange",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert drop_low_quality(docs_df, []).count() == 3
