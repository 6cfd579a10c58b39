"""Tests for URL classification. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarterlight.llm import jobs
from quarterlight.llm.urls import (
    DEFAULT_RULES,
    UrlModel,
    UrlRule,
    entropy,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_colliding_columns

# Each case is a URL followed by its expected host, path, matching rule and rule verdict.
CASES = [
    (
        "https://Shop.EXAMPLE.net/en/A?x#y",
        "shop.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    (
        "http://a.example.com/de/" + "x" * 9_000,
        "a.example.com",
        "/de/" + "x" * 9_000,
        "example.com/de/",
        "block",
    ),
    ("x://É.org/fr/\n1#http://b.net/", "É.org", "/fr/\n1", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?to=/en/", "example.net", "", None, None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
    ("http://planet/", "planet", "/", None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, corpus_of):
    pages = [(i, case[0], None) for i, case in enumerate(CASES)]
    result = jobs.url_verdicts(spark, corpus_of(pages=[*pages, pages[0]])).collect()
    assert all(row.verdict in ("allow", "block") for row in result)
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in result],
        [(i, *CASES[i][1:]) for i in [*range(len(CASES)), 0]],
    )


def test_empty_input_returns_no_verdicts(spark, corpus_of):
    assert jobs.url_verdicts(spark, corpus_of()).isEmpty()


def generate_urls(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        subdomain = rng.choice(("news", "wiki", "shop"))
        number = rng.randrange(10 ** rng.randint(1, 4))
        yield rng.choice(
            [
                (f"https://{subdomain}.example.org/story/{number}", False),
                (f"https://{subdomain}.example.com/a/b/{number}?page=2", False),
                (f"https://{subdomain}.exemple.org/story/{number}", True),
                (
                    f"https://{subdomain}.example.org/{rng.getrandbits(96):x}?a=1&b=2&c={number}",
                    True,
                ),
            ]
        )


def test_model_classifies_held_out_urls_by_lexical_features_and_suffix(
    spark, without_broadcasts
):
    train_df, held_out_df = (
        with_colliding_columns(
            spark.createDataFrame(
                generate_urls(300, seed), "url string, blocked boolean"
            )
        )
        for seed in (1, 2)
    )
    model = fit_url_model(train_df, held_out_df, max_training_urls=200, trees=4)
    predictions = classify_urls(held_out_df, model, rules=[]).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions)
        >= 0.98 * 300
    )
    assert {row.features for row in predictions} == {"mine"}


@pytest.mark.parametrize(
    "label, verdict", [(True, "block"), (False, "allow"), (None, "allow")]
)
def test_single_class_labels_give_constant_verdict_and_rule_ties_block(
    spark, label, verdict
):
    rows = [("http://a.test/", label), ("http://b.test/", label)]
    pages_df = spark.createDataFrame(rows, "url string, blocked boolean")
    tied_rules = [UrlRule("allow", "b.test"), UrlRule("block", "b.test")]
    classified_df = classify_urls(
        pages_df, fit_url_model(pages_df, pages_df), tied_rules
    ).orderBy("url")
    assert [row.verdict for row in classified_df.collect()] == [verdict, "block"]


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "aaaa", "abab", "https://é.example/😀😀"]
    actual = spark.range(1).select(*(entropy(F.lit(text)) for text in texts)).first()
    for text, bits in zip(texts, actual):
        char_probs = [count / len(text) for count in Counter(text).values()]
        assert bits == pytest.approx(
            -sum(prob * math.log2(prob) for prob in char_probs)
        )


def generate_unseen_site_urls(num_sites, urls_per_site, noise_rate, seed):
    """Yield labeled URLs, with numeric paths for blocked sites and labels flipped at ``noise_rate``."""
    rng = random.Random(seed)
    for _ in range(num_sites):
        site_name = "".join(rng.choices("abcdefghij", k=10))
        is_blocked = rng.random() < 0.5
        for _ in range(urls_per_site):
            path = "".join(
                rng.choices("0123456789" if is_blocked else "klmnopqrst", k=12)
            )
            yield f"https://{site_name}.test/{path}", is_blocked != (
                rng.random() < noise_rate
            )


@pytest.mark.parametrize("per_site, noise", [(1, 0.05), (20, 0.0)])
def test_model_generalizes_to_unseen_sites(spark, per_site, noise):
    train_df, unseen_df = (
        spark.createDataFrame(rows, "url string, blocked boolean")
        for rows in (
            generate_unseen_site_urls(2_000 // per_site, per_site, noise, seed=1),
            generate_unseen_site_urls(500, 1, noise, seed=2),
        )
    )
    model = fit_url_model(train_df, train_df.union(unseen_df), trees=3)
    predictions = classify_urls(unseen_df, model, rules=[]).collect()
    assert (
        sum((row.verdict == "block") == row.blocked for row in predictions) >= 0.9 * 500
    )


def read_by_hand(url):
    """Compute the expected host, path, matching rule and lexical features in plain Python."""
    host_and_path = re.split("[?#]", url.partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        rule.host + rule.path
        for rule in DEFAULT_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    query = url.partition("#")[0].partition("?")[2]
    char_probs = [count / len(url) for count in Counter(url).values()]

    def count_segments(text, separators):
        return sum(map(bool, re.split(separators, text)))

    return (
        *(host, path, max(matching_rules, key=len, default=None)),
        *(
            len(url),
            len(host),
            count_segments(host, "[.]"),
            host.count("-"),
            count_segments(path, "/"),
        ),
        sum(map(str.isdigit, url)) / len(url),
        0.0 - sum(prob * math.log2(prob) for prob in char_probs),
        *(count_segments(query, "[&;]"), len(query)),
    )


def test_rules_and_features_match_reference(spark):
    rng = random.Random(9)
    host_parts = ["example.", "Example.", "a-b.", "net", "net", "com", "org", "É", ":8"]
    trailing_parts = [
        "/",
        "/en/",
        "/de/",
        "/fr/",
        "?",
        "#",
        "a=1",
        "&",
        ";",
        "://",
        "42",
    ]
    urls = [
        rng.choice(["http://", "x://", "//"])
        + "".join(rng.choices(host_parts, k=rng.randrange(4)))
        + "".join(rng.choices(trailing_parts, k=rng.randrange(6)))
        for _ in range(2_000)
    ]
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    classified_df = classify_urls(pages_df, UrlModel(None, pages_df, 0.0))
    actual = classified_df.select(
        "host", "path", "rule", *lexical_features().values()
    ).collect()
    assert len({row.rule for row in actual}) == 5
    assert_same_rows(actual, map(read_by_hand, urls))


def test_model_detects_spam_within_site_suffix_when_no_rule_matches(spark, medium_data):
    predictions = jobs.url_verdicts(spark, medium_data).filter("rule IS NULL").collect()
    is_spam = [
        bool(re.search("casino|bets|adult|pills|ads|spam", row.host))
        for row in predictions
    ]
    assert [row.verdict == "block" for row in predictions] == is_spam and any(is_spam)
