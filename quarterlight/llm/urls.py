"""URL classification with allow and block rules, falling back to gradient-boosted trees.

The model uses only lexical URL features and host suffix statistics, so a page can be classified
before it is fetched.

To prevent target leakage, training URLs use out-of-fold label statistics. Site-level label
statistics are also masked for half of the training URLs, so that the model learns to handle
unseen sites.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_zero, safe_divide, total
from quarterlight.llm.columns import (
    left_join_lookup,
    wrap_row,
    let,
    lower_ascii,
    coalesce_empty,
    unwrap_row,
)
from quarterlight.operators.frames import union_all
from quarterlight.sources.workspace import Scratch, materialize_as_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Statistics are computed for a host's last DNS label, such as "org", and for its last two.
_SUFFIX_LABELS = (1, 2)
# Pseudo-count used to smooth each suffix's block rate toward the global rate.
_PRIOR_URLS = 20
_FOLDS = 5


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = tuple(
    "casino bets betting poker adult porn xxx pills viagra ads spam".split()
)


class UrlModel(NamedTuple):
    """A fitted URL classifier. ``trees`` is None if the labels had fewer than two classes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 2)


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    return wrap_row(
        pages, url=coalesce_empty(url), host=url_host(url), path=url_path(url)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def entropy_from_sorted(characters: Column) -> Column:
        run_ends = F.transform(
            characters,
            lambda char, i: F.when(~char.eqNullSafe(F.get(characters, i + 1)), i + 1),
        )
        probs = let(
            F.array_compact(run_ends),
            lambda ends: F.transform(
                ends,
                lambda end, i: (end - coalesce_zero(F.get(ends, i - 1)))
                / F.size(characters),
            ),
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    return let(F.sort_array(F.split(text, "")), entropy_from_sorted)


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions over the ``url``, ``host`` and ``path`` columns."""

    def count_matches(col_name: str, pattern: str) -> Column:
        return F.regexp_count(col_name, F.lit(pattern))

    query = F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": coalesce_zero(
            safe_divide(count_matches("url", "[0-9]"), F.length("url"))
        ),
        "entropy": entropy(F.col("url")),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "query_length": F.length(query),
    }


def _suffix(labels: int) -> Column:
    return F.substring_index("host", ".", -labels)


def _fold() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(_FOLDS))


def _block_rate(
    stats: Column, is_visible: Callable[[int], Column], prior: float
) -> Column:
    """Compute a suffix's smoothed block rate over the folds selected by ``is_visible``."""
    n_blocked, n_labeled = (
        sum(
            coalesce_zero(F.when(is_visible(fold), stats[name][fold]))
            for fold in range(_FOLDS)
        )
        for name in ("blocked", "labelled")
    )
    return (n_blocked + _PRIOR_URLS * prior) / (n_labeled + _PRIOR_URLS)


def _visible_in_training(labels: int, fold: int) -> Column:
    is_site_masked = (F.hash("url") % 2 == 0) & (labels > 1)
    return (_fold() != fold) & ~is_site_masked


def _with_features(
    parsed: DataFrame,
    suffix_stats: DataFrame,
    prior: float,
    is_visible: Callable[[int, int], Column] = lambda labels, fold: F.lit(True),
) -> DataFrame:
    features = list(lexical_features().values())
    for labels in _SUFFIX_LABELS:
        stats_col = f"suffix_{labels}"
        keyed = parsed.withColumn("suffix", _suffix(labels))
        parsed = left_join_lookup(
            keyed, suffix_stats.toDF("suffix", stats_col), "suffix"
        )
        block_rate = _block_rate(F.col(stats_col), partial(is_visible, labels), prior)
        features += [coalesce_zero(f"{stats_col}.urls"), block_rate]
    return parsed.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def _suffix_statistics(corpus: DataFrame, examples: DataFrame) -> DataFrame:
    """Count each suffix's corpus ``urls``, and its ``labelled`` and ``blocked`` URLs per fold."""
    fold_labels = [
        F.when(F.col("fold") == fold, F.col("label")) for fold in range(_FOLDS)
    ]
    stats = F.struct(
        total("urls").alias("urls"),
        F.array(*map(F.count, fold_labels)).alias("labelled"),
        F.array(*map(total, fold_labels)).alias("blocked"),
    )
    corpus_hosts = corpus.select("host", F.lit(1).alias("urls"))
    return (
        union_all(
            [corpus_hosts, examples.select("host", "label", _fold().alias("fold"))]
        )
        .withColumn(
            "suffix",
            F.explode(F.array_distinct(F.array(*map(_suffix, _SUFFIX_LABELS)))),
        )
        .groupBy("suffix")
        .agg(stats.alias("figures"))
    )


def fit_url_model(
    labeled: DataFrame,
    pages: DataFrame,
    max_training_urls: int = 50_000,
    trees: int = 16,
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean ``blocked``, ignoring unlabeled rows.

    Suffix statistics cover all ``pages`` and all labels. The trees are fitted on at most
    ``max_training_urls`` distinct labeled URLs, sampled by hash.
    """
    examples = _parse_urls(labeled).withColumn(
        "label", F.col("row.blocked").cast("int")
    )
    examples = examples.drop("row").filter(F.col("label").isNotNull())
    (block_rate,) = examples.agg(coalesce_zero(F.avg("label"))).first()
    suffix_stats = materialize_as_table(
        _suffix_statistics(_parse_urls(pages), examples)
    )
    if block_rate in (0, 1):
        return UrlModel(None, suffix_stats, block_rate)
    sample = (
        examples.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_training_urls)
    )
    with Scratch(pages.sparkSession) as scratch:
        featurized = _with_features(
            sample, suffix_stats, block_rate, _visible_in_training
        )
        training = scratch.keep(featurized.select("features", "label"))
        estimator = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=0)
        return UrlModel(estimator.fit(training), suffix_stats, block_rate)


def label_urls_by_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    host_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Return each ``url`` of an unlabeled crawl with a heuristic ``blocked`` label.

    Matching rules take precedence. Other URLs are blocked if their host has any of ``host_words``.
    """
    blocked_words = F.lit(list(host_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocked_words)
    is_blocked = F.coalesce(
        _longest_matching_rule(rules)["verdict"] == BLOCK, has_blocked_word
    )
    return _parse_urls(pages).select("url", is_blocked.alias("blocked"))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    These replace input columns of the same name. The longest matching rule sets the verdict. If
    none matches, ``rule`` is null and the URL is blocked when ``block_score`` exceeds 0.5. A model
    without trees scores every URL with its global block rate, which is 0 if it had no labels.
    Null URLs and URLs without ``://`` have an empty host and path. Long URLs are not truncated.
    Duplicate rows get the same verdict, and empty input returns an empty DataFrame.
    """
    scored = _parse_urls(pages).withColumn(
        "block_score", F.lit(float(model.block_rate))
    )
    if model.trees is not None:
        predictions = model.trees.transform(
            _with_features(scored, model.suffixes, model.block_rate)
        )
        scored = predictions.withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    rule_match = _longest_matching_rule(rules)
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": rule_match["rule"],
            "verdict": F.coalesce(rule_match["verdict"], model_verdict),
        }
    )
    return unwrap_row(classified, "host", "path", "rule", "block_score", "verdict")
