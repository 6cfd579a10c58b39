"""Quality rules: thresholds on text metrics, compiled into a single Spark projection.

The rules follow Rae et al., "Scaling Language Models", 2021. Every metric covers the full text
and uses built-in expressions, so the operator needs neither Python UDFs nor a shuffle.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import safe_divide
from quarterlight.llm.columns import (
    SPACED_WORD,
    wrap_row,
    let,
    coalesce_empty,
    unwrap_row,
)

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that for it as was with be by on not are this from or have
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine
    le la les de des du et un une en est que qui dans pour pas par sur au avec
    el la los las de del y que en un una por con no se es para su al lo
    """.split())


class QualityRule(NamedTuple):
    """A document passes if ``measure``, divided by ``per`` if given, lies within the bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float = float("-inf")
    at_most: float = float("inf")


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.30),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.10),
    QualityRule(
        "words_without_letters", "n_letter_words", per="n_words", at_least=0.70
    ),
    QualityRule("capitals", "n_capital_words", per="n_words", at_most=0.40),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.50),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.90),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.30),
)


def _count_duplicates(values: Column) -> Column:
    """Count the elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _find_repeated_starts(windows: Column) -> Column:
    """Return the ascending positions of repeated windows. Sorting makes duplicates adjacent."""
    indexed = F.transform(
        windows, lambda text, pos: F.struct(text.alias("text"), pos.alias("at"))
    )

    def keep_adjacent_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["text"] == F.get(sorted_windows, i - 1)["text"])
            | (window["text"] == F.get(sorted_windows, i + 1)["text"]),
        )

    return F.sort_array(let(F.sort_array(indexed), keep_adjacent_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at ascending ``starts``, counting overlaps once."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    # Identical windows have identical fingerprints, so most texts can skip building the windows.
    fingerprints = F.transform(
        first_words,
        lambda word, pos: F.xxhash64(
            word, *(words[pos + offset] for offset in (2, 5, 7))
        ),
    )
    windows = F.transform(
        first_words,
        lambda _, pos: F.concat_ws(" ", F.slice(words, pos + 1, REPEAT_WINDOW)),
    )
    n_covered = let(let(windows, _find_repeated_starts), _count_covered_words)
    return F.when(let(fingerprints, _count_duplicates) > 0, n_covered).otherwise(0)


def text_metrics(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the metrics that rules can reference. Lines with no words are ignored."""

    def count_if(values: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, predicate))

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_letter_words": count_if(words, lambda word: word.rlike(r"\p{L}")),
            "n_capital_words": count_if(
                words, lambda word: word.rlike(r"^\p{Lu}{2}\P{Ll}*$")
            ),
            "n_stop_words": count_if(
                words, lambda word: F.lower(word).isin(sorted(stop_words))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": F.regexp_count(
                text, F.lit(r"(?dm)(?:\.\.\.|…)[ \t\r]*$")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(SPACED_WORD), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(SPACED_WORD)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _failed_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    def name_if_failed(rule: QualityRule) -> Column:
        value = metrics[rule.measure]
        if rule.per:
            value = safe_divide(value, metrics[rule.per])
        return F.when(~value.between(rule.at_least, rule.at_most), rule.name)

    return F.array_compact(F.array(*map(name_if_failed, rules))).cast("array<string>")


def _apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    evaluation = F.transform(
        F.array(text_metrics(coalesce_empty("text"), stop_words)),
        lambda metrics: metrics.withField(
            "failed_rules", _failed_rules(metrics, rules)
        ),
    )
    # Unnesting the one-element array keeps Spark from recomputing the struct for each field.
    evaluated = wrap_row(docs, text=F.col("text")).select("row", F.inline(evaluation))
    return evaluated.withColumn("kept", F.size("failed_rules") == 0)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return every row with its ``text_metrics``, the names of its ``failed_rules``, and ``kept``.

    These replace input columns of the same name. Null text is treated as empty. Bounds are
    inclusive, and a ratio with a zero denominator passes. Rows are evaluated independently, so
    duplicate rows get the same result and empty input produces empty output.
    """
    evaluated = _apply_rules(docs, rules, stop_words)
    return unwrap_row(evaluated, *evaluated.columns[1:])


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return _apply_rules(docs, rules, stop_words).filter("kept").select("row.*")
