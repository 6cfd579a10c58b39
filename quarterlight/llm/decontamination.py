"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
If a set of ``n`` shingles shares at least ``t`` with another set, one of its first ``n - t + 1``
must be in that set (Xiao et al., "Efficient Similarity Joins", 2008). Containment requires all
``n``, so the prefix is the single rarest shingle, and only that is joined with the documents. Its
offset determines where a candidate window starts; if the window fits within the document, the
words are compared. Hashes only generate candidates, so collisions cannot cause false positives.

Items often share a prompt. Windows belonging to the same set of items share one set id, which is
expanded once per document, so no join fans out to a row per occurrence and item.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_zero
from quarterlight.llm.columns import (
    sum_matching_by_key,
    left_join_lookup,
    wrap_row,
    digest,
    document_key,
    lower_ascii,
    coalesce_empty,
)
from quarterlight.sources.workspace import Scratch, materialize_as_table

# Matches a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_SHINGLE_WORDS = 3


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(coalesce_empty("text")), F.lit(_WORD), 0)


def _explode_positions(count: Column) -> Column:
    """Generate one row per position from 0 to ``count - 1``."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams of size ``width``, with ``position`` and ``shingle`` hash."""
    width = F.col("width")
    words = (
        F.when(width > i, F.get("words", F.col("position") + i))
        for i in range(_SHINGLE_WORDS)
    )
    with_positions = texts.withColumn(
        "position", _explode_positions(F.size("words") - width + 1)
    )
    return with_positions.withColumn("shingle", F.xxhash64(*words))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = _explode_positions(
        F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.slice("words", F.col("start") + 1, window_words)
    return items.withColumn("start", starts).select("item_id", window.alias("window"))


def _build_prefix_index(
    window_shingles: DataFrame, corpus_counts: DataFrame
) -> DataFrame:
    """Index the distinct window ``shapes`` by each window's rarest ``shingle``.

    A shape is the shingle's ``offset`` and the window's ``length``, so the sets stay small.
    """
    shape = F.struct(F.col("position").alias("offset"), F.size("words").alias("length"))
    by_rarity = F.struct(coalesce_zero("count"), "shingle", shape.alias("shape"))
    return (
        left_join_lookup(window_shingles, corpus_counts, "shingle")
        .groupBy("words")
        .agg(F.min(by_rarity).alias("rarest"))
        .groupBy(F.col("rarest.shingle").alias("shingle"))
        .agg(F.collect_set("rarest.shape").alias("shapes"))
    )


def _find_candidate_windows(
    doc_shingles: DataFrame, prefix_index: DataFrame, window_words: int
) -> DataFrame:
    """Return the ``document``, ``start`` and candidate ``window`` for each prefix index match."""
    # Carry only the words that a window containing this position could cover.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_words - 1).alias("context")
    with_context = doc_shingles.select(
        "document", "shingle", "position", F.size("words").alias("n_words"), context
    )
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    return (
        left_join_lookup(with_context, prefix_index, "shingle")
        .filter(F.col("shapes").isNotNull())
        .select("*", F.inline("shapes"))
        .filter((start >= 0) & (start + length <= F.col("n_words")))
        .select(
            "document", start, F.slice("context", start - context_start + 1, length)
        )
        .toDF("document", "start", "window")
    )


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, window_words: int, scratch: Scratch
) -> DataFrame:
    """Return the ``document``, ``start`` and ``item_set`` of every occurrence of a ``window``."""
    width = F.least(F.size("window"), F.lit(_SHINGLE_WORDS)).alias("width")
    window_shingles = scratch.keep(
        _explode_shingles(windows.select(F.col("window").alias("words"), width))
    )

    # Generate narrower shingles only if some window is shorter than the default shingle width.
    (widths,) = window_shingles.agg(F.collect_set("width")).first()
    texts = docs.select(document_key().alias("document"), _words().alias("words"))
    doc_shingles = _explode_shingles(
        texts.withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
    )
    occurrences = doc_shingles.select("shingle", F.lit(1).alias("count"))
    counts = scratch.keep(
        sum_matching_by_key(occurrences, ["shingle"], window_shingles.select("shingle"))
    )
    prefix_index = scratch.keep(_build_prefix_index(window_shingles, counts))
    candidates = scratch.keep(
        _find_candidate_windows(doc_shingles, prefix_index, window_words)
    )
    return left_join_lookup(candidates, windows, "window").filter(
        F.col("item_set").isNotNull()
    )


def _group_items_by_window(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids`` and their digest, ``item_set``."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    return (
        _extract_benchmark_windows(benchmark, window_words)
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", digest(F.to_json("item_ids")))
    )


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each contaminated ``document``."""
    covered_positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    hit_words = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(covered_positions)))
    )
    with Scratch(docs.sparkSession) as scratch:
        items_by_window = scratch.keep(_group_items_by_window(benchmark, window_words))
        hits = scratch.keep(
            _find_window_occurrences(
                docs, items_by_window.drop("item_ids"), window_words, scratch
            )
            .groupBy("document")
            .agg(
                hit_words.alias("hit_words"),
                F.collect_set("item_set").alias("item_sets"),
            )
        )
        item_sets = scratch.keep(items_by_window.drop("window").distinct())
        matched_sets = hits.select("document", F.explode("item_sets").alias("item_set"))
        matched_items = (
            left_join_lookup(matched_sets, item_sets, "item_set")
            .select("document", F.explode("item_ids").alias("item_id"))
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return materialize_as_table(hits.join(matched_items, "document", "left"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``item_ids`` per row.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A word is a hit if it falls inside an occurrence of a window anywhere in the text. Matching
    ignores ASCII case and punctuation. Null and empty texts have no words and never match. Items
    with a null id produce hits but are omitted from ``item_ids``, and duplicate ids are listed
    once. Rows with a null or duplicate ``doc_id`` are evaluated on their own text. Other columns
    are ignored, and an empty benchmark produces no hits.
    """
    n_words = F.regexp_count(coalesce_empty("text"), F.lit(_WORD)).cast("long")
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    word_counts = docs.select(
        document_key().alias("document"), n_words.alias("n_words")
    )
    joined = left_join_lookup(
        word_counts, _find_benchmark_hits(docs, benchmark, window_words), "document"
    )
    return joined.select("document.doc_id", "n_words", *array_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` would find a hit, leaving the rest unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.keep(
            _group_items_by_window(benchmark, window_words).drop("item_ids")
        )
        occurrences = _find_window_occurrences(docs, windows, window_words, scratch)
        hits = materialize_as_table(
            occurrences.groupBy("document").agg(F.count("*").alias("occurrences"))
        )
    joined = left_join_lookup(wrap_row(docs, document=document_key()), hits, "document")
    return joined.filter(F.col("occurrences").isNull()).select("row.*")
