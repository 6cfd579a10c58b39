"""Measure the divergence between the term distributions of sources within each language.

Each source gets a smoothed relative frequency (``share``), in parts per billion, for every frequent
term in its language. Distributions are compared by triangular discrimination (Topsoe, 2000): the
sum of ``(p - q)**2 / (p + q)``. Integer arithmetic keeps the results independent of row order.

Sources are compared in tiles of a few dozen sources by a few thousand terms. This avoids creating
a row per source pair and term, and no task has to hold an entire vocabulary or language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.functions.numbers import ColumnOrName, column, scaled_quotient
from quarterlight.llm.blocks import lean_scratch
from quarterlight.llm.columns import left_join_lookup, readable
from quarterlight.llm.iceberg_terms import CHUNK_BYTES, find_frequent_terms, count_terms
from quarterlight.operators.frames import sum_by_key, union_all
from quarterlight.sources.workspace import Scratch, materialize_as_table

_GROUP_COLUMNS = ("lang", "source")
_SHARE_SCALE = 1_000_000_000
_PSEUDO_COUNT = 2


class TileConfig(NamedTuple):
    """Approximate tile size: the number of sources on each side and the number of terms."""

    sources: int = 64
    terms: int = 4_096


class DivergenceReport(NamedTuple):
    """Two reports with columns ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    In ``pairs``, ``item`` is another source in the same language. In ``terms``, it is a term that
    is more frequent in the source than in the language overall.
    """

    pairs: DataFrame
    terms: DataFrame


def _smoothed_share(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    smoothed_total = column(total_count) + _PSEUDO_COUNT * F.col("n_terms")
    share = scaled_quotient(_SHARE_SCALE, column(count) + _PSEUDO_COUNT, smoothed_total)
    return 1 + F.when(F.col("n_terms") > 0, share).otherwise(0)


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_group_sizes(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum frequent-term occurrences into ``group_count`` for every language and source."""
    group_counts = counts.select(*_GROUP_COLUMNS, F.col("count").alias("group_count"))
    return sum_by_key(
        union_all([texts.select(*_GROUP_COLUMNS), group_counts]), _GROUP_COLUMNS
    )


def _compute_language_sizes(groups: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``lang_count`` (frequent-term total), ``n_sources`` and ``n_terms`` per language."""
    sources = groups.select("lang", "group_count", F.lit(1)).toDF(
        "lang", "lang_count", "n_sources"
    )
    return sum_by_key(
        union_all([sources, vocabulary.select("lang", F.lit(1).alias("n_terms"))]),
        ["lang"],
    )


def _compare_tile(cells: pa.Table) -> pa.Table:
    """Compute a tile's contribution to the divergence of each of its source pairs.

    A row with a null term holds its source's default share for unseen terms. Term bucket 0
    (``sheet`` 0) adds a baseline that treats every term as unseen in both sources, and each bucket
    corrects that baseline for the terms it contains.
    """
    tile = cells.slice(0, 1).to_pylist()[0]
    sources, terms = (
        cells[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.fill_null(-1).to_numpy()
    shares = cells["share"].to_numpy()
    is_default = term_ids < 0
    default_indices = np.flatnonzero(is_default)[np.argsort(source_ids[is_default])]
    default_shares = shares[default_indices]
    source_buckets = cells["side"].to_numpy()[default_indices]
    share_matrix = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    share_matrix[source_ids[~is_default], term_ids[~is_default]] = shares[~is_default]

    pair_mask = np.triu(
        (source_buckets[:, None] != source_buckets)
        | (tile["low_side"] == tile["high_side"]),
        1,
    )
    unseen_terms = tile["n_terms"] * (tile["sheet"] == 0) - len(terms.dictionary)
    divergence = (
        _triangular_discrimination(default_shares[:, None], default_shares)
        * unseen_terms
    )
    for left, right_mask in enumerate(pair_mask):
        divergence[left, right_mask] += _triangular_discrimination(
            share_matrix[left], share_matrix[right_mask]
        ).sum(axis=1)
    left, right = (
        sources.dictionary.take(indices) for indices in np.nonzero(pair_mask)
    )
    lang = pa.repeat(cells["lang"][0], len(left))
    return pa.table(
        {"lang": lang, "source": left, "item": right, "value": divergence[pair_mask]}
    )


def _compute_pair_divergence(
    shares: DataFrame, groups: DataFrame, tiling: TileConfig
) -> DataFrame:
    """Compute the divergence between every pair of sources in the same language.

    ``shares`` and ``groups`` must both include their language's ``n_terms`` and ``n_sources``.
    """
    n_source_buckets = F.ceil(F.col("n_sources") / tiling.sources)
    n_term_buckets = F.floor(F.col("n_terms") / tiling.terms) + 1
    defaults = groups.withColumn("share", _smoothed_share(F.lit(0), "group_count"))
    cells = union_all(
        [
            shares.withColumn("sheet", F.pmod(F.xxhash64("term"), n_term_buckets)),
            defaults.withColumn(
                "sheet", F.explode(F.sequence(F.lit(0), n_term_buckets - 1))
            ),
        ]
    )
    tile_keys = {
        "low_side": F.least("side", "facing"),
        "high_side": F.greatest("side", "facing"),
    }
    partial_sums = (
        cells.withColumn("side", F.pmod(F.xxhash64("source"), n_source_buckets))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_source_buckets - 1)))
        .withColumns(tile_keys)
        .select(
            *_GROUP_COLUMNS, "term", "share", "n_terms", "side", "sheet", *tile_keys
        )
        .groupBy("lang", "sheet", *tile_keys)
        .applyInArrow(
            _compare_tile, "lang string, source string, item string, value bigint"
        )
    )
    reversed_pair = F.struct(
        F.col("item").alias("source"), F.col("source").alias("item")
    )
    symmetric_pairs = F.inline(F.array(F.struct("source", "item"), reversed_pair))
    return sum_by_key(
        partial_sums.select("lang", symmetric_pairs, "value"), [*_GROUP_COLUMNS, "item"]
    )


def _score_overused_terms(
    shares: DataFrame, lang_sizes: DataFrame, scratch: Scratch
) -> DataFrame:
    totals = sum_by_key(shares.select("lang", "term", "count"), ["lang", "term"])
    baseline = left_join_lookup(totals, lang_sizes, "lang").select(
        "lang", "term", _smoothed_share("count", "lang_count")
    )
    p, q = F.col("share"), F.col("usual")
    score = scaled_quotient(1, (p - q) * (p - q), p + q).alias("value")
    with_baseline = left_join_lookup(
        shares, scratch.keep(baseline.toDF("lang", "term", "usual")), "lang", "term"
    )
    return with_baseline.filter(p > q).select(
        *_GROUP_COLUMNS, F.col("term").alias("item"), score
    )


def _rank_by_value(scores: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    return scores.withColumn("rank", F.row_number().over(rank_window))


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    tiling: TileConfig = TileConfig(),
) -> DivergenceReport:
    """Report pairwise source divergence by language and ``top_terms`` overused terms per source.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is
    the ``V`` terms found in at least ``min_documents`` of its rows. A term with ``count`` of ``N``
    in-vocabulary occurrences has the share ``1 + 10**9 * (count + 2) // (N + 2 * V)``. Ties are
    broken by the byte order of ``item``.

    A null text, language or source is treated as an empty string. Sources with no terms are still
    compared, and all values are 0 for a language with an empty vocabulary. Rows are not
    deduplicated and texts are never truncated. Other columns are ignored, and empty input produces
    empty reports.
    """
    texts = docs.select(
        *(readable(name).alias(name) for name in (*_GROUP_COLUMNS, "text"))
    )
    with lean_scratch(docs.sparkSession, CHUNK_BYTES) as scratch:
        vocabulary = find_frequent_terms(texts, min_documents, scratch)
        counts = scratch.keep(count_terms(texts, vocabulary))
        group_sizes = scratch.keep(_compute_group_sizes(texts, counts))
        lang_sizes = scratch.keep(_compute_language_sizes(group_sizes, vocabulary))
        groups = scratch.keep(left_join_lookup(group_sizes, lang_sizes, "lang"))
        shares = left_join_lookup(counts, groups, *_GROUP_COLUMNS).withColumn(
            "share", _smoothed_share("count", "group_count")
        )
        overused = _rank_by_value(
            _score_overused_terms(shares, lang_sizes, scratch)
        ).filter(F.col("rank") <= top_terms)
        pairs = _rank_by_value(_compute_pair_divergence(shares, groups, tiling))
        return DivergenceReport(
            materialize_as_table(pairs), materialize_as_table(overused)
        )
