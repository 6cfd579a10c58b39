"""Find terms with a high document frequency using level-wise prefix pruning.

A term's document frequency cannot exceed that of any of its prefixes. Short byte prefixes are
counted first, infrequent ones are pruned along with all their extensions, and the rest are extended
(Beyer and Ramakrishnan, "Bottom-Up Computation of Sparse and Iceberg Cubes", 1999). A prefix that
is shorter than its level's width is a complete term. The width doubles at each level, so even a
one-megabyte term needs only twenty levels.

Each document belongs to one chunk, so distinct document counts are additive across chunks, and one
scan of the texts serves all levels. The counts stay serialized by chunk and level. As long as the
frequent prefixes are few enough to broadcast, only the counts of their extensions are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.llm.columns import sum_matching_by_key, fits_broadcast
from quarterlight.llm.combining import pack_table, partial_totals, unpack_table
from quarterlight.llm.text_arrays import byte_class, iter_chunks, find_words, run_bounds
from quarterlight.operators.frames import sum_by_key, union_all
from quarterlight.sources.workspace import Scratch

CHUNK_BYTES = 8 << 20

# A term is a run of ASCII letters and non-ASCII characters.
_IS_TERM_BYTE = byte_class(rb"[a-zA-Z\x80-\xFF]")
_INITIAL_PREFIX_WIDTH = 4
_LEVEL_SCHEMA = "width bigint, counts binary"
_PREFIX_COUNT_SCHEMA = "lang string, prefix binary, documents bigint"
_TERM_COUNT_SCHEMA = "lang string, source string, term string, count bigint"


def _count_pairs(items: np.ndarray, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs = np.sort(items.astype(np.int64) << 32 | group_ids)
    bounds = run_bounds(pairs)
    return pairs[bounds[:-1]] >> 32, pairs[bounds[:-1]] & 0xFFFFFFFF, np.diff(bounds)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the term index and document index of each occurrence."""
    words = find_words(pc.ascii_lower(texts), _IS_TERM_BYTE)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.owners()


def _split_by_language(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in chunk["lang"].unique():
        yield lang, chunk.filter(pc.equal(chunk["lang"], lang))


def _iter_prefix_levels(texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Yield each level's width, the prefixes of the remaining terms, and their document counts."""
    distinct_terms, *occurrences = _extract_terms(texts)
    terms = distinct_terms.view(pa.binary())
    width = _INITIAL_PREFIX_WIDTH
    term_indices, doc_indices, _ = _count_pairs(*occurrences)
    while len(terms):
        prefixes = pc.binary_slice(terms, 0, width).dictionary_encode()
        prefix_indices, *_ = _count_pairs(
            prefixes.indices.to_numpy()[term_indices], doc_indices
        )
        yield width, prefixes.dictionary, np.bincount(prefix_indices)
        in_next_level = pc.binary_length(terms).to_numpy() >= width
        pair_mask = in_next_level[term_indices]
        term_indices = (np.cumsum(in_next_level) - 1)[term_indices[pair_mask]]
        doc_indices = doc_indices[pair_mask]
        terms = terms.filter(in_next_level)
        width = 2 * width


def _pack_prefix_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk and level, with a serialized table of document counts per prefix."""
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        tables_by_width = defaultdict(list)
        for lang, rows in _split_by_language(chunk):
            for width, prefixes, doc_counts in _iter_prefix_levels(rows["text"]):
                columns = [pa.repeat(lang, len(prefixes)), prefixes, doc_counts]
                tables_by_width[width].append(
                    pa.table(columns, ["lang", "prefix", "documents"])
                )
        for width, tables in tables_by_width.items():
            packed = pack_table(pa.concat_tables(tables))
            yield pa.record_batch({"width": [width], "counts": [packed]})


def _prune_prefix_counts(
    parents: Broadcast | None, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each chunk's counts for a level, keeping only extensions of ``parents`` if given."""
    for batch in batches:
        for counts in map(unpack_table, batch["counts"]):
            if parents is not None:
                parent_prefixes = pc.binary_slice(counts["prefix"], 0, width // 2)
                parent_keys = pc.binary_join_element_wise(
                    parent_prefixes, counts["lang"].cast(pa.binary()), b""
                )
                counts = counts.filter(pc.is_in(parent_keys, parents.value))
            yield counts


def _aggregate_prefix_counts(
    levels: DataFrame, width: int, parents: DataFrame | None
) -> DataFrame:
    """Sum ``documents`` by language and prefix for a level; the first level has no ``parents``."""
    broadcast_parents = None
    if parents is not None and fits_broadcast(parents):
        parent_keys = parents.select(F.concat("prefix", F.col("lang").cast("binary")))
        broadcast_parents = levels.sparkSession.sparkContext.broadcast(
            parent_keys.toArrow()[0].combine_chunks()
        )
    level = levels.filter(F.col("width") == width)
    prune = partial(_prune_prefix_counts, broadcast_parents, width)
    return sum_by_key(
        partial_totals(level, prune, _PREFIX_COUNT_SCHEMA, "prefix"), ["lang", "prefix"]
    )


def _count_source_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Count term occurrences by language and source within each chunk."""
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        tables = []
        for lang, rows in _split_by_language(chunk):
            sources, (terms, term_indices, doc_indices) = rows[
                "source"
            ].dictionary_encode(), _extract_terms(rows["text"])
            term_indices, source_indices, counts = _count_pairs(
                term_indices, sources.indices.to_numpy()[doc_indices]
            )
            keys = [
                pa.repeat(lang, len(term_indices)),
                sources.dictionary.take(source_indices),
                terms.take(term_indices),
            ]
            tables.append(
                pa.table([*keys, counts], ["lang", "source", "term", "count"])
            )
        yield pa.concat_tables(tables)


def find_frequent_terms(
    texts: DataFrame, min_documents: int, scratch: Scratch
) -> DataFrame:
    """Find each ``lang`` and ``term`` whose ``documents`` count is at least ``min_documents``.

    ``texts`` must have ``lang`` and ``text`` columns, both non-null and valid UTF-8. ASCII letters
    in terms are lowercased. The result is materialized as a ``scratch`` table.
    """
    levels = scratch.keep(
        texts.select("lang", "text").mapInArrow(_pack_prefix_levels, _LEVEL_SCHEMA)
    )
    width = _INITIAL_PREFIX_WIDTH
    parents = None
    complete_terms = []
    while parents is None or not parents.isEmpty():
        prefix_counts = _aggregate_prefix_counts(levels, width, parents)
        frequent_prefixes = scratch.keep(
            prefix_counts.filter(F.col("documents") >= min_documents)
        )
        is_complete = F.length("prefix") < width
        complete_terms.append(frequent_prefixes.filter(is_complete))
        parents = frequent_prefixes.filter(~is_complete).select("lang", "prefix")
        width *= 2
    term = F.col("prefix").cast("string").alias("term")
    return scratch.keep(
        union_all(complete_terms).select("lang", term, "documents"), instead_of=levels
    )


def count_terms(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each ``lang`` and ``term`` of a materialized vocabulary per ``source``."""
    partial_counts = partial_totals(
        texts, _count_source_terms, _TERM_COUNT_SCHEMA, "term"
    )
    return sum_matching_by_key(
        partial_counts, ["lang", "source", "term"], vocabulary.select("lang", "term")
    )
