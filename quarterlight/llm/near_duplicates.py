"""Group near-duplicates into classes using weighted MinHash over TF-IDF word shingles.

Exact duplicates are removed first. Each text is then sampled by improved consistent weighted
sampling (Ioffe, 2010), under which two texts draw the same sample with a probability equal to
their weighted Jaccard similarity. Texts that match on a whole band of samples share an LSH bucket.
Every link is verified by exact similarity, and classes are the connected components of the links.

A bucket is never expanded into all its pairs. Its members are compared with one pivot, which
resolves a group of near-duplicates in linear time. Buckets that still contain several classes are
handled by ``mixed_buckets``, so no link that merges two classes is skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterlight.llm.blocks import in_blocks, lean_scratch
from quarterlight.llm.columns import left_join_lookup, wrap_row, digest, readable
from quarterlight.llm.components import connected_components
from quarterlight.llm.mixed_buckets import BucketJoin
from quarterlight.llm.text_arrays import mix64, span_hashes
from quarterlight.llm.weighted_shingles import (
    SimilarityConfig,
    WeightedText,
    map_weighted_texts,
)
from quarterlight.operators.skew import salted_left_join
from quarterlight.sources.workspace import Scratch, materialize_as_table

_VECTOR_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "total": pa.float64(),
        "buckets": pa.list_(pa.int64()),
        # The shingles shared with other texts, with their count and total weight.
        "hashes": pa.binary(),
        "weights": pa.binary(),
        "n_shingles": pa.int64(),
        "reach": pa.float64(),
    }
)
_UNIFORMS_PER_DRAW = 5
_SHINGLES_PER_BATCH = 128


class WeightedSampler:
    """Draws ``count`` consistent weighted samples from any weighted set."""

    def __init__(self, count: int):
        hash_params = mix64(
            np.arange(1, _UNIFORMS_PER_DRAW * (count + 1) + 1, dtype=np.uint64)
        )
        hash_params = hash_params.reshape(_UNIFORMS_PER_DRAW, count + 1)
        self._salts = hash_params[:, :1]
        self._multipliers = (hash_params[:, 1:, None] | 1).astype(np.uint32)
        self._samples = np.arange(count)

    def _uniforms(self, hashes: np.ndarray) -> np.ndarray:
        """Return a deterministic uniform value in (0, 1) for each variate, sample and element."""
        seeds = (mix64(hashes + self._salts) | 1).astype(np.uint32)
        high_bits = (seeds[:, None, :] * self._multipliers >> 9).view(np.int32)
        return (high_bits.astype(np.float32) + 0.5) * 2.0**-23

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantized weight level for each sample."""
        min_rank = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            u = self._uniforms(hashes[batch])
            # step and cost follow Gamma(2, 1).
            step = -np.log(u[0] * u[1])
            cost = -np.log(u[2] * u[3])
            phase = u[4]
            level = np.floor(np.log(weights[batch]) / step + phase)
            rank = np.log(cost) - step * (level - phase + 1)
            min_idx = rank.argmin(axis=1)
            batch_min = rank[self._samples, min_idx]
            selected_level = level[self._samples, min_idx]
            candidate = hashes[batch][min_idx] + selected_level.astype(np.int64).view(
                np.uint64
            )
            signature = np.where(batch_min < min_rank, candidate, signature)
            min_rank = np.minimum(batch_min, min_rank)
        return mix64(signature)


def _compute_signatures(
    similarity: SimilarityConfig, texts: Iterator[WeightedText]
) -> pa.Table:
    """Compute each text's LSH buckets and its vector of shingles shared with other texts."""
    band_offsets = np.arange(similarity.bands + 1) * similarity.band_samples
    sampler = WeightedSampler(band_offsets[-1])
    vectors = []
    for node, hashes, weights, frequencies in texts:
        total_weight = weights.sum(dtype=float)
        shared_idx = np.flatnonzero(frequencies > 1)
        shared_weight = weights[shared_idx].sum(dtype=float)
        # Skip texts with too much weight in unique shingles to reach the similarity threshold.
        if not (
            len(shared_idx)
            and similarity.is_reached(shared_weight, total_weight, shared_weight)
        ):
            continue
        band_hashes = span_hashes(
            sampler.sample(hashes, weights), band_offsets[:-1], band_offsets[1:]
        )
        vectors.append(
            {
                "node": node,
                "total": total_weight,
                "buckets": band_hashes.view(np.int64) ^ band_offsets[:-1],
                "hashes": hashes[shared_idx].tobytes(),
                "weights": weights[shared_idx].tobytes(),
                "n_shingles": len(shared_idx),
                "reach": shared_weight,
            }
        )
    return pa.Table.from_pylist(vectors, _VECTOR_SCHEMA)


def _filter_similar_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["node_vector"], batch["pivot_vector"])
        is_similar = [
            similarity.links(left.as_py(), right.as_py()) for left, right in pairs
        ]
        yield batch.select(["node", "pivot"]).filter(np.array(is_similar, bool))


def _verify_candidate_pairs(
    pairs: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the stored (``node``, ``pivot``) pairs whose exact similarity meets the threshold."""
    packed_vectors = vectors.select("node", F.struct("hashes", "weights", "total"))
    with_node_vectors = pairs.join(packed_vectors.toDF("node", "node_vector"), "node")
    vector_pairs = salted_left_join(
        with_node_vectors,
        packed_vectors.toDF("pivot", "pivot_vector"),
        "pivot",
        sized_by=pairs,
    )
    return vector_pairs.mapInArrow(
        partial(_filter_similar_pairs, similarity), "node binary, pivot binary"
    )


def _with_pivots(vectors: DataFrame) -> DataFrame:
    """Return the members of each multi-member ``bucket`` with the bucket's ``pivot``.

    The pivot is the member with the largest fraction of its weight in shared shingles.
    """
    members = vectors.select(
        "node", "total", "reach", "n_shingles", F.explode("buckets").alias("bucket")
    )
    pivot = F.min(F.struct(-F.col("reach") / F.col("total"), "total", "node"))["node"]
    buckets = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    return salted_left_join(members, buckets, "bucket").where(F.col("size") > 1)


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    return left_join_lookup(df, roots.toDF(node_col, root_col), node_col).withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _find_duplicate_components(
    vectors: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``connected_components`` of all verified links."""
    members = scratch.keep(_with_pivots(vectors))
    pairs = scratch.keep(
        members.where("node != pivot").select("node", "pivot").distinct()
    )
    roots = connected_components(
        _verify_candidate_pairs(pairs, vectors, similarity), scratch
    )

    with_pivot_roots = _with_root(
        members.where(F.col("size") > 2), roots, "pivot", "home"
    )
    with_roots = _with_root(with_pivot_roots, roots, "node", "root").drop(
        "pivot", "size"
    )
    edges = scratch.keep(BucketJoin(vectors, similarity, scratch).links(with_roots))
    return (
        roots if edges.isEmpty() else connected_components(roots.union(edges), scratch)
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``leader`` (id and digest) and ``class_size`` for each ``digest`` with duplicates."""
    text = readable("text")
    distinct_texts = docs.groupBy(digest(text).alias("digest")).agg(
        F.any_value(text).alias("text"),
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
    )
    with lean_scratch(docs.sparkSession) as scratch:
        blocks = scratch.keep(in_blocks(distinct_texts))
        signature_fn = partial(_compute_signatures, similarity)
        schema = from_arrow_schema(_VECTOR_SCHEMA)
        vectors = scratch.keep(
            map_weighted_texts(blocks, similarity, signature_fn, schema, scratch)
        )
        flattened = blocks.select(F.inline(F.arrays_zip("digest", "doc_id", "copies")))
        copy_counts = scratch.keep(flattened, instead_of=blocks)

        with_roots = _with_root(
            copy_counts,
            _find_duplicate_components(vectors, similarity, scratch),
            "digest",
            "root",
        )
        doc_key = F.struct("doc_id", "digest")
        classes = with_roots.groupBy("root").agg(
            F.min_by(doc_key, F.struct(F.isnull("doc_id"), doc_key)).alias("leader"),
            F.sum("copies").alias("class_size"),
        )
        duplicates = salted_left_join(with_roots, classes, "root").where(
            F.col("class_size") > 1
        )
        return materialize_as_table(duplicates.select("digest", "leader", "class_size"))


def _with_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``row`` with its ``own`` id and digest, its ``leader``'s, and ``class_size``."""
    rows = wrap_row(docs, doc_id=F.col("doc_id"), digest=digest(readable("text")))
    doc_key = F.struct("doc_id", "digest")
    singleton_defaults = {
        "leader": F.coalesce("leader", doc_key),
        "class_size": F.coalesce("class_size", F.lit(1)),
    }
    return left_join_lookup(
        rows, _cluster_texts(docs, similarity), "digest"
    ).withColumns({"own": doc_key} | singleton_defaults)


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (lowest id in its class) and ``class_size``.

    ``class_size`` counts rows. Words are lowercased and stripped of ASCII punctuation; a text
    shorter than a shingle forms a single shingle. Document frequencies count distinct texts, so
    exact duplicates do not affect similarity. Identical texts always share a class, with null
    treated as empty; a text with no words matches no other text. Rows with a null or duplicate
    ``doc_id`` are grouped by their text, and a class with no ids has a null ``class_id``. A very
    long text is sampled and compared in full, in its own block. Other columns are ignored, and
    empty input produces empty output.
    """
    class_id = F.col("leader.doc_id").alias("class_id")
    return _with_classes(docs, similarity).select("doc_id", class_id, "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, with all its columns unchanged.

    The row with the lowest ``doc_id`` (nulls last) is kept, only once even if it is duplicated.
    Null and empty texts form one class. Empty input produces empty output.
    """
    canonical_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias(
        "row"
    )
    representatives = _with_classes(docs, similarity).where(
        F.col("leader") == F.col("own")
    )
    return representatives.groupBy("digest").agg(canonical_row).select("row.*")
