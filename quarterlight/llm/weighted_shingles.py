"""TF-IDF vectors over word shingles, with exact document frequencies from the whole corpus.

Each block of texts counts its shingle hashes, then looks up the corpus-wide frequency of those
that occur in more than one text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import total
from quarterlight.llm.blocks import (
    REQUEST_SCHEMA,
    FrequentHashCounter,
    resolve_count_requests,
    read_block_column,
    build_hash_counter,
    unpack_entries,
)
from quarterlight.llm.text_arrays import concat_ranges, span_hashes, split_words
from quarterlight.sources.workspace import Scratch

Numeric = float | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate similarity and LSH candidate generation.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_samples)**bands``.
    By default that is 1 in 20,000 at the threshold and 1 in 2 million at 0.85.

    With undamped IDF, the more often a text is copied, the less its shared shingles weigh relative
    to an edit, which splits the largest near-duplicate clusters. ``idf_power`` reduces this effect.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 25
    band_samples: int = 5

    def is_reached(
        self, overlap: Numeric, left_total: Numeric, right_total: Numeric
    ) -> bool | Numeric:
        """Return whether weighted Jaccard similarity meets the threshold, allowing for rounding."""
        return overlap >= (left_total + right_total - overlap) * (self.threshold - 1e-9)

    def links(self, left: dict, right: dict) -> bool:
        """Return whether two vectors meet the similarity threshold.

        Each vector holds a ``total`` and packed ``hashes`` and ``weights``.
        """
        hashes = [
            np.frombuffer(vector["hashes"], np.uint64) for vector in (left, right)
        ]
        weights = [
            np.frombuffer(vector["weights"], np.float32) for vector in (left, right)
        ]
        indices = np.minimum(hashes[1].searchsorted(hashes[0]), len(hashes[1]) - 1)
        shared_weights = np.minimum(weights[0], weights[1][indices])[
            hashes[1][indices] == hashes[0]
        ]
        return self.is_reached(
            shared_weights.sum(dtype=float), left["total"], right["total"]
        )


class WeightedText(NamedTuple):
    """A text's distinct shingles in ascending hash order, with weights and document frequencies."""

    digest: bytes
    hashes: np.ndarray
    weights: np.ndarray
    frequencies: np.ndarray


def _shingle_counts(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct shingle hashes and their counts. A short text is one shingle."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, width)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    hashes = span_hashes(words.hashes(), starts, starts + widths.repeat(n_shingles))
    for start, end in pairwise([0, *np.cumsum(n_shingles)]):
        yield np.unique(hashes[start:end], return_counts=True)


def _emit_frequency_lookups(
    tally: FrequentHashCounter, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, texts in zip(batch["block"].to_pylist(), batch["text"]):
            all_hashes = np.concatenate(
                [hashes for hashes, _ in _shingle_counts(texts.values, width)]
            )
            hashes, n_texts = np.unique(all_hashes, return_counts=True)
            yield from tally.ask(
                block_id, np.stack([hashes, n_texts.view(np.uint64)])
            ).to_batches()


def _compute_tfidf_weights(
    block: pa.Table, responses: pa.Table, width: int, n_texts: int, idf_power: float
) -> Iterator[WeightedText]:
    # Append a sentinel entry with frequency 1 for shingles missing from the responses.
    entries = np.hstack(
        [unpack_entries(responses, 2), np.array([[2**64 - 1], [1]], np.uint64)]
    )
    lookup_hashes, lookup_freqs = entries.take(np.argsort(entries[0]), axis=1)
    shingles = _shingle_counts(read_block_column(block, "text"), width)
    for digest, (hashes, counts) in zip(
        read_block_column(block, "digest").to_pylist(), shingles
    ):
        indices = lookup_hashes.searchsorted(hashes)
        doc_freqs = np.where(lookup_hashes[indices] == hashes, lookup_freqs[indices], 1)
        idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs))
        weights = (1 + np.log(counts)) * idf**idf_power
        yield WeightedText(digest, hashes, weights.astype(np.float32), doc_freqs)


def map_weighted_texts(
    blocks: DataFrame,
    similarity: SimilarityConfig,
    map_fn: Callable[[Iterator[WeightedText]], pa.Table],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``map_fn`` to the TF-IDF vectors of each materialized block of ``digest`` and ``text``.

    The texts must be distinct. A shingle with term frequency ``tf`` that occurs in ``df`` of the
    ``n`` texts has weight ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df))) ** idf_power``.
    """
    width = similarity.shingle_words
    idf_power = similarity.idf_power
    (n_texts,) = blocks.agg(total(F.size("digest"))).first()
    counter = build_hash_counter(blocks, least=2)
    requests = blocks.select("block", "text").mapInArrow(
        partial(_emit_frequency_lookups, counter, width), REQUEST_SCHEMA
    )
    texts = blocks.select("block", "digest", "text").groupBy("block")
    return texts.cogroup(
        resolve_count_requests(counter, requests, scratch).groupBy("block")
    ).applyInArrow(
        lambda block, responses: map_fn(
            _compute_tfidf_weights(block, responses, width, n_texts, idf_power)
        ),
        schema,
    )
