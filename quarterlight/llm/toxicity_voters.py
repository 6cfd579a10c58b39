"""Labeling functions (voters) for toxicity: lexicons, word-stem patterns and phrase patterns.

A cue is a lowercase word, or a stem such as ``idiot*`` that matches every word with that prefix.
Texts are evaluated per passage so that isolated matches do not accumulate over a long document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterlight.llm.text_arrays import (
    byte_class,
    flat_bytes,
    concat_ranges,
    split_words,
)

STEM_LENGTHS = (3, 4, 5, 6, 7)
PASSAGE_BYTES, PASSAGE_OVERLAP = 8_192, 256

# Common abusive words, by category and language.
LEXICONS = {
    "insults": "idiot* moron* imbecile cretin dumbass loser losers jerk dimwit clown freak".split(),
    "contempt": "stupid dumb pathetic worthless disgusting brainless despicable repulsive".split(),
    "dehumanizing": "scum scumbag trash filth vermin subhuman lowlife degenerate".split(),
    "profanity": "fuck* shit shitty bullshit asshole* bitch* bastard* dickhead wanker".split(),
    "german_insults": "arschloch dummkopf trottel abschaum wichser vollidiot".split(),
    "french_insults": "connard connasse salaud abruti imbécile crétin ordure".split(),
    "spanish_insults": "gilipollas imbécil estúpido cabrón pendejo escoria".split(),
}

# Abusive phrasing, as RE2 patterns.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:fool|joke|disgrace|waste of)",
    "threat": r"(?i)\b(?:kill yourself|go to hell|hope you die|i(?:'ll| will) (?:kill|hurt) you)",
    "masked_profanity": r"(?i)\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "shouting": r"[A-Z]{3} [A-Z]{3,}!!",
}

_COUNT_VOTERS = ("several_cues", "dense_cues")
_WORDS_PER_DENSE_CUE = 200
_IS_SEPARATOR_BYTE = byte_class(rb"[^a-zA-Z0-9\x80-\xFF]")


class CueCounts(NamedTuple):
    """Sparse counts: text ``text[i]`` has cue ``cue[i]`` of ``vocabulary``, ``count[i]`` times."""

    text: np.ndarray
    cue: np.ndarray
    count: np.ndarray
    n_words: np.ndarray
    vocabulary: pa.Array


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries into evenly sized, slightly overlapping passages.

    Returns the passages and the index of each text's first passage.
    """
    data, offsets = flat_bytes(texts)
    sizes = np.diff(offsets)
    n_passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    text_ids = np.arange(len(texts)).repeat(n_passages)
    passage_index = concat_ranges(np.zeros_like(n_passages), n_passages)
    separators = np.append(np.flatnonzero(_IS_SEPARATOR_BYTE[data]), len(data))

    def find_boundary(index: np.ndarray, overlap: int) -> np.ndarray:
        position = (
            offsets[text_ids]
            + sizes[text_ids] * index // n_passages[text_ids]
            + overlap
        )
        return np.minimum(
            separators[separators[:-1].searchsorted(position)], offsets[text_ids + 1]
        )

    starts = np.where(
        passage_index > 0, find_boundary(passage_index, 0), offsets[text_ids]
    )
    spans = zip(
        starts.tolist(), find_boundary(passage_index + 1, PASSAGE_OVERLAP).tolist()
    )
    passages = pa.array(
        [data[start:end].tobytes() for start, end in spans], pa.binary()
    )
    return passages.view(pa.string()), np.cumsum(n_passages) - n_passages


def count_cues(texts: pa.Array, cues: Sequence[str] | None = None) -> CueCounts:
    """Count the given distinct ``cues`` in each full text, or all words and stems if None."""
    words = split_words(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    n_words = np.diff(words.bounds)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    encoded = words.strings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    forms = [encoded.dictionary]
    for length in STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms[0], 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(forms[0]), length), stem, None)
        )
    all_forms = pa.concat_arrays(forms)
    vocabulary = (
        all_forms.unique().drop_null() if cues is None else pa.array(cues, pa.string())
    )

    vocab_size = max(len(vocabulary), 1)
    flat_indices = []
    cue_ids = pc.index_in(all_forms, vocabulary).fill_null(-1).to_numpy()
    for word_to_cue in cue_ids.reshape(len(forms), -1):
        matches = np.flatnonzero((word_to_cue >= 0)[word_ids])
        flat_indices.append(
            text_ids[matches] * vocab_size + word_to_cue[word_ids[matches]]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return CueCounts(
        unique_indices // vocab_size,
        unique_indices % vocab_size,
        counts,
        n_words,
        vocabulary,
    )


@dataclass(frozen=True)
class ToxicityLabelingFunctions:
    """Voters that fire or abstain: one per lexicon and pattern, plus cue count and cue density."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=lambda: LEXICONS)
    patterns: Mapping[str, str] = field(default_factory=lambda: PATTERNS)

    @property
    def names(self) -> list[str]:
        """Voter names in vote column order, with cue-based voters first."""
        return [*self.lexicons, *_COUNT_VOTERS, *self.patterns]

    def vote(self, passages: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per passage and one column per voter."""
        cues = sorted({cue for lexicon in self.lexicons.values() for cue in lexicon})
        cue_counts = count_cues(passages, cues)

        def count_matches(lexicon: Sequence[str]) -> np.ndarray:
            in_lexicon = np.isin(cues, list(lexicon))
            return np.bincount(
                cue_counts.text,
                cue_counts.count * in_lexicon[cue_counts.cue],
                len(passages),
            )

        total_matches = count_matches(cues)
        votes = [count_matches(lexicon) > 0 for lexicon in self.lexicons.values()]
        votes += [
            total_matches > 1,
            total_matches * _WORDS_PER_DENSE_CUE > cue_counts.n_words,
        ]
        votes += [
            pc.match_substring_regex(passages, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(votes)

    def worst_passages(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the passage with the most votes in each text, along with its votes."""
        passages, first_indices = split_passages(texts)
        votes = self.vote(passages)
        rank_keys = votes.sum(axis=1) * len(votes) + np.arange(len(votes))
        worst_indices = np.maximum.reduceat(rank_keys, first_indices) % len(votes)
        return passages.take(worst_indices), votes[worst_indices]
