"""Encode texts as packed token ids, caching per word while matching the tokenizer exactly.

A byte-level tokenizer pre-tokenizes text with a fixed pattern before merging bytes, so there are
boundaries that no token crosses. Each batch is split at those boundaries, its distinct pieces are
read from the cache or encoded, and Arrow concatenates their ids. Other tokenizers fall back to
encoding whole texts.
"""

import json
import re
import string
from collections.abc import Iterable
from itertools import batched, compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarterlight.llm.text_arrays import binary_slices, flat_bytes

_SPACES = " \t\r\n"
_PIECE_CACHE_SIZE = 600_000
_MAX_CACHED_PIECE_LENGTH = 40
_PIECES_PER_CALL = 256


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding pieces separately gives the same ids as encoding the whole text."""
    spec = json.loads(tokenizer.to_str())
    splitter = spec["pre_tokenizer"] or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not (
            splitter["add_prefix_space"]
            or spec["normalizer"]
            or spec["model"].get("dropout")
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


def _build_boundary_table(added_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table where ``256 * a + b`` flags a token boundary between bytes a and b.

    Boundaries occur where a letter is followed by a digit or punctuation, and where whitespace
    begins, except for byte pairs that appear in an added token.
    """
    letters = list(string.ascii_letters.encode())
    spaces = list(_SPACES.encode())
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[letters, :0x80] = True
    is_boundary[:, letters] = False
    is_boundary[ord("!") :, spaces] = True
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary.ravel()


class Encoder:
    """Encodes each text as little-endian token ids of ``width`` bytes, followed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.width = 2 if max(end_id, *vocabulary.values()) < 1 << 16 else 4
        self._end = end_id.to_bytes(self.width, "little")
        added = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._breaks = (
            _build_boundary_table(added)
            if _supports_piecewise_encoding(tokenizer)
            else None
        )
        # A byte-level vocabulary represents each byte of a token as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, f"<u{self.width}")

    def _piece_bounds(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        splits = (
            np.flatnonzero(self._breaks[data[:-1].astype(np.uint16) << 8 | data[1:]])
            + 1
        )
        # Non-ASCII whitespace has lead byte 0xC2 or 0xE1 to 0xE3, and may merge with what follows.
        lead_byte = data[splits - 3]
        may_follow_space = (data[splits - 2] == 0xC2) | (
            (lead_byte >= 0xE1) & (lead_byte <= 0xE3)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits[~may_follow_space]] = is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode and cache new pieces, using one tokenizer call for those safe to concatenate."""
        words = [
            piece for piece in pieces if piece[0] in _SPACES and not piece[-1].isspace()
        ]
        ids = self._ids("".join(words))
        word_ends = np.cumsum([len(word.encode()) for word in words])
        id_ends = np.cumsum(self._token_bytes[ids]).searchsorted(word_ends, "right")
        packed = ids.tobytes()
        offsets = (id_ends * self.width).tolist()
        encoded = {
            word: packed[start:end]
            for word, start, end in zip(words, [0, *offsets], offsets)
        }
        encoded |= {
            piece: self._ids(piece).tobytes()
            for piece in pieces
            if piece not in encoded
        }
        if len(self._known) < _PIECE_CACHE_SIZE:
            self._known.update(
                item
                for item in encoded.items()
                if len(item[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
        return encoded

    def _packed(self, pieces: list[str]) -> pa.Array:
        packed = list(map(self._known.get, pieces))
        cache_misses = compress(range(len(pieces)), map(not_, packed))
        for indices in batched(cache_misses, _PIECES_PER_CALL):
            encoded = self._learn([pieces[i] for i in indices])
            for i in indices:
                packed[i] = encoded[pieces[i]]
        return pa.array(packed, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must not be null."""
        if self._breaks is None:
            return [self._ids(text).tobytes() + self._end for text in texts.to_pylist()]
        data, text_bounds = flat_bytes(texts)
        bounds = self._piece_bounds(data, text_bounds)
        pieces = binary_slices(data, bounds).view(pa.string()).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_bounds = flat_bytes(self._packed(distinct).take(pieces.indices))
        offsets = id_bounds[bounds.searchsorted(text_bounds)].tolist()
        return [
            ids[start:end].tobytes() + self._end for start, end in pairwise(offsets)
        ]
