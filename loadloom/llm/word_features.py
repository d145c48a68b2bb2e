"""Batch tokenization and hashed word and character features for the toxicity network."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.arrow_text import (
    batch_by_bytes,
    to_bytes_and_offsets,
    hash_strings,
    lengths_to_offsets,
    mix64,
)

FEATURE_BITS = 21
# Features are hashes of the whole word and of its prefixes and suffixes of these byte lengths.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)
N_FEATURES = 1 + len(PREFIX_LENGTHS) + len(SUFFIX_LENGTHS)

PADDING = -1
_HASH_BATCH_BYTES = 1 << 17
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"


class Windows(NamedTuple):
    """Token IDs of shape (step, window), and the offsets that delimit each text's windows."""

    words: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as token IDs, where each ID indexes a row of hashed ``features``."""

    numbers: np.ndarray
    bounds: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on whitespace, lowercase, and strip leading and trailing punctuation."""
        tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        raw = tokens.values.dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw.dictionary), _PUNCTUATION
        ).dictionary_encode()
        token_ids = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        features = map(
            _hash_features, batch_by_bytes(normalized.dictionary, _HASH_BATCH_BYTES)
        )
        features = np.concatenate([np.zeros((0, N_FEATURES), np.int32), *features])
        return cls(token_ids, np.array(tokens.offsets), features)

    def windows(self, text_ids: np.ndarray, width: int, stride: int) -> Windows:
        """Build sliding windows over the given texts, aligning each text's last one to its end."""
        text_starts = self.bounds[text_ids]
        lengths = np.diff(self.bounds)[text_ids]
        last_starts = np.maximum(lengths - width, 0)
        offsets = lengths_to_offsets(1 + -(-last_starts // stride))
        text_idx = np.repeat(np.arange(len(text_ids)), np.diff(offsets))
        starts = np.minimum(
            (np.arange(offsets[-1]) - offsets[text_idx]) * stride, last_starts[text_idx]
        )
        positions = starts + np.arange(width)[:, None]
        token_ids = self.numbers.take(text_starts[text_idx] + positions, mode="clip")
        return Windows(
            np.where(positions < lengths[text_idx], token_ids, PADDING), offsets
        )


def _hash_features(words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words)
    lengths, byte_idx = np.diff(offsets), np.arange(8)
    data = np.append(data, np.uint8(0))
    mask = byte_idx < lengths[:, None]
    prefixes = (data.take(offsets[:-1, None] + byte_idx, mode="clip") * mask).view(
        "<u8"
    )[:, 0]
    suffixes = (data.take(offsets[1:, None] - 1 - byte_idx, mode="clip") * mask).view(
        "<u8"
    )[:, 0]
    keys = [
        hash_strings(words),
        *[prefixes & ((1 << 8 * length) - 1) for length in PREFIX_LENGTHS],
        *[suffixes & ((1 << 8 * length) - 1) for length in SUFFIX_LENGTHS],
    ]
    salts = mix64(np.arange(1, N_FEATURES + 1, dtype=np.uint64))
    return (mix64(np.stack(keys, axis=1) + salts) >> (64 - FEATURE_BITS)).astype(
        np.int32
    )
