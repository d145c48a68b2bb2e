"""Arrow string utilities: batching by byte size, token-safe splitting, and fast hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Characters that a tokenizer may treat as whitespace: Unicode whitespace, two zero-width
# characters, and the SentencePiece space marker.
_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + list(
    "\u180e\ufeff\u2581"
)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batch_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield similarly sized slices in order, each exceeding ``batch_bytes`` by at most one text."""
    _, offsets = to_bytes_and_offsets(texts)
    n_batches = max(math.ceil(offsets[-1] / batch_bytes), 1)
    batch_starts = np.searchsorted(
        offsets, np.arange(n_batches) * (offsets[-1] / n_batches)
    )
    for start, end in pairwise(np.unique([*batch_starts, len(texts)])):
        yield texts[start:end]


def split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each interior space that is not adjacent to other whitespace.

    Returns the dictionary-encoded segments and each text's offsets into them.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_split = np.append(data == ord(" "), False)
    is_whitespace = _whitespace_mask(data)
    is_split[1:] &= ~is_whitespace
    is_split[:-2] &= ~is_whitespace[1:]
    is_split[offsets[offsets > 0] - 1] = False
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    segments = from_bytes_and_offsets(data, split_offsets).view(pa.large_string())
    return segments.dictionary_encode(), np.searchsorted(split_offsets, offsets)


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to whitespace or ASCII control characters."""
    is_whitespace = data <= ord(" ")
    for width in (2, 3):
        sequences = [
            seq for seq in map(str.encode, _WHITESPACE_CHARS) if len(seq) == width
        ]
        starts = np.concatenate(
            [np.flatnonzero(data == lead) for lead in {seq[0] for seq in sequences}]
        )
        indices = starts[:, None] + np.arange(width)
        characters = data.take(indices, mode="clip").view(f"S{width}").ravel()
        is_whitespace[indices[np.isin(characters, sequences)]] = True
    return is_whitespace


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_bytes_and_offsets(texts)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64((positions.astype(np.uint64) << 8) | data), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
