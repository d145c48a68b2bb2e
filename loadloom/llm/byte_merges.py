"""BPE merging of pre-token bytes, using a min-heap over a doubly linked list.

The adjacent pair with the lowest merge rank is merged, leftmost first on ties, until no mergeable
pair remains. The list tracks adjacent tokens and the heap gives the next merge, so n bytes take
O(n log n) time. Short pre-tokens are merged in vectorized batches, and long ones individually.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np

NO_TOKEN = (1 << 31) - 1

# Maps left and right token ids to merged token ids, or ``NO_TOKEN`` for pairs that cannot merge.
PairRanks = Callable[[np.ndarray, np.ndarray], np.ndarray]


def bpe_merge_batch(byte_ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply BPE merges to all rows at once.

    Rows must be padded to a power-of-two width with ``NO_TOKEN``, which also marks the positions
    vacated by merges.

    Each row has an array-backed heap (a tournament tree). The second half holds one leaf per byte,
    keyed by the rank of its merge with the next token. Each internal node holds the minimum of its
    two children.
    """
    n_rows, width = byte_ids.shape
    rows = np.pad(
        byte_ids.astype(np.int64), ((0, 1), (width, 0)), constant_values=NO_TOKEN
    )
    tokens = rows.ravel()
    indices = np.arange(rows.size)
    next_idx, prev_idx = indices + 1, indices - 1

    def get_merge_key(idx: np.ndarray) -> np.ndarray:
        return pair_ranks(tokens[idx], tokens[next_idx[idx]]) << 32 | idx

    heaps = np.full(rows.shape, NO_TOKEN << 32)
    heap = heaps.ravel()
    token_idx = np.flatnonzero(tokens != NO_TOKEN)
    heap[token_idx] = get_merge_key(token_idx)
    for parent in reversed(range(1, width)):
        heaps[:, parent] = np.minimum(heaps[:, 2 * parent], heaps[:, 2 * parent + 1])

    def sift_up(row_start: np.ndarray, idx: np.ndarray, key: np.ndarray | int) -> None:
        heap[idx] = key
        for _ in range(width.bit_length() - 1):
            key = np.minimum(key, heap[idx ^ 1])
            idx = (row_start + idx) >> 1
            heap[idx] = key

    row_start = np.arange(n_rows) * 2 * width
    while len(row_start := row_start[heap[row_start + 1] >> 32 != NO_TOKEN]):
        min_key = heap[row_start + 1]
        left = min_key & 0xFFFFFFFF
        right = next_idx[left]
        before = np.maximum(prev_idx[left], row_start + width)
        after = next_idx[right]
        tokens[left], tokens[right] = min_key >> 32, NO_TOKEN
        next_idx[left], prev_idx[after] = after, left
        sift_up(row_start, right, NO_TOKEN << 32)
        sift_up(row_start, left, get_merge_key(left))
        sift_up(row_start, before, get_merge_key(before))
    return rows[:-1, width:]


def bpe_merge_single(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one pre-token of any length and return its token ids.

    Tokens are identified by their start offset. A heap entry is stale, and is skipped, if its pair
    no longer ends at the recorded offset.
    """
    size, get_rank = len(data), ranks.get
    next_idx = list(range(1, size + 3))
    prev_idx = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(data[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_idx[start]
        if next_idx[middle] != end:
            continue
        next_idx[start], next_idx[middle], prev_idx[end] = end, size + 1, start
        before, after = prev_idx[start], next_idx[end]
        if start > 0 and (rank := get_rank(data[before:end])) is not None:
            heappush(heap, (rank, before, end))
        if end < size and (rank := get_rank(data[start:after])) is not None:
            heappush(heap, (rank, start, after))
    return [
        ranks[data[start:end]]
        for start, end in enumerate(next_idx[:size])
        if end <= size
    ]
