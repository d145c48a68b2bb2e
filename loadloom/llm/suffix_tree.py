"""Build one subtree of a word-level suffix tree and find maximal repeats at deep internal nodes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NO_WORD = -1


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie of sampled suffixes, as an enhanced suffix array (Abouelhoda et al., 2004).

    ``leaves`` lists the suffixes in sorted order. ``fork_depths`` is the longest common prefix
    (LCP) array: the depth in words of the lowest common ancestor of each leaf and its predecessor.
    """

    leaves: np.ndarray
    fork_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> SuffixTree:
        """Build from one row of word ids per suffix. ``NO_WORD`` is padding and never matches."""
        terminated = np.pad(suffixes, ((0, 0), (0, 1)), constant_values=NO_WORD)
        leaves = np.argsort(
            terminated.view(f"V{terminated.shape[1] * terminated.itemsize}").ravel()
        )
        sorted_suffixes = terminated[leaves]
        mismatch = (sorted_suffixes[1:] != sorted_suffixes[:-1]) | (
            sorted_suffixes[1:] == NO_WORD
        )
        return cls(leaves, np.append(0, mismatch.argmax(axis=1)))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the first node at ``depth`` or deeper on each suffix's path."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.fork_depths < depth)
        return node_ids


def find_repeated_windows(
    suffixes: np.ndarray, left_contexts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Find windows around sampled suffixes that duplicate a window around an earlier suffix.

    Rows are in corpus order. ``suffixes`` is one window wide, and ``left_contexts`` holds the words
    before each suffix, nearest first. Leaves under an internal node of depth d share d words. If
    they also share the l preceding words, they lie in a maximal repeat of at least l + d words.

    Yields each context length l with the rows whose window starting l words before the suffix is a
    duplicate.
    """
    n_suffixes, window_words = suffixes.shape
    suffix_tree = SuffixTree.of(suffixes)
    context_tree = SuffixTree.of(left_contexts)
    for context_length in range(left_contexts.shape[1] + 1):
        window_ids = suffix_tree.nodes_at(window_words - context_length) * (
            n_suffixes + 1
        ) + context_tree.nodes_at(context_length)
        _, first_indices = np.unique(window_ids, return_index=True)
        yield context_length, np.delete(np.arange(n_suffixes), first_indices)
