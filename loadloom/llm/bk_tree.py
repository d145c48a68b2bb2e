"""A BK-tree (Burkhard and Keller, 1973) for Hamming distance search over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FINGERPRINT_BITS = 64
_N_EDGE_LABELS = FINGERPRINT_BITS + 1


@dataclass(frozen=True)
class BkTree:
    """An array-backed BK-tree whose edges are labelled with the parent-child distance.

    Nodes are numbered in breadth-first order, with the root as 0. ``edges[i]`` is the edge into
    node ``i + 1``, encoded as ``parent * 65 + label``. This keeps ``edges`` sorted, so the children
    in a label range can be found by binary search.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BkTree:
        """Build a tree level by level from a non-empty array of distinct unsigned fingerprints."""
        nodes = fingerprints[:1]
        edges = np.zeros(0, np.int32)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.intp)
        while len(pending):
            edge_codes = parents * _N_EDGE_LABELS + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, first_idx, child_idx = np.unique(
                edge_codes, return_index=True, return_inverse=True
            )
            parents = np.delete(child_idx, first_idx) + len(nodes)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges.astype(np.int32))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of matches within ``radius``, one level at a time.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        with edge labels from d - radius to d + radius. All other subtrees are pruned.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.intp)
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[node_idx]
            ).astype(np.intp)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            min_label = np.maximum(distance - radius, 0)
            max_label = np.minimum(distance + radius, FINGERPRINT_BITS)
            first_edge = np.searchsorted(
                self.edges, node_idx * _N_EDGE_LABELS + min_label
            )
            n_children = (
                np.searchsorted(
                    self.edges, node_idx * _N_EDGE_LABELS + max_label, "right"
                )
                - first_edge
            )
            query_idx = np.repeat(query_idx, n_children)
            edge_offsets = first_edge - (np.cumsum(n_children) - n_children)
            node_idx = np.arange(1, len(query_idx) + 1) + np.repeat(
                edge_offsets, n_children
            )

    def to_record(self) -> dict[str, bytes]:
        """Serialize the tree to a record that can be stored in a table."""
        return {
            "edges": self.edges.tobytes(),
            "fingerprints": self.fingerprints.tobytes(),
        }

    @classmethod
    def from_record(cls, record: dict[str, bytes]) -> BkTree:
        """Deserialize a tree from the output of ``to_record``."""
        fingerprints = np.frombuffer(record["fingerprints"], np.uint64)
        return cls(fingerprints, np.frombuffer(record["edges"], np.int32))
