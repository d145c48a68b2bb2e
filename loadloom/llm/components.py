"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrow_text import mix64
from loadloom.llm.shuffles import materialize_and_free_shuffles

_PROPOSAL_SCHEMA = "node long, label long, turn long"
_BATCHES_IN_MEMORY = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list ``(a, b)`` a ``label`` unique to its component.

    Each iteration gives the nodes a new random order, contracts each node into the first node
    reachable within any single task, and relabels the edges. At least a constant fraction of the
    nodes is eliminated each time, so the iteration count is logarithmic in the component size, even
    for a chain. Label proposals for high-degree nodes are aggregated before the shuffle, and
    adaptive query execution handles their join skew.
    """
    mappings = []
    edges = materialize_and_free_shuffles(edges.where("a != b"), "links")
    while not edges.isEmpty():
        proposals = edges.mapInArrow(
            partial(_propose_labels, len(mappings)), _PROPOSAL_SCHEMA
        )
        best_label = F.min_by("label", "turn").alias("label")
        mappings.append(
            materialize_and_free_shuffles(
                proposals.groupBy("node").agg(best_label), "moves"
            )
        )
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, mappings[-1])
        remaining = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize_and_free_shuffles(remaining.distinct(), "links")

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return materialize_and_free_shuffles(labels, "components")


def _propose_labels(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        endpoints = np.concatenate(
            [batch[endpoint] for endpoint in ("a", "b") for batch in chunk]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + step).view(np.int64)
        priorities, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = np.arange(len(priorities))
        union_sets(roots, *np.split(local_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "turn": priorities[roots]}
        )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "moved_to"), column, "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on the pairs, updating ``roots`` in place to each set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
