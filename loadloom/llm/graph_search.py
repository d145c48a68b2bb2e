"""Approximate nearest neighbours by greedy beam search on an NN-descent graph of all vectors.

Each query keeps a beam of the nearest nodes seen so far. Each iteration scores the neighbours of
the beam's unexpanded nodes and prunes the beam to the nearest candidates. The search stops when an
iteration adds no new node to the beam's top results.

The graph is partitioned into shards of bounded size with no cross-shard edges. Spark sends batches
of queries to each shard, so each traversal completes within one task, and then merges the
per-shard results for each query.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.graph_shards import Shards
from loadloom.llm.nn_descent import NnDescent, nearest
from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.operators.matrices import to_matrix

logger = logging.getLogger(__name__)

BEAM_WIDTH = 300
MIN_RECALL = 0.9
N_RECALL_QUERIES = 100
N_ENTRY_NODES = 256
QUERIES_PER_TASK = 2048

_RESULT_SCHEMA = "query long, node long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A materialized index of distinct vectors, their adjacency lists, and a node-to-id mapping.

    Rows are ignored for both indexing and querying if ``vec_id`` is null, or if ``embedding`` is
    null, is all zeros, contains a null or non-finite value, or differs from the most common
    dimension. Identical vectors share one node regardless of id, and duplicate rows count once.
    """

    dimension: int
    nodes: DataFrame
    members: DataFrame
    shards: Shards

    @classmethod
    def build(cls, df: DataFrame, descent: NnDescent = NnDescent()) -> GraphIndex:
        """Build an index from all valid ``(vec_id, embedding)`` rows."""
        length_counts = (
            _prepare_nodes(df).groupBy(F.size("vector").alias("length")).count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimension = most_common["length"] if most_common else 1
        vectors = _prepare_nodes(df).where(F.size("vector") == dimension)
        nodes = materialize_and_free_shuffles(
            vectors.select("node", "vector").distinct(), "nodes"
        )
        members = materialize_and_free_shuffles(
            vectors.select("node", "vec_id").distinct(), "members"
        )
        neighbourhoods = descent.neighbourhoods(descent.build(nodes)).groupBy(
            F.col("centre")
        )
        adjacency = neighbourhoods.agg(F.collect_set("node")).toDF("node", "neighbours")
        graph = materialize_and_free_shuffles(
            nodes.join(adjacency, "node", "left"), "graph"
        )
        return cls(dimension, graph, members, descent.shards(nodes.count()))

    def search(
        self,
        queries: DataFrame,
        count: int,
        beam_width: int = BEAM_WIDTH,
        min_recall: float = MIN_RECALL,
    ) -> DataFrame:
        """Find the ``count`` approximate nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance
        in double precision. Ties go to the smaller id. An id with multiple vectors is scored by its
        nearest one.

        Recall is measured against brute force on a sample of ``N_RECALL_QUERIES`` queries. While it
        is below ``min_recall`` and still improving, the search is rerun with double the beam width.
        """
        if not 0 < count < beam_width:
            raise ValueError("The beam must be wider than the number of results")
        valid_queries = _prepare_nodes(queries).where(
            F.size("vector") == self.dimension
        )
        valid_queries = valid_queries.selectExpr(
            "vec_id AS query_id", "node AS query", "vector AS wanted"
        )
        targets = materialize_and_free_shuffles(
            valid_queries.select("query", "wanted").distinct(), "query-vectors"
        )

        # Fetch count + 1 neighbours, since the results may include the query's own id.
        recall_sample = targets.orderBy("query").limit(N_RECALL_QUERIES)
        ground_truth = self._ask_shards(recall_sample, _brute_force_search, count + 1)
        n_batches = math.ceil(targets.count() / QUERIES_PER_TASK)
        recalls = [-1.0]
        while True:
            search_fn = partial(
                _beam_search, beam_width=beam_width, n_entries=N_ENTRY_NODES
            )
            candidates = self._ask_shards(
                targets, search_fn, max(count + 1, beam_width // 8), n_batches
            )
            recalls.append(
                _compute_recall(
                    ground_truth, candidates.where(F.col("rank") <= count + 1)
                )
            )
            logger.info(
                "A beam of %d reached a recall of %.3f", beam_width, recalls[-1]
            )
            if not recalls[-2] < recalls[-1] < min_recall:
                break
            beam_width *= 2

        smallest_ids = nearest(self.members, "node", ["vec_id"], count + 1).drop("rank")
        ids = nearest(
            candidates.join(smallest_ids, "node"),
            "query",
            ["score", "vec_id"],
            beam_width,
        )
        pairs = ids.join(valid_queries.select("query", "query_id").distinct(), "query")
        non_self_pairs = pairs.where("vec_id != query_id").groupBy("query_id", "vec_id")
        scored = non_self_pairs.agg(F.min("score").alias("score"))
        top_k = nearest(scored, "query_id", ["score", "vec_id"], count)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _ask_shards(
        self,
        targets: DataFrame,
        search_fn: Callable[..., pa.Table],
        count: int,
        n_batches: int = 1,
    ) -> DataFrame:
        """Search every shard and merge the results into the ``count`` nearest nodes per query."""
        replicated_targets = targets.withColumn("shard", self.shards.each)
        search_shard = partial(search_fn, count=count)
        candidates = self.shards.meet(
            self.nodes,
            replicated_targets,
            "query",
            search_shard,
            _RESULT_SCHEMA,
            n_batches,
        )
        return materialize_and_free_shuffles(
            nearest(candidates, "query", ["score", "node"], count), "found"
        )


def _compute_recall(ground_truth: DataFrame, candidates: DataFrame) -> float:
    """Return the fraction of true nearest neighbours retrieved, excluding self-matches."""
    hits = candidates.select("query", "node", F.lit(1).alias("hit"))
    joined = ground_truth.where("node != query").join(hits, ["query", "node"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _prepare_nodes(df: DataFrame) -> DataFrame:
    """Filter out invalid rows and use each vector's hash as its ``node`` id."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists(vector, lambda x: x != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.xxhash64(vector).alias("node"),
    )


def _beam_search(
    shard: pa.Table, targets: pa.Table, count: int, beam_width: int, n_entries: int
) -> pa.Table:
    """Run beam search on one shard and return the top ``count`` nodes per query.

    Each search starts from ``n_entries`` pseudo-random nodes and the query's own node, if present.
    """
    nodes = shard["node"].to_numpy()
    vectors = _chunks_to_matrix(shard["vector"])
    adjacency = _build_adjacency(shard)

    def search_query(
        query: int, query_vector: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        beam = np.zeros(0, np.intp)
        scores = np.zeros(0)
        is_visited = np.zeros(len(nodes), bool)
        is_reached = nodes == query
        is_reached[:n_entries] = True
        while True:
            frontier = np.flatnonzero(is_reached & ~is_visited)
            beam = np.concatenate([beam, frontier])
            scores = np.concatenate(
                [
                    scores,
                    _euclidean_distances(vectors.take(frontier, axis=0), query_vector),
                ]
            )
            beam, scores = _select_k_smallest(beam, scores, beam_width)
            is_new = ~is_visited[beam]
            if not is_new[:count].any():
                return beam[:count], scores[:count]
            is_visited[frontier] = True
            is_reached[adjacency[beam[is_new]]] = True

    results = map(
        search_query, targets["query"].to_numpy(), _chunks_to_matrix(targets["wanted"])
    )
    return _to_result_table(shard, targets, results)


def _brute_force_search(shard: pa.Table, targets: pa.Table, count: int) -> pa.Table:
    """Find each query's exact nearest nodes in one shard by brute force."""
    indices = np.arange(len(shard))
    vectors = _chunks_to_matrix(shard["vector"])
    scores = (
        _euclidean_distances(vectors, query_vector)
        for query_vector in _chunks_to_matrix(targets["wanted"])
    )
    return _to_result_table(
        shard, targets, (_select_k_smallest(indices, row, count) for row in scores)
    )


def _build_adjacency(shard: pa.Table) -> np.ndarray:
    """Build a matrix of neighbour indices, padding each row with the node's own index."""
    neighbours = shard["neighbours"].combine_chunks()
    degrees = neighbours.value_lengths().fill_null(0).to_numpy()
    adjacency = np.arange(len(shard))[:, None].repeat(degrees.max(), axis=1)
    is_neighbour = np.arange(adjacency.shape[1]) < degrees[:, None]
    adjacency[is_neighbour] = pc.index_in(
        neighbours.flatten(), shard["node"]
    ).to_numpy()
    return adjacency


def _chunks_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(vectors.combine_chunks())


def _euclidean_distances(vectors: np.ndarray, query_vector: np.ndarray) -> np.ndarray:
    diffs = vectors.astype(float)
    diffs -= query_vector.astype(float)
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _select_k_smallest(
    indices: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` lowest-scoring indices and their scores, sorted by score, then index."""
    kth = min(count, len(scores)) - 1
    selected = np.flatnonzero(scores <= np.partition(scores, kth)[kth])
    selected = selected[np.lexsort((indices[selected], scores[selected]))[:count]]
    return indices[selected], scores[selected]


def _to_result_table(
    shard: pa.Table, targets: pa.Table, results: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    indices, scores = zip(*results)
    return pa.table(
        {
            "query": targets["query"].to_numpy().repeat([len(row) for row in indices]),
            "node": shard["node"].take(np.concatenate(indices)),
            "score": np.concatenate(scores),
        }
    )
