"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints within Hamming distance r agree in at least one of r + 1 bands, so distinct
fingerprints are bucketed by each band and only those sharing a bucket are candidate matches.
Oversized buckets are split again on bands of the remaining bits. Buckets are grouped into shards,
each indexed by bounded-size BK-trees that are sent to the tasks that probe them. Each task emits a
spanning forest of its matches instead of all pairs, and the forests are merged into connected
components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loadloom.llm.bk_tree import FINGERPRINT_BITS, BkTree
from loadloom.llm.components import connected_components, union_sets
from loadloom.llm.documents import (
    PASSTHROUGH_COL,
    pack_passthrough,
    document_key,
    extract_doc_id,
    text_bytes,
    unpack_passthrough,
)
from loadloom.llm.shuffles import (
    broadcast_if_small,
    salted_lookup,
    shuffle_partitions,
    materialize_and_free_shuffles,
)
from loadloom.operators.rows import union_all

HASH_SEED = 42
TREES_PER_BUCKET = 8

_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_SEARCH = 512
_BYTES_PER_NODE = 12
_TREE_SCHEMA = "shard long, part long, tree struct<edges: binary, fingerprints: binary>"


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle, and
    a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents whose fingerprints are within Hamming distance ``max_distance``.

    Texts that are null or have no words get fingerprint 0 and are matched as usual. Null ids sort
    last. Empty input gives empty output. ``tree_size`` affects performance but not the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(
                f"Shingles need a word, and distances lie from 0 to {FINGERPRINT_BITS - 1}"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest connected id)."""
        fingerprints = self._fingerprints(docs)
        joined = salted_lookup(
            fingerprints, self._leaders(fingerprints), "fingerprint", salt_by="key"
        )
        return joined.select(
            extract_doc_id(F.col("key")).alias("doc_id"),
            "fingerprint",
            extract_doc_id(F.col("leader")).alias("component_id"),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest id in each component."""
        representatives = self._leaders(self._fingerprints(docs)).where(
            "first = leader"
        )
        keys = representatives.select("leader.*")
        keyed = docs.select(pack_passthrough(), document_key().alias("key")).select(
            PASSTHROUGH_COL, "key.*"
        )
        return unpack_passthrough(
            keyed.dropDuplicates(keys.columns).join(keys, keys.columns, "left_semi")
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return match edges ``(a, b)`` for a materialized table of distinct ``fingerprint`` values."""
        members = self.buckets(fingerprints)
        n_nodes = members.count()
        trees = materialize_and_free_shuffles(self._plant(members, n_nodes), "bk-trees")
        probes = trees.selectExpr(
            "shard", "part AS home", "tree.fingerprints AS probes"
        )
        probes = probes.repartition(shuffle_partitions(trees), "shard", "home")
        probe_tree_pairs = probes.join(
            broadcast_if_small(trees, n_nodes * _BYTES_PER_NODE), "shard"
        )
        return probe_tree_pairs.where("home <= part").mapInArrow(
            self._probe, "a long, b long"
        )

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``(fingerprint, bucket)`` rows such that every matching pair shares a bucket.

        A bucket that would fill more than ``TREES_PER_BUCKET`` trees is split, provided the bands
        of its remaining bits are wide enough for the size reduction to outweigh row replication.
        """
        n_bands = self.max_distance + 1
        n_bits = FINGERPRINT_BITS
        finalized = []
        pending = fingerprints.selectExpr(
            "fingerprint", "0L AS bucket", "fingerprint AS bits"
        )
        while True:
            bucketed = pending.select(
                "fingerprint", F.inline(_split_into_bands(n_bands, n_bits // n_bands))
            )
            n_bits -= n_bits // n_bands
            if 2 ** (n_bits // n_bands) <= 2 * n_bands:
                break
            is_oversized = F.col("count") > TREES_PER_BUCKET * self.tree_size
            oversized = materialize_and_free_shuffles(
                bucketed.groupBy("bucket").count().where(is_oversized),
                "crowded-buckets",
            )
            if oversized.isEmpty():
                break
            finalized.append(bucketed.join(oversized, "bucket", "left_anti"))
            pending = materialize_and_free_shuffles(
                bucketed.join(oversized, "bucket", "left_semi"), "crowds"
            )
        return union_all([*finalized, bucketed]).select("fingerprint", "bucket")

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        @F.arrow_udf("long")
        def fingerprint(texts: pa.Array) -> pa.Array:
            hashes = [simhash(text.as_py(), self.shingle_words) for text in texts]
            return pa.array(hashes, pa.int64())

        fingerprints = docs.select(document_key(), fingerprint(text_bytes()))
        return materialize_and_free_shuffles(
            fingerprints.toDF("key", "fingerprint"), "fingerprints"
        )

    def _leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Map each fingerprint to its smallest key (``first``) and its component's (``leader``)."""
        min_keys = materialize_and_free_shuffles(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")),
            "distinct",
        )
        labels = connected_components(self.links(min_keys)).withColumnRenamed(
            "node", "fingerprint"
        )
        members = min_keys.join(labels, "fingerprint")
        representatives = members.groupBy("label").agg(F.min("first").alias("leader"))
        matched = salted_lookup(labels, representatives, "label", salt_by="fingerprint")
        all_fingerprints = min_keys.join(matched, "fingerprint", "left")
        return all_fingerprints.selectExpr(
            "fingerprint", "first", "coalesce(leader, first) AS leader"
        )

    def _plant(self, members: DataFrame, n_nodes: int) -> DataFrame:
        """Build BK-trees per shard. An average shard fills half a tree; oversized ones use several."""
        n_shards = max(
            math.ceil(2 * n_nodes / self.tree_size), shuffle_partitions(members)
        )
        sharded = members.select(
            "fingerprint", F.pmod("bucket", F.lit(n_shards)).alias("shard")
        )
        n_parts = F.ceil(F.count("*") / self.tree_size).alias("n_parts")
        oversized = sharded.groupBy("shard").agg(n_parts).where("n_parts > 1")
        part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_parts", F.lit(1)))
        parts = sharded.join(oversized, "shard", "left").withColumn("part", part)
        return parts.groupBy("shard", "part").applyInArrow(_build_bk_tree, _TREE_SCHEMA)

    def _probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, tree in zip(batch["probes"], batch["tree"]):
                probes = np.frombuffer(probes.as_py(), np.uint64)
                yield _build_spanning_forest(
                    BkTree.from_record(tree.as_py()), probes, self.max_distance
                )


def _split_into_bands(n_bands: int, band_width: int) -> Column:
    """Return one struct per band, holding a finer ``bucket`` and ``bits`` with that band removed."""
    bands = []
    for offset in range(0, n_bands * band_width, band_width):
        shifted = F.shiftrightunsigned("bits", offset)
        bucket = F.xxhash64(
            "bucket", F.lit(offset), F.shiftleft(shifted, FINGERPRINT_BITS - band_width)
        )
        high_bits = F.shiftleft(F.shiftrightunsigned(shifted, band_width), offset)
        low_bits = F.col("bits").bitwiseAND((1 << offset) - 1)
        bands.append(
            F.struct(
                bucket.alias("bucket"), high_bits.bitwiseOR(low_bits).alias("bits")
            )
        )
    return F.array(*bands)


def _build_bk_tree(members: pa.Table) -> pa.Table:
    tree = BkTree.of(np.unique(members["fingerprint"].to_numpy().view(np.uint64)))
    return members.select(["shard", "part"])[:1].append_column(
        "tree", [[tree.to_record()]]
    )


def _build_spanning_forest(
    tree: BkTree, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    vertices, vertex_ids = np.unique(
        np.append(tree.fingerprints, probes), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for start in range(0, len(probes), _PROBES_PER_SEARCH):
        for probe_idx, node_idx in tree.search(
            probes[start : start + _PROBES_PER_SEARCH], radius
        ):
            union_sets(
                roots,
                vertex_ids[len(tree.fingerprints) + start + probe_idx],
                vertex_ids[node_idx],
            )
    signed = vertices.view(np.int64)
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch({"a": signed[is_non_root], "b": signed[roots[is_non_root]]})
