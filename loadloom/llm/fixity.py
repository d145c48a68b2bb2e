"""Fixity audit of web archive replicas using Merkle trees (Merkle, 1987).

The leaves are the stored records and their offsets. They are hashed in order into offset ranges,
then regions, files, buckets, and finally one root per replica. Nodes are addressed by offset and
name rather than by ordinal position, so a missing record or file only affects its own branch. The
audit stops if the roots match; otherwise it descends only into the branches that differ.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.llm.warc import scan_archive
from loadloom.operators.rows import union_all

RANGE_BYTES = 1 << 18
RANGES_PER_REGION = 1 << 10
N_BUCKETS = 1 << 10

# Key columns in root-to-leaf order. A node at depth d is addressed by the first d columns.
ADDRESS_COLUMNS = ("bucket", "file", "region", "range", "offset")


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica, materialized as one ``digest`` table per level, roots first."""

    replicas: tuple[str, ...]
    levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls, scans: Mapping[str, DataFrame], range_bytes: int = RANGE_BYTES
    ) -> MerkleForest:
        """Build the trees bottom-up from each named replica's ``scan_archive`` output."""
        records = union_all(
            scan.withColumn("replica", F.lit(name)) for name, scan in scans.items()
        )
        address_exprs = {
            "bucket": F.pmod(F.xxhash64("file"), F.lit(N_BUCKETS)),
            "region": F.expr(f"offset div {range_bytes * RANGES_PER_REGION}"),
            "range": F.expr(f"offset div {range_bytes}"),
        }
        levels = [
            materialize_and_free_shuffles(
                records.withColumns(address_exprs), "merkle-leaves"
            )
        ]
        for depth in reversed(range(len(ADDRESS_COLUMNS))):
            children = F.sort_array(
                F.collect_list(F.struct(ADDRESS_COLUMNS[depth], "digest"))
            )
            digest = F.unhex(F.sha2(F.to_json(children), 256)).alias("digest")
            parents = levels[0].groupBy("replica", *ADDRESS_COLUMNS[:depth]).agg(digest)
            levels.insert(0, materialize_and_free_shuffles(parents, "merkle-nodes"))
        return cls(tuple(scans), levels)

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root digest as a hex string, or None if the replica is empty."""
        root_rows = self.levels[0].select("replica", F.lower(F.hex("digest"))).collect()
        return dict.fromkeys(self.replicas) | dict(root_rows)

    def disputed_leaves(self) -> DataFrame:
        """Return every replica's leaves at the addresses where any two replicas differ."""
        if len(set(self.roots().values())) == 1:
            return self.levels[-1].limit(0)
        nodes = self.levels[1]
        for depth, children in enumerate([*self.levels[2:], self.levels[-1]], start=1):
            join_keys = list(ADDRESS_COLUMNS[:depth])
            is_mismatch = (F.min("digest") != F.max("digest")) | (
                F.count("*") < len(self.replicas)
            )
            mismatches = nodes.groupBy(join_keys).agg(is_mismatch.alias("is_disputed"))
            mismatches = materialize_and_free_shuffles(
                mismatches.where("is_disputed"), "disputed-nodes"
            )
            nodes = children.join(mismatches, join_keys, "left_semi")
        return nodes

    def findings(self) -> DataFrame:
        """Return one row per mismatched record and replica that deviates from the trusted copy.

        The trusted copy is the fault-free version held by the most replicas, with ties broken by
        replica order. ``repair_from`` names a replica that has it, and ``length`` and
        ``target_uri`` describe it. ``finding`` is the replica copy's own fault (``unreadable``,
        ``malformed`` or ``wrong_digest``), ``missing`` if no record starts at that offset, or
        ``differs``. Corruption that is identical in all replicas is not reported; use
        ``scan_archive`` to detect it.
        """
        record_keys = ["file", "offset"]
        replicas = F.lit(list(self.replicas))
        leaves = self.disputed_leaves().withColumn(
            "n_holders", F.count("*").over(Window.partitionBy(*record_keys, "digest"))
        )
        priority = F.struct("n_holders", -F.array_position(replicas, F.col("replica")))
        copy = F.struct("replica", "length", "target_uri", "digest", "fault")
        mismatches = leaves.groupBy(record_keys).agg(
            F.max_by(copy, F.when(F.col("fault").isNull(), priority)).alias("trusted"),
            F.map_from_entries(F.collect_list(F.struct("replica", copy))).alias(
                "copies"
            ),
        )
        per_replica = mismatches.withColumn("replica", F.explode(replicas))
        actual = F.try_element_at("copies", "replica")
        trusted = F.col("trusted")
        finding = (
            F.when(actual["fault"].isNotNull(), actual["fault"])
            .when(actual.isNull() & trusted.isNotNull(), "missing")
            .when(actual["digest"] != trusted["digest"], "differs")
        )
        return per_replica.select(
            "replica",
            *record_keys,
            F.coalesce(trusted["length"], actual["length"]).alias("length"),
            F.coalesce(trusted["target_uri"], actual["target_uri"]).alias("target_uri"),
            finding.alias("finding"),
            trusted["replica"].alias("repair_from"),
        ).where("finding IS NOT NULL")


def audit_replicas(spark: SparkSession, replica_paths: Mapping[str, str]) -> DataFrame:
    """Compare named replica directories and return the ``findings``, empty if byte-identical."""
    scans = {name: scan_archive(spark, path) for name, path in replica_paths.items()}
    return MerkleForest.build(scans).findings()
