from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loadloom.llm.bk_tree import BkTree
from loadloom.llm.components import connected_components
from loadloom.llm.jobs import simhash_components
from loadloom.llm.simhash import TREES_PER_BUCKET, SimHashDedup
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import in_order, split_words


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return {component for component in component_by_node.values() if len(component) > 1}


def find_pairs_within_radius(fingerprints, radius):
    return np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)


@pytest.fixture(scope="module")
def fingerprints():
    """Generate random walks that flip up to three bits per step, so some chains disconnect."""
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(64, size=(30, 15, 3), dtype=np.uint64)
    steps = np.bitwise_xor.reduce(flips * (rng.random(flips.shape) < 0.7), axis=2)
    starts = rng.integers(2**64, size=(30, 1), dtype=np.uint64)
    return np.unique(starts ^ np.bitwise_xor.accumulate(steps, axis=1))


@pytest.fixture(scope="module")
def expected(corpus):
    """Return each document's ID, its fingerprint and the minimum ID in its component."""
    hashes = [reference_simhash(doc.text) for doc in corpus]
    components = find_connected_components(
        find_pairs_within_radius(np.array(hashes, np.uint64), 2).tolist()
    )
    min_ids = {
        i: min(corpus[j].doc_id for j in component if corpus[j].doc_id is not None)
        for component in components
        for i in component
    }
    return [
        (d.doc_id, f"{hashes[n]:016x}", min_ids.get(n, d.doc_id))
        for n, d in enumerate(corpus)
    ]


@pytest.mark.parametrize("radius", [0, 2, 9, 64])
def test_bk_tree_finds_exactly_the_pairs_within_radius(fingerprints, radius):
    tree = BkTree.from_record(BkTree.of(fingerprints).to_record())
    actual = [
        pair
        for probes, nodes in tree.search(fingerprints, radius)
        for pair in zip(fingerprints[probes], tree.fingerprints[nodes])
    ]
    assert sorted(actual) == sorted(
        map(tuple, fingerprints[find_pairs_within_radius(fingerprints, radius)])
    )


@pytest.mark.parametrize(("radius", "broadcast_bytes"), [(2, 1 << 20), (3, 0)])
def test_small_trees_preserve_components(
    spark, fingerprints, monkeypatch, radius, broadcast_bytes
):
    monkeypatch.setattr("loadloom.llm.shuffles.MAX_BROADCAST_BYTES", broadcast_bytes)
    signed = fingerprints.view(np.int64)
    df = make_df(spark, "fingerprint long", [(value,) for value in signed.tolist()])
    edges_df = SimHashDedup(max_distance=radius, tree_size=8).links(df)
    assert find_connected_components(
        collect_sorted_rows(edges_df)
    ) == find_connected_components(
        signed[find_pairs_within_radius(fingerprints, radius)].tolist()
    )


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_splitting_skewed_buckets_preserves_components(spark, fingerprints, radius):
    rng = np.random.default_rng(4)
    bit_masks = np.uint64(1) << np.arange(33, 64, 2, dtype=np.uint64)
    flips = np.bitwise_xor.reduce(
        bit_masks * (rng.random((900, len(bit_masks))) < 0.5), axis=1
    )
    skewed_hashes = np.unique(np.append(fingerprints, fingerprints[0] ^ flips))
    signed = skewed_hashes.view(np.int64)
    pairs = find_pairs_within_radius(skewed_hashes, radius)
    df = make_df(spark, "fingerprint long", [(value,) for value in signed.tolist()])
    dedup = SimHashDedup(max_distance=radius, tree_size=16)

    buckets_pdf = dedup.buckets(df).toPandas()
    assert buckets_pdf.bucket.value_counts().max() <= TREES_PER_BUCKET * dedup.tree_size
    buckets_by_hash = buckets_pdf.groupby("fingerprint").bucket.agg(set).to_dict()
    assert all(
        buckets_by_hash[a] & buckets_by_hash[b] for a, b in signed[pairs].tolist()
    )
    assert find_connected_components(
        collect_sorted_rows(dedup.links(df))
    ) == find_connected_components(signed[pairs].tolist())


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *[(n, n + 1) for n in range(150)],
        *[(n, -1) for n in range(200, 300)],
        (400, 401),
    ]
    labels_pdf = connected_components(
        make_df(spark, "a long, b long", edges * 2)
    ).toPandas()
    assert set(
        labels_pdf.groupby("label").node.agg(frozenset)
    ) == find_connected_components(edges)
    assert labels_pdf.node.is_unique


def test_simhash_components_matches_brute_force_reference(spark, corpus_dir, expected):
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 2
    assert collect_sorted_rows(simhash_components(spark, corpus_dir)) == in_order(
        expected
    )


def test_dedup_keeps_one_unmodified_row_per_component(docs, expected):
    deduped_rows = collect_sorted_rows(SimHashDedup().keep_one(docs))
    representatives = {row for row in expected if row[0] == row[2]}
    assert [row[:1] for row in deduped_rows] == in_order(
        row[:1] for row in representatives
    )
    assert set(deduped_rows) <= set(collect_sorted_rows(docs))


def test_handles_empty_input(no_docs):
    assert SimHashDedup().components(no_docs).isEmpty()
