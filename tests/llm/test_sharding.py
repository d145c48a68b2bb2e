from __future__ import annotations

import zlib
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.jobs import shard_documents
from loadloom.llm.sharding import RangeLayout, ByteRange, assign_shards, write_shards
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import Doc, in_order, table


def reference_min_capacity(sizes, n_shards):
    """Compute the minimum shard capacity by dynamic programming over all split points."""
    ends = np.array([0, *accumulate(sizes)])
    best = ends
    for _ in range(n_shards - 1):
        best = np.array(
            [np.maximum(best, end - ends)[: n + 1].min() for n, end in enumerate(ends)]
        )
    return best[-1]


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=7), st.integers(1, 4))
def test_split_points_minimize_max_shard_size(sizes, n_shards):
    bounds = [0, *accumulate(sizes)]

    def max_shard_size(splits):
        return max(np.diff([0, *splits, bounds[-1]]))

    layout = RangeLayout(ByteRange(*extent) for extent in pairwise(bounds))
    splits = layout.cuts(n_shards, layout.smallest_capacity(n_shards))
    assert splits == sorted(splits) and set(splits) <= set(bounds)
    assert len({0, *splits, bounds[-1]}) - 1 == min(n_shards, len(sizes))
    assert max_shard_size(splits) == min(
        map(max_shard_size, combinations_with_replacement(bounds, n_shards - 1))
    )


def test_coarse_layout_is_refined_to_optimal_capacity(spark):
    lengths = np.random.default_rng(1).lognormal(4, 1.2, 400).astype(int)
    docs = table(
        spark, [Doc(n, f"{n:03}" + "x" * length) for n, length in enumerate(lengths)]
    )
    sharded_pdf = (
        assign_shards(docs, 7, ["doc_id"], detail_bits=3)
        .toPandas()
        .sort_values("doc_id")
    )
    assert sharded_pdf.shard.is_monotonic_increasing
    assert sharded_pdf.groupby("shard")["size"].sum().max() == reference_min_capacity(
        lengths + 19, 7
    )


def test_oversized_text_leaves_no_empty_shard_and_duplicates_colocate(
    spark, corpus, corpus_dir
):
    result_df = shard_documents(spark, corpus_dir)
    encoded_docs = [(doc.doc_id, (doc.text or "").encode()) for doc in corpus]
    assert collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == in_order(
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    )
    sharded_pdf = result_df.toPandas()
    assert set(sharded_pdf.shard) == set(range(40))
    assert sharded_pdf.groupby("text_crc32").shard.nunique().max() == 1
    for _, shard in sharded_pdf.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_write_shards_preserves_rows_and_input_columns(spark, docs, tmp_path):
    write_shards(docs, 3, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        written_df.drop("size", "shard", "slot")
    ) == collect_sorted_rows(docs.drop("size", "shard"))
    assert collect_sorted_rows(written_df.select("shard").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(no_docs, 0)
