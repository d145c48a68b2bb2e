"""Exact substring deduplication with prefix-partitioned suffix trees.

The full suffix tree of the corpus is never built. As in ERA (Mansour et al., 2011), prefixes are
extended until the suffixes under each fit in memory, infrequent prefixes are grouped, and each
task builds the subtree for its group. Deep internal nodes identify the maximal repeats.

The tree is sparse. Each window of words has an anchor (its minimizer, the n-gram with the smallest
hash), and only suffixes that start at an anchor become leaves (Grabowski and Raniszewski, 2015).
Identical windows have their anchor at the same offset, so no duplicate is missed. A suffix whose
anchor is unique in the corpus cannot be under a deep node, so its words are never shuffled. Hashes
are only used to sample and partition suffixes; duplicates are confirmed by comparing the words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadloom.llm.arrow_text import batch_by_bytes, mix64
from loadloom.llm.documents import (
    PASSTHROUGH_COL,
    pack_passthrough,
    document_key,
    text_bytes,
    unpack_passthrough,
)
from loadloom.llm.shuffles import (
    broadcast_if_small,
    shuffle_partitions,
    materialize_and_free_shuffles,
    with_group_minimum,
)
from loadloom.llm.suffix_tree import NO_WORD, find_repeated_windows

_BATCH_BYTES = 8 << 20
_MIN_PREFIX_SUFFIXES = 256
_BYTES_PER_PREFIX = 16
_WORD_AND_WHITESPACE = re.compile(rb"\S+\s*")
_LEAVES_SCHEMA = "array<struct<start: int, lead_in: string, suffix: string>>"


class Anchors(NamedTuple):
    """A text's anchors. Anchor i covers windows ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    hashes: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every window of ``window_words`` words that duplicates an earlier window.

    Windows are ordered by ``document_key``, then by position in the document. Rows with the same
    id and text are treated as one document and all get the same result. ``anchor_words`` and
    ``subtree_leaves`` affect performance only, never the output.
    """

    window_words: int = 20
    anchor_words: int = 8
    subtree_leaves: int = 50_000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError(
                "An anchor must have at least one word and fit in a window"
            )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from the ``text`` of every row.

        Adds ``n_words`` (the original word count), ``n_removed`` and the ``removed`` spans. Texts
        without duplicates are unchanged, even if null or empty. Otherwise, each remaining word
        keeps its trailing whitespace, and a fully removed text becomes empty. Empty input produces
        empty output.
        """
        keyed = docs.select(pack_passthrough(), document_key().alias("key"))
        with_spans = keyed.join(
            materialize_and_free_shuffles(self.repeats(docs), "repeats"), "key", "left"
        )
        with_spans = with_spans.withColumns(
            {
                "text": F.col(PASSTHROUGH_COL)["text"],
                "removed": F.coalesce("removed", F.array()),
            }
        )
        remove_spans_udf = F.arrow_udf(
            _remove_spans, "text string, n_words long, n_removed long"
        )
        results = with_spans.withColumn(
            "cut", remove_spans_udf(text_bytes(), "removed.start", "removed.end")
        )
        deduplicated = results.select(
            F.col(PASSTHROUGH_COL)
            .withField("text", F.coalesce("cut.text", "text"))
            .alias(PASSTHROUGH_COL),
            "cut.n_words",
            "cut.n_removed",
            "removed",
        )
        return unpack_passthrough(deduplicated, "n_words", "n_removed", "removed")

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the maximal duplicate word spans ``(start, end)`` for each ``key`` with any."""
        texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
        leaves = materialize_and_free_shuffles(
            self._leaves(texts.withColumn("doc", F.xxhash64("key"))), "suffixes"
        )
        partitioned = self._partition(leaves)
        key_type = leaves.schema["key"].dataType.simpleString()
        by_subtree = partitioned.where("subtree IS NOT NULL").groupBy("subtree")
        spans = by_subtree.applyInArrow(
            lambda subtree: self._search_subtree(subtree),
            f"key {key_type}, start int, end int",
        )
        spans = spans.unionByName(
            self._search_by_window(partitioned.where("subtree IS NULL"))
        )
        return _merge_spans(spans)

    def _anchors(self, words: list[bytes]) -> Anchors:
        if len(words) < self.window_words:
            return Anchors(
                np.zeros(0, np.int64), np.zeros(0, np.intp), np.zeros(1, np.intp)
            )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        weights = mix64(np.arange(1, self.anchor_words + 1, dtype=np.uint64)) | 1
        ngram_hashes = np.correlate(word_hashes, weights).view(np.int64)
        windows = sliding_window_view(
            ngram_hashes, self.window_words - self.anchor_words + 1
        )
        positions = windows.argmin(axis=1) + np.arange(len(windows))
        bounds = np.flatnonzero(
            np.concatenate([[True], positions[1:] != positions[:-1], [True]])
        )
        return Anchors(
            ngram_hashes[positions[bounds[:-1]]], positions[bounds[:-1]], bounds
        )

    def _list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per anchor, salting the shuffle key of in-batch repeats to avoid skew."""
        for batch in batches:
            doc_hashes = batch["doc"].to_numpy()
            for texts in batch_by_bytes(batch["text"], _BATCH_BYTES):
                hashes_by_text = [
                    self._anchors(text.as_py().split()).hashes for text in texts
                ]
                hashes = np.concatenate(hashes_by_text)
                _, first_indices, inverse, counts = np.unique(
                    hashes, return_index=True, return_inverse=True, return_counts=True
                )
                anchor_docs = np.repeat(
                    doc_hashes[: len(texts)], list(map(len, hashes_by_text))
                )
                doc_hashes = doc_hashes[len(texts) :]
                shuffle_keys = hashes ^ anchor_docs
                shuffle_keys[first_indices] = hashes[first_indices]
                anchor_indices = np.concatenate(
                    [np.arange(len(h), dtype=np.int32) for h in hashes_by_text]
                )
                yield pa.record_batch(
                    {
                        "meeting": shuffle_keys,
                        "doc": anchor_docs,
                        "number": anchor_indices,
                        "recurs": counts[inverse] > 1,
                    }
                )

    def _leaves(self, texts: DataFrame) -> DataFrame:
        """Return each recurring anchor's ``start``, left context and suffix within its windows."""
        anchors = texts.select("doc", "text").mapInArrow(
            self._list_anchors, "meeting long, doc long, number int, recurs boolean"
        )
        count_per_key = F.count("*").over(Window.partitionBy("meeting"))
        recurring = anchors.withColumn("n_met", count_per_key).where(
            "recurs OR n_met > 1"
        )
        recurring_by_doc = recurring.groupBy("doc").agg(
            F.collect_set("number").alias("numbers")
        )

        def extract_leaves(
            text: bytes, indices: np.ndarray
        ) -> list[tuple[int, bytes, bytes]]:
            words = text.split()
            _, positions, bounds = self._anchors(words)
            indices = np.sort(indices[indices < len(positions)])
            ends = bounds[indices + 1] + self.window_words - 1
            extents = bounds[indices], positions[indices], ends
            return [
                (
                    start,
                    b" ".join([*words[context_start:start], b""]),
                    b" ".join(words[start:end]),
                )
                for context_start, start, end in np.transpose(extents).tolist()
            ]

        @F.arrow_udf(_LEAVES_SCHEMA)
        def leaves_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for text_batch, anchor_indices in batches:
                anchor_indices = (
                    indices.values.to_numpy() for indices in anchor_indices
                )
                for chunk in batch_by_bytes(text_batch, _BATCH_BYTES // 8):
                    yield pa.array(
                        map(extract_leaves, chunk.to_pylist(), anchor_indices),
                        _leaves_arrow_type(),
                    )

        candidates = texts.join(
            materialize_and_free_shuffles(recurring_by_doc, "recurring-anchors"), "doc"
        )
        return candidates.select("key", F.inline(leaves_udf("text", "numbers")))

    def _partition(self, leaves: DataFrame) -> DataFrame:
        """Assign each leaf to a ``subtree`` using its shortest prefix that is not a hot key.

        The prefix length doubles at each level. The subtree is null if even the full anchor is hot.
        """
        n_leaves = leaves.count()
        n_subtrees = max(
            math.ceil(n_leaves / self.subtree_leaves), 4 * shuffle_partitions(leaves)
        )
        hot_threshold = min(
            max(n_leaves // n_subtrees, _MIN_PREFIX_SUFFIXES), self.subtree_leaves
        )
        levels = range(math.ceil(math.log2(self.anchor_words)) + 1)
        lengths = [min(2**n, self.anchor_words) for n in levels]
        prefixes = [F.substring_index("suffix", " ", length) for length in lengths]
        prefixed = leaves.withColumn("prefixes", F.array(*map(F.xxhash64, prefixes)))
        counts = (
            prefixed.select(F.explode("prefixes").alias("crowded"))
            .groupBy("crowded")
            .count()
        )
        hot_prefixes = materialize_and_free_shuffles(
            counts.where(F.col("count") > hot_threshold).drop("count"),
            "crowded-prefixes",
        )
        hot_prefixes = broadcast_if_small(
            hot_prefixes, hot_prefixes.count() * _BYTES_PER_PREFIX
        )

        partitioned = prefixed.withColumn("subtree", F.lit(None).cast("long"))
        for prefix in (F.col("prefixes")[n] for n in reversed(levels)):
            prefix_subtree = F.when(
                F.col("crowded").isNull(), F.pmod(prefix, F.lit(n_subtrees))
            )
            subtree = F.coalesce(prefix_subtree, "subtree")
            partitioned = partitioned.join(
                hot_prefixes, prefix == F.col("crowded"), "left"
            )
            partitioned = partitioned.withColumn("subtree", subtree).drop("crowded")
        return partitioned.drop("prefixes")

    def _search_subtree(self, leaves: pa.Table) -> pa.Table:
        """Return the spans of a subtree's duplicate windows, merging consecutive windows."""
        leaves = _sort_and_deduplicate_leaves(leaves)
        passages = pc.binary_join_element_wise(leaves["lead_in"], leaves["suffix"], "")
        tokenized = pc.split_pattern(passages.combine_chunks(), " ")
        word_ids = tokenized.values.dictionary_encode().indices.to_numpy()
        bounds = tokenized.offsets.to_numpy()
        context_lengths = pc.count_substring(leaves["lead_in"], " ").to_numpy()

        def gather_word_ids(offsets: np.ndarray) -> np.ndarray:
            positions = (bounds[:-1] + context_lengths)[:, None] + offsets
            in_bounds = (positions >= bounds[:-1, None]) & (
                positions < bounds[1:, None]
            )
            return np.where(in_bounds, word_ids.take(positions, mode="clip"), NO_WORD)

        max_context = self.window_words - self.anchor_words
        suffixes = gather_word_ids(np.arange(self.window_words, dtype=np.int32))
        left_contexts = gather_word_ids(-1 - np.arange(max_context, dtype=np.int32))
        is_duplicate = np.zeros((len(leaves), max_context + 1), bool)
        for context_length, rows in find_repeated_windows(suffixes, left_contexts):
            is_duplicate[rows, max_context - context_length] = True

        rows, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
        edges = ((leaves["start"].to_numpy() - max_context)[rows] + edges).astype(
            np.int32
        )
        starts = edges[::2]
        ends = edges[1::2] + self.window_words - 1
        return pa.table(
            {"key": leaves["key"].take(rows[::2]), "start": starts, "end": ends}
        )

    def _search_by_window(self, leaves: DataFrame) -> DataFrame:
        """Find duplicate spans under hot anchors by grouping on the full window.

        Each group is a single deep node, so an aggregation finds its earliest leaf at any scale.
        """
        tokenized = leaves.selectExpr(
            "key",
            "split(lead_in || suffix, ' ') AS words",
            "start - regexp_count(lead_in, ' ') AS start",
        )
        offsets = F.sequence(F.lit(0), F.size("words") - self.window_words)
        window = F.array_join(
            F.slice("words", F.col("shift") + 1, self.window_words), " "
        )
        windows = tokenized.withColumn("shift", F.explode(offsets)).select(
            window.alias("window"),
            F.struct("key", F.expr("start + shift").alias("start")).alias("place"),
        )
        duplicates = with_group_minimum(windows, "window", "place", "first").where(
            "place > first"
        )
        return duplicates.select("place.*").withColumn(
            "end", F.col("start") + self.window_words
        )


def _leaves_arrow_type() -> pa.DataType:
    return pa.list_(
        pa.struct({"start": pa.int32(), "lead_in": pa.string(), "suffix": pa.string()})
    )


def _sort_and_deduplicate_leaves(leaves: pa.Table) -> pa.Table:
    """Sort leaves by document key and start, dropping copies caused by duplicate input rows."""
    sort_keys = leaves.select(["key", "start"]).flatten()
    indexed = sort_keys.append_column("row", pa.array(np.arange(len(leaves))))
    distinct = indexed.group_by(sort_keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    ordered = distinct.sort_by([(name, "ascending") for name in sort_keys.column_names])
    return leaves.take(ordered["row_min"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted ``removed`` array."""
    ordered = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    with_groups = spans.withColumn("opening", group_start)
    with_groups = with_groups.withColumn("start", F.max("opening").over(ordered))
    merged = with_groups.groupBy("key", "start").agg(F.max("end").alias("end"))
    ordered = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy("key").agg(ordered.alias("removed"))


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if it has none), plus its word counts."""

    def remove_from_text(
        text: bytes, starts: list[int], ends: list[int]
    ) -> tuple[bytes | None, int, int]:
        if not starts:
            return None, len(text.split()), 0
        words = _WORD_AND_WHITESPACE.findall(text)
        segments = (
            b"".join(words[end:start])
            for end, start in zip([0, *ends], [*starts, None])
        )
        return b"".join(segments).rstrip(), len(words), sum(ends) - sum(starts)

    results = map(
        remove_from_text,
        (text.as_py() for text in texts),
        starts.to_pylist(),
        ends.to_pylist(),
    )
    fields = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))
