"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens that are already in the vocabulary are looked up in batches with a minimal perfect hash.
The rest go through BPE merging, using a linked list of bytes and a heap of candidate merges.

Token ids are returned as an ``array<int>``, or packed into bytes as little-endian unsigned 32-bit
integers, which is the layout that training jobs memory-map.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from loadloom.llm.arrow_text import (
    batch_by_bytes,
    to_bytes_and_offsets,
    hash_strings,
    lengths_to_offsets,
    mix64,
    split_at_spaces,
    from_bytes_and_offsets,
)
from loadloom.llm.byte_merges import NO_TOKEN, bpe_merge_batch, bpe_merge_single
from loadloom.llm.perfect_hash import MinimalPerfectHash

# Pre-tokenization pattern of the public byte-level vocabularies. No match extends from a word into
# the following space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 6 << 20

_HEAP_WIDTHS = (8, 16, 32, 128)
_BYTES_PER_MERGE = 1 << 15
_ROWS_PER_DECODE = 512
_PACKED_ID = np.dtype("<i4")


class Vocabulary:
    """A mapping of byte strings to ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte")
        self.ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        keys = hash_strings(pa.array(ranks.keys(), pa.binary()))
        self._slot_of = MinimalPerfectHash.of(keys)
        self._rank_in_slot = self._slot_of.arrange(
            keys, np.fromiter(ranks.values(), np.int32)
        )

        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        left, right, merged = np.array([(NO_TOKEN,) * 3, *self._merges()]).T
        pair_keys = _hash_pairs(left, right)
        self._pair_slot_of = MinimalPerfectHash.of(pair_keys)
        self._pair_in_slot = self._pair_slot_of.arrange(pair_keys, pair_keys)
        self._joined_in_slot = self._pair_slot_of.arrange(pair_keys, merged)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the rank of each byte string, or -1 if it is not in the vocabulary."""
        ranks = self._rank_in_slot[self._slot_of(hash_strings(strings))]
        return np.where(pc.equal(self._tokens.take(ranks), strings), ranks, -1)

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token to token ids by direct lookup, falling back to BPE merging."""
        ranks = self.find(pre_tokens)
        size_classes = 1 + np.searchsorted(_HEAP_WIDTHS, pc.binary_length(pre_tokens))
        group_ids = np.where(ranks >= 0, 0, size_classes).astype(np.int8)
        groups = [_to_token_lists(ranks[ranks >= 0, None])]
        for group_id, width in enumerate(_HEAP_WIDTHS, start=1):
            groups += self._merge_short(pre_tokens.filter(group_ids == group_id), width)
        long_pre_tokens = pre_tokens.filter(group_ids > len(_HEAP_WIDTHS)).to_pylist()
        groups.append(
            pa.array(
                [bpe_merge_single(data, self.ranks) for data in long_pre_tokens],
                groups[0].type,
            )
        )
        return _interleave(groups, group_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(valid_ids), mask=ids.is_null()
        )
        return pc.binary_join(tokens, b"")

    def _merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left, right, merged) ranks for each token pair whose concatenation is a token."""
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self.ranks and token[split:] in self.ranks:
                    yield self.ranks[token[:split]], self.ranks[token[split:]], rank

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = _hash_pairs(left, right)
        slots = self._pair_slot_of(pair_keys)
        return np.where(
            self._pair_in_slot[slots] == pair_keys,
            self._joined_in_slot[slots],
            NO_TOKEN,
        )

    def _merge_short(self, pre_tokens: pa.Array, width: int) -> Iterator[pa.ListArray]:
        for batch in batch_by_bytes(pre_tokens, _BYTES_PER_MERGE):
            data, offsets = to_bytes_and_offsets(batch)
            byte_ids = np.full((len(batch), width), NO_TOKEN)
            byte_ids[np.arange(width) < np.diff(offsets)[:, None]] = self._byte_ids[
                data
            ]
            yield _to_token_lists(bpe_merge_batch(byte_ids, self._pair_ranks))


class BytePairCodec:
    """Column functions for BPE encoding and decoding with a shared broadcast vocabulary."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(
        self, text: Column, packed: bool = False, batch_bytes: int = BATCH_BYTES
    ) -> Column:
        """Encode the full text without special tokens. Null or empty text produces no ids.

        Encoding a pre-token of n bytes is O(n log n), so long texts without spaces are safe.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary" if packed else "array<int>")
        def token_ids(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrow_batches:
                for batch in batch_by_bytes(texts, batch_bytes):
                    ids = _encode_texts(batch, vocabulary.value)
                    yield _pack_ids(ids) if packed else ids

        # Mark the UDF nondeterministic so Catalyst does not inline it into every consumer.
        return token_ids.asNondeterministic()(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column, packed: bool = False) -> Column:
        """Decode token ids to bytes, which may contain incomplete UTF-8 sequences.

        The result is null if the list is null or contains a null or unknown id.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decoded(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in arrow_batches:
                for start in range(0, len(id_lists), _ROWS_PER_DECODE):
                    batch = id_lists[start : start + _ROWS_PER_DECODE]
                    yield vocabulary.value.decode(
                        _unpack_ids(batch) if packed else batch
                    )

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker. Returns packed ``ids`` and ``decoded`` bytes."""
        vocabulary = self._vocabulary

        @F.arrow_udf("ids binary, decoded binary")
        def token_ids(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrow_batches:
                for batch in batch_by_bytes(texts, BATCH_BYTES):
                    ids = _pack_ids(_encode_texts(batch, vocabulary.value))
                    decoded = vocabulary.value.decode(_unpack_ids(ids))
                    yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return token_ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts, processing each distinct space-delimited segment and pre-token only once."""
    segments, text_offsets = split_at_spaces(texts)
    pre_token_lists = _pre_tokenize(segments.dictionary)
    pre_tokens = pre_token_lists.values.dictionary_encode()
    ids = vocabulary.encode(pre_tokens.dictionary)
    ids_by_segment = _gather_and_concat_lists(
        ids, pre_tokens.indices, pre_token_lists.offsets
    )
    return _gather_and_concat_lists(
        ids_by_segment, segments.indices, pa.array(text_offsets)
    )


def _pre_tokenize(segments: pa.Array) -> pa.ListArray:
    """Split each segment into pre-tokens.

    Most segments are a single Latin-script word, which the pattern would not split, so they take a
    fast path. The rest use the ``tokenizers`` regex engine because its Unicode tables match
    tiktoken's. Newer tables would classify recently assigned characters as letters.
    """
    is_word = np.asarray(pc.match_substring_regex(segments, "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"))
    words = segments.filter(is_word).cast(pa.binary())
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    regex_splits = (
        [match for match, _ in split(segment)]
        for segment in segments.filter(~is_word).to_pylist()
    )
    word_lists = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
    return _interleave([pa.array(regex_splits, word_lists.type), word_lists], is_word)


def _interleave(groups: Sequence[pa.ListArray], group_ids: np.ndarray) -> pa.ListArray:
    """Restore the original row order of per-group results, given in ascending group id order."""
    indices = np.empty(len(group_ids), np.intp)
    indices[np.argsort(group_ids, kind="stable")] = np.arange(len(group_ids))
    return pa.concat_arrays(groups).take(indices)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left << 32 | right).view(np.uint64))


def _to_token_lists(ids: np.ndarray) -> pa.ListArray:
    is_token = ids != NO_TOKEN
    offsets = lengths_to_offsets(is_token.sum(axis=1))
    return pa.ListArray.from_arrays(offsets, ids[is_token].astype(np.int32))


def _gather_and_concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: pa.Array
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64) * _PACKED_ID.itemsize
    return from_bytes_and_offsets(
        ids.values.to_numpy().astype(_PACKED_ID), offsets
    ).cast(pa.binary())


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, byte_offsets = to_bytes_and_offsets(packed.fill_null(b""))
    id_offsets, remainders = np.divmod(byte_offsets, _PACKED_ID.itemsize)
    if remainders.any():
        raise ValueError("Packed ids must have four bytes each")
    return pa.ListArray.from_arrays(
        id_offsets, data.view(_PACKED_ID), mask=packed.is_null()
    )
