from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadloom.llm.arrow_text import mix64
from loadloom.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from loadloom.llm.byte_merges import bpe_merge_single
from loadloom.llm.jobs import bpe_round_trip
from loadloom.llm.perfect_hash import MinimalPerfectHash
from loadloom.llm.settings import ENCODING_RANKS, get_tokenizer_path
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import in_order


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path(ENCODING_RANKS))


def make_tiktoken_encoder(vocabulary, pattern=SPLIT_PATTERN):
    options = {
        "pat_str": pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.mark.parametrize("n_keys", [1, 2, 7, 30_000])
def test_hash_is_perfect_and_minimal(n_keys):
    keys = mix64(np.arange(2 * n_keys, dtype=np.uint64))
    perfect_hash = MinimalPerfectHash.of(keys[:n_keys])
    assert sorted(perfect_hash(keys[:n_keys])) == list(range(n_keys))
    assert set(perfect_hash(keys[n_keys:])) <= set(range(n_keys))


def test_vocabulary_lookup_finds_all_tokens_without_false_positives(vocabulary):
    token_ids = vocabulary.find(
        pa.array([*vocabulary.ranks, b"", b" notatoken", b"the\x00"])
    )
    assert token_ids.tolist() == [*vocabulary.ranks.values(), -1, -1, -1]


@settings(deadline=None)
@given(
    st.lists(st.text("aaae=-nté🙂", min_size=1, max_size=150), min_size=1, max_size=20)
)
def test_batch_encoding_matches_per_token_merges(vocabulary, pre_tokens):
    pre_token_bytes = [pre_token.encode() for pre_token in pre_tokens]
    ranks = vocabulary.ranks
    expected = [
        [ranks[data]] if data in ranks else bpe_merge_single(data, ranks)
        for data in pre_token_bytes
    ]
    assert vocabulary.encode(pa.array(pre_token_bytes)).to_pylist() == expected


@pytest.mark.parametrize("ranks", [ENCODING_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, docs, ranks):
    vocabulary = Vocabulary.read(get_tokenizer_path(ranks))
    codec = BytePairCodec(spark, vocabulary)
    reference_encode = make_tiktoken_encoder(vocabulary)
    encoded_df = docs.withColumn("ids", codec.encode(F.col("text"), batch_bytes=20_000))
    for text, ids, decoded in collect_sorted_rows(
        encoded_df.select("text", "ids", codec.decode(F.col("ids")))
    ):
        assert ids == reference_encode(text or "")
        assert decoded == (text or "").encode()


def test_pre_tokenization_matches_tiktoken_across_unicode_scripts_and_versions(
    spark, vocabulary
):
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 7)]
    # The "'s" suffix is one pre-token after a letter or digit; otherwise its apostrophe is
    # grouped with the preceding character.
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    ids_col = BytePairCodec(spark, vocabulary).encode(F.col("text"))
    [(actual_ids,)] = collect_sorted_rows(
        make_df(spark, "text string", [(text,)]).select(ids_col)
    )
    assert np.array_equal(actual_ids, make_tiktoken_encoder(vocabulary)(text))


def test_round_trip_job_hashes_packed_ids_and_encodes_once(
    spark, corpus, corpus_dir, vocabulary, capsys
):
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc in corpus:
        ids = np.array(reference_encode(doc.text or ""), "<u4")
        digests = [
            sha256(data).hexdigest()
            for data in (ids.tobytes(), (doc.text or "").encode())
        ]
        expected.append((doc.doc_id, len(ids), *digests))
    result_df = bpe_round_trip(spark, corpus_dir)
    result_df.explain()
    assert capsys.readouterr().out.count("token_ids(") == 1
    assert collect_sorted_rows(result_df) == in_order(expected)


def test_codec_decodes_unknown_ids_to_null_and_handles_empty_input(
    spark, vocabulary, no_docs
):
    codec = BytePairCodec(spark, vocabulary)
    id_lists = [
        [],
        [64, 65],
        [vocabulary.ranks[b"\xc3"]],
        None,
        [64, None],
        [-1],
        [50256],
    ]
    decoded_df = make_df(
        spark, "n int, ids array<int>", list(enumerate(id_lists))
    ).select("n", codec.decode(F.col("ids")))
    assert [data for _, data in collect_sorted_rows(decoded_df)] == [
        b"",
        b"ab",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]
    assert no_docs.select(codec.encode(F.col("text"))).collect() == []
    assert spark.range(1).select(codec.encode(F.lit(""))).first()[0] == []
