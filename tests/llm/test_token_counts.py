from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadloom.llm.arrow_text import batch_by_bytes, split_at_spaces
from loadloom.llm.jobs import count_tokens
from loadloom.llm.settings import COUNTING_TOKENIZER, get_tokenizer_path
from loadloom.llm.token_counts import COUNTERS_BY_EXTENSION, with_token_counts
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import in_order


def make_reference_token_counter(tokenizer_path):
    if tokenizer_path.suffix == ".model":
        encode = SentencePieceProcessor(model_file=str(tokenizer_path)).encode
        return lambda text: len(encode(text or ""))
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def assert_counts_match_tokenizer(docs, corpus, tokenizer_path):
    count = make_reference_token_counter(tokenizer_path)
    result_df = with_token_counts(docs, tokenizer_path, batch_bytes=5000)
    assert result_df.columns == [*docs.columns, "n_tokens"]
    expected = in_order((doc.doc_id, count(doc.text)) for doc in corpus)
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_counts(docs, corpus, name):
    tokenizer_path = get_tokenizer_path(name)
    assert COUNTERS_BY_EXTENSION[tokenizer_path.suffix](
        tokenizer_path.read_bytes()
    ).can_split()
    assert_counts_match_tokenizer(docs, corpus, tokenizer_path)


def test_texts_are_not_split_when_tokens_can_span_words(docs, corpus, tmp_path):
    config = json.loads(get_tokenizer_path(COUNTING_TOKENIZER).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    tokenizer_path = tmp_path / "unsplit.json"
    tokenizer_path.write_text(json.dumps(config))
    assert not COUNTERS_BY_EXTENSION[".json"](tokenizer_path.read_bytes()).can_split()
    assert_counts_match_tokenizer(docs, corpus, tokenizer_path)


def test_count_tokens_flags_texts_exceeding_context_length(spark, corpus, corpus_dir):
    count = make_reference_token_counter(get_tokenizer_path(COUNTING_TOKENIZER))
    assert collect_sorted_rows(count_tokens(spark, corpus_dir)) == in_order(
        (
            doc.doc_id,
            len((doc.text or "").encode()),
            count(doc.text),
            count(doc.text) > 1024,
        )
        for doc in corpus
    )


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(no_docs):
    assert (
        with_token_counts(no_docs, get_tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )
    with pytest.raises(ValueError):
        with_token_counts(no_docs, "vocabulary.txt")


@settings(deadline=None)
@given(st.lists(st.text("ab é\n 　", max_size=12), max_size=5))
def test_split_at_spaces_is_lossless_and_splits_only_at_single_spaces(texts):
    pieces, offsets = split_at_spaces(pa.array(["skipped", *texts])[1:])
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_pieces = pieces[start:end].to_pylist()
        assert "".join(text_pieces) == text
        for left, right in zip(text_pieces, text_pieces[1:]):
            assert right[0] == " " and not left[-1].isspace() and not right[1].isspace()


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 100] + ["x"] * 200 + [""])
    assert [len(batch) for batch in batch_by_bytes(texts, 120)] == [1, 100, 101]
