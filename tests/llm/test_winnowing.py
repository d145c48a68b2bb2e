from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadloom.llm.jobs import winnow_fingerprints
from loadloom.llm.succession import with_next_document
from loadloom.llm.winnowing import (
    BASE,
    MODULUS,
    WORD_HASH_BITS,
    Winnowing,
    find_shared_entries,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    Doc,
    assert_no_python_udfs,
    in_order,
    generate_text,
    table,
    split_words,
)


def reference_winnow(text, settings=Winnowing()):
    """Winnow by brute force, hashing each n-gram from scratch and scanning each full window."""
    word_hashes = [
        xxh64_intdigest(word.encode(), 42) >> (64 - WORD_HASH_BITS)
        for word in split_words(text)
    ]

    def sliding_windows(items, width):
        return [
            items[i : i + width]
            for i in range(max(len(items) - width + 1, bool(items)))
        ]

    gram_hashes = [
        sum(word_hash * BASE**power for power, word_hash in enumerate(reversed(gram)))
        % MODULUS
        for gram in sliding_windows(word_hashes, settings.gram_words)
    ]
    windows = sliding_windows(
        [(gram, -position) for position, gram in enumerate(gram_hashes)],
        settings.window,
    )
    return [
        (gram, -neg_position) for gram, neg_position in dict.fromkeys(map(min, windows))
    ]


@pytest.mark.parametrize("settings", [Winnowing(), Winnowing(1, 1), Winnowing(20, 3)])
def test_rolling_hash_fingerprints_match_reference(docs, settings):
    for text, fingerprints in docs.select(
        "text", settings.fingerprint(F.col("text"))
    ).collect():
        assert list(map(tuple, fingerprints)) == reference_winnow(text, settings)


def test_ties_select_rightmost_ngram(spark):
    fingerprints = (
        spark.range(1)
        .select(Winnowing(2, 3).fingerprint(F.lit("a a a a a a")))
        .first()[0]
    )
    assert [fp.position for fp in fingerprints] == [2, 3, 4]


def test_locates_all_shared_passages_of_guaranteed_length(spark):
    settings = Winnowing()
    passages = [(n, generate_text(n, settings.guaranteed_words)) for n in range(60)]
    rows = [
        (n, f"{'x ' * n}{text} y", f"{generate_text(99, 30)} {text} z")
        for n, text in passages
    ]
    pairs_df = make_df(spark, "start int, own string, other string", rows)
    shared = find_shared_entries(
        settings.fingerprint(F.col("own")), settings.fingerprint(F.col("other"))
    )
    for start, matches in pairs_df.select("start", shared).collect():
        assert matches and all(
            start <= fp.position < start + settings.window for fp in matches
        )


def test_compares_each_text_with_edited_copy_and_next_document(
    spark, corpus, corpus_dir, capsys
):
    def sort_key(doc):
        signed_hash = xxh64_intdigest((doc.text or "").encode(), 42) ^ (1 << 63)
        return doc.doc_id is None, doc.doc_id or 0, signed_hash

    def jaccard(left, right):
        left, right = {gram for gram, _ in left}, {gram for gram, _ in right}
        return len(left & right) / len(left | right) if left | right else 1.0

    docs_desc = sorted(corpus, key=sort_key, reverse=True)
    expected = []
    for doc, next_doc in zip(docs_desc, docs_desc[1:] + docs_desc[:1]):
        text = doc.text or ""
        edited = (
            text[: len(text) - len(text) // 3] + (next_doc.text or "")[: len(text) // 3]
        )
        text_fps, edited_fps = reference_winnow(text), reference_winnow(edited)
        formatted = [
            " ".join(f"{gram:X}@{pos}" for gram, pos in fps)
            for fps in (text_fps, edited_fps)
        ]
        similarities = jaccard(text_fps, edited_fps), jaccard(
            text_fps, reference_winnow(next_doc.text)
        )
        expected.append(
            (
                doc.doc_id,
                len(text),
                sha256(edited.encode()).hexdigest(),
                *formatted,
                *similarities,
            )
        )
    result_df = winnow_fingerprints(spark, corpus_dir)
    assert collect_sorted_rows(result_df) == in_order(expected)
    assert_no_python_udfs(result_df, capsys)


def test_with_next_document_wraps_single_row_and_handles_empty_input(
    spark, no_docs, docs
):
    assert collect_sorted_rows(with_next_document(table(spark, [Doc(1, "a")]), {})) == [
        (1, "a", "a")
    ]
    assert with_next_document(no_docs, {}).isEmpty()
    assert with_next_document(docs, {}).count() == docs.count()
