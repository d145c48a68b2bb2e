from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from loadloom.llm.jobs import remove_repeated_passages
from loadloom.llm.substring_dedup import SubstringDedup
from loadloom.llm.suffix_tree import NO_WORD, SuffixTree
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import Doc, in_order, table, split_words


def reference_substring_dedup(corpus, window_words):
    """Return each document's words after removing previously seen windows, in ID order."""
    seen, deduped = set(), {}
    distinct_docs = {(doc.doc_id, doc.text) for doc in corpus}
    for doc_id, text in sorted(
        distinct_docs, key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            passage = tuple(words[start : start + window_words])
            if passage in seen:
                removed.update(range(start, start + window_words))
            seen.add(passage)
        deduped[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return deduped


def test_suffix_tree_nodes_group_suffixes_by_common_prefix():
    suffixes = np.array([[1, 2, 3], [1, 2, 4], *[[1, NO_WORD, NO_WORD]] * 2, [2, 2, 3]])
    tree = SuffixTree.of(suffixes.astype(np.int32))
    assert [len(set(tree.nodes_at(depth))) for depth in range(4)] == [1, 2, 4, 5]
    assert tree.nodes_at(2)[0] == tree.nodes_at(2)[1]


def test_remove_repeated_passages_matches_reference(spark, corpus, corpus_dir):
    deduped = reference_substring_dedup(corpus, 20)
    expected = []
    for doc in corpus:
        n_words, remaining_words = (
            len(split_words(doc.text)),
            deduped[doc.doc_id, doc.text],
        )
        digest = sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append((doc.doc_id, n_words, n_words - len(remaining_words), digest))
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 20
    assert collect_sorted_rows(remove_repeated_passages(spark, corpus_dir)) == in_order(
        expected
    )


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(12, 5, subtree_leaves=40),
        SubstringDedup(11, 11, subtree_leaves=30),
    ],
)
def test_removes_all_repeats_with_skewed_prefixes(spark, dedup):
    rng = random.Random(5)
    corpus = [
        Doc(n, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(40)
    ]
    corpus += [Doc(n, "b " * 30) for n in range(40, 60)]
    expected = reference_substring_dedup(corpus, dedup.window_words)
    actual = collect_sorted_rows(
        dedup.remove_repeats(table(spark, corpus)), "doc_id", "text"
    )
    assert [split_words(text) for _, text in actual] == [
        expected[doc.doc_id, doc.text] for doc in corpus
    ]


def test_preserves_whitespace_and_merges_removed_spans(spark):
    texts = [" a b c\nd  e f ", "x\ty\n\na b c z\nd e f", "d e f a b c", None]
    deduped_df = SubstringDedup(3, 2).remove_repeats(
        table(spark, [Doc(*row) for row in enumerate(texts)])
    )
    actual = [
        (row.text, list(map(tuple, row.removed)))
        for row in deduped_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (texts[0], []),
        ("x\ty\n\nz", [(2, 5), (6, 9)]),
        ("", [(0, 6)]),
        (None, []),
    ]


def test_preserves_other_columns_and_handles_empty_input(docs, no_docs):
    output_cols = ("text", "n_words", "n_removed", "removed")
    deduped_df = SubstringDedup().remove_repeats(docs)
    assert collect_sorted_rows(deduped_df.drop(*output_cols)) == collect_sorted_rows(
        docs.drop(*output_cols)
    )
    assert SubstringDedup().remove_repeats(no_docs).isEmpty()
