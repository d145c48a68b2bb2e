from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadloom.llm.settings import load_codec
from loadloom.storage import materialize
from tests.helpers import collect_sorted_rows, write_table
from tests.llm.corpus import (
    SCHEMA,
    Doc,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting

TOXIC_IDS = range(10_000, 10_040)
CLEAN_IDS = range(20_000, 20_080)


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by name."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    labels = [
        *[(n, 1) for n in TOXIC_IDS[:30]],
        *[(n, 0) for n in CLEAN_IDS],
        (None, None),
    ]
    write_table(data_dir, "labels", labels, LABELS_SCHEMA)
    extra_docs = [
        *[Doc(n, insulting(n)) for n in TOXIC_IDS],
        *[Doc(n, generate_text(n, 70)) for n in CLEAN_IDS],
    ]
    docs = with_conflicting_columns(table(spark, corpus + extra_docs))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, str(data_dir)), name)
    return results


def test_all_stages_except_last_preserve_schema(tables):
    assert all(df.dtypes == tables["input"].dtypes for df in list(tables.values())[:-1])


def test_toxicity_stage_drops_only_toxic_documents(tables):
    clean_rows = [
        row for row in collect_sorted_rows(tables["input"]) if row[0] not in TOXIC_IDS
    ]
    assert collect_sorted_rows(tables["toxicity"]) == clean_rows


def test_near_dedup_keeps_one_copy_of_duplicates(tables):
    counts = Counter(
        text for (text,) in collect_sorted_rows(tables["simhash_near_dedup"], "text")
    )
    assert max(counts.values()) == counts[generate_text(42, 80)] == 1
    assert all(generate_text(n, 70) in counts for n in CLEAN_IDS)


def test_substring_dedup_removes_repeats_from_near_dedup_output(tables):
    before = [
        Doc(*row[:5]) for row in collect_sorted_rows(tables["simhash_near_dedup"])
    ]
    after = [Doc(*row[:5]) for row in collect_sorted_rows(tables["substring_dedup"])]
    assert sorted(split_words(doc.text) for doc in after) == sorted(
        reference_substring_dedup(before, 20).values()
    )
    changed = set(after) - set(before)
    assert changed and all(doc.n_chars == len(doc.text) for doc in changed)


def test_mixing_emits_unmodified_rows_at_most_twice(tables):
    row_counts = Counter(collect_sorted_rows(tables["source_mixing"]))
    assert set(row_counts.values()) == {1, 2}
    assert set(row_counts) <= set(collect_sorted_rows(tables["substring_dedup"]))


def test_token_ids_decode_to_mixed_texts(spark, tables):
    decoded = load_codec(spark).decode(F.col("token_ids")).cast("string")
    assert collect_sorted_rows(
        tables["bpe_encoding"].select("doc_id", decoded)
    ) == collect_sorted_rows(tables["source_mixing"], "doc_id", "text")


def test_encoding_preserves_training_order(tables):
    files = sorted(tables["source_mixing"].inputFiles())
    mixed_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    encoded_df = tables["bpe_encoding"].orderBy("training_order").select("doc_id")
    assert [doc_id for (doc_id,) in encoded_df.collect()] == mixed_ids


def test_substring_dedup_stage_accepts_raw_documents(spark, docs, corpus, corpus_dir):
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, corpus_dir)
    rows = collect_sorted_rows(deduped_df)
    assert deduped_df.dtypes == docs.dtypes and {
        value for row in rows for value in row[5:]
    } == {"mine"}
    before = Counter(corpus)
    after = Counter(Doc(*row[:5]) for row in rows)
    unchanged = [doc for doc in before if before[doc] > 1 or not split_words(doc.text)]
    assert after.total() == before.total() and all(
        after[doc] == before[doc] for doc in unchanged
    )
    first, *duplicates = sorted(
        doc for doc in corpus if doc.text == generate_text(42, 80)
    )
    assert first in after and all(
        doc._replace(text="", n_chars=0) in after for doc in duplicates
    )


def test_mixing_stage_accepts_raw_documents(spark, docs, corpus_dir):
    mixed_df = corpus_pipeline.mix_by_curriculum(spark, docs, corpus_dir)
    input_counts = Counter(collect_sorted_rows(docs))
    output_counts = Counter(collect_sorted_rows(mixed_df))
    assert mixed_df.dtypes == docs.dtypes
    assert all(
        split_words(row[1]) and output_counts[row] <= 2 * input_counts[row]
        for row in output_counts
    )
    assert {row[3] for row in output_counts} == {
        row[3] for row in input_counts if split_words(row[1])
    }


def test_encoding_stage_accepts_raw_documents(spark, docs, corpus, corpus_dir):
    conflicting_cols = dict.fromkeys(
        ["training_order", "token_ids", "n_tokens"], F.lit("mine")
    )
    encoded_df = corpus_pipeline.encode_tokens(
        spark, docs.withColumns(conflicting_cols), corpus_dir
    )
    rows = encoded_df.withColumn(
        "decoded", load_codec(spark).decode(F.col("token_ids"))
    ).collect()
    assert Counter((row.doc_id, row.decoded.decode()) for row in rows) == Counter(
        (doc.doc_id, doc.text or "") for doc in corpus
    )
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert len({row.training_order for row in rows}) == len(corpus)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "documents", [], SCHEMA)
    write_table(tmp_path, "labels", [], LABELS_SCHEMA)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
