"""Preprocess raw documents into token ids in training order.

The pipeline filters toxic documents, removes near-duplicates and then removes repeated passages.
The remaining documents are mixed according to the curriculum and tokenized. Each stage is
materialized as Parquet, so losing an executor recomputes at most part of one stage.

Each stage also accepts raw documents, processes texts without truncation, and returns an empty
result for empty input. Extra columns pass through unchanged, including nulls, regardless of name.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import settings
from loadloom.llm.documents import PASSTHROUGH_COL, pack_passthrough, unpack_passthrough
from loadloom.llm.jobs import read_training_labels
from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.llm.toxicity import drop_toxic, fit_toxicity
from loadloom.session import build_session
from loadloom.sources.tables import read_table


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Keep all if there are no toxic labels.

    Scores depend only on the text, so duplicate rows get the same result. Null text is scored as
    empty text, and a score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates.

    Ties are broken by a hash of the text, and exact duplicate rows are reduced to one. Texts that
    are null or contain no words form a single cluster.
    """
    return settings.NEAR_DEDUP.keep_one(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages already seen in id order (nulls last) and recompute ``n_chars``.

    No rows are dropped: the text becomes empty if all its words are removed. Rows with no removals
    are unchanged, even if their text is null. Rows with the same id and text are treated as one
    document and get the same result.
    """
    deduped = settings.PASSAGE_DEDUP.remove_repeats(
        docs.select("doc_id", "text", pack_passthrough())
    )
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(
        F.col(PASSTHROUGH_COL)["n_chars"]
    )
    updated = (
        F.col(PASSTHROUGH_COL)
        .withField("text", F.col("text"))
        .withField("n_chars", n_chars)
    )
    return unpack_passthrough(deduped.select(updated.alias(PASSTHROUGH_COL)))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the curriculum and return one row per sample, in training order.

    Texts that are null or contain no words are never sampled. A null source is treated as its own
    source, duplicate rows count as separate documents, and a seeded hash breaks position ties.
    """
    mixed = settings.CURRICULUM.mix(
        docs.select("doc_id", "text", "source", pack_passthrough())
    )
    return unpack_passthrough(mixed)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Null or empty text produces no tokens.

    Spark does not guarantee file read order, so ``training_order`` records each row's position in
    the mix and distinguishes duplicate rows. Existing ``training_order``, ``token_ids`` and
    ``n_tokens`` columns are overwritten.
    """
    position = F.struct(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1)
        .try_cast("int")
        .alias("part"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed = docs.withColumn("training_order", position)
    encoded = indexed.withColumn(
        "token_ids", settings.load_codec(spark).encode(F.col("text"))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", filter_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_by_curriculum),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
