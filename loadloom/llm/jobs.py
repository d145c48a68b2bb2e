"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm import settings
from loadloom.llm.documents import WHITESPACE_PATTERN, text_bytes, text_or_empty
from loadloom.llm.graph_search import GraphIndex
from loadloom.llm.sharding import assign_shards
from loadloom.llm.succession import with_next_document
from loadloom.llm.token_counts import with_token_counts
from loadloom.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity
from loadloom.llm.winnowing import Winnowing, format_fingerprint, jaccard_similarity
from loadloom.operators.rows import spread
from loadloom.sources.tables import read_table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, keeping identical texts together."""
    docs = read_table(spark, data_dir, "documents")
    manifest_cols = ["doc_id", F.crc32(text_bytes()).alias("text_crc32")]
    return assign_shards(docs, settings.N_SHARDS, manifest_cols).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def winnow_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each text and compute its Jaccard similarity to an edited copy and the next text.

    The edit replaces the last third of the text with the beginning of the next document.
    """
    fingerprint = Winnowing().fingerprint
    docs = read_table(spark, data_dir, "documents")
    paired = with_next_document(docs, {"marks": fingerprint(F.col("text"))})
    n_chars = F.length("text")
    n_replaced = (n_chars / 3).cast("int")
    edited_text = F.concat(
        F.left("text", n_chars - n_replaced), F.left("next_text", n_replaced)
    )
    edited = paired.withColumn("edit", edited_text).withColumn(
        "edit_marks", fingerprint(F.col("edit"))
    )
    return edited.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edit", 256).alias("edited_sha256"),
        format_fingerprint(F.col("marks")).alias("fingerprint"),
        format_fingerprint(F.col("edit_marks")).alias("edited_fingerprint"),
        jaccard_similarity(F.col("marks"), F.col("edit_marks")).alias("near_edited"),
        jaccard_similarity(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix and return each document's sampled word count, positions and steps."""
    mixture = settings.CURRICULUM.build(
        read_table(spark, data_dir, "documents"), ["doc_id"]
    )
    sample_stats = mixture.stream.groupBy("row_key").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("step")).alias("steps"),
    )
    return mixture.documents.join(sample_stats, "row_key", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        *[F.coalesce(name, F.array()).alias(name) for name in ("positions", "steps")],
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a toxicity model trained without the held-out third of the labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    return with_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def count_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each text, and flag texts that exceed the context window."""
    tokenizer_path = settings.get_tokenizer_path(
        settings.COUNTING_TOKENIZER, tokenizer_dir
    )
    return with_token_counts(_read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > settings.CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = settings.NEAR_DEDUP.components(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of its remaining text."""
    deduplicated = settings.PASSAGE_DEDUP.remove_repeats(
        _read_documents(spark, data_dir)
    )
    digest = F.sha2(
        F.trim(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " ")), 256
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours for ids divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % settings.QUERY_ID_STEP == 0)
    return GraphIndex.build(vectors).search(queries, settings.N_NEIGHBOURS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and the decoded bytes."""
    codec = settings.load_codec(spark, tokenizer_dir)
    docs = _read_documents(spark, data_dir)
    return docs.select("doc_id", codec.round_trip(F.col("text")).alias("trip")).select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding those held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
