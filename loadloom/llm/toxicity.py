"""Toxicity scoring over sliding windows of text, using a bidirectional GRU with attention.

The model is trained on a bounded sample of labelled texts and then broadcast, so scoring takes one
pass over the corpus with no shuffle. A text's score is the maximum over its windows, so a toxic
passage is not diluted by the clean text around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.arrow_text import batch_by_bytes
from loadloom.llm.documents import text_bytes, text_or_empty
from loadloom.llm.shuffles import materialize_and_free_shuffles
from loadloom.llm.toxicity_model import NetworkSettings, ToxicityModel

THRESHOLD = 0.7

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the distinct text count and total bytes of the training sample."""

    texts_per_label: int = 2500
    bytes_per_label: int = 16 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on full texts, sampled by seeded hash from those with ``labels.toxic`` of 0 or 1.

    Duplicate texts count once and are labelled toxic if any copy is. Null ids and labels are
    ignored. With no toxic examples, the model classifies every text as non-toxic.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.length(text_bytes()).alias("n_bytes"),
        F.xxhash64(F.lit(settings.seed), text_or_empty()).alias("draw"),
    )
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .distinct()
    )
    labelled = texts.where(F.col("n_bytes") <= limits.bytes_per_label).join(
        valid_labels, "doc_id"
    )
    deduplicated = labelled.groupBy("draw", "n_bytes").agg(
        F.max("toxic").alias("toxic")
    )
    deduplicated = materialize_and_free_shuffles(deduplicated, "labelled-texts")

    sample_keys = pa.concat_tables(
        _sample_by_label(deduplicated, label, limits) for label in (0, 1)
    )
    sample_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = texts.join(sample_keys, "draw").select("draw", "text", "toxic").distinct()
    sample = sample.toArrow().sort_by("draw")
    sample_labels = sample["toxic"].to_numpy()
    return ToxicityModel.train(sample["text"].combine_chunks(), sample_labels, settings)


def _sample_by_label(labelled: DataFrame, label: int, limits: SampleLimits) -> pa.Table:
    """Return a label's lowest-hash rows within ``limits``. Each task applies a local row limit."""
    label_rows = labelled.where(F.col("toxic") == label)
    candidates = label_rows.orderBy("draw").limit(limits.texts_per_label).toArrow()
    return candidates.filter(
        candidates["n_bytes"].to_numpy().cumsum() <= limits.bytes_per_label
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's text.

    Null texts are scored as empty strings. Empty input produces empty output.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            for chunk in batch_by_bytes(texts, _BATCH_BYTES):
                yield pa.array(broadcast_model.value.score(chunk))

    return toxicity_udf(text_or_empty())
