from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from loadloom.llm.attention_gru import ForwardPass, init_weights
from loadloom.llm.jobs import score_toxicity, read_training_labels
from loadloom.llm.toxicity import SampleLimits, drop_toxic, fit_toxicity, with_toxicity
from loadloom.llm.toxicity_model import NetworkSettings, ToxicityModel
from loadloom.llm.word_features import PADDING, TokenizedTexts
from loadloom.sources.tables import read_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import Doc, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    """Generate text containing synthetic insults that share a stem."""
    insults = f"grumbl{seed}x {generate_text(-seed, 9)} Grumbl{seed}y,"
    return f"{generate_text(seed, 20)} {insults} {generate_text(seed + 999, 20)}"


@pytest.fixture(scope="module")
def model():
    texts = [
        *map(insulting, range(40)),
        *[generate_text(seed, 70) for seed in range(100, 220)],
    ]
    labels = (np.arange(len(texts)) < 40).astype(int)
    return ToxicityModel.train(pa.array(texts), labels, NetworkSettings(n_steps=60))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    d_weights, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *[(weights[n], d_weights[n]) for n in weights],
    ]:
        before = ForwardPass(weights, inputs, mask).logits @ d_logits
        perturbation = 1e-6 * rng.normal(size=values.shape)
        values += perturbation
        after = ForwardPass(weights, inputs, mask).logits @ d_logits
        assert after - before == pytest.approx(
            (perturbation * gradient).sum(), rel=1e-3
        )


def test_windows_overlap_and_include_last_word():
    tokenized = TokenizedTexts.of(pa.array(["a b c d e f g h", "A, (b)"]))
    windows, offsets = tokenized.windows(np.arange(2), width=4, stride=3)
    assert windows.T[:3].tolist() == [[0, 1, 2, 3], [3, 4, 5, 6], [4, 5, 6, 7]]
    assert windows.T[3:].tolist() == [[0, 1, PADDING, PADDING]]
    assert offsets.tolist() == [0, 3, 4]


def test_detects_unseen_insults_anywhere_in_long_text(model):
    clean = generate_text(7000, 10_000)
    insult = insulting(77)
    texts = [
        clean,
        f"{insult} {clean}",
        f"{clean} {insult} {clean}",
        f"{clean} {insult}",
    ]
    assert (model.score(pa.array(texts)) >= 0.7).tolist() == [False, True, True, True]


def test_batch_scores_match_single_text_scores(docs, no_docs, model):
    for text, score in collect_sorted_rows(with_toxicity(docs, model), "text", "score"):
        assert (
            0
            <= score
            == pytest.approx(model.score(pa.array([text or ""]))[0], abs=1e-5)
        )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(docs)
    assert with_toxicity(no_docs, model).collect() == []


def test_training_sample_has_distinct_untruncated_texts_within_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ToxicityModel, "train", lambda texts, labels, _: (texts.to_pylist(), labels)
    )
    texts = [
        *[f"{n:02}" for n in range(20)],
        *["copy"] * 3,
        "too long" * 9,
        "no label",
        None,
    ]
    docs = table(spark, [Doc(*row) for row in enumerate(texts)])
    label_rows = [
        *[(n, 0) for n in range(22)],
        (22, 1),
        (22, 1),
        (23, 1),
        (24, None),
        (25, 1),
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [*label_rows, (None, 1)])
    for limits, n_clean in [(SampleLimits(5, 50), 5), (SampleLimits(50, 7), 3)]:
        sample, labels = fit_toxicity(docs, labels_df, limits)
        assert sorted(np.array(sample)[labels == 1]) == ["", "copy"]
        assert (labels == 0).sum() == n_clean


def test_model_fitted_without_labels_predicts_non_toxic(spark, docs):
    untrained_model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, []))
    assert untrained_model.score(pa.array([insulting(1), ""])).max() < 0.01


def test_held_out_metrics_meet_thresholds(spark, medium_dir):
    scored_pdf = score_toxicity(spark, medium_dir).toPandas().set_index("doc_id")
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored_pdf.index
    ]
    assert not scored_pdf.held_out[
        read_training_labels(spark, medium_dir).toPandas().doc_id
    ].any()
    labels_pdf = read_table(spark, medium_dir, "labels").toPandas().set_index("doc_id")
    eval_pdf = scored_pdf[scored_pdf.held_out].join(labels_pdf, how="inner")
    toxic = eval_pdf[eval_pdf.toxic == 1]
    clean = eval_pdf[eval_pdf.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.95
    assert toxic.predicted.mean() > 0.7 and clean.predicted.mean() < 0.03
