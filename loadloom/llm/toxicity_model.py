"""Training and inference for the sliding-window toxicity classifier.

Each word is represented by its word embedding, the mean embedding of its character n-grams, and the
training-set log odds of toxicity for the word and each n-gram (Wang and Manning, 2012). The log
odds make the model effective with only a few hundred labels. Training uses leave-one-out log odds
to avoid target leakage, so the network learns how reliable they are on unseen texts.

Labels are per text, so both training and scoring use each text's highest-scoring window.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from loadloom.llm.attention_gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from loadloom.llm.word_features import FEATURE_BITS, N_FEATURES, PADDING, TokenizedTexts

EMBEDDING_ROWS = 1 << 16
# Smoothing prior: a pseudo-count of texts added to each feature at the base toxicity rate.
PRIOR_TEXTS = 8.0

_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class NetworkSettings:
    """Network dimensions and training hyperparameters."""

    window_words: int = 64
    stride: int = 48
    n_hidden: int = 8
    embedding_size: int = 4
    n_steps: int = 300
    texts_per_step: int = 16
    rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window_words:
            raise ValueError("Windows must advance and leave no word out")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size depends only on its settings (about 10 MB)."""

    settings: NetworkSettings
    log_odds: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
    ) -> ToxicityModel:
        """Train on texts labelled 0 or 1. With no toxic examples, all scores are close to 0."""
        rng = np.random.default_rng(settings.seed)
        n_inputs = N_FEATURES + 2 * settings.embedding_size + 1
        weights = init_weights(n_inputs, settings.n_hidden, rng)
        embeddings = np.zeros((EMBEDDING_ROWS, settings.embedding_size), np.float32)
        tokenized = TokenizedTexts.of(texts)
        counts = _count_texts(tokenized, labels)
        base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        model = cls(settings, _log_odds(*counts, base_rate), embeddings, weights)
        if not labels.any():
            weights["output"][:], weights["bias"][:] = 0, -20
            return model
        weights["bias"][:] = np.log(base_rate / (1 - base_rate))
        one_hot_labels = np.eye(2, dtype=np.float32)[..., None]
        leave_one_out = [
            _log_odds(*np.maximum(counts - one_hot, 0), base_rate)
            for one_hot in one_hot_labels
        ]
        model._descend(tokenized, labels, np.array(leave_one_out), rng)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability across each text's windows."""
        tokenized = TokenizedTexts.of(texts)
        inputs = self._inputs(tokenized.features, self.log_odds[tokenized.features])
        # Append a row of zeros for the padding id, -1.
        inputs = np.pad(inputs, ((0, 1), (0, 0)))
        windows, bounds = self._windows(tokenized, np.arange(len(texts)))
        batches = np.split(windows, range(0, bounds[-1], _WINDOWS_PER_PASS)[1:], axis=1)
        logits = [
            ForwardPass(
                self.weights, inputs.take(batch, axis=0), batch != PADDING
            ).logits
            for batch in batches
        ]
        max_logits = np.maximum.reduceat(np.concatenate(logits), bounds[:-1])
        return sigmoid(max_logits.astype(float))

    def _windows(
        self, tokenized: TokenizedTexts, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return tokenized.windows(
            text_indices, self.settings.window_words, self.settings.stride
        )

    def _inputs(self, features: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
        """Build each word's input vector from its features, which are on the last axis."""
        word, *ngrams = self.embeddings.take(
            np.moveaxis(features, -1, 0) % EMBEDDING_ROWS, axis=0
        )
        bias_input = np.ones_like(log_odds[..., :1])
        return np.concatenate(
            [word, sum(ngrams) / len(ngrams), log_odds, bias_input], axis=-1
        )

    def _descend(
        self,
        tokenized: TokenizedTexts,
        labels: np.ndarray,
        log_odds: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimise log loss by mini-batch gradient descent. ``log_odds`` has one row per label."""
        settings = self.settings
        optimizer = Adam(self.weights)
        targets = labels.astype(np.float32)
        for lr_scale in np.linspace(1, 0, settings.n_steps, endpoint=False):
            text_indices = rng.integers(len(labels), size=settings.texts_per_step)
            windows, bounds = self._windows(tokenized, text_indices)
            word_mask = windows != PADDING
            features = tokenized.features[windows]
            batch_log_odds = log_odds[
                np.repeat(labels[text_indices], np.diff(bounds))[:, None], features
            ]
            inputs = self._inputs(features, batch_log_odds) * word_mask[..., None]

            logits = ForwardPass(self.weights, inputs, word_mask).logits
            top_windows = [
                start + logits[start:end].argmax() for start, end in pairwise(bounds)
            ]
            word_mask = word_mask[:, top_windows]
            forward = ForwardPass(
                self.weights, inputs[:, top_windows], word_mask, learning=True
            )
            errors = sigmoid(forward.logits) - targets[text_indices]
            weight_grads, input_grads = forward.gradients(errors / len(text_indices))
            optimizer.step(weight_grads, settings.rate * lr_scale)
            updates = -settings.embedding_rate * lr_scale * input_grads[word_mask]
            self._move_embeddings(features[:, top_windows][word_mask], updates)

    def _move_embeddings(self, features: np.ndarray, updates: np.ndarray) -> None:
        rows = features % EMBEDDING_ROWS
        size = self.settings.embedding_size
        word_updates = updates[:, :size]
        ngram_updates = updates[:, None, size : 2 * size]
        np.add.at(self.embeddings, rows[:, 0], word_updates)
        np.add.at(self.embeddings, rows[:, 1:], ngram_updates / (N_FEATURES - 1))


def _count_texts(tokenized: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return each feature's document frequency in the clean and toxic classes."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for label, (start, end) in zip(labels, pairwise(tokenized.bounds)):
        counts[label, np.unique(tokenized.features[tokenized.numbers[start:end]])] += 1
    return counts


def _log_odds(n_clean: np.ndarray, n_toxic: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each feature's smoothed log odds ratio of toxicity, relative to ``base_rate``."""
    toxic_term = np.log1p(n_toxic / (PRIOR_TEXTS * base_rate))
    return (toxic_term - np.log1p(n_clean / (PRIOR_TEXTS * (1 - base_rate)))).astype(
        np.float32
    )
