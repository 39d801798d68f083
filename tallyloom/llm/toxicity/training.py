"""Train the toxicity network by gradient descent from text-level rather than window-level labels.

An untrained network would attend to arbitrary words and ignore the rest. During warm-up, each window therefore inherits
its text's label, attention is uniform, and only the word embeddings are updated. After that all weights are trained,
mostly on the highest-scoring windows.
"""

import numpy as np

from tallyloom.llm.adam import Adam
from tallyloom.llm.batches import concat_ranges
from tallyloom.llm.toxicity.gru import sigmoid
from tallyloom.llm.toxicity.model import (
    SPELLER_SIZE,
    WORD_SIZE,
    ToxicityModel,
    sum_by_row,
)
from tallyloom.llm.toxicity.reading import TokenizedTexts

WARM_UP_STEPS = 16
WARM_UP_TEXTS = 64
WARM_UP_RATE = 0.5
STEPS = 130
TEXTS = 12
NETWORK_RATE = 0.03
WORD_RATE = 0.05
# Minimum document frequency for a word embedding, and the embedding dropout rate used to train the character encoder.
MIN_TEXTS, WORD_DROPOUT = 3, 0.3
# Embedding regularization: a pseudo-count of zero-gradient occurrences, and shrinkage as a fraction of a full step.
DOUBT, SHRINKAGE = 8, 0.08
# Inverse softmax temperature: how strongly a text's error is concentrated on its highest-scoring windows.
SHARPNESS = 2


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to UTF-8 texts labelled 0 or 1. If either class is missing, the model predicts a constant score."""
    rng = np.random.default_rng(seed)
    tokenized = TokenizedTexts(texts or [b""])
    model = ToxicityModel.untrained(
        tokenized.words.filter(tokenized.text_counts() >= MIN_TEXTS), rng
    )
    if len(np.unique(labels)) < 2:
        model.weights["output"][:] = 0
        model.weights["bias"][:] = np.log(
            (np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1.5)
        )
        return model

    trainer = _Trainer(model, tokenized, labels, rng)
    for _ in range(WARM_UP_STEPS):
        trainer.warm_up()
    for step in range(STEPS):
        trainer.descend(pace=min(1, 2 - 2 * step / STEPS))
    # Training batches were class-balanced, so correct the bias for the sample's actual class ratio.
    model.weights["bias"] += np.log(np.sum(labels == 1) / np.sum(labels == 0))
    return model


class _Trainer:
    def __init__(
        self,
        model: ToxicityModel,
        tokenized: TokenizedTexts,
        labels: np.ndarray,
        rng: np.random.Generator,
    ):
        self.model = model
        self.reading = tokenized
        self.labels = labels.astype(np.float32)
        self.random = rng
        self.rows = model.rows(tokenized)
        self.optimiser = Adam(model.weights)

    def warm_up(self) -> None:
        words, windows, counts, labels = self._draw(WARM_UP_TEXTS)
        zero_char_features = np.zeros((len(words), 2 * SPELLER_SIZE), np.float32)
        logits, backward = self.model.read(
            self.model.inputs(self.rows[words], zero_char_features), windows
        )
        errors = sigmoid(logits) - labels.repeat(counts)
        # Subtract the mean error, which should be absorbed by the bias rather than the embeddings.
        self._move_embeddings(
            self.rows[words], windows, backward(errors - errors.mean())[1], WARM_UP_RATE
        )

    def descend(self, pace: float) -> None:
        words, windows, counts, labels = self._draw(TEXTS)
        vocab_ids = np.where(
            self.random.random(len(words)) < WORD_DROPOUT, -1, self.rows[words]
        )
        char_features, char_backward = self.model.spell(self.reading, words)
        logits, window_backward = self.model.read(
            self.model.inputs(vocab_ids, char_features), windows
        )
        weight_grads, input_grads = window_backward(
            _compute_window_errors(logits, counts, labels)
        )
        char_grads = sum_by_row(
            windows + 1, input_grads[..., WORD_SIZE:], len(words) + 1
        )[1:]
        self.optimiser.step(
            weight_grads | char_backward(char_grads), NETWORK_RATE * pace
        )
        self._move_embeddings(vocab_ids, windows, input_grads, WORD_RATE * pace)

    def _draw(self, count: int) -> tuple[np.ndarray, ...]:
        """Sample a class-balanced batch: distinct words, windows indexing into them, window counts and labels."""
        by_class = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        batch = np.concatenate(
            [
                self.random.permutation(ids)[: min(count, *map(len, by_class))]
                for ids in by_class
            ]
        )
        counts = self.reading.window_counts[batch]
        windows = self.reading.windows[
            concat_ranges(self.reading.first_windows[batch], counts)
        ]
        token_mask = windows >= 0
        words, windows[token_mask] = np.unique(windows[token_mask], return_inverse=True)
        return words, windows, counts, self.labels[batch]

    def _move_embeddings(
        self, ids: np.ndarray, windows: np.ndarray, input_grads: np.ndarray, lr: float
    ) -> None:
        """Update each embedding in proportion to how well the gradients of its word's occurrences agree.

        With a per-word adaptive step size, rare words would quickly overfit their few texts.
        """
        grads = input_grads[..., :WORD_SIZE]
        in_vocab = ids >= 0
        embeddings = self.model.weights["words"]
        norms = np.linalg.norm(grads, axis=2, keepdims=True)
        grad_sum, norm_sum = (
            sum_by_row(windows + 1, values, len(ids) + 1)[1:][in_vocab]
            for values in (grads, norms)
        )
        embeddings[ids[in_vocab]] -= (
            lr * grad_sum / (norm_sum + DOUBT * np.sqrt(np.mean(norms**2)) + 1e-12)
        )
        embeddings *= np.maximum(
            1
            - lr
            * SHRINKAGE
            / (np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-12),
            0,
        )


def _compute_window_errors(
    logits: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute each text's error from its maximum logit and distribute it over its windows with softmax weights."""
    offsets = np.cumsum(counts) - counts
    max_logits = np.maximum.reduceat(logits, offsets)
    weights = np.exp(SHARPNESS * (logits - max_logits.repeat(counts)))
    errors = (
        (sigmoid(max_logits) - labels) / np.add.reduceat(weights, offsets) / len(labels)
    )
    return weights * errors.repeat(counts)
