"""The toxicity network.

A small character-level bidirectional GRU (`speller`) encodes the UTF-8 bytes of each word. Its two final states and
the word embedding are the input to a word-level bidirectional GRU (`reader`), which runs over a window of words.
Attention pools the word-level states into one logit per window, and a text's score is the maximum over its windows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.toxicity.gru import (
    Weights,
    apply_attention,
    get_gru_shapes,
    run_gru,
    sigmoid,
)
from tallyloom.llm.toxicity.reading import TokenizedTexts

CHARACTER_SIZE = 8
SPELLER_SIZE = 8
WORD_SIZE = 16
READER_SIZE = 8
WORDS_AT_ONCE, WINDOWS_AT_ONCE = 2048, 512


@dataclass
class ToxicityModel:
    """The model's vocabulary (`words`) and weights. The last embedding is a zero vector for out-of-vocabulary words."""

    words: pa.Array
    weights: Weights

    @classmethod
    def untrained(cls, words: pa.Array, rng: np.random.Generator) -> "ToxicityModel":
        shapes = {"output": (2 * READER_SIZE,)} | get_gru_shapes(
            "speller", CHARACTER_SIZE, SPELLER_SIZE
        )
        shapes |= get_gru_shapes("reader", WORD_SIZE + 2 * SPELLER_SIZE, READER_SIZE)
        weights = {
            name: rng.normal(0, ("bias" not in name) / shape[-1] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"attention": np.zeros(2 * READER_SIZE), "bias": np.zeros(1)}
        # Embeddings start at zero, so characters and words unseen in training contribute no signal.
        weights |= {
            "characters": np.zeros((256, CHARACTER_SIZE)),
            "words": np.zeros((len(words) + 1, WORD_SIZE)),
        }
        return cls(
            words, {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the maximum toxicity probability over each UTF-8 text's windows, or 0 if it has no words."""
        tokenized = TokenizedTexts(texts)
        char_features = np.empty((len(tokenized.words), 2 * SPELLER_SIZE), np.float32)
        for word_ids in _split_into_chunks(tokenized.lengths.argsort(), WORDS_AT_ONCE):
            char_features[word_ids] = self.spell(tokenized, word_ids)[0]
        inputs = self.inputs(self.rows(tokenized), char_features)
        logits = np.concatenate(
            [
                self.read(inputs, batch)[0]
                for batch in _split_into_chunks(tokenized.windows, WINDOWS_AT_ONCE)
            ]
        )
        return (
            sigmoid(np.maximum.reduceat(logits, tokenized.first_windows).astype(float))
            * tokenized.has_words
        )

    def rows(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return the embedding row index of each word in `tokenized`, or -1 if it is out of vocabulary."""
        return pc.index_in(tokenized.words, self.words).fill_null(-1).to_numpy()

    def inputs(
        self, embedding_ids: np.ndarray, char_features: np.ndarray
    ) -> np.ndarray:
        """Build the word-level GRU's input for each word, plus a final zero row for padding short texts."""
        return np.pad(
            np.hstack([self.weights["words"][embedding_ids], char_features]),
            ((0, 1), (0, 0)),
        )

    def spell(
        self, tokenized: TokenizedTexts, word_ids: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
        """Run the character-level GRU on the given words, and return its final states and a backward function."""
        order = (-tokenized.lengths[word_ids]).argsort()
        embeddings = self.weights["characters"]
        starts = tokenized.starts[word_ids[order]]
        lengths = tokenized.lengths[word_ids[order]]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0] + 1))
        char_ids = [
            tokenized.characters[
                np.stack(
                    [starts[:count] + step, starts[:count] + lengths[:count] - 1 - step]
                )
            ]
            for step, count in enumerate(batch_sizes[:-1])
        ]
        states, gru_backward = run_gru(
            self.weights, "speller", (embeddings.take(ids, axis=0) for ids in char_ids)
        )
        final = np.concatenate(
            [
                state[..., count:]
                for state, count in zip(states, batch_sizes[1:], strict=True)
            ][::-1],
            2,
        )

        def backward(grad_char_features: np.ndarray) -> Weights:
            grad_final = np.ascontiguousarray(grad_char_features[order].T).reshape(
                final.shape
            )
            grads, grad_inputs = gru_backward(
                [
                    grad_final[..., :count] * (lengths[:count] == step + 1)
                    for step, count in enumerate(batch_sizes[:-1])
                ]
            )
            return grads | {
                "characters": sum_by_row(
                    np.hstack(char_ids), np.hstack(grad_inputs), len(embeddings)
                )
            }

        return final.reshape(-1, len(word_ids)).T[order.argsort()], backward

    def read(
        self, inputs: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Run the word-level GRU and attention on `windows`, which holds row indices into `inputs`.

        Returns one logit per window and a backward function that computes weight and per-position input gradients.
        """
        bidirectional_ids = np.stack([windows.T, windows.T[::-1]], axis=1)
        states, gru_backward = run_gru(
            self.weights,
            "reader",
            (inputs.take(ids, axis=0) for ids in bidirectional_ids),
        )
        states = np.stack(states)
        logits, attention_backward = apply_attention(
            self.weights, np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
        )

        def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
            attention_grads, grad_states = attention_backward(grad_logits)
            grad_forward, grad_reverse = np.split(grad_states, 2, axis=1)
            gru_grads, grad_inputs = gru_backward(
                list(np.stack([grad_forward, grad_reverse[::-1]], axis=1))
            )
            grad_inputs = np.stack(grad_inputs)
            return gru_grads | attention_grads, (
                grad_inputs[:, 0] + grad_inputs[::-1, 1]
            ).swapaxes(0, 1)

        return logits, backward


def sum_by_row(indices: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Scatter-add `vectors` into a matrix of `count` rows, at the given row `indices`."""
    columns = [
        np.bincount(indices.ravel(), column.ravel(), count)
        for column in np.moveaxis(vectors, -1, 0)
    ]
    return np.stack(columns, axis=1).astype(vectors.dtype)


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))
