"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from tallyloom.llm.adam import Adam


@dataclass(repr=False)
class ChainCrf:
    """Scores a label sequence as the sum of feature `weights` for items labelled 1, plus a transition per item.

    `transitions` is indexed by transition type, previous label and current label.
    The first item's previous label is 0.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of 0."""
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for feature_names, transition_type in zip(
            features, transition_types, strict=True
        ):
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[
                transition_type
            ]
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((scores_0[1] > scores_0[0], scores_1[1] > scores_1[0]))
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(
                map(self.weights.get, feature_names, repeat(0.0))
            )
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1]


def fit_crf(
    features: Sequence[Sequence[Sequence[str]]],
    transition_types: Sequence[Sequence[int]],
    labels: Sequence[Sequence[bool]],
    n_transition_types: int,
    l2_penalty: float = 0.2,
    iterations: int = 120,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood minus `l2_penalty` times half the sum of squared weights."""
    items, vocabulary = list(chain(*features)), {}
    feature_ids = np.array(
        [vocabulary.setdefault(name, len(vocabulary)) for name in chain(*items)], int
    )
    item_indices = np.repeat(
        np.arange(len(items)), [len(feature_names) for feature_names in items]
    )
    lengths = np.array([len(sequence) for sequence in labels if sequence], int)
    type_ids = np.fromiter(chain(*transition_types), int)
    true_labels = np.fromiter(chain(*labels), int)
    prev_labels = np.roll(true_labels, 1)
    prev_labels[np.cumsum(lengths) - lengths] = 0

    weights = {
        "features": np.zeros(len(vocabulary)),
        "transitions": np.zeros((n_transition_types, 2, 2)),
    }
    optimiser = Adam(weights)
    for iteration in range(iterations if items else 0):
        scores = weights["transitions"][type_ids]
        scores[:, :, 1] += np.bincount(
            item_indices, weights["features"][feature_ids], len(items)
        )[:, None]
        residuals = compute_pairwise_marginals(scores, lengths)
        residuals[np.arange(len(items)), prev_labels, true_labels] -= 1
        gradients = {
            "features": np.bincount(
                feature_ids, residuals[:, :, 1].sum(axis=1)[item_indices]
            ),
            "transitions": np.array(
                [
                    residuals[type_ids == type_id].sum(axis=0)
                    for type_id in range(n_transition_types)
                ]
            ),
        }
        regularised_gradients = {
            name: gradient + l2_penalty * weights[name]
            for name, gradient in gradients.items()
        }
        optimiser.step(regularised_gradients, 0.3 * (1 - iteration / iterations))
    return ChainCrf(
        dict(zip(vocabulary, weights["features"].tolist(), strict=True)),
        weights["transitions"].tolist(),
    )


def compute_pairwise_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute marginal probabilities from `scores`, both indexed by item, previous label and current label.

    The input concatenates multiple sequences. The forward-backward passes are vectorised across them.
    """
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    starts = np.cumsum(lengths) - lengths
    indices_by_position = [
        starts[lengths > position] + position for position in range(1, lengths.max())
    ]
    alpha = np.tile([1.0, 0.0], (len(scores), 1))
    beta = np.ones((len(scores), 2))
    for indices in indices_by_position:
        forward = np.einsum("ia,iab->ib", alpha[indices - 1], potentials[indices - 1])
        alpha[indices] = forward / forward.sum(axis=1, keepdims=True)
    for indices in reversed(indices_by_position):
        backward = np.einsum("iab,ib->ia", potentials[indices], beta[indices])
        beta[indices - 1] = backward / backward.sum(axis=1, keepdims=True)
    joint = alpha[:, :, None] * potentials * beta[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
