"""Finite-state automata over words: a minimal acceptor, composed with itself through a single-edit transducer.

All states at the same depth are processed in a few vectorized operations, regardless of the number of words.
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import find_run_bounds, concat_ranges

# A character's label is its code point plus one. Every word ends with an arc labelled END, which leads to FINAL.
END, FINAL = 0, 0
LABEL_BITS, STATE_BITS = 21, 31

Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Acceptor:
    """Minimal deterministic acceptor for multiple word lists, with one `initial` state per list.

    List i is `words[bounds[i]:bounds[i + 1]]` and must be deduplicated and sorted by code point. The arcs of state s
    are stored from `first[s]` to `first[s + 1]`, sorted by label. For each arc, `skipped` counts the words reachable
    through earlier arcs of the same state, so summing it along a path gives the word's index in its list.
    The regular arcs are followed by one epsilon self-loop per state.
    """

    def __init__(self, words: list[str], bounds: np.ndarray):
        sources, labels, skipped, heights = _build_trie(words, bounds)
        num_lists = len(bounds) - 1
        degrees = np.bincount(sources, minlength=len(heights))
        arc_offsets = np.cumsum(degrees) - degrees

        # Merge equivalent nodes: identical labels and targets imply the same accepted suffixes and the same height.
        states = np.full(len(heights), FINAL)
        representatives = []
        num_states = 1
        by_height = heights.argsort(kind="stable")
        for start, end in pairwise(find_run_bounds(heights[by_height])[1:]):
            nodes = by_height[start:end]
            arcs = concat_ranges(arc_offsets[nodes], degrees[nodes])
            classes = _factorize_runs(
                states[arcs + num_lists] << LABEL_BITS | labels[arcs], degrees[nodes]
            )
            states[nodes] = num_states + classes
            representatives.append(nodes[np.unique(classes, return_index=True)[1]])
            num_states += len(representatives[-1])

        nodes = np.concatenate(representatives)
        all_states = np.arange(num_states)
        arcs = concat_ranges(arc_offsets[nodes], degrees[nodes])
        self.initial = states[:num_lists]
        self.first = np.concatenate([[0, 0], np.cumsum(degrees[nodes])])
        self.labels = labels[arcs]
        self.targets = np.concatenate([states[arcs + num_lists], all_states])
        self.skipped = np.concatenate([skipped[arcs], np.zeros_like(all_states)])
        self._keys = (
            np.repeat(all_states, np.diff(self.first)) << LABEL_BITS | self.labels
        )

    def leave(
        self, states: np.ndarray, letters_only: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of `states` as parallel arrays: (index into `states`, arc index)."""
        state_idx, arcs = _expand_outgoing_arcs(self.first, states)
        selector = self.labels[arcs] != END if letters_only else slice(None)
        return state_idx[selector], arcs[selector]

    def follow(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the arc for each (state, label) pair. Return a match mask and arc indices, valid where matched."""
        keys = states << LABEL_BITS | labels
        arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[arcs] == keys, arcs

    def stay(self, states: np.ndarray) -> np.ndarray:
        return len(self.labels) + states


def _copy_arcs(acceptor: Acceptor, reading: np.ndarray, writing: np.ndarray) -> Arcs:
    state_idx, input_arcs = acceptor.leave(reading)
    found, output_arcs = acceptor.follow(
        writing[state_idx], acceptor.labels[input_arcs]
    )
    return state_idx[found], input_arcs[found], output_arcs[found]


def _replace(acceptor: Acceptor, reading: np.ndarray, writing: np.ndarray) -> Arcs:
    state_idx, input_arcs = acceptor.leave(reading, letters_only=True)
    input_idx, output_arcs = acceptor.leave(writing[state_idx], letters_only=True)
    mismatch = acceptor.labels[input_arcs[input_idx]] != acceptor.labels[output_arcs]
    return (
        state_idx[input_idx[mismatch]],
        input_arcs[input_idx[mismatch]],
        output_arcs[mismatch],
    )


def _delete_arcs(acceptor: Acceptor, reading: np.ndarray, writing: np.ndarray) -> Arcs:
    state_idx, input_arcs = acceptor.leave(reading, letters_only=True)
    return state_idx, input_arcs, acceptor.stay(writing[state_idx])


def _insert_arcs(acceptor: Acceptor, reading: np.ndarray, writing: np.ndarray) -> Arcs:
    state_idx, output_arcs = acceptor.leave(writing, letters_only=True)
    return state_idx, acceptor.stay(reading[state_idx]), output_arcs


# Transducer that makes exactly one edit, as (source state, operation, target state) transitions.
UNEDITED, EDITED = 0, 1
ONE_EDIT_TRANSITIONS = [
    (UNEDITED, _copy_arcs, UNEDITED),
    (UNEDITED, _replace, EDITED),
    (UNEDITED, _delete_arcs, EDITED),
    (UNEDITED, _insert_arcs, EDITED),
    (EDITED, _copy_arcs, EDITED),
]


class Layer(NamedTuple):
    """Composed states at one depth: a mask of accepting states and the arcs to the next layer, sorted by source."""

    accepting: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    read: np.ndarray
    written: np.ndarray


def find_one_edit_pairs(words: list[str], bounds: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of indices of the word pairs at edit distance 1 within each list, in both orders."""
    acceptor = Acceptor(words, bounds)
    initial, states = np.unique(acceptor.initial, return_inverse=True)
    positions = np.stack([bounds[:-1], bounds[:-1]])
    pairs = []
    for layer in _trim(_compose(acceptor, initial)):
        pairs.append(positions[:, layer.accepting[states]])
        paths, arcs = _expand_outgoing_arcs(
            np.searchsorted(layer.sources, np.arange(len(layer.accepting) + 1)), states
        )
        positions = (
            positions[:, paths]
            + acceptor.skipped[np.stack([layer.read[arcs], layer.written[arcs]])]
        )
        states = layer.targets[arcs]
    # Deduplicate: an insertion anywhere in a run of identical characters produces the same pair.
    left, right = np.hstack(pairs)
    return np.stack(np.divmod(np.unique(left * len(words) + right), len(words)))


def _compose(acceptor: Acceptor, initial: np.ndarray) -> list[Layer]:
    """Compose acceptor, transducer and acceptor, building only reachable states. Each is a triple of their states."""
    layers = []
    reading = initial
    edit_states = np.full_like(initial, UNEDITED)
    writing = initial
    while len(edit_states):
        transitions = []
        for from_state, operation, to_state in ONE_EDIT_TRANSITIONS:
            active = np.flatnonzero(edit_states == from_state)
            idx, input_arcs, output_arcs = operation(
                acceptor, reading[active], writing[active]
            )
            transitions.append(
                np.stack(
                    [
                        active[idx],
                        input_arcs,
                        output_arcs,
                        np.full_like(input_arcs, to_state),
                    ]
                )
            )
        transitions = np.hstack(transitions)
        sources, input_arcs, output_arcs, to_state = transitions[
            :, transitions[0].argsort(kind="stable")
        ]
        keys = (
            to_state << STATE_BITS | acceptor.targets[input_arcs]
        ) << STATE_BITS | acceptor.targets[output_arcs]
        unique_keys, targets = np.unique(keys, return_inverse=True)
        layers.append(
            Layer(
                (edit_states == EDITED) & (reading == FINAL),
                sources,
                targets,
                input_arcs,
                output_arcs,
            )
        )
        high_bits, writing = np.divmod(unique_keys, 1 << STATE_BITS)
        edit_states, reading = np.divmod(high_bits, 1 << STATE_BITS)
    return layers


def _trim(layers: list[Layer]) -> list[Layer]:
    """Prune arcs that cannot reach an accepting state, so that every remaining path yields a word pair."""
    trimmed, coaccessible = [], np.zeros(0, bool)
    for accepting, *arcs in reversed(layers):
        layer = Layer(accepting, *(values[coaccessible[arcs[1]]] for values in arcs))
        trimmed.append(layer)
        coaccessible = accepting.copy()
        coaccessible[layer.sources] = True
    return trimmed[::-1]


def _build_trie(
    words: list[str], bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each trie arc's source, label and skipped-word count, and each node's height. Roots are numbered first."""
    lengths = np.array([len(word) + 1 for word in words])
    starts = np.cumsum(lengths) - lengths
    symbols = (
        np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        + 1
    )
    symbols[starts + lengths - 1] = END

    active_words = np.arange(len(words))
    nodes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sources = []
    labels = []
    first_words = [bounds[:-1]]
    heights = [np.maximum.reduceat(lengths, bounds[:-1])]
    for depth in count():
        if not len(active_words):
            break
        current_symbols = symbols[starts[active_words] + depth]
        runs = find_run_bounds(nodes << LABEL_BITS | current_symbols)
        sources.append(nodes[runs[:-1]])
        labels.append(current_symbols[runs[:-1]])
        children = sum(map(len, heights)) + np.repeat(
            np.arange(len(runs) - 1), np.diff(runs)
        )
        first_words.append(active_words[runs[:-1]])
        heights.append(
            np.maximum.reduceat(lengths[active_words], runs[:-1]) - depth - 1
        )
        active_words = active_words[current_symbols != END]
        nodes = children[current_symbols != END]
    sources, labels, first_words, heights = map(
        np.concatenate, (sources, labels, first_words, heights)
    )
    return (
        sources,
        labels,
        first_words[len(bounds) - 1 :] - first_words[sources],
        heights,
    )


def _factorize_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Dictionary-encode runs of 64-bit values as zero-based ids, so that identical runs share an id."""
    offsets = 8 * np.concatenate([[0], np.cumsum(lengths)])
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return runs.dictionary_encode().indices.to_numpy().astype(np.int64)


def _expand_outgoing_arcs(
    arc_offsets: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    degrees = arc_offsets[states + 1] - arc_offsets[states]
    return np.repeat(np.arange(len(states)), degrees), concat_ranges(
        arc_offsets[states], degrees
    )
