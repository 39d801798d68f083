"""Layers of the toxicity network. Each forward pass also returns its backward function for backpropagation."""

from collections.abc import Callable, Iterable

import numpy as np

Weights = dict[str, np.ndarray]
GRU_WEIGHT_NAMES = ("input", "recurrent", "bias")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def get_gru_shapes(
    name: str, input_size: int, hidden_size: int
) -> dict[str, tuple[int, ...]]:
    """Return a bidirectional GRU's weight shapes, by direction and then by update gate, reset gate and candidate."""
    widths = dict(zip(GRU_WEIGHT_NAMES, (input_size, hidden_size, 1), strict=True))
    return {
        f"{name} {param}": (2, 3 * hidden_size, width)
        for param, width in widths.items()
    }


def run_gru(
    weights: Weights, name: str, inputs: Iterable[np.ndarray]
) -> tuple[list[np.ndarray], Callable]:
    """Run both directions of a GRU together. Each time step's input has shape (direction, batch, feature).

    Variable-length sequences must be sorted longest first, so the batch shrinks at later steps. Returns each step's
    hidden states, shaped (direction, hidden, batch), and a backward function that maps state gradients to weight
    and input gradients.
    """
    w_input, w_hidden, bias = (weights[f"{name} {param}"] for param in GRU_WEIGHT_NAMES)
    size, states, tape = w_hidden.shape[2], [], []
    for x in inputs:
        state = (
            states[-1][..., : x.shape[1]]
            if states
            else np.zeros((2, size, x.shape[1]), x.dtype)
        )
        input_proj = w_input @ x.mT + bias
        hidden_proj = w_hidden @ state
        gates = sigmoid(input_proj[:, : 2 * size] + hidden_proj[:, : 2 * size])
        update, reset, hidden_term = (
            gates[:, :size],
            gates[:, size:],
            hidden_proj[:, 2 * size :],
        )
        candidate = np.tanh(input_proj[:, 2 * size :] + reset * hidden_term)
        tape.append((x, state, update, reset, hidden_term, candidate))
        states.append(state + update * (candidate - state))

    def backward(grad_states: list[np.ndarray]) -> tuple[Weights, list[np.ndarray]]:
        grads = [np.zeros_like(param) for param in (w_input, w_hidden, bias)]
        grad_inputs, grad_next = [], states[0][..., :0]
        for grad_out, (x, state, update, reset, hidden_term, candidate) in zip(
            grad_states[::-1], tape[::-1], strict=True
        ):
            grad_state = grad_out.copy()
            grad_state[..., : grad_next.shape[2]] += grad_next
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_term * reset * (1 - reset)
            grad_input_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grads[0] += grad_input_proj @ x
            grads[1] += grad_hidden_proj @ state.mT
            grads[2] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_next = grad_state * (1 - update) + w_hidden.mT @ grad_hidden_proj
            grad_inputs.append(grad_input_proj.mT @ w_input)
        return {
            f"{name} {param}": grad
            for param, grad in zip(GRU_WEIGHT_NAMES, grads, strict=True)
        }, grad_inputs[::-1]

    return states, backward


def apply_attention(
    weights: Weights, states: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Compute one logit per sequence by attention pooling over `states`, shaped (time, hidden, batch)."""
    scores = weights["attention"] @ states
    outputs = weights["output"] @ states
    attention_probs = np.exp(scores - scores.max(axis=0))
    attention_probs /= attention_probs.sum(axis=0)
    pooled = (attention_probs * outputs).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_output = attention_probs * grad_logits
        grad_score = grad_output * (outputs - pooled)
        grads = {
            "attention": np.einsum("thb,tb->h", states, grad_score),
            "output": np.einsum("thb,tb->h", states, grad_output),
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_states = (
            weights["output"][:, None] * grad_output[:, None]
            + weights["attention"][:, None] * grad_score[:, None]
        )
        return grads, grad_states

    return pooled + weights["bias"], backward
