"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling (Cho et al., 2014).

Input is processed in batches of `WINDOW`-byte windows. Token arrays have shape (time, window). Hidden states have
shape (direction, window, unit), so one step advances both directions. Gates are stacked as update, reset, candidate.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

WINDOW = 128
# Token that pads the last window of a text. Its update gate is saturated at 1, so the hidden state is unchanged.
PADDING = 256
_VOCAB_SIZE = PADDING + 1
_GATE_SATURATION = 40.0


class Network(NamedTuple):
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(units: int, num_labels: int, rng: np.random.Generator) -> Network:
    inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, units))
    # Bias the update gates towards the previous state, so gradients span many time steps early in training.
    inputs[0] += 1.5
    inputs[0, PADDING::_VOCAB_SIZE] = _GATE_SATURATION
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    outputs = rng.normal(0, units**-0.5, (2, num_labels, units))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
        )
    )


def to_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split `texts` into padded windows. Return the byte tokens and each window's index into `texts`."""
    counts = np.array([-(-len(text) // WINDOW) for text in texts], int)
    tokens = np.full(counts.sum() * WINDOW, PADDING, np.int16)
    for text, start in zip(texts, (counts.cumsum() - counts) * WINDOW):
        tokens[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return tokens.reshape(-1, WINDOW).T, np.repeat(np.arange(len(texts)), counts)


def _bidirectional_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the row indices into `Network.inputs` for each time step and direction."""
    return np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _steps(
    network: Network, indices: np.ndarray, states: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute `states[1:]` in place, yielding each step's gates and the candidate's recurrent projection."""
    for t, step_indices in enumerate(indices):
        gates = network.inputs.take(step_indices, axis=1)
        recurrent_proj = states[t] @ network.recurrent
        update, reset, candidate = gates
        sigmoid_gates = gates[:2]
        sigmoid_gates += recurrent_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        np.add(candidate, update * (states[t] - candidate), out=states[t + 1])
        yield gates, recurrent_proj[2]


def _zero_states(network: Network, indices: np.ndarray) -> np.ndarray:
    return np.zeros(
        (len(indices) + 1, *indices.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )


def _label_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.outputs @ states[1:].swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (time, label, window). Padding positions are set to 0."""
    indices = _bidirectional_indices(tokens)
    states = _zero_states(network, indices)
    for _ in _steps(network, indices, states):
        pass
    return _label_probabilities(network, states) * (tokens != PADDING)[:, None]


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean per-byte cross-entropy gradients by backpropagation through time, given one label per window."""
    indices = _bidirectional_indices(tokens)
    text_mask = (tokens != PADDING)[:, None]
    states = _zero_states(network, indices)
    activations = list(_steps(network, indices, states))

    grad_logits = _label_probabilities(network, states)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    grad_logits *= text_mask / text_mask.sum()
    grad_dir_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_output = grad_dir_logits.swapaxes(2, 3) @ network.outputs

    grad_input = np.empty((3, len(indices), *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[0])
    recurrent_transposed = network.recurrent.swapaxes(2, 3)
    for t in reversed(range(len(indices))):
        (update, reset, candidate), recurrent_proj = activations[t]
        grad_state = grad_state + grad_output[t]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = grad_state * (states[t] - candidate) * update * (1 - update)
        grad_reset = grad_candidate * recurrent_proj * reset * (1 - reset)
        grad_input[:, t] = grad_update, grad_reset, grad_candidate
        grad_proj = np.array([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += states[t].swapaxes(1, 2) @ grad_proj
        grad_state = grad_state * update + (grad_proj @ recurrent_transposed).sum(
            axis=0
        )

    flat_indices = (
        indices[..., None] * states.shape[-1] + np.arange(states.shape[-1])
    ).ravel()
    grad_embed = [
        np.bincount(flat_indices, grad_gate.ravel(), network.inputs[0].size)
        for grad_gate in grad_input
    ]
    grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
    return Network(
        np.reshape(grad_embed, network.inputs.shape),
        grad_recurrent,
        (grad_dir_logits @ states[1:]).sum(0),
        grad_bias,
    )


def train(
    examples: Sequence[Sequence[bytes]],
    units: int,
    num_steps: int,
    seed: int,
    batch_size: int = 32,
) -> Network:
    """Train a network with Adam on `examples` grouped by label. Labels are sampled uniformly."""
    rng = np.random.default_rng(seed)
    network = init_network(units, len(examples), rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        labels = rng.integers(len(examples), size=batch_size)
        texts = [
            examples[label][rng.integers(len(examples[label]))] for label in labels
        ]
        starts = rng.integers([max(1, len(text) - WINDOW + 1) for text in texts])
        # Truncate most windows so the network also learns to calibrate its confidence on short inputs.
        ends = starts + np.minimum(rng.integers(8, WINDOW * 3 // 2, batch_size), WINDOW)
        tokens, _ = to_windows(
            [text[start:end] for text, start, end in zip(texts, starts, ends)]
        )

        grads = compute_gradients(network, tokens, labels)
        clip_scale = 1 / max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        learning_rate = (
            0.03
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad * clip_scale - first_moment)
            second_moment += 0.01 * ((grad * clip_scale) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
