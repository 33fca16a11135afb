"""Character-level CNN that classifies a candidate secret using its surrounding context.

Character embeddings pass through one convolutional layer. The feature maps are pooled separately over the
left context, the candidate and the right context, and two dense layers produce a logit. A long candidate
is split into windows that cover its full length and is scored by the maximum window logit.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitmill.arrays import Tensors

# (left context, candidate, right context)
SecretCandidate = tuple[str, str, str]

CONTEXT_SIZE = 24
WINDOW_SIZE = 48
KERNEL_SIZE = 5
EMBEDDING_DIM = 12
NUM_FILTERS = 32
HIDDEN_UNITS = 32
LAYER_SHAPES = {
    "conv": (EMBEDDING_DIM * KERNEL_SIZE, NUM_FILTERS),
    "hidden": (4 * NUM_FILTERS, HIDDEN_UNITS),
    "out": (HIDDEN_UNITS, 1),
}
# ASCII, with 0 as padding, plus one out-of-vocabulary code for all other characters.
VOCABULARY_SIZE = 129
REGIONS = (
    slice(0, CONTEXT_SIZE),
    slice(CONTEXT_SIZE, CONTEXT_SIZE + WINDOW_SIZE),
    slice(CONTEXT_SIZE + WINDOW_SIZE, 2 * CONTEXT_SIZE + WINDOW_SIZE),
)
BATCH_SIZE = 64


def fit_network(
    candidates: Sequence[SecretCandidate],
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
    seed: int,
) -> Tensors:
    """Train the network on logistic loss using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    candidate_indices, windows = zip(*_iter_windows(candidates))
    char_ids = _encode_windows(windows)
    targets = labels[list(candidate_indices)].astype(np.float32)
    weights = init_network(rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(char_ids), size=BATCH_SIZE)
        logits, backward = forward(weights, char_ids[batch_indices])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in backward(
            (sigmoid(logits) - targets[batch_indices]) / BATCH_SIZE
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def compute_logits(
    weights: Tensors, candidates: Sequence[SecretCandidate]
) -> np.ndarray:
    logits = np.full(len(candidates), -np.inf)
    for batch in batched(_iter_windows(candidates), BATCH_SIZE):
        candidate_indices, windows = zip(*batch)
        np.maximum.at(
            logits,
            list(candidate_indices),
            forward(weights, _encode_windows(windows))[0],
        )
    return logits


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def init_network(rng: np.random.Generator) -> Tensors:
    """Initialise random weights. Characters of a class get similar embeddings, so rare ones generalise from the start."""
    characters = map(chr, range(VOCABULARY_SIZE))
    char_classes = [
        (c.isdigit(), c.islower(), c.isupper(), c.isspace(), c in "\"'`", c in ":=")
        for c in characters
    ]
    weights = {"embedding": rng.normal(0, 0.25, (VOCABULARY_SIZE, EMBEDDING_DIM))}
    weights["embedding"][:, : len(char_classes[0])] += char_classes
    for name, shape in LAYER_SHAPES.items():
        weights[name], weights[f"{name}_bias"] = rng.normal(
            0, shape[0] ** -0.5, shape
        ), np.zeros(shape[1])
    return {name: tensor.astype(np.float32) for name, tensor in weights.items()}


def forward(
    weights: Tensors, char_ids: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Tensors]]:
    """Return the logits for a batch of windows and a function that backpropagates logit gradients to the weights."""
    batch_size = len(char_ids)
    seq_len = REGIONS[-1].stop
    patches = sliding_window_view(
        weights["embedding"][char_ids], KERNEL_SIZE, axis=1
    ).reshape(batch_size * seq_len, -1)
    features = np.maximum(patches @ weights["conv"] + weights["conv_bias"], 0).reshape(
        batch_size, seq_len, NUM_FILTERS
    )
    max_indices = np.stack(
        [features[:, region].argmax(axis=1) + region.start for region in REGIONS],
        axis=1,
    )
    pooled = np.hstack(
        [
            np.take_along_axis(features, max_indices, 1).reshape(batch_size, -1),
            features[:, REGIONS[1]].mean(axis=1),
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(grad_logits: np.ndarray) -> Tensors:
        grad_hidden = grad_logits[:, None] * weights["out"].T * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(
            batch_size, -1, NUM_FILTERS
        )
        grad_features = np.zeros_like(features)
        np.put_along_axis(grad_features, max_indices, grad_pooled[:, :-1], 1)
        grad_features[:, REGIONS[1]] += grad_pooled[:, -1:] / WINDOW_SIZE
        grad_features = (grad_features * (features > 0)).reshape(-1, NUM_FILTERS)
        grad_patches = (grad_features @ weights["conv"].T).reshape(
            batch_size, seq_len, EMBEDDING_DIM, KERNEL_SIZE
        )
        patch_char_ids = sliding_window_view(char_ids, KERNEL_SIZE, axis=1).ravel()
        grad_embedding = [
            np.bincount(
                patch_char_ids, grad_patches[:, :, channel].ravel(), VOCABULARY_SIZE
            )
            for channel in range(EMBEDDING_DIM)
        ]
        gradients = {"embedding": np.stack(grad_embedding, axis=1)}
        layers = {
            "conv": (patches, grad_features),
            "hidden": (pooled, grad_hidden),
            "out": (hidden, grad_logits[:, None]),
        }
        for name, (inputs, grad_outputs) in layers.items():
            gradients[name], gradients[f"{name}_bias"] = (
                inputs.T @ grad_outputs,
                grad_outputs.sum(axis=0),
            )
        return gradients

    return (hidden @ weights["out"] + weights["out_bias"])[:, 0], backward


def _iter_windows(candidates: Sequence[SecretCandidate]) -> Iterator[tuple[int, str]]:
    """Yield (candidate index, window) pairs, padded to a fixed width. The last window ends where the candidate ends."""
    context_width = CONTEXT_SIZE + KERNEL_SIZE // 2
    for index, (before, candidate, after) in enumerate(candidates):
        prefix = before[-CONTEXT_SIZE:].rjust(context_width, "\0")
        suffix = after[:CONTEXT_SIZE].ljust(context_width, "\0")
        last_start = max(0, len(candidate) - WINDOW_SIZE)
        for start in (*range(0, last_start, WINDOW_SIZE), last_start):
            yield index, prefix + candidate[start : start + WINDOW_SIZE].ljust(
                WINDOW_SIZE, "\0"
            ) + suffix


def _encode_windows(windows: Sequence[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
    return (
        np.minimum(code_points, VOCABULARY_SIZE - 1)
        .astype(np.uint8)
        .reshape(len(windows), -1)
    )
