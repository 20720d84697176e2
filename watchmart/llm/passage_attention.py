"""A gated attention network that scores a bag of passages (Ilse, Tomczak and Welling, 2018).

Each passage is encoded as `h = tanh(x E + e)`. Its attention weight is the per-document softmax of
`(tanh(h V) * sigmoid(h U)) w`. The document score is `sigmoid(z c + b)`, where `z` is the weighted mean of `h`.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from watchmart.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 800
    documents_per_step: int = 64
    learning_rate: float = 0.005
    # Weight decay applies only to the encoder. Attention gradients start at zero, so decay would permanently dominate.
    encoder_decay: float = 0.005
    seed: int = 0


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on contiguous bags of passages. Every bag must be non-empty."""
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    bag_idx = segment_ids(bag_sizes)
    encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    logits = (content * gate) @ weights.attention
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_idx])
    attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, features, bag_sizes
    )
    bag_idx = segment_ids(bag_sizes)
    errors = (scores - labels) / len(labels)
    grad_pooled = np.outer(errors, weights.output)[bag_idx]
    grad_logits = attention * np.sum(grad_pooled * (encoded - pooled[bag_idx]), axis=1)
    grad_product = np.outer(grad_logits, weights.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        attention[:, None] * grad_pooled
        + grad_content @ weights.content.T
        + grad_gate @ weights.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return Weights(
        features.T @ grad_preactivation,
        grad_preactivation.sum(axis=0),
        encoded.T @ grad_content,
        encoded.T @ grad_gate,
        grad_logits @ (content * gate),
        errors @ pooled,
        errors.sum(keepdims=True),
    )


def train(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> Weights:
    """Fit the weights to bag-level labels with Adam.

    With fewer than two distinct labels, the model always predicts the smoothed base rate.
    """
    rng = np.random.default_rng(config.seed)
    weights = _initialize_weights(
        features.shape[1], (labels.sum() + 1) / (len(labels) + 2), config, rng
    )
    if len(np.unique(labels)) < 2:
        return weights
    bag_offsets = lengths_to_offsets(bag_sizes)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(labels), size=config.documents_per_step)
        grads = compute_gradients(
            weights,
            features[concat_ranges(bag_offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
            labels[batch],
        )
        grads.encoder[:] += config.encoder_decay * weights.encoder
        step_size = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _initialize_weights(
    n_features: int, base_rate: float, config: TrainingConfig, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    hidden_units = config.hidden_units
    attention_units = config.attention_units
    return Weights(
        sample_normal(n_features, hidden_units),
        np.zeros(hidden_units),
        sample_normal(hidden_units, attention_units),
        sample_normal(hidden_units, attention_units),
        sample_normal(attention_units),
        np.zeros(hidden_units),
        np.log([base_rate / (1 - base_rate)]),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
