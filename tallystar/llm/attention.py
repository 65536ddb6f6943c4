"""Multiple-instance learning with gated attention.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (ICML 2018).
A bag has one label and many instances. Each instance is encoded as ``h = tanh(x E + e)`` and
weighted by ``softmax(w . (tanh(h V) * sigmoid(h U)))`` within its bag. The weighted mean is then
classified.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallystar.llm.arrays import RaggedArray

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
TRAINING_STEPS = 1500
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, the last two per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class AttentionNetwork(NamedTuple):
    """Weights of the gated attention network. Also used to hold their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> AttentionNetwork:
        """Initialize a network with a zeroed output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        return cls(
            init_weights(n_features, ENCODING_SIZE),
            np.zeros(ENCODING_SIZE),
            init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            init_weights(ENCODING_SIZE, ATTENTION_SIZE),
            init_weights(ATTENTION_SIZE),
            np.zeros(ENCODING_SIZE),
            np.zeros(1),
        )

    def forward(self, bags: RaggedArray) -> Activations:
        """Run the forward pass. Each bag must contain at least one feature vector."""
        encoded = np.tanh(bags.values @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        bag_ids = bags.owners()
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, bags.offsets[:-1])[bag_ids]
        )
        attention = (
            exp_logits / RaggedArray(exp_logits, bags.offsets).sums(np.float64)[bag_ids]
        )
        pooled = RaggedArray(attention[:, None] * encoded, bags.offsets).sums(
            np.float64
        )
        score = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(encoded, content, gate, attention, pooled, score)

    def gradient(self, bags: RaggedArray, labels: np.ndarray) -> AttentionNetwork:
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        encoded, content, gate, attention, pooled, score = self.forward(bags)
        bag_ids = bags.owners()
        d_score = (score - labels) / len(labels)
        d_weighted = d_score[bag_ids] * attention
        d_logits = d_weighted * ((encoded - pooled[bag_ids]) @ self.output)
        d_gated = np.outer(d_logits, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_weighted, self.output)
        d_encoded += d_content @ self.content.T + d_gate @ self.gate.T
        d_encoded *= 1 - encoded**2
        return AttentionNetwork(
            bags.values.T @ d_encoded,
            d_encoded.sum(axis=0),
            encoded.T @ d_content,
            encoded.T @ d_gate,
            d_logits @ (content * gate),
            d_score @ pooled,
            d_score.sum(keepdims=True),
        )


def fit(bags: RaggedArray, labels: np.ndarray, seed: int) -> AttentionNetwork:
    """Train with Adam on random mini-batches. Labels must be between 0 and 1."""
    rng = np.random.default_rng(seed)
    network = AttentionNetwork.untrained(bags.values.shape[1], rng)
    if not len(labels):
        return network
    # Center the features for training, then fold the shift into the encoder bias.
    feature_means = bags.values.mean(axis=0, dtype=np.float64)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        batch = bags.take(indices)
        grads = network.gradient(
            RaggedArray(batch.values - feature_means, batch.offsets), labels[indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
