"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

An instance x is encoded as h = tanh(Wx + b). Its attention weight is the softmax, over its bag, of
w^T (tanh(Vh) * sigmoid(Uh)). A bag's score is a logistic function of the weighted sum of encodings.
Only bags have labels; the model learns which instances are relevant.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airshed.llm import ragged

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class _Activations(NamedTuple):
    centred: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier. Instances are rows of bytes, split into non-empty bags by `offsets`."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray, seed: int = 0) -> "GatedAttention":
        """Initialise a model that scores every bag 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(centre.dtype)

        weights = {
            "encoder": init_weights(len(centre), _ENCODING_SIZE),
            "encoder_bias": np.zeros(_ENCODING_SIZE, centre.dtype),
            "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
            "attention": init_weights(_ATTENTION_SIZE),
            "output": np.zeros(_ENCODING_SIZE, centre.dtype),
            "output_bias": np.zeros(1, centre.dtype),
        }
        return cls(centre, weights)

    @classmethod
    def fit(
        cls, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> "GatedAttention":
        """Minimise the log loss with Adam. Deterministic for the same bags in the same order."""
        centre = instances.sum(axis=0) / max(1, len(instances))
        model = cls.untrained(centre.astype(np.float32))
        rng = np.random.default_rng(0)
        first_moment = {
            name: np.zeros_like(param) for name, param in model.weights.items()
        }
        second_moment = {
            name: np.zeros_like(param) for name, param in model.weights.items()
        }
        for step in range(1, steps + 1 if len(labels) else 0):
            bag_ids = rng.choice(
                len(labels), min(len(labels), _BAGS_PER_STEP), replace=False
            )
            sizes = offsets[bag_ids + 1] - offsets[bag_ids]
            batch = instances[ragged.concat_ranges(offsets[bag_ids], sizes)]
            gradients = model.gradients(
                batch, ragged.lengths_to_offsets(sizes), labels[bag_ids]
            )
            step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, param in model.weights.items():
                gradient = gradients[name] + _WEIGHT_DECAY * param
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
                param -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def score(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        state = self._forward(instances, offsets)
        return state.scores, state.attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean log loss with respect to each weight array."""
        weights = self.weights
        state = self._forward(instances, offsets)
        bag_ids = ragged.parent_indices(offsets)
        d_logit = ((state.scores - labels) / len(labels)).astype(self.centre.dtype)
        d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
        d_relevance = state.attention * (
            d_pooled * (state.encoded - state.pooled[bag_ids])
        ).sum(1)
        d_gated = np.outer(d_relevance, weights["attention"])
        d_content = d_gated * state.gate * (1 - state.content**2)
        d_gate = d_gated * state.content * state.gate * (1 - state.gate)
        d_encoded = state.attention[:, None] * d_pooled
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoder = d_encoded * (1 - state.encoded**2)
        return {
            "encoder": state.centred.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": state.encoded.T @ d_content,
            "gate": state.encoded.T @ d_gate,
            "attention": (state.content * state.gate).T @ d_relevance,
            "output": state.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, instances: np.ndarray, offsets: np.ndarray) -> _Activations:
        weights = self.weights
        bag_ids = ragged.parent_indices(offsets)
        starts = offsets[:-1]
        centred = (instances - self.centre) / 255
        encoded = np.tanh(centred @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        relevance = (content * gate) @ weights["attention"]
        attention = np.exp(relevance - np.maximum.reduceat(relevance, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(centred, encoded, content, gate, attention, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
