"""A log-bilinear language model over a fixed-size vocabulary of units, trained by noise-contrastive estimation (NCE).

The predicted vector for a token is the position-weighted sum of the embeddings of the two preceding units. A unit's
score is the dot product of that vector with the unit's output embedding, plus a bias (Mnih and Teh, 2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textkin.llm import arrays

# End-of-text token, always unit 0. Words are never empty, so it cannot collide. It also pads the start of each text.
END_TOKEN = ""

_TOKENS_PER_STEP = 4096
_TOKENS_PER_NOISE_GROUP = 64
_CONTEXT_BATCH_SIZE = 128
_TOKEN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters. The units are the ``n_frequent`` most frequent words plus ``n_classes`` classes for the rest."""

    n_frequent: int = 1792
    n_classes: int = 256
    dimensions: int = 32
    noise_samples: int = 16
    learning_rate: float = 0.2
    epochs: int = 1
    seed: int = 0


class TokenBatch:
    """ASCII-lowercased tokens, encoded as in ``TokenizedWords``, with ``END_TOKEN`` appended to each text."""

    def __init__(self, texts: pa.Array):
        words = arrays.TokenizedWords(pc.ascii_lower(texts))
        self.distinct = pa.concat_arrays(
            [pa.array([END_TOKEN], words.distinct.type), words.distinct]
        )
        self.codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        self.offsets = arrays.sizes_to_offsets(words.counts + 1)

    def classes(self, n_classes: int) -> np.ndarray:
        """Hash each distinct token to a class by its last two characters, which best indicate its grammatical role."""
        suffixes = pc.utf8_slice_codeunits(self.distinct, -2).dictionary_encode()
        return (arrays.hash_strings(suffixes.dictionary) % n_classes).astype(np.int32)[
            suffixes.indices.to_numpy()
        ]

    def units(self, frequent_words: Sequence[str], n_classes: int) -> np.ndarray:
        """Map each distinct token to a unit id: its index in ``frequent_words``, or its class offset past that list."""
        indices = (
            pc.index_in(self.distinct, pa.array(frequent_words, self.distinct.type))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices >= 0, indices, len(frequent_words) + self.classes(n_classes)
        )


def _contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the units one and two positions before each unit. ``units`` must consist of complete texts."""
    prev1 = np.roll(units, 1)
    return prev1, np.where(prev1 == 0, 0, np.roll(units, 2))


class Network:
    """Parameter views into one ``weights`` matrix: a row per unit, plus a final row for the two position weights."""

    def __init__(self, weights: np.ndarray):
        dim = weights.shape[1] // 2
        self.weights = weights
        self.inputs = weights[:-1, :dim]
        self.outputs = weights[:-1, dim:-1]
        self.bias = weights[:-1, -1]
        self.near = weights[-1, :dim]
        self.far = weights[-1, dim:-1]

    @classmethod
    def untrained(cls, unigram_probs: np.ndarray, settings: ModelSettings) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(
            np.zeros((len(unigram_probs) + 1, 2 * settings.dimensions + 1), np.float32)
        )
        network.inputs[:] = np.random.default_rng(settings.seed).normal(
            0, 0.1, network.inputs.shape
        )
        network.bias[:], network.near[:], network.far[:] = np.log(unigram_probs), 1, 0.5
        return network

    def predict(self, prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
        return self.inputs[prev1] * self.near + self.inputs[prev2] * self.far


class NceTrainer:
    """Trains a network with AdaGrad to distinguish target units from noise sampled from the unigram distribution."""

    def __init__(
        self,
        weights: np.ndarray,
        unigram_probs: np.ndarray,
        settings: ModelSettings,
        seed: Sequence[int],
    ):
        self.network = Network(weights.copy())
        self._settings = settings
        self._random = np.random.default_rng(seed)
        self._bounds = np.cumsum(unigram_probs)[:-1]
        self._log_noise = np.log(settings.noise_samples * unigram_probs).astype(
            np.float32
        )
        # Start the accumulator at a few steps' worth of gradient noise so the first updates don't undo prior training.
        expected_counts = 1 + _TOKENS_PER_STEP * np.append(unigram_probs, 1)
        self._squares = np.repeat(
            expected_counts[:, None], weights.shape[1], axis=1
        ).astype(np.float32)

    def learn(self, units: np.ndarray) -> None:
        """Train for one shuffled pass over ``units``, which must consist of complete texts."""
        prev1, prev2 = _contexts(units)
        order = self._random.permutation(len(units))
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch = order[start : start + _TOKENS_PER_STEP]
            batch = np.resize(
                batch,
                (-(-len(batch) // _TOKENS_PER_NOISE_GROUP), _TOKENS_PER_NOISE_GROUP),
            )
            gradient = self.gradient(
                units[batch], prev1[batch], prev2[batch], self.noise(len(batch))
            )
            self._squares += gradient * gradient
            gradient /= np.sqrt(self._squares)
            self.network.weights += self._settings.learning_rate * gradient

    def noise(self, n_groups: int) -> np.ndarray:
        return np.searchsorted(
            self._bounds, self._random.random((n_groups, self._settings.noise_samples))
        )

    def gradient(
        self,
        targets: np.ndarray,
        prev1: np.ndarray,
        prev2: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood. Tokens in the same row share that row of ``noise``."""
        network = self.network
        prev1_inputs = network.inputs[prev1]
        prev2_inputs = network.inputs[prev2]
        target_outputs = network.outputs[targets]
        noise_outputs = network.outputs[noise]
        predicted = prev1_inputs * network.near + prev2_inputs * network.far
        logit_bias = network.bias - self._log_noise

        target_errors = _sigmoid(
            -np.einsum("gtd,gtd->gt", predicted, target_outputs) - logit_bias[targets]
        )
        noise_errors = -_sigmoid(
            predicted @ noise_outputs.mT + logit_bias[noise][:, None]
        )
        pred_grad = (
            target_errors[..., None] * target_outputs + noise_errors @ noise_outputs
        )

        gradient = Network(np.zeros_like(network.weights))
        n_units = len(logit_bias)
        gradient.inputs[:] = (
            _sum_by_unit(prev1, pred_grad, n_units) * network.near
            + _sum_by_unit(prev2, pred_grad, n_units) * network.far
        )
        gradient.outputs[:] = _sum_by_unit(
            targets, target_errors[..., None] * predicted, n_units
        )
        gradient.outputs += _sum_by_unit(noise, noise_errors.mT @ predicted, n_units)
        gradient.bias[:] = np.bincount(targets.ravel(), target_errors.ravel(), n_units)
        gradient.bias += np.bincount(
            noise.ravel(), noise_errors.sum(axis=1).ravel(), n_units
        )
        gradient.near[:] = np.einsum("gtd,gtd->d", pred_grad, prev1_inputs)
        gradient.far[:] = np.einsum("gtd,gtd->d", pred_grad, prev2_inputs)
        return gradient.weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_unit(units: np.ndarray, vectors: np.ndarray, n_units: int) -> np.ndarray:
    dim = vectors.shape[-1]
    sums = np.zeros(n_units * dim, vectors.dtype)
    np.add.at(
        sums,
        (units.reshape(-1, 1).astype(np.intp) * dim + np.arange(dim)).ravel(),
        vectors.ravel(),
    )
    return sums.reshape(n_units, dim)


class SoftmaxScorer:
    """Computes exact softmax probabilities, caching the normalizer for each context encountered."""

    def __init__(self, weights: np.ndarray):
        self._network = Network(weights)
        self._outputs, self._bias = (
            np.ascontiguousarray(self._network.outputs.T),
            self._network.bias.copy(),
        )
        self._log_sums = np.full(len(self._bias) ** 2, np.nan, np.float32)

    def log_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Return each unit's natural log probability given its context. ``units`` must consist of complete texts."""
        network, (prev1, prev2) = self._network, _contexts(units)
        context_ids = prev1.astype(np.intp) * len(self._bias) + prev2
        self._normalize(
            arrays.sorted_distinct(context_ids[np.isnan(self._log_sums[context_ids])])
        )
        scores = (self._bias[units] - self._log_sums[context_ids]).astype(float)
        for start in range(0, len(units), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            scores[batch] += np.einsum(
                "td,td->t",
                network.predict(prev1[batch], prev2[batch]),
                network.outputs[units[batch]],
            )
        return scores

    def _normalize(self, context_ids: np.ndarray) -> None:
        for start in range(0, len(context_ids), _CONTEXT_BATCH_SIZE):
            batch = context_ids[start : start + _CONTEXT_BATCH_SIZE]
            scores = (
                self._network.predict(*np.divmod(batch, len(self._bias)))
                @ self._outputs
            )
            scores += self._bias
            max_scores = scores.max(axis=1, keepdims=True)
            scores -= max_scores
            self._log_sums[batch] = max_scores[:, 0] + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
