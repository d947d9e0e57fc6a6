"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

See Lafferty, McCallum and Pereira, 2001. Items have named features. Transition scores depend on both labels and
on the boundary type between the two items.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from carryover.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from carryover.llm.optimize import minimize


class Item(NamedTuple):
    """A sequence item with its feature names and the zero-based type of the preceding boundary."""

    features: Sequence[str]
    boundary: int


class _SequenceBatch:
    """A batch of sequences as flat arrays. ``steps[t]`` indexes the items at position ``t`` of their sequence."""

    def __init__(
        self, sequences: Sequence[Sequence[Item]], vocab: Mapping[str, int]
    ) -> None:
        items = list(chain.from_iterable(sequences))
        lengths = np.array(list(map(len, sequences)), np.int64)
        names = chain.from_iterable(features for features, _ in items)
        feature_ids = np.fromiter(map(vocab.get, names, repeat(-1)), np.int64)
        item_indices = lengths_to_parent_indices(
            np.array([len(features) for features, _ in items], np.int64)
        )
        self.features = feature_ids[feature_ids >= 0]
        self.holders = item_indices[feature_ids >= 0]
        self.boundaries = np.array([boundary for _, boundary in items], np.int64)
        self.offsets = lengths_to_offsets(lengths)
        self.places = concat_ranges(0, lengths)
        order = np.argsort(self.places, kind="stable")
        self.steps = np.split(order, run_offsets(self.places[order])[1:-1])
        self.last = np.repeat(self.offsets[1:] - 1, lengths)

    def label_scores(self, weights: np.ndarray) -> np.ndarray:
        """Return per-item emission scores for labels 0 and 1. Only the difference matters, so label 0 scores zero."""
        scores = np.bincount(self.holders, weights[self.features], len(self.places))
        return np.stack([np.zeros(len(scores)), scores], axis=1)


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    ``numbers`` maps feature names to indices into ``weights``, the emission weights for label 1. ``transitions``
    is indexed by ``[boundary, from_label, to_label]``.
    """

    numbers: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[Item]],
        labels: Sequence[Sequence[int]],
        boundaries: int,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Fit the model by maximizing the conditional log-likelihood with L2 regularization strength ``penalty``."""
        names = sorted(
            {
                name
                for sequence in sequences
                for features, _ in sequence
                for name in features
            }
        )
        vocab = {name: index for index, name in enumerate(names)}
        batch = _SequenceBatch(sequences, vocab)
        one_hot = np.eye(2)[np.fromiter(chain.from_iterable(labels), np.int64)]
        non_initial = np.flatnonzero(batch.places)

        def unpack(params: np.ndarray) -> LinearChainCRF:
            return cls(
                vocab,
                params[: len(names)],
                params[len(names) :].reshape(boundaries, 2, 2),
            )

        def count_features(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
            transition_counts = np.eye(boundaries)[
                batch.boundaries[non_initial]
            ].T @ pairwise.reshape(-1, 4)
            return np.append(
                np.bincount(batch.features, unary[batch.holders, 1], len(names)),
                transition_counts,
            )

        observed_counts = count_features(
            one_hot, one_hot[non_initial - 1, :, None] * one_hot[non_initial, None, :]
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, unary, pairwise = unpack(params)._marginals(batch)
            loss = (
                log_partition
                - observed_counts @ params
                + penalty * (params @ params) / 2
            )
            return (
                loss,
                count_features(unary, pairwise) - observed_counts + penalty * params,
            )

        return unpack(
            minimize(compute_loss_and_gradient, len(observed_counts), tolerance=1e-4)
        )

    def decode(self, sequences: Sequence[Sequence[Item]]) -> list[np.ndarray]:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 0."""
        batch = _SequenceBatch(sequences, self.numbers)
        best_scores = batch.label_scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for idx in batch.steps[1:]:
            path_scores = (
                best_scores[idx - 1, :, None] + self.transitions[batch.boundaries[idx]]
            )
            backpointers[idx] = path_scores.argmax(1)
            best_scores[idx] += path_scores.max(1)
        labels = best_scores.argmax(1)
        for idx in batch.steps[:0:-1]:
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return np.split(labels, batch.offsets[1:])[:-1]

    def _marginals(self, batch: _SequenceBatch) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward and return the summed log partition function and the unary and pairwise marginals."""
        emissions = batch.label_scores(self.weights)
        transitions = self.transitions[batch.boundaries]
        alpha = emissions.copy()
        beta = np.zeros_like(emissions)
        for idx in batch.steps[1:]:
            alpha[idx] += np.logaddexp.reduce(
                alpha[idx - 1, :, None] + transitions[idx], axis=1
            )
        for idx in batch.steps[:0:-1]:
            beta[idx - 1] = np.logaddexp.reduce(
                transitions[idx] + (emissions[idx] + beta[idx])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(alpha[batch.last], axis=1)
        non_initial = np.flatnonzero(batch.places)
        beta -= log_z[:, None]
        log_pairwise = (
            alpha[non_initial - 1, :, None]
            + transitions[non_initial]
            + (emissions[non_initial] + beta[non_initial])[:, None]
        )
        return (
            log_z[batch.places == 0].sum(),
            np.exp(alpha + beta),
            np.exp(log_pairwise),
        )
