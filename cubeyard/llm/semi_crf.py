"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into entities, each scored as a whole, and single tokens
outside any entity. Dynamic programming over the candidate segments selects boundaries and types
jointly, in time proportional to the number of tokens times the maximum entity length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = 0
LEARNING_RATE = 0.4


class Lattice(NamedTuple):
    """Candidate segments as token ranges from ``starts`` to ``ends`` (exclusive), sorted by end.

    ``features`` holds one row of weight indices per segment.
    """

    n_tokens: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def ending_at(self) -> list[slice]:
        """Return, for each token, the slice of segments that end with that token."""
        offsets = np.searchsorted(self.ends, np.arange(1, self.n_tokens + 2)).tolist()
        return list(map(slice, offsets, offsets[1:]))


# (segment index, label) pairs for the selected segments, in order. Entity labels start at 1.
Labelling = list[tuple[int, int]]


@dataclass
class SemiCrf:
    """Semi-CRF with feature-by-entity-type ``weights`` and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Labelling]],
        n_slots: int,
        n_types: int,
        epochs: int,
    ) -> "SemiCrf":
        """Maximize the conditional likelihood of the labellings with AdaGrad."""
        model = cls(np.zeros((n_slots, n_types)), np.zeros((n_types + 1, n_types + 1)))
        weight_sq_grads = np.ones_like(model.weights)
        transition_sq_grads = np.ones_like(model.transitions)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for i in rng.permutation(len(examples)):
                lattice, labelling = examples[i]
                segment_grad, transition_grad = model.gradient(lattice, labelling)
                slots, inverse = np.unique(lattice.features, return_inverse=True)
                weight_grad = np.zeros((len(slots), n_types))
                np.add.at(weight_grad, inverse, segment_grad[:, None, :])
                weight_sq_grads[slots] += weight_grad**2
                model.weights[slots] += (
                    LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[slots])
                )
                transition_sq_grads += transition_grad**2
                model.transitions += (
                    LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
                )
        return model

    def decode(self, lattice: Lattice) -> Labelling:
        """Return the most likely labelling using Viterbi decoding."""
        scores = self.weights[lattice.features].sum(axis=1)
        ending_at = lattice.ending_at()
        best_scores, entry_scores = self._forward(lattice, scores, np.maximum)
        path = []
        pos = lattice.n_tokens
        next_label = OUTSIDE_LABEL
        while pos:
            next_label = label = int(
                np.argmax(best_scores[pos] + self.transitions[:, next_label])
            )
            if label == OUTSIDE_LABEL:
                pos -= 1
                continue
            segments = ending_at[pos - 1]
            candidate_scores = (
                entry_scores[lattice.starts[segments], label]
                + scores[segments, label - 1]
            )
            path.append((segments.start + int(np.argmax(candidate_scores)), label))
            pos = lattice.starts[path[-1][0]]
        return path[::-1]

    def gradient(
        self, lattice: Lattice, labelling: Labelling
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for each (segment, type) and each transition."""
        scores = self.weights[lattice.features].sum(axis=1)
        n_tokens = lattice.n_tokens
        forward, entry_scores = self._forward(lattice, scores, np.logaddexp)
        # Backward log scores per position, indexed by the label that starts or ends there.
        backward_start, backward_end = np.full((2, *forward.shape), -np.inf)
        backward_start[n_tokens, OUTSIDE_LABEL] = 0
        for pos, segments in zip(range(n_tokens, 0, -1), reversed(lattice.ending_at())):
            backward_end[pos] = np.logaddexp.reduce(
                self.transitions + backward_start[pos], axis=1
            )
            backward_start[pos - 1, OUTSIDE_LABEL], starts = (
                backward_end[pos, OUTSIDE_LABEL],
                lattice.starts[segments],
            )
            backward_start[starts, 1:] = np.logaddexp(
                backward_start[starts, 1:], scores[segments] + backward_end[pos, 1:]
            )
        log_z = entry_scores[n_tokens, OUTSIDE_LABEL]
        segment_grad = -np.exp(
            entry_scores[lattice.starts, 1:]
            + scores
            + backward_end[lattice.ends, 1:]
            - log_z
        )
        transition_scores = (
            forward[:, :, None] + self.transitions + backward_start[:, None, :]
        )
        transition_grad = -np.exp(transition_scores - log_z).sum(axis=0)

        labels, pos = [OUTSIDE_LABEL], 0
        for segment, label in labelling:
            segment_grad[segment, label - 1] += 1
            labels += [OUTSIDE_LABEL] * (lattice.starts[segment] - pos) + [label]
            pos = lattice.ends[segment]
        labels += [OUTSIDE_LABEL] * (n_tokens - pos + 1)
        np.add.at(transition_grad, (labels[:-1], labels[1:]), 1)
        return segment_grad, transition_grad

    def _forward(self, lattice: Lattice, scores: np.ndarray, combine: np.ufunc):
        """Run the forward pass and return two score arrays indexed by position and label.

        The first scores paths that end with the label; the second, paths that enter it next.
        """
        end_scores, entry_scores = np.full(
            (2, lattice.n_tokens + 1, len(self.transitions)), -np.inf
        )
        end_scores[0, OUTSIDE_LABEL], entry_scores[0] = (
            0,
            self.transitions[OUTSIDE_LABEL],
        )
        for pos, segments in enumerate(lattice.ending_at(), start=1):
            end_scores[pos, OUTSIDE_LABEL] = entry_scores[pos - 1, OUTSIDE_LABEL]
            if segments.stop > segments.start:
                end_scores[pos, 1:] = combine.reduce(
                    entry_scores[lattice.starts[segments], 1:] + scores[segments]
                )
            entry_scores[pos] = combine.reduce(
                end_scores[pos, :, None] + self.transitions
            )
        return end_scores, entry_scores
