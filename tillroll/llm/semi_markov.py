"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A sequence is split into labelled segments. Label 0 is a single non-entity token with a score of
zero. Any other segment has at most :data:`MAX_SEGMENT_TOKENS` tokens and is scored by span-level
features. Segment arrays are indexed by the last token, then by the length minus one.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

MAX_SEGMENT_TOKENS = 16
FEATURE_BITS = 16

_BATCH_SIZE = 32
_LEARNING_RATE = 0.4
# Fixed penalty per entity segment, so that predicting an entity requires learned evidence.
_ENTITY_COST = 5.0
# Tolerance that exceeds the order-dependent rounding error in a sum of float32 weights.
_ROUNDING = 1e-3


class Segment(NamedTuple):
    """A labelled entity span covering the tokens in ``[start, end)``."""

    start: int
    end: int
    label: int


class CandidateSegments(NamedTuple):
    """Candidate entity segments that end within a chunk of length ``tokens``."""

    tokens: int
    last: np.ndarray
    extra_length: np.ndarray
    features: np.ndarray  # one row of hashed features per segment


@dataclass(frozen=True)
class SegmentModel:
    """CRF parameters: feature weights per entity label and transition weights between labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(
        self, candidates: CandidateSegments, num_tokens: int | None = None
    ) -> np.ndarray:
        """Score every segment under every label, using ``-inf`` for invalid combinations."""
        shape = (
            num_tokens or candidates.tokens,
            MAX_SEGMENT_TOKENS,
            len(self.transitions),
        )
        scores = np.full(shape, -np.inf)
        scores[:, 0, 0] = 0
        entity_scores = self.weights[candidates.features.T].sum(axis=0) - _ENTITY_COST
        scores[candidates.last, candidates.extra_length, 1:] = entity_scores
        return scores

    def least_evidence(self) -> np.ndarray:
        """Return each entity label's pruning threshold for a segment's summed feature weights.

        A segment below the threshold cannot be on a best path: labelling its tokens as non-entity
        scores higher regardless of the surrounding labels.
        """
        transitions = self.transitions
        max_entry_gain = (transitions[:, 1:] - transitions[:, :1]).max(axis=0)
        max_exit_gain = (transitions[1:] - transitions[0]).max(axis=1)
        min_outside_score = min(transitions[0, 0], 0) * (MAX_SEGMENT_TOKENS - 1)
        return (
            _ENTITY_COST
            + min_outside_score
            - max_entry_gain
            - max_exit_gain
            - _ROUNDING
        )

    def best_segments(
        self, chunks: Iterable[CandidateSegments], num_tokens: int
    ) -> list[Segment]:
        """Jointly decode boundaries and labels with Viterbi and return the entity segments."""
        num_labels = len(self.transitions)
        # Row n is the best score up to n tokens back, including the transition into each label.
        prefix_scores = np.full((MAX_SEGMENT_TOKENS, num_labels), -np.inf)
        prefix_scores[0] = self.transitions[0]
        extra_length, prev_label = np.zeros((2, num_tokens, num_labels), np.uint8)
        for last, scores in enumerate(chain.from_iterable(map(self.scores, chunks))):
            path_scores = prefix_scores + scores
            next_scores = path_scores.max(axis=0)[:, None] + self.transitions
            extra_length[last], prev_label[last] = path_scores.argmax(
                axis=0
            ), next_scores.argmax(axis=0)
            prefix_scores[1:] = prefix_scores[:-1]
            prefix_scores[0] = next_scores.max(axis=0)

        entities, end, label = [], num_tokens, 0
        while end:
            label = int(prev_label[end - 1, label])
            start = end - 1 - int(extra_length[end - 1, label])
            if label:
                entities.append(Segment(start, end, label))
            end = start
        return entities[::-1]


def compute_expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts by the forward-backward algorithm.

    The sequences must be short and of equal length.
    """
    potentials = np.exp(scores)
    exp_transitions = np.exp(transitions)
    batch_size, num_tokens, _, num_labels = scores.shape
    forward, backward = np.zeros(
        (2, batch_size, num_tokens + MAX_SEGMENT_TOKENS, num_labels)
    )
    forward[:, MAX_SEGMENT_TOKENS - 1] = exp_transitions[0]
    marginals = np.empty_like(potentials)
    for last in range(num_tokens):
        marginals[:, last] = (
            forward[:, last : last + MAX_SEGMENT_TOKENS][:, ::-1] * potentials[:, last]
        )
        forward[:, last + MAX_SEGMENT_TOKENS] = (
            marginals[:, last].sum(axis=1) @ exp_transitions
        )

    backward[:, -1, 0] = 1 / forward[:, -1, 0]
    transition_sums = np.zeros_like(exp_transitions)
    for last in reversed(range(num_tokens)):
        transition_sums += (
            marginals[:, last].sum(axis=1).T @ backward[:, last + MAX_SEGMENT_TOKENS]
        )
        suffix_mass = (backward[:, last + MAX_SEGMENT_TOKENS] @ exp_transitions.T)[
            :, None
        ]
        backward[:, last : last + MAX_SEGMENT_TOKENS] += (
            potentials[:, last] * suffix_mass
        )[:, ::-1]
        marginals[:, last] *= suffix_mass
    transition_sums[0] += backward[:, MAX_SEGMENT_TOKENS - 1].sum(axis=0)
    return marginals, transition_sums * exp_transitions


def _compute_gradient(
    model: SegmentModel, batch: Sequence[tuple[CandidateSegments, Sequence[Segment]]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's active feature IDs, their weight gradients and the transition gradients.

    Each gradient is the expected count minus the observed count.
    """
    max_tokens = max(candidates.tokens for candidates, _ in batch)
    scores = np.stack([model.scores(candidates, max_tokens) for candidates, _ in batch])
    score_grad, transition_grad = compute_expected_counts(scores, model.transitions)
    for row, (_, entities) in enumerate(batch):
        path, prev_end = [0], 0
        for start, end, label in sorted(entities):
            score_grad[row, end - 1, end - start - 1, label] -= 1
            path = [*path, *[0] * (start > prev_end), label]
            prev_end = end
        np.subtract.at(transition_grad, (path, [*path[1:], 0]), 1)
    # Keep the transition between non-entity tokens at zero so text length cannot affect entities.
    transition_grad[0, 0] = 0

    errors = np.concatenate(
        [grad[c.last, c.extra_length, 1:] for grad, (c, _) in zip(score_grad, batch)]
    )
    is_significant = np.abs(errors).max(axis=1, initial=0) > 1e-4
    features = np.concatenate([candidates.features for candidates, _ in batch])[
        is_significant
    ]
    feature_ids, inverse = np.unique(features.ravel(), return_inverse=True)
    feature_errors = np.repeat(errors[is_significant].T, features.shape[1], axis=1)
    return (
        feature_ids,
        np.stack(
            [np.bincount(inverse, err, len(feature_ids)) for err in feature_errors], 1
        ),
        transition_grad,
    )


def fit_segment_model(
    examples: Sequence[tuple[CandidateSegments, Sequence[Segment]]],
    num_labels: int,
    epochs: int,
    seed: int,
) -> SegmentModel:
    """Fit the CRF by maximum conditional likelihood on entities labelled 1 to ``num_labels``."""
    weights = np.zeros((2**FEATURE_BITS, num_labels), np.float32)
    model = SegmentModel(weights, np.zeros((num_labels + 1, num_labels + 1)))
    # AdaGrad divides each update by the square root of the accumulated squared gradients.
    weight_accum = np.full_like(model.weights, 0.1)
    transition_accum = model.transitions + 10
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for offset in range(0, len(examples), _BATCH_SIZE):
            batch = [examples[i] for i in order[offset : offset + _BATCH_SIZE]]
            feature_ids, weight_grad, transition_grad = _compute_gradient(model, batch)
            weight_accum[feature_ids] += weight_grad**2
            transition_accum += transition_grad**2
            model.weights[feature_ids] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[feature_ids])
            )
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
    return model
