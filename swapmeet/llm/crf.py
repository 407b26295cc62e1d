"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized over sequences."""

from typing import NamedTuple

import numpy as np

from swapmeet.llm.arrays import sizes_to_offsets
from swapmeet.llm.descent import adam


class Crf(NamedTuple):
    """CRF weights, indexed as ``emission[feature, label]`` and ``transition[label, next label]``."""

    emission: np.ndarray
    transition: np.ndarray


def viterbi(model: Crf, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode the most likely labels for concatenated feature sequences. Ties resolve to the lower label."""
    scores = features @ model.emission
    backpointers = np.zeros(scores.shape, np.int64)
    starts, lengths = sizes_to_offsets(lengths)[:-1][lengths > 0], lengths[lengths > 0]
    positions_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    for positions in positions_by_step:
        path_scores = scores[positions - 1, :, None] + model.transition
        backpointers[positions] = path_scores.argmax(axis=1)
        scores[positions] += path_scores.max(axis=1)
    labels = scores.argmax(axis=1)
    for positions in reversed(positions_by_step):
        labels[positions - 1] = backpointers[positions, labels[positions]]
    return labels


def fit(
    prior: Crf,
    features: np.ndarray,
    labels: np.ndarray,
    prior_variance: float = 4.0,
    steps: int = 150,
) -> Crf:
    """Fit maximum a posteriori weights on equal-length sequences, using a Gaussian prior with mean ``prior``.

    ``features`` is indexed by sequence, position and feature, and ``labels`` by sequence and position.
    """
    observed = np.eye(len(prior.transition))[labels]
    observed_transitions = np.einsum("cpi,cpj->ij", observed[:, :-1], observed[:, 1:])

    def compute_gradients(
        emission: np.ndarray, transition: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        expected, expected_transitions = _marginals(features @ emission, transition)
        return (
            np.tensordot(features, expected - observed, ([0, 1], [0, 1]))
            + (emission - prior.emission) / prior_variance,
            expected_transitions
            - observed_transitions
            + (transition - prior.transition) / prior_variance,
        )

    return Crf(*adam(compute_gradients, prior, steps, rate=0.3))


def _marginals(
    scores: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label probabilities and expected transition counts using forward-backward."""
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    transition_potential = np.exp(transition)
    forward = potential.copy()
    backward = np.ones_like(potential)
    scale = np.ones((*scores.shape[:2], 1))
    for position in range(scores.shape[1]):
        if position:
            forward[:, position] *= forward[:, position - 1] @ transition_potential
        scale[:, position] = forward[:, position].sum(axis=1, keepdims=True)
        forward[:, position] /= scale[:, position]
    scaled = potential / scale
    for position in range(scores.shape[1] - 1, 0, -1):
        backward[:, position - 1] = (
            scaled[:, position] * backward[:, position]
        ) @ transition_potential.T
    return forward * backward, transition_potential * np.tensordot(
        forward[:, :-1], (scaled * backward)[:, 1:], ([0, 1], [0, 1])
    )
