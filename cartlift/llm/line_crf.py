"""A linear-chain conditional random field (CRF) that labels lines as good (0) or bad (1)."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from cartlift.llm import arrays

# Line features are discretised to levels in [1, NUM_LEVELS); 0 marks a missing neighbour.
NUM_LEVELS = 9
MAX_SCORE = 40.0
# L2 penalty multiplier for neighbour and transition weights. Lines in a training document mostly
# share a label, which makes neighbours look more predictive than they are in mixed documents.
NEIGHBOUR_PENALTY = 10.0


@dataclass(frozen=True)
class LineSequences:
    """A batch of documents: one row of feature levels per line, plus the document offsets."""

    levels: np.ndarray
    bounds: np.ndarray

    @cached_property
    def context(self) -> np.ndarray:
        """Feature levels of the previous, current and next line, indexed by ``[feature, line]``."""
        current = np.ascontiguousarray(self.levels.T)
        previous = np.roll(current, 1, axis=1)
        following = np.roll(current, -1, axis=1)
        previous[:, self.bounds[:-1]] = 0
        following[:, self.bounds[1:] - 1] = 0
        return np.concatenate([previous, current, following])

    @cached_property
    def continues(self) -> np.ndarray:
        """Boolean mask of the lines that are not the first in their document."""
        return np.diff(arrays.offsets_to_segment_ids(self.bounds), prepend=-1) == 0


@dataclass(frozen=True)
class LineCrf:
    """CRF weights. ``steps[f, v]`` is added to the bad label's emission score when feature ``f`` is
    at level ``v`` or above. ``transitions[a, b]`` scores a transition from label ``a`` to ``b``.
    """

    steps: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: LineSequences,
        label_mask: np.ndarray,
        l2_penalty: float,
        iterations: int,
    ) -> Self:
        """Maximise the marginal likelihood of labellings allowed by ``label_mask[label, line]``.

        Lines that allow both labels are marginalised out. ``l2_penalty`` is the regularisation
        strength.
        """
        shape = (3 * sequences.levels.shape[1], NUM_LEVELS)
        factors = [NEIGHBOUR_PENALTY, NEIGHBOUR_PENALTY, 1, NEIGHBOUR_PENALTY]
        penalties = l2_penalty * np.repeat(
            factors, [4] + [sequences.levels.shape[1] * NUM_LEVELS] * 3
        )

        def build_model(weights: np.ndarray) -> Self:
            return cls(weights[4:].reshape(shape), weights[:4].reshape(2, 2))

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            potentials = build_model(weights)._potentials(sequences)
            marginals, log_z = _forward_backward(potentials)
            constrained_marginals, constrained_log_z = _forward_backward(
                potentials * label_mask
            )
            marginal_diff = marginals - constrained_marginals
            line_grad = marginal_diff[:, 1].sum(0)
            level_grad = np.array(
                [np.bincount(row, line_grad, NUM_LEVELS) for row in sequences.context]
            )
            step_grad = level_grad[:, ::-1].cumsum(1)[:, ::-1]
            transition_grad = (marginal_diff * sequences.continues).sum(2)
            gradient = np.concatenate([transition_grad.ravel(), step_grad.ravel()])
            loss = log_z - constrained_log_z + penalties @ weights**2 / 2
            return loss, gradient + penalties * weights

        weights = np.zeros(len(penalties))
        return build_model(
            _minimize(loss_and_gradient, weights, iterations)
            if len(sequences.levels)
            else weights
        )

    def good_marginals(self, sequences: LineSequences) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole document."""
        pair_marginals, _ = _forward_backward(self._potentials(sequences))
        return pair_marginals[:, 0].sum(0)

    def _potentials(self, sequences: LineSequences) -> np.ndarray:
        """Return the potentials for label ``b`` following label ``a``, indexed by ``[a, b, line]``.

        Documents are concatenated into one chain, with no transition score across their boundaries.
        """
        level_scores = self.steps.cumsum(1)
        bad_scores = sum(
            table[row]
            for table, row in zip(level_scores, sequences.context, strict=True)
        )
        scores = (
            self.transitions.clip(-MAX_SCORE, MAX_SCORE)[:, :, None]
            * sequences.continues
        )
        scores[:, 1] += bad_scores.clip(-MAX_SCORE, MAX_SCORE)
        return np.exp(scores)


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise label marginals at each line and the log partition function."""
    uniform = np.full((2, 1), 0.5)
    forward = np.hstack([uniform, _forward_messages(potentials)[:, :-1]])
    backward = np.hstack(
        [uniform, _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, :-1]]
    )
    forward_weights = forward[:, None] * potentials
    pair_weights = forward_weights * backward[:, ::-1]
    return (
        pair_weights / pair_weights.sum((0, 1)),
        np.log(forward_weights.sum((0, 1))).sum(),
    )


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the normalised forward message after each line with a parallel prefix scan.

    Multiplies adjacent potentials in pairs and recurses on the half-length chain, so a document of
    a million lines takes twenty vectorised steps.
    """
    n_lines = potentials.shape[2]
    messages = np.empty((2, n_lines))
    messages[:, 0] = potentials[:, :, 0].sum(0)
    if n_lines > 1:
        products = np.einsum(
            "abn,bcn->acn", potentials[:, :, :-1:2], potentials[:, :, 1::2]
        )
        messages[:, 1::2] = _forward_messages(products / products.sum((0, 1)))
        messages[:, 2::2] = np.einsum(
            "an,abn->bn", messages[:, 1:-1:2], potentials[:, :, 2::2]
        )
    return messages / messages.sum(0)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` by BFGS with backtracking line search. Suits a few hundred weights."""
    loss, gradient = loss_fn(weights)
    identity = np.eye(len(weights))
    inverse_hessian = identity
    step_size = 1 / (1 + np.linalg.norm(gradient))
    for _ in range(iterations):
        step = -step_size * inverse_hessian @ gradient
        next_loss, next_gradient = loss_fn(weights + step)
        if next_loss > loss + 1e-4 * (gradient @ step):
            step_size /= 4
            continue
        gradient_diff = next_gradient - gradient
        if (curvature := step @ gradient_diff) > 1e-12:
            projection = identity - np.outer(step, gradient_diff) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        converged = step_size == 1 and loss - next_loss < 1e-4 * abs(loss)
        weights = weights + step
        loss = next_loss
        gradient = next_gradient
        step_size = min(1, 2 * step_size)
        if converged:
            break
    return weights
