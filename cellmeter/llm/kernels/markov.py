"""The forward-backward algorithm for hidden Markov models (HMMs), vectorised across sequences."""

from typing import NamedTuple

import numpy as np

from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)


class Chain(NamedTuple):
    """HMM parameters, as probabilities or expected counts.

    Indexed as ``start[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([array.ravel() for array in self])

    @classmethod
    def from_flat(cls, params: np.ndarray, n_states: int) -> "Chain":
        """Rebuild a chain from the vector returned by ``flat``."""
        rows = params.reshape(-1, n_states)
        return cls(rows[0], rows[1 : n_states + 1], rows[n_states + 1 :])

    def normalised(self) -> "Chain":
        """Normalise positive counts to probabilities."""
        return Chain(
            self.start / self.start.sum(),
            self.transition / self.transition.sum(axis=1, keepdims=True),
            self.emission / self.emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log10 likelihood of each sequence, marginalised over all state paths.

        The forward vector is rescaled to sum to 1 at each step. The likelihood is the product of the scale factors.
        """
        order, active_counts = _sort_by_length_desc(offsets)
        starts = offsets[order]
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (len(order), 1))
        log_likelihoods = np.zeros(len(order))
        for step, n_active in enumerate(active_counts.tolist()):
            forward = predicted[:n_active] * self.emission.take(
                symbols[starts[:n_active] + step], axis=0
            )
            scale = forward @ ones
            log_likelihoods[:n_active] += np.log10(scale)
            predicted = forward @ self.transition / scale[:, None]
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> "Chain":
        """Compute the expected start, transition and emission counts for the sequences (the Baum-Welch E-step)."""
        order, active_counts = _sort_by_length_desc(offsets)
        step_offsets = counts_to_offsets(active_counts)
        symbols = symbols[
            offsets[order][concat_ranges(0, active_counts)]
            + parent_indices(step_offsets)
        ].astype(np.intp)
        evidence = self.emission.take(symbols, axis=0)
        posterior = np.empty_like(evidence)
        ones = np.ones(len(self.start))
        by_step = list(
            zip(
                np.split(posterior, step_offsets[1:-1]),
                np.split(evidence, step_offsets[1:-1]),
                strict=True,
            )
        )

        predicted = np.tile(self.start, (len(order), 1))
        for forward, step_evidence in by_step:
            step_evidence /= ((predicted[: len(step_evidence)] * step_evidence) @ ones)[
                :, None
            ]
            np.multiply(predicted[: len(step_evidence)], step_evidence, out=forward)
            predicted = forward @ self.transition

        transition_weights = np.zeros_like(self.transition)
        next_evidence = evidence[:0]
        for forward, step_evidence in reversed(by_step):
            transition_weights += forward[: len(next_evidence)].T @ next_evidence
            backward = next_evidence @ self.transition.T
            forward[: len(next_evidence)] *= backward
            step_evidence[: len(next_evidence)] *= backward
            next_evidence = step_evidence

        emission_counts = [
            np.bincount(symbols, weights, len(self.emission)) for weights in posterior.T
        ]
        return Chain(
            by_step[0][0].sum(axis=0),
            transition_weights * self.transition,
            np.column_stack(emission_counts),
        )


def _sort_by_length_desc(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence indices by descending length, and the number of active sequences at each time step."""
    lengths = np.diff(offsets)
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )
