"""A discrete hidden Markov model, with the forward-backward recursions run on each partition.

Sequences are batched by timestep, longest first, so that each step takes a few matrix operations.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from martwright.llm import arrays

TRANSITION_PSEUDOCOUNT = 0.01
INITIAL_PERSISTENCE = 0.99


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_weights: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with sticky transitions and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (len(symbol_weights), n_states)
        )
        transition = (
            INITIAL_PERSISTENCE * np.eye(n_states)
            + (1 - INITIAL_PERSISTENCE) / n_states
        )
        emission = _normalize(symbol_weights[:, None] * noise, axis=0)
        return cls(np.full(n_states, 1 / n_states), transition, emission)

    @property
    def n_parameters(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood with the scaled forward algorithm."""
        indices, steps = _index_by_timestep(lengths)
        _, scales = self._forward(symbols[indices], steps)
        return np.bincount(
            arrays.counts_to_segment_ids(lengths)[indices],
            np.log10(scales),
            len(lengths),
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts as one vector (the E-step).

        The backward pass smooths each posterior using the next step's posterior-to-prediction ratio.
        """
        indices, steps = _index_by_timestep(lengths)
        symbols = symbols[indices].astype(np.intp)
        posteriors, _ = self._forward(symbols, steps)
        transition_weights = np.zeros_like(self.transition)
        for next_step, step in pairwise(reversed(steps)):
            next_posteriors = posteriors[:, next_step]
            active_posteriors = posteriors[
                :, step.start : step.start + next_posteriors.shape[1]
            ]
            ratio = next_posteriors / (self.transition.T @ active_posteriors)
            transition_weights += active_posteriors @ ratio.T
            active_posteriors *= self.transition @ ratio
        emission_counts = [
            np.bincount(symbols, state_probs, len(self.emission))
            for state_probs in posteriors
        ]
        counts = (
            posteriors[:, steps[0]].sum(axis=1),
            transition_weights * self.transition,
            np.transpose(emission_counts),
        )
        return np.concatenate(counts, axis=None)

    def reestimated(
        self, counts: np.ndarray, pseudocounts: np.ndarray
    ) -> "HiddenMarkovModel":
        """Return the Baum-Welch update, splitting each symbol's pseudocount by state occupancy."""
        n_states = len(self.start)
        start_counts, transition_counts, emission_counts = np.split(
            counts, [n_states, n_states + n_states**2]
        )
        emission_counts = emission_counts.reshape(-1, n_states)
        occupancy = _normalize(emission_counts.sum(axis=0) + TRANSITION_PSEUDOCOUNT)
        return HiddenMarkovModel(
            _normalize(start_counts + TRANSITION_PSEUDOCOUNT),
            _normalize(
                transition_counts.reshape(n_states, n_states) + TRANSITION_PSEUDOCOUNT
            ),
            _normalize(emission_counts + np.outer(pseudocounts, occupancy), axis=0),
        )

    def _forward(
        self, symbols: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state posteriors and each symbol's probability given its prefix."""
        posteriors = self.emission.T.take(symbols, axis=1)
        scales = np.empty(len(symbols))
        predicted = self.start[:, None]
        for step in steps:
            joint = posteriors[:, step]
            joint *= predicted[:, : joint.shape[1]]
            joint /= np.add.reduce(joint, out=scales[step])
            predicted = self.transition.T @ joint
        return posteriors, scales


def _index_by_timestep(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indices that put symbols in time-major order, and a slice for each timestep."""
    sequence_starts = arrays.counts_to_offsets(lengths)[
        np.argsort(-lengths, kind="stable")
    ]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = arrays.counts_to_offsets(n_active).tolist()
    indices = sequence_starts[
        arrays.concat_ranges(0, n_active)
    ] + arrays.counts_to_segment_ids(n_active)
    return indices, list(map(slice, offsets, offsets[1:]))


def _normalize(weights: np.ndarray, axis: int = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
