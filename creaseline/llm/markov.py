"""Batched, scaled forward-backward algorithm for hidden Markov models and random fields.

Scaling follows Rabiner, "A Tutorial on Hidden Markov Models" (1989): each step is normalized by its sum, which prevents
underflow at any sequence length. The product of the scaling factors is the exact total weight of all paths.

A few long sequences would become stragglers, advancing one item per step after the others have finished, so they are
split into segments that are processed together. Each segment's transfer matrix propagates the exact state
probabilities across segment boundaries.
"""

from itertools import pairwise

import numpy as np

from creaseline.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)

SEGMENT_LENGTHS = [2**power for power in range(8, 17)]
# The fixed overhead of one step is roughly the cost of arithmetic on this many elements.
ELEMENTS_PER_STEP = 1024


def choose_segment_length(lengths: np.ndarray, states: int) -> int:
    """Return the segment length with the lowest estimated cost, which may leave all sequences unsplit.

    Splitting requires a second pass that computes a matrix per item.
    """

    def estimate_cost(size: int) -> int:
        num_segments = np.ceil(lengths[lengths > size] / size).sum(dtype=int)
        return size * (
            ELEMENTS_PER_STEP * (2 if num_segments else 1) + num_segments * states**2
        )

    return min([int(lengths.max(initial=1)), *SEGMENT_LENGTHS], key=estimate_cost)


def _products(
    symbols: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> np.ndarray:
    """Compute each segment's transfer matrix, up to a scaling factor.

    Entry (i, j) is the total weight of all paths from state i at the first item to state j at the last.
    """
    products = np.eye(len(transitions))[:, :, None] * emissions[symbols[offsets]].T
    for step in range(1, sizes.max(initial=0)):
        updated = transitions.T @ products
        updated *= emissions.take(symbols.take(offsets + step, mode="clip"), axis=0).T
        np.divide(updated, updated.sum(axis=(0, 1)), out=products, where=step < sizes)
    return products.transpose(2, 0, 1)


class Trellis:
    """Runs the forward pass over concatenated symbol sequences of the given lengths.

    `start[i]`, `transitions[i, j]` and `emissions[symbol, i]` are positive weights and need not be normalized.
    Items are stored in time-major order, longest segment first, so one matrix product advances all segments.
    `piece_length` is the segment length. It only affects performance and is derived from `lengths` by default.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        start: np.ndarray,
        transitions: np.ndarray,
        emissions: np.ndarray,
        piece_length: int | None = None,
    ):
        self._lengths = lengths
        self._transitions = transitions
        piece_length = piece_length or choose_segment_length(lengths, len(start))
        segment_counts = -(-lengths // piece_length)
        sequence_ids = lengths_to_segment_ids(segment_counts)
        local_offsets = (
            np.arange(len(sequence_ids))
            - lengths_to_offsets(segment_counts)[sequence_ids]
        ) * piece_length
        sizes = (lengths[sequence_ids] - local_offsets).clip(max=piece_length)
        offsets = lengths_to_offsets(sizes)
        split_ids = np.flatnonzero(segment_counts[sequence_ids] > 1)
        self._products = dict(
            zip(
                split_ids.tolist(),
                _products(
                    symbols,
                    offsets[split_ids],
                    sizes[split_ids],
                    transitions,
                    emissions,
                ),
            )
        )
        self._continuing = np.flatnonzero(local_offsets).tolist()

        bounds = lengths_to_offsets(len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
        self._by_size = np.argsort(-sizes, kind="stable")
        segment_ids = lengths_to_segment_ids(sizes)
        self._places = (
            bounds[np.arange(len(symbols)) - offsets[segment_ids]]
            + np.argsort(self._by_size)[segment_ids]
        )
        self._bounds = bounds.tolist()

        packed_symbols = np.empty(len(symbols), np.intp)
        packed_symbols[self._places] = symbols
        self._emitted = emissions.take(packed_symbols, axis=0)
        self._alpha = np.empty_like(self._emitted)
        self._totals = np.empty((len(symbols), 1))
        self._alpha_before, initial_weights = self._forward_over_cuts(start)
        self._forward(initial_weights[self._by_size])

    def _forward_over_cuts(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per segment, the forward probabilities of the preceding item (if any) and the initial weights."""
        initial_weights = np.tile(start.astype(float), (len(self._by_size), 1))
        prev_alpha = np.zeros_like(initial_weights)
        for segment in self._continuing:
            end_weights = initial_weights[segment - 1] @ self._products[segment - 1]
            prev_alpha[segment] = end_weights / end_weights.sum()
            initial_weights[segment] = prev_alpha[segment] @ self._transitions
        return prev_alpha, initial_weights

    def _backward_over_cuts(self) -> np.ndarray:
        """Return the scaled backward weights of each segment's last item."""
        betas = np.ones_like(self._alpha_before)
        for segment in reversed(self._continuing):
            unscaled_beta = self._transitions @ (
                self._products[segment] @ betas[segment]
            )
            betas[segment - 1] = unscaled_beta / (
                self._alpha_before[segment] @ unscaled_beta
            )
        return betas

    def _forward(self, initial_weights: np.ndarray) -> None:
        ones = np.ones((len(self._transitions), 1))
        prev_alpha = None
        for low, high in pairwise(self._bounds):
            alpha = self._alpha[low:high]
            if prev_alpha is None:
                alpha[:] = initial_weights
            else:
                prev_alpha[: high - low].dot(self._transitions, alpha)
            alpha *= self._emitted[low:high]
            alpha /= alpha.dot(ones, self._totals[low:high])
            prev_alpha = alpha

    def log10_weights(self) -> np.ndarray:
        """Return log10 of each sequence's total path weight: its log-likelihood if the weights are probabilities."""
        return sum_segments(np.log10(self._totals[self._places, 0]), self._lengths)

    def smooth(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's posterior state probabilities and the expected transition counts.

        The backward pass overwrites the forward pass buffers, so this can be called only once.
        """
        alpha, emissions = self._alpha, self._emitted
        del self._alpha, self._emitted
        emissions /= self._totals
        transitions_t = np.ascontiguousarray(self._transitions.T)
        pair_weights = np.zeros_like(transitions_t)
        betas = self._backward_over_cuts()[self._by_size]
        for step in range(len(self._bounds) - 2, -1, -1):
            low, high = self._bounds[step : step + 2]
            beta = betas[: high - low]
            message = emissions[low:high]
            posterior = alpha[low:high]
            prev_alpha = (
                alpha[self._bounds[step - 1] :]
                if step
                else self._alpha_before[self._by_size]
            )
            posterior *= beta
            message *= beta
            pair_weights += prev_alpha[: high - low].T.dot(message)
            message.dot(transitions_t, beta)
        return (
            alpha.take(self._places, axis=0, out=emissions, mode="clip"),
            pair_weights * self._transitions,
        )
