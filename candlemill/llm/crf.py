"""Batched inference for a linear-chain conditional random field (CRF).

``emissions[token, label]`` scores a label at a token, and ``transitions[prev, curr]`` scores a pair
of consecutive labels. All sequences are concatenated along the token axis.
"""

from collections.abc import Iterator

import numpy as np

from candlemill.llm.batches import lengths_to_offsets, parent_indices, concat_ranges


class PackedSequences:
    """Variable-length sequences, packed so that each time step is vectorized across the batch.

    Sequences are sorted by descending length and stored in time-major order, so the active ones
    always come first and no padding is needed.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._steps = lengths_to_offsets(batch_sizes).tolist()
        self._tokens = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + parent_indices(batch_sizes)

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path through its sequence."""
        scores = np.ascontiguousarray(emissions.take(self._tokens, axis=0).T)
        for prev, curr in self._neighbours():
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        labels = scores.argmax(axis=0)
        for prev, curr in reversed(list(self._neighbours())):
            labels[prev] = (scores[:, prev] + transitions[:, labels[curr]]).argmax(
                axis=0
            )
        return self._in_token_order(labels)

    def marginals(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        unary = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        pairwise = np.exp(transitions)
        unary = unary[self._tokens]
        forward = _normalize_rows(unary)
        backward = np.ones_like(unary)
        expected_counts = np.zeros_like(pairwise)
        for prev, curr in self._neighbours():
            forward[curr] = _normalize_rows(forward[prev] @ pairwise * unary[curr])
        for prev, curr in reversed(list(self._neighbours())):
            message = _normalize_rows(unary[curr] * backward[curr])
            backward[prev] = message @ pairwise.T
            normalizer = (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
            expected_counts += (forward[prev] / normalizer).T @ message * pairwise
        return (
            self._in_token_order(_normalize_rows(forward * backward)),
            expected_counts,
        )

    def _neighbours(self) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        for prev_start, start, end in zip(
            self._steps, self._steps[1:], self._steps[2:]
        ):
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def _in_token_order(self, values: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(values)
        unpacked[self._tokens] = values
        return unpacked


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
