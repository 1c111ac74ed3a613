"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Callable, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shiftproof.llm.words import get_bytes_and_offsets

# Two parallel arrays: transitions encoded as `node * 256 + byte`, where transition n leads to node
# n + 1, and the id of the piece that each transition completes (-1 if none).
Trie = tuple[np.ndarray, np.ndarray]


def build_trie(pieces: Sequence[bytes]) -> Trie:
    """Build a trie from `pieces`, which must be non-empty and include every single byte."""
    transitions: dict[int, int] = {}
    final_transitions = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        final_transitions.append(node - 1)
    piece_ids = np.full(len(transitions), -1, np.int32)
    piece_ids[final_transitions] = np.arange(len(pieces))
    return np.fromiter(transitions, np.int64), piece_ids


class Lattice:
    """Segmentation lattice for a batch of words. Each piece match is an edge between byte offsets.

    Every segmentation passes through any offset that no piece spans. These offsets split a word
    into independent segments (`_stretches`) whose probabilities multiply. Computation is vectorised
    across segments and advances one offset at a time.
    """

    def __init__(self, trie: Trie, words: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, ends, piece_ids = _find_edges(trie, data, offsets[1:][byte_to_word])

        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) <= np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        edge_segments = np.cumsum(is_boundary)[starts] - 1

        # Batch edges by end offset within their segment and by length: such edges share no nodes.
        batch_keys = (ends - boundaries[edge_segments]) << 32 | (ends - starts)
        order = np.argsort(batch_keys, kind="stable")
        self._turns = np.append(
            np.flatnonzero(np.diff(batch_keys[order], prepend=-1)), len(order)
        )
        self._pieces = piece_ids[order]
        self._stretches = edge_segments[order]
        # Offset node ids by the segment id so that each segment has its own first and last node.
        self._sources = (starts + edge_segments)[order]
        self._targets = (ends + edge_segments)[order]
        segment_ids = np.arange(len(boundaries) - 1)
        self._first_nodes = boundaries[:-1] + segment_ids
        self._last_nodes = boundaries[1:] + segment_ids
        self._node_count = len(data) + len(segment_ids)
        self._word_of_stretch = byte_to_word[boundaries[:-1]]
        self._word_count = len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log likelihood per word and language, marginalised over all segmentations."""
        forward = self._forward(
            lambda edges: log_probabilities[self._pieces[edges]],
            log_probabilities.shape[1:],
        )
        totals = np.zeros((self._word_count, log_probabilities.shape[1]))
        np.add.at(totals, self._word_of_stretch, forward[self._last_nodes])
        return totals

    def add_expected_uses(
        self,
        expected_counts: np.ndarray,
        log_probabilities: np.ndarray,
        language_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Accumulate expected piece counts per language in place, weighted by `word_counts`."""
        word_ids = self._word_of_stretch[self._stretches]
        indices = self._pieces, language_ids[word_ids]
        scores = log_probabilities[indices]
        forward = self._forward(scores.__getitem__)
        backward = self._backward(scores)
        log_joint = forward[self._sources] + scores + backward[self._targets]
        posteriors = np.exp(log_joint - forward[self._last_nodes][self._stretches])
        np.add.at(expected_counts, indices, posteriors * word_counts[word_ids])

    def _forward(
        self, score_fn: Callable[[slice], np.ndarray], shape: tuple = ()
    ) -> np.ndarray:
        log_alpha = np.full((self._node_count, *shape), -np.inf)
        log_alpha[self._first_nodes] = 0
        for start, end in pairwise(self._turns):
            edges = slice(start, end)
            targets = self._targets[edges]
            log_alpha[targets] = np.logaddexp(
                log_alpha[targets], log_alpha[self._sources[edges]] + score_fn(edges)
            )
        return log_alpha

    def _backward(self, scores: np.ndarray) -> np.ndarray:
        log_beta = np.full(self._node_count, -np.inf)
        log_beta[self._last_nodes] = 0
        for end, start in pairwise(self._turns[::-1]):
            edges = slice(start, end)
            sources = self._sources[edges]
            log_beta[sources] = np.logaddexp(
                log_beta[sources], log_beta[self._targets[edges]] + scores[edges]
            )
        return log_beta


def _find_edges(
    trie: Trie, data: np.ndarray, word_ends: np.ndarray
) -> list[np.ndarray]:
    """Return edge starts, ends and piece ids by traversing the trie from all offsets at once."""
    transitions = pd.Index(trie[0])
    piece_ids = trie[1]
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    edges = []
    for length in count(1):
        transition_ids = transitions.get_indexer(
            nodes * 256 + data[starts + length - 1]
        )
        starts = starts[transition_ids >= 0]
        transition_ids = transition_ids[transition_ids >= 0]
        is_terminal = piece_ids[transition_ids] >= 0
        edges.append(
            (
                starts[is_terminal],
                starts[is_terminal] + length,
                piece_ids[transition_ids[is_terminal]],
            )
        )
        has_next_byte = starts + length < word_ends[starts]
        starts = starts[has_next_byte]
        nodes = transition_ids[has_next_byte] + 1
        if not len(starts):
            return [np.concatenate(arrays) for arrays in zip(*edges)]
