"""Subword segmentation lattices with forward-backward inference (Kudo, 2018)."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from starloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    mark_run_starts,
)

# Maps a slice of lattice edges to log-probabilities: one row per edge, one column per model.
EdgeWeights = Callable[[slice], np.ndarray]


class PieceTrie:
    """Trie of reversed byte pieces, used to find all pieces that end at a given position.

    Every single byte is also a piece, so any word can be segmented. Node 0 is the dead state.
    """

    ROOT = 1

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        transitions: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = self.ROOT
            for byte in reversed(piece):
                node = transitions.setdefault((node, byte), len(transitions) + 2)
            terminal_nodes.append(node)
        self.piece_at = np.full(len(transitions) + 2, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(self.pieces))

        # Each node has a dense child table covering its lowest to highest transition byte.
        parents, byte_values = np.array(list(transitions)).T
        self._lowest, highest = np.full(len(self.piece_at), 256), np.zeros(
            len(self.piece_at), int
        )
        np.minimum.at(self._lowest, parents, byte_values)
        np.maximum.at(highest, parents, byte_values)
        self._width = np.maximum(highest - self._lowest + 1, 0)
        self._table = lengths_to_offsets(self._width) + 1
        self._children = np.zeros(self._table[-1], np.int32)
        self._children[self._table[parents] + byte_values - self._lowest[parents]] = (
            list(transitions.values())
        )

    def follow(self, nodes: np.ndarray, byte_values: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        slot = byte_values - self._lowest[nodes]
        in_range = (slot >= 0) & (slot < self._width[nodes])
        return self._children[(self._table[nodes] + slot) * in_range]


class Lattice:
    """Segmentation lattice for a batch of words: a node per byte boundary, an edge per piece match.

    Edges are sorted by end position within their word. Each step of a forward or backward pass
    processes the edges that share an end position, vectorised across all words.
    """

    def __init__(self, words: Sequence[bytes], trie: PieceTrie):
        byte_values = np.frombuffer(b"".join(words), np.uint8)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        word_ids = offsets_to_parent_indices(offsets)
        pos_in_word = np.arange(len(byte_values)) - offsets[word_ids]
        byte_indices = np.argsort(pos_in_word, kind="stable")
        word_ids = word_ids[byte_indices]
        pos_in_word = pos_in_word[byte_indices]

        ends, lengths, self.piece = self._edges(
            byte_values, byte_indices, pos_in_word, trie
        )
        self.word = word_ids[ends]
        self._target = byte_indices[ends] + self.word + 1
        self._origin = self._target - lengths
        self._finish = offsets[1:] + np.arange(len(words))
        self._node_count = len(byte_values) + len(words)
        self._first_into_node = mark_run_starts(ends)
        step_offsets = [
            *np.flatnonzero(mark_run_starts(pos_in_word[ends])).tolist(),
            len(ends),
        ]
        self._steps = [slice(*bounds) for bounds in pairwise(step_offsets)]

    @staticmethod
    def _edges(
        byte_values: np.ndarray,
        byte_indices: np.ndarray,
        pos_in_word: np.ndarray,
        trie: PieceTrie,
    ) -> list[np.ndarray]:
        """Return each match's last byte (as an index into `byte_indices`), length and piece id."""
        ends = np.arange(len(byte_indices))
        nodes = np.full(len(byte_indices), trie.ROOT)
        matches = []
        while len(ends) or not matches:
            length = len(matches) + 1
            nodes = trie.follow(nodes, byte_values[byte_indices[ends] - (length - 1)])
            piece_ids = trie.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    ends[terminal],
                    np.full(len(terminal), length, np.int32),
                    piece_ids[terminal],
                )
            )
            active = np.flatnonzero((nodes > 0) & (pos_in_word[ends] >= length))
            ends, nodes = ends[active], nodes[active]
        columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def _forward(self, weights: EdgeWeights, n_models: int) -> np.ndarray:
        """Run the forward pass, returning the total log-probability of all paths into each node."""
        log_alpha = np.zeros((self._node_count, n_models))
        for edges in self._steps:
            group_starts = self._first_into_node[edges].nonzero()[0]
            path_scores = log_alpha.take(self._origin[edges], axis=0) + weights(edges)
            log_alpha[self._target[edges][group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations.

        `log_probabilities` has one row per piece and one column per model.
        """
        n_models = log_probabilities.shape[1]
        log_alpha = self._forward(
            lambda edges: log_probabilities.take(self.piece[edges], 0), n_models
        )
        return log_alpha[self._finish]

    def expected_uses(
        self, edge_log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each edge, weighting words by `word_counts`."""
        log_alpha = self._forward(lambda edges: edge_log_probabilities[edges, None], 1)[
            :, 0
        ]
        edge_counts = np.exp(
            log_alpha[self._origin] + edge_log_probabilities - log_alpha[self._target]
        )
        node_counts = np.zeros(self._node_count)
        node_counts[self._finish] = word_counts
        for edges in reversed(self._steps):
            edge_counts[edges] *= node_counts[self._target[edges]]
            node_counts[self._origin[edges]] += edge_counts[edges]
        return edge_counts
