"""Hash-consed segment trees over count vectors, storing each distinct subtree only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Sentinel count for the leaves that pad a tree to a power of two.
PADDING = -1


def _intern(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode keys with a hash table, returning the unique keys and each key's index."""
    encoded = pa.array(keys.ravel()).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary.to_numpy(), indices.reshape(keys.shape)


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


class SegmentForest:
    """One segment tree per row of a count matrix.

    Leaves are keyed by their count and internal nodes by their two children, so identical segments
    share a node, both within and across trees. ``leaves`` holds the distinct counts, and ``roots``
    holds the root node id of each row.
    """

    def __init__(self, counts: np.ndarray) -> None:
        length = counts.shape[1]
        pad_width = (1 << max(length - 1, 0).bit_length()) - length
        padded = np.pad(counts, [(0, 0), (0, pad_width)], constant_values=PADDING)
        self.leaves, node_ids = _intern(padded)
        self._children: list[np.ndarray] = []
        while node_ids.shape[1] > 1:
            unique_pairs, node_ids = _intern(
                _pack_pairs(node_ids[:, ::2], node_ids[:, 1::2])
            )
            self._children.append(np.column_stack(_unpack_pairs(unique_pairs)))
        self.roots = node_ids[:, 0]

    @property
    def nodes(self) -> int:
        """The total number of distinct nodes across all trees."""
        return len(self.leaves) + sum(map(len, self._children))

    def distance(self, first: int, second: int, weights: np.ndarray) -> int:
        """Return the L1 distance between two rows, taking leaf values from ``weights[row, leaf]``.

        Both trees are traversed together, level by level. Distances are memoized per level, so each
        distinct pair of nodes is evaluated only once.
        """

        def compute_distances(
            height: int, nodes_a: np.ndarray, nodes_b: np.ndarray
        ) -> np.ndarray:
            pairs, inverse = _intern(_pack_pairs(nodes_a, nodes_b))
            nodes_a, nodes_b = _unpack_pairs(pairs)
            if not height:
                return np.abs(weights[first, nodes_a] - weights[second, nodes_b])[
                    inverse
                ]
            children = self._children[height - 1]
            return compute_distances(
                height - 1, children[nodes_a], children[nodes_b]
            ).sum(axis=1)[inverse]

        return int(
            compute_distances(
                len(self._children), self.roots[[first]], self.roots[[second]]
            )[0]
        )
