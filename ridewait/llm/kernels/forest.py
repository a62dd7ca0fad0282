"""Union-find for reducing the edges found in a task to at most one parent edge per node."""

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets over the ``nodes`` of a task's rows. Multiple rows may reference the same node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Return the root index of each row. Connected rows share a root."""
        return self._roots[self._of_row[rows]]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of rows ``left[i]`` and ``right[i]``."""
        while (is_disjoint := self.roots(left) != self.roots(right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            left_roots = self.roots(left)
            right_roots = self.roots(right)
            np.minimum.at(
                self._roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def smallest(self) -> np.ndarray:
        """Return the smallest node in each row's set."""
        return self._nodes[self._roots[self._of_row]]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root ``node`` to its ``parent``, the smallest node in its set."""
        children = np.flatnonzero(self._roots != np.arange(len(self._nodes)))
        parents = self._roots[children]
        return pa.record_batch(
            {"node": self._nodes[children], "parent": self._nodes[parents]}
        )
