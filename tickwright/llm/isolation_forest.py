"""Isolation forest: rows that few random splits set apart are anomalies."""

from __future__ import annotations

import numpy as np


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over ``n`` rows isolates one of them."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n - 1)


class IsolationForest:
    """Complete binary trees of random splits, each over a random subsample.

    ``split_column``, ``split_value`` hold a tree per row, children of node k
    at 2k + 1 and 2k + 2; ``depth`` is the path length credited to a leaf.
    """

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 11):
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.levels = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (self.levels + 1) - 1
        self.split_column = np.zeros((trees, nodes), np.int16)
        self.split_value = np.full((trees, nodes), np.inf)
        self.depth = np.zeros((trees, nodes))
        self.expected = float(max(mean_path(sample), 1e-9))
        for tree in range(trees):
            self._grow(tree, 0, 0, rows[rng.choice(len(rows), sample, replace=False)], rng)

    def _grow(self, tree: int, node: int, level: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        spread = np.ptp(rows, axis=0) if len(rows) > 1 else np.zeros(rows.shape[1])
        if level == self.levels or not spread.any():
            # Rows that reach this leaf run down its left edge unchanged.
            while True:
                self.depth[tree, node] = level + float(mean_path(max(len(rows), 1)))
                if 2 * node + 1 >= self.depth.shape[1]:
                    return
                node = 2 * node + 1
        column = rng.choice(np.flatnonzero(spread))
        value = rng.uniform(rows[:, column].min(), rows[:, column].max())
        self.split_column[tree, node], self.split_value[tree, node] = column, value
        left = rows[:, column] <= value
        self._grow(tree, 2 * node + 1, level + 1, rows[left], rng)
        self._grow(tree, 2 * node + 2, level + 1, rows[~left], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1; about 0.5 and less is ordinary."""
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, depth in zip(self.split_column, self.split_value, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (rows[index, column[node]] > value[node])
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / self.expected)
