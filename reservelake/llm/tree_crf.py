"""A tree-structured conditional random field with batched exact inference.

Each node has a table of log potentials, indexed by its parent's state and its own. The table is the
sum of the learned weight tables of the node's features. Roots have a virtual parent in state 0.

A table's row totals are the node's evidence about its parent's state. This evidence is scaled by a
per-node weight in [0, 1] (``voices``), so that many similar children can't dominate the result.
"""

from collections.abc import Mapping, Sequence

import numpy as np


class Forest:
    """A batch of trees with per-node features. Roots have depth 0 and parent index -1."""

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        voices: np.ndarray,
        features: Sequence[tuple[str, ...]],
        vocab: Mapping[str, int],
    ):
        self.parents = parents
        self.muted = 1 - voices[:, None, None]
        self.levels = np.split(np.argsort(depths), np.cumsum(np.bincount(depths))[:-1])
        # Most nodes share a feature set with many others, so sum the tables once per distinct set.
        set_ids: dict[tuple[str, ...], int] = {}
        self.look_of_node = np.array(
            [set_ids.setdefault(names, len(set_ids)) for names in features]
        )
        index_pairs = [
            (idx, vocab[name])
            for names, idx in set_ids.items()
            for name in names
            if name in vocab
        ]
        self.looks, self.features = np.array(index_pairs, np.intp).reshape(-1, 2).T
        self.look_count = len(set_ids)

    def log_potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-potential table of each node."""
        sums, row_totals = self._feature_sums(weights)
        return sums[self.look_of_node] - self.muted * row_totals[self.look_of_node]

    def edge_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each node's joint distribution over its parent's state and its own.

        An upward sum-product pass computes each node's distribution conditioned on its parent's
        state, level by level. A downward pass then multiplies these by the parent marginals.
        """
        tables = self.log_potentials(weights)
        # The extra last row is the virtual parent of all roots.
        child_messages = np.zeros((len(tables) + 1, weights.shape[1]))
        for level in reversed(self.levels):
            scores = tables[level] + child_messages[level, None, :]
            max_scores = scores.max(axis=2, keepdims=True)
            exp_scores = np.exp(scores - max_scores)
            totals = exp_scores.sum(axis=2, keepdims=True)
            tables[level] = exp_scores / totals
            np.add.at(
                child_messages,
                self.parents[level],
                (max_scores + np.log(totals))[:, :, 0],
            )
        marginals = np.zeros_like(child_messages)
        marginals[-1, 0] = 1
        for level in self.levels:
            tables[level] *= marginals[self.parents[level], :, None]
            marginals[level] = tables[level].sum(axis=1)
        return tables

    def fit(
        self, states: np.ndarray, shape: tuple, steps: int, decay: float
    ) -> np.ndarray:
        """Fit weights that maximize the log-likelihood of ``states`` with L2 penalty ``decay``.

        Uses resilient propagation (Rprop): each weight has its own step size, which grows while its
        gradient keeps the same sign and shrinks when the sign flips.
        """
        observed = np.zeros((len(states), *shape[1:]))
        observed[np.arange(len(states)), np.append(states, 0)[self.parents], states] = 1
        weights = np.zeros(shape)
        step_sizes = np.full(shape, 0.1)
        prev_signs = np.zeros(shape)
        for _ in range(steps):
            errors = observed - self.edge_marginals(weights)
            row_probs = np.exp(np.subtract(*self._feature_sums(weights)))[
                self.look_of_node
            ]
            errors -= self.muted * errors.sum(axis=2, keepdims=True) * row_probs
            errors_by_set = _sum_by_group(errors, self.look_of_node, self.look_count)
            gradient = (
                _sum_by_group(errors_by_set[self.looks], self.features, shape[0])
                - 2 * decay * weights
            )
            agreement = np.sign(gradient) * prev_signs
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            prev_signs = np.where(agreement < 0, 0, np.sign(gradient))
            weights += step_sizes * prev_signs
        return weights

    def _feature_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = _sum_by_group(weights[self.features], self.looks, self.look_count)
        return sums, np.logaddexp.reduce(sums, axis=2, keepdims=True)


def _sum_by_group(
    tables: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    cells = tables.reshape(len(tables), np.prod(tables.shape[1:])).T
    sums = np.stack(
        [np.bincount(group_ids, cell, num_groups) for cell in cells], axis=1
    )
    return sums.reshape(num_groups, *tables.shape[1:]).astype(float)
