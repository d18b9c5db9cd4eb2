"""Tree-structured and linear-chain conditional random fields (CRFs) with labels 0 and 1."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from mailtally.llm.arrays import sigmoid
from mailtally.llm.descent import minimise

UNLABELLED = -1

# Log odds used to clamp a node to its observed label.
_CLAMP_LOG_ODDS = 1e3


@dataclass(frozen=True)
class Forest:
    """Trees stored in flat arrays. A root has depth 0, and its entry in ``parents`` is ignored.

    ``edge_kinds`` selects the potential table for the edge between each node and its parent.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def any_above(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags


@dataclass(frozen=True)
class Field:
    """A binary CRF whose ``weights`` map a node's features to its log odds of label 1.

    ``potentials[kind, a, b]`` is the log potential of a parent labelled a with a child labelled b.
    """

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the exact marginal probability of label 1 at each node."""
        return _sum_product(forest, features @ self.weights, self.potentials)[0]

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely labels of chains delimited by ``offsets``. Ties go to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.potentials[0].tolist()
        logits = (features @ self.weights).tolist()
        labels = [False] * len(logits)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = logits[start]
            backpointers = []
            for logit in logits[start + 1 : end]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_0 + trans_00, score_1 + trans_10),
                    max(score_0 + trans_01, score_1 + trans_11) + logit,
                )
            labels[end - 1] = score_1 >= score_0
            for index in range(end - 2, start - 1, -1):
                labels[index] = backpointers[index - start][labels[index + 1]]
        return np.array(labels, bool)

    def fitted(
        self, forest: Forest, features: np.ndarray, labels: np.ndarray, firmness: float
    ) -> "Field":
        """Return a CRF fitted by MAP estimation, marginalising over ``UNLABELLED`` nodes.

        The current parameters are the mean of a Gaussian prior with precision ``firmness``, so
        they determine whatever the training data leaves unconstrained.
        """
        if not len(labels):
            return self
        clamps = np.where(
            labels == UNLABELLED,
            0.0,
            np.where(labels == 1, _CLAMP_LOG_ODDS, -_CLAMP_LOG_ODDS),
        )
        prior = np.concatenate([self.weights, self.potentials.ravel()])

        def unpack(params: np.ndarray) -> Field:
            weights, potentials = np.split(params, [len(self.weights)])
            return Field(weights, potentials.reshape(self.potentials.shape))

        def gradient(params: np.ndarray) -> np.ndarray:
            crf = unpack(params)
            logits = features @ crf.weights
            nodes, edges = _sum_product(forest, logits, crf.potentials)
            clamped_nodes, clamped_edges = _sum_product(
                forest, logits + clamps, crf.potentials
            )
            nll_grad = np.r_[
                (nodes - clamped_nodes) @ features, (edges - clamped_edges).ravel()
            ]
            return nll_grad + firmness * (params - prior)

        return unpack(minimise(gradient, prior, steps=60, rate=0.15))


def _sum_product(
    forest: Forest, logits: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return node marginals and the expected count of each label pair per edge kind.

    Messages are log odds, passed up from the leaves to the roots and then back down.
    """
    beliefs, upward = logits.copy(), []
    for nodes in reversed(forest.levels):
        table = potentials[forest.edge_kinds[nodes]]
        table[:, :, 1] += beliefs[nodes, None]
        by_parent = np.logaddexp(table[:, :, 0], table[:, :, 1])
        upward.append((table, by_parent[:, 1] - by_parent[:, 0]))
        np.add.at(beliefs, forest.parents[nodes], upward[-1][1])

    pair_counts = np.zeros(potentials.shape)
    for nodes, (table, message) in zip(forest.levels, reversed(upward)):
        table[:, 1, :] += (beliefs[forest.parents[nodes]] - message)[:, None]
        by_child = np.logaddexp(table[:, 0, :], table[:, 1, :])
        beliefs[nodes] = by_child[:, 1] - by_child[:, 0]
        joint = np.exp(
            table - np.logaddexp(by_child[:, 0], by_child[:, 1])[:, None, None]
        )
        kind_mask = forest.edge_kinds[nodes] == np.arange(len(potentials))[:, None]
        pair_counts += np.tensordot(kind_mask, joint, axes=1)
    return sigmoid(beliefs), pair_counts
