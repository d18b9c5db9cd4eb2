"""Test conditional random field training, and check inference against brute-force enumeration."""

from itertools import product

import numpy as np
import pytest

from mailtally.llm.fields import UNLABELLED, Field, Forest


def log_scores(crf, forest, features):
    logits = features @ crf.weights
    children = np.flatnonzero(forest.depths)
    labellings = np.array(list(product([0, 1], repeat=len(logits))))
    edge_indices = forest.edge_kinds[children], labellings[:, forest.parents[children]]
    pairwise_scores = crf.potentials[(*edge_indices, labellings[:, children])]
    return labellings, labellings @ logits + pairwise_scores.sum(axis=1)


@pytest.mark.parametrize("seed", range(10))
def test_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parents, depths = [-1], [0]
    for node in range(1, 9):
        parents.append(rng.integers(-1, node))
        depths.append(0 if parents[-1] < 0 else depths[parents[-1]] + 1)
    forest = Forest(np.array(parents), np.array(depths), rng.integers(0, 2, 9))
    crf = Field(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    features = rng.normal(size=(9, 3))
    labellings, scores = log_scores(crf, forest, features)
    expected = np.exp(scores) @ labellings / np.exp(scores).sum()
    assert crf.marginals(forest, features) == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_optimal_labelling_per_chain(seed):
    rng = np.random.default_rng(seed)
    chains = Forest(
        np.arange(10) - 1, np.array([0, 0, 1, 2, 3, 4, 5, 0, 1, 2]), np.zeros(10, int)
    )
    crf = Field(rng.normal(size=3), rng.normal(size=(1, 2, 2)))
    features = rng.normal(size=(10, 3))
    labellings, scores = log_scores(crf, chains, features)
    decoded = crf.viterbi(features, np.array([0, 1, 1, 7, 10]))
    assert decoded.tolist() == labellings[scores.argmax()].tolist()


def test_training_on_partial_labels_learns_feature_and_transition_weights():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(4_000) < 0.1) % 2
    features = np.column_stack(
        [2 * labels - 1 + rng.normal(size=4_000), rng.normal(size=4_000)]
    )
    chains = Forest(np.arange(4_000) - 1, np.arange(4_000) % 20, np.zeros(4_000, int))
    is_masked = rng.random(4_000) < 0.5
    initial_crf = Field(np.zeros(2), np.zeros((1, 2, 2)))
    crf = initial_crf.fitted(
        chains, features, np.where(is_masked, UNLABELLED, labels), firmness=1.0
    )
    decoded = crf.viterbi(features, np.arange(0, 4_001, 20))
    baseline = features[:, 0] > 0
    assert (decoded == labels)[is_masked].mean() > (baseline == labels)[
        is_masked
    ].mean() + 0.05
    assert abs(crf.weights[1]) < 0.2 < 1.5 < crf.weights[0]
