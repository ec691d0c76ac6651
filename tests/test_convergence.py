"""Test training convergence against optima found by Newton's method over all possible labellings."""

import itertools
from collections import Counter

import numpy as np
import pytest

from litlode.models.quasi_newton import QuasiNewtonSettings, minimize, search_direction
from tests.brute_force.chains import counts, parameters
from tests.compare import rows_of
from tests.odd_tables import write_tables

CHAINS = [
    ("Zinc binds", "CO"),
    ("zinc binds renin", "COP"),
    ("renin", "P"),
    ("It binds zinc", "OOC"),
    ("renin", "O"),
]


def brute_force_loss(keys, weights):
    """Compute the L2-regularised loss, gradient and Hessian on `CHAINS` by enumerating every labelling."""
    loss = weights @ weights / 2
    gradient = weights.copy()
    hessian = np.eye(len(keys))
    for sentence, gold_labels in CHAINS:
        labellings = list(itertools.product("COP", repeat=len(gold_labels)))
        feature_counts = [
            Counter(parameters(sentence.split(), labelling)) for labelling in labellings
        ]
        features = np.array(
            [[counts[key] for key in keys] for counts in feature_counts]
        )
        probs = np.exp(features @ weights) / np.exp(features @ weights).sum()
        centred = features - probs @ features
        gold_index = labellings.index(tuple(gold_labels))
        loss = loss - np.log(probs[gold_index])
        gradient = gradient - centred[gold_index]
        hessian += centred.T * probs @ centred
    return loss, gradient, hessian


def test_search_direction_matches_dense_bfgs_update():
    rng = np.random.default_rng(0)
    steps = rng.normal(size=(3, 8))
    gradient = rng.normal(size=8)
    grad_deltas = steps * rng.uniform(1, 9, 8)
    inverse_hessian = (
        np.eye(8) * (steps[-1] @ grad_deltas[-1]) / (grad_deltas[-1] @ grad_deltas[-1])
    )
    for step, grad_delta in zip(steps, grad_deltas):
        projection = np.eye(8) - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
    basis = np.vstack([*itertools.chain(*zip(steps, grad_deltas)), gradient])
    assert search_direction(basis @ basis.T) @ basis == pytest.approx(
        -inverse_hessian @ gradient
    )


def test_line_search_recovers_from_overshoot(spark):
    def quadratic_objective(weights_df):
        exprs = (
            "array(1e6 * (weight[0] - 1e-3)) AS gradient",
            "5e5 * pow(weight[0] - 1e-3, 2) AS loss",
        )
        return weights_df.selectExpr("parameter", "array(0D) AS curvature", *exprs)

    result = minimize(
        quadratic_objective,
        spark.sql("SELECT 'only' AS parameter, array(0D) AS weight"),
        QuasiNewtonSettings(tolerance=0),
    )
    assert (
        result.parameters.first().weight == pytest.approx([1e3 / (1e6 + 1)], rel=1e-6)
        and 3 < result.passes < 10
    )
