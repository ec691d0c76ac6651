"""Limited-memory BFGS for a convex loss plus a ridge penalty, over a DataFrame of parameters of any size.

Weights, gradients and the step history stay distributed. A search direction is a linear combination of those vectors,
and the two-loop recursion needs only their inner products, so only that small matrix is collected to the driver
(Chen, Wang and Zhou, 2014). Each weight is scaled by the loss's curvature along it (diagonal preconditioning), so
rare and frequent parameters converge at similar rates.

The penalty makes the loss strongly convex, so the optimality gap is at most `|gradient|^2 / (2 * ridge)`.
Training stops once that bound is small enough, which certifies convergence instead of inferring it from slow progress.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litlode.functions.arrays import to_list_array, to_matrix
from litlode.operators.sums import sum_arrays
from litlode.storage.scratch import checkpoint, materialized

# Maps (parameter, weight) rows to (parameter, gradient, curvature, loss) rows. `weight`, `gradient` and `curvature` are
# equal-length arrays; `curvature` need only approximate the second derivative, and the total loss is the column's sum.
Objective = Callable[[DataFrame], DataFrame]

_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-12
_STEP_SCHEMA = "parameter string, weight array<double>, step array<double>, old_gradient array<double>, history array<double>"
_STATE_SCHEMA = (
    "parameter string, weight array<double>, gradient array<double>, scale array<double>, history array<double>,"
    " sums array<double>"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuasiNewtonSettings:
    """The penalty is `ridge / 2` times the squared weights. `tolerance` is the maximum relative optimality gap."""

    ridge: float = 1.0
    tolerance: float = 0.01
    memory: int = 20

    def __post_init__(self):
        if self.ridge <= 0 or self.tolerance < 0 or self.memory < 1:
            raise ValueError(
                f"ridge and memory must be positive, and tolerance not negative: {self}"
            )


class OptimizationResult(NamedTuple):
    """`parameters` holds the final (parameter, weight, gradient). The minimum loss is at least `loss - most_excess`."""

    parameters: DataFrame
    loss: float
    most_excess: float
    passes: int
    stop_reason: str


class _OptimizerState(NamedTuple):
    """The state at one iterate. Each row's `history` holds correction pairs (step, gradient change), oldest first.

    `products` holds the scaled inner products of those vectors and the gradient (last). `release` frees the state.
    """

    state: DataFrame
    loss: float
    squared_gradient: float
    products: np.ndarray
    release: Callable[[], None]


def _scaled_basis(
    history: np.ndarray, gradient: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Return basis[parameter, vector, element] in preconditioned coordinates, where a weight's unit is its `scale`."""
    basis = (
        np.hstack([history, gradient]).reshape(len(gradient), -1, gradient.shape[1])
        * scale[:, None]
    )
    basis[:, :-1:2] /= np.square(scale[:, None])
    return basis


def search_direction(inner_products: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion and return the quasi-Newton direction as coefficients of the basis vectors."""
    direction = np.append(np.zeros(len(inner_products) - 1), -1.0)
    step_indexes = [
        i for i in range(0, len(inner_products) - 1, 2) if inner_products[i, i + 1] > 0
    ]
    alphas = {}
    for i in reversed(step_indexes):
        alphas[i] = direction @ inner_products[i] / inner_products[i, i + 1]
        direction[i + 1] -= alphas[i]
    for i in step_indexes[-1:]:
        direction *= inner_products[i, i + 1] / inner_products[i + 1, i + 1]
    for i in step_indexes:
        direction[i] += (
            alphas[i] - direction @ inner_products[i + 1] / inner_products[i, i + 1]
        )
    return direction


def _apply_step(state: DataFrame, coefficients: np.ndarray) -> DataFrame:
    def update_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            history, gradient, scale = (
                to_matrix(batch[name]) for name in ("history", "gradient", "scale")
            )
            step = coefficients @ _scaled_basis(history, gradient, scale) * scale
            updated_columns = {
                "weight": to_list_array(to_matrix(batch["weight"]) + step),
                "step": to_list_array(step),
            }
            passthrough_columns = {
                "old_gradient": batch["gradient"],
                "history": batch["history"],
            }
            yield pa.record_batch(
                {
                    "parameter": batch["parameter"],
                    **updated_columns,
                    **passthrough_columns,
                }
            )

    return state.drop("sums").mapInArrow(update_weights, _STEP_SCHEMA)


def _evaluate(
    step_df: DataFrame, objective: Objective, ridge: float, pairs: int
) -> _OptimizerState:
    """Evaluate the objective once. The new state keeps the latest `pairs` correction pairs, including this step's."""

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            weight = to_matrix(batch["weight"])
            step = to_matrix(batch["step"])
            gradient = to_matrix(batch["gradient"]) + ridge * weight
            # Far from the optimum the loss can be steep but nearly linear, so add |gradient| to the curvature.
            scale = 1 / np.sqrt(
                to_matrix(batch["curvature"]) + np.abs(gradient) + ridge
            )
            history = np.hstack(
                [
                    to_matrix(batch["history"]),
                    step,
                    gradient - to_matrix(batch["old_gradient"]),
                ]
            )
            history = history[:, history.shape[1] - 2 * pairs * step.shape[1] :]
            basis = _scaled_basis(history, gradient, scale)
            loss = batch["loss"].to_numpy().sum() + ridge / 2 * np.square(weight).sum()
            sums = np.append(
                [loss, np.square(gradient).sum()],
                np.tensordot(basis, basis, axes=([0, 2], [0, 2])),
            )
            matrices = {
                "weight": weight,
                "gradient": gradient,
                "scale": scale,
                "history": history,
            }
            updated_columns = {
                name: to_list_array(matrix) for name, matrix in matrices.items()
            }
            yield pa.record_batch(
                {
                    "parameter": batch["parameter"],
                    **updated_columns,
                    "sums": [sums] + [None] * (len(batch) - 1),
                }
            )

    evaluated = objective(step_df.select("parameter", "weight")).join(
        step_df.hint("merge"), "parameter"
    )
    num_vectors = 2 * pairs + 1
    exit_stack = contextlib.ExitStack()
    state = exit_stack.enter_context(
        materialized(evaluated.mapInArrow(update_state, _STATE_SCHEMA))
    )
    loss, squared_gradient, *inner_products = sum_arrays(
        state.filter("sums IS NOT NULL"), "sums", 2 + num_vectors**2
    ).tolist()
    return _OptimizerState(
        state,
        loss,
        squared_gradient,
        np.reshape(inner_products, (num_vectors, num_vectors)),
        exit_stack.close,
    )


def minimize(
    objective: Objective,
    initial_weights: DataFrame,
    settings: QuasiNewtonSettings = QuasiNewtonSettings(),
) -> OptimizationResult:
    """Minimise starting from the materialised `initial_weights` (parameter, weight), which must list every parameter.

    There is no iteration limit. The `stop_reason` is 'within_tolerance', or 'precision_exhausted' if rounding error
    masks any further improvement before the bound is met.
    """
    # With no correction pairs yet, the step, old gradient and history are placeholders that only need the right shape.
    initial_df = initial_weights.withColumns(
        dict.fromkeys(("step", "old_gradient", "history"), initial_weights.weight)
    )
    current, num_passes = _evaluate(initial_df, objective, settings.ridge, pairs=0), 1

    def finalize(reason: str) -> OptimizationResult:
        parameters = checkpoint(current.state.select("parameter", "weight", "gradient"))
        current.release()
        return OptimizationResult(
            parameters, current.loss, gap_bound, num_passes, reason
        )

    while (
        gap_bound := current.squared_gradient / (2 * settings.ridge)
    ) > settings.tolerance * (current.loss - gap_bound):
        log.info(
            "pass %d: loss %.6g, at most %.3g above the minimum",
            num_passes,
            current.loss,
            gap_bound,
        )
        direction = search_direction(current.products)
        step_size = 1.0
        slope = direction @ current.products[-1]
        num_pairs = min(len(direction) // 2 + 1, settings.memory)
        while True:
            if -slope * step_size <= _ROUNDING_TOLERANCE * abs(current.loss):
                return finalize("precision_exhausted")
            trial = _evaluate(
                _apply_step(current.state, step_size * direction),
                objective,
                settings.ridge,
                num_pairs,
            )
            num_passes += 1
            if trial.loss <= current.loss + _SUFFICIENT_DECREASE * step_size * slope:
                break
            trial.release()
            # Backtrack by quadratic interpolation, clamped so that the step shrinks neither too little nor too much.
            step_size *= min(
                0.5,
                max(
                    0.1,
                    -slope
                    * step_size
                    / (2 * (trial.loss - current.loss - slope * step_size)),
                ),
            )
        current.release()
        current = trial
    return finalize("within_tolerance")
