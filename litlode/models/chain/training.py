"""Likelihood computation and maximum-likelihood training on labelled chains."""

from __future__ import annotations

import contextlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from litlode.functions.arrays import (
    get_segment_ids,
    get_segment_positions,
    get_segment_offsets,
    to_list_array,
)
from litlode.functions.lattice import Posterior, forward_backward
from litlode.models.chain.blocks import (
    Block,
    Blocks,
    ChainSpec,
    broadcast_weights,
    emission_counts,
    emission_scores,
    build_keyed_batch,
)
from litlode.models.quasi_newton import (
    OptimizationResult,
    QuasiNewtonSettings,
    minimize,
)
from litlode.operators.joins import fits_broadcast
from litlode.storage.scratch import checkpoint

_COUNTS_SCHEMA = "parameter string, observed array<double>, expected array<double>"
_LOSS_SCHEMA = (
    "parameter string, gradient array<double>, curvature array<double>, loss double"
)
# Sentinel parameter name used to aggregate likelihood totals, which are stored under the first label.
_TOTALS_KEY = "loglik:"


@dataclass(frozen=True)
class AdaGrad:
    """Each step adds `rate * g / (delta + sqrt(cumulative sum of g squared))` (Duchi, Hazan and Singer, 2011)."""

    steps: int = 10
    rate: float = 1.0
    delta: float = 0.1

    def step_sql(self, observed: str, expected: str, squared_grad_sum: str) -> str:
        return f"{self.rate}D * ({observed} - {expected}) / ({self.delta}D + sqrt({squared_grad_sum}))"


@dataclass(frozen=True)
class IterativeScaling:
    """Each step adds `rate * log(observed / expected)`, with smoothing (based on Darroch and Ratcliff, 1972).

    Rare and frequent features converge equally fast, so a few passes give a good tagger.
    """

    steps: int = 4
    rate: float = 0.2
    smoothing: float = 0.1

    def step_sql(self, observed: str, expected: str, squared_grad_sum: str) -> str:
        return f"{self.rate}D * ln(({observed} + {self.smoothing}D) / ({expected} + {self.smoothing}D))"


def _encode_gold_labels(
    block: Block, n_labels: int, n_models: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-hot gold labels and their transition counts, shaped like `Posterior.probs` and `Posterior.pairs`."""
    non_initial = np.flatnonzero(get_segment_positions(block.lengths))
    pairs = np.zeros((n_labels, n_labels, n_models))
    np.add.at(
        pairs,
        (
            block.given[non_initial - 1],
            block.given[non_initial],
            get_segment_ids(block.lengths)[non_initial] % n_models,
        ),
        1,
    )
    return (block.given == np.arange(n_labels)[:, None]).astype(float), pairs


def _aggregate_by_parameter(
    block: Block, probs: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Sum arrays shaped like `Posterior.probs` and `Posterior.pairs` into counts[parameter, label]."""
    counts = emission_counts(block.slots, probs, len(block.parameters)).T
    counts[0], counts[1 : 1 + len(probs)] = probs.sum(axis=1), pairs.sum(axis=2)
    return counts


def _parameter_counts(
    block: Block, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return observed and expected counts[parameter, label], and the log partition function summed over the block."""
    posterior = forward_backward(*block.lattice(weights), pairs=True)
    observed = _aggregate_by_parameter(
        block, *_encode_gold_labels(block, weights.shape[1])
    )
    return (
        observed,
        _aggregate_by_parameter(block, posterior.probs, posterior.pairs),
        posterior.log_z.sum(),
    )


def _build_counts_batch(
    parameters: pa.Array, observed: np.ndarray, expected: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "parameter": parameters,
            "observed": to_list_array(observed),
            "expected": to_list_array(expected),
        }
    )


def _label_sum_sql(column: str) -> str:
    """Return a SQL template for `_per_label_array` that sums one label's element of an array column."""
    return f"coalesce(sum({column}[{{label}}]), 0D)"


def _per_label_array(sql: str, spec: ChainSpec) -> Column:
    """Build an array column by evaluating `sql` with each label index substituted for `{label}`."""
    return F.expr(
        f"array({', '.join(sql.format(label=i) for i in range(len(spec.labels)))})"
    )


def _explode_by_label(
    parameters: DataFrame, spec: ChainSpec, *value_cols: str
) -> DataFrame:
    """Explode one row per parameter into one row per (factor, feature, label)."""
    return parameters.withColumn(
        "label", lit(list(spec.labels)).cast("array<string>")
    ).selectExpr(
        "substring_index(parameter, ':', 1) AS factor",
        "substring(parameter, instr(parameter, ':') + 1) AS feature",
        f"inline(arrays_zip(label, {', '.join(value_cols)}))",
    )


def chain_likelihood(
    chains: DataFrame, weights: DataFrame, spec: ChainSpec
) -> DataFrame:
    """Return each weight's `observed` count in the gold labels and its `expected` count under the model.

    Their difference is the gradient of the log-likelihood. An extra row with factor 'loglik' holds the total
    gold sequence score and the summed log partition function, whose difference is the log-likelihood.
    """

    def compute_counts(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        observed, expected, log_z = _parameter_counts(block, block_weights)
        totals = np.zeros((2, len(spec.labels)))
        totals[:, 0] = (observed * block_weights).sum(), log_z
        parameters = pa.concat_arrays(
            [block.parameters, pa.array([_TOTALS_KEY], block.parameters.type)]
        )
        return _build_counts_batch(
            parameters,
            np.vstack([observed, totals[0]]),
            np.vstack([expected, totals[1]]),
        )

    counts = Blocks.of(chains, spec, labelled=True).apply(
        weights, compute_counts, _COUNTS_SCHEMA
    )
    required_parameters = chains.sparkSession.range(1, numPartitions=1).select(
        explode(lit([*spec.shared_parameters, _TOTALS_KEY])).alias("parameter")
    )
    sums = [
        _per_label_array(_label_sum_sql(name), spec).alias(name)
        for name in ("observed", "expected")
    ]
    totals = (
        counts.unionByName(required_parameters, allowMissingColumns=True)
        .groupBy("parameter")
        .agg(*sums)
    )
    is_weight = col("factor") != "loglik"
    rows = _explode_by_label(totals, spec, "observed", "expected").filter(
        is_weight | (col("label") == spec.labels[0])
    )
    return rows.withColumn("label", when(is_weight, col("label")).otherwise(""))


def occurring_labels(chains: DataFrame) -> tuple[str, ...]:
    """Return the sorted distinct labels in the chains. Inference time is quadratic in the number of labels."""
    return tuple(
        sorted(
            row.label
            for row in chains.select(explode("label").alias("label"))
            .distinct()
            .collect()
        )
    )


def fit_chain_model(
    chains: DataFrame | Blocks,
    spec: ChainSpec,
    optimizer: AdaGrad | IterativeScaling | QuasiNewtonSettings = AdaGrad(),
) -> DataFrame:
    """Train one model on all chains in full-batch steps, with a zero-initialized weight per observed feature and label.

    Each step makes one pass over the stored blocks and one shuffle, which sums the counts by parameter and
    merges them with the optimizer state. The state is a DataFrame, so the model need not fit on one machine.
    With `QuasiNewtonSettings`, the number of steps depends on convergence; see `fit_to_convergence`.
    """
    if isinstance(optimizer, QuasiNewtonSettings):
        return fit_to_convergence(chains, spec, optimizer).parameters.drop(
            "observed", "gradient"
        )

    def compute_counts(block: Block, block_weights: np.ndarray) -> pa.RecordBatch:
        observed, expected, _ = _parameter_counts(block, block_weights)
        return _build_counts_batch(block.parameters, observed, expected)

    observed = _label_sum_sql("observed")
    expected = _label_sum_sql("expected")
    squared_grad_sum = f"{_label_sum_sql('squares')} + pow({observed} - {expected}, 2)"
    updated_weight = f"{_label_sum_sql('weight')} + {optimizer.step_sql(observed, expected, squared_grad_sum)}"
    updates = _per_label_array(updated_weight, spec).alias("weight"), _per_label_array(
        squared_grad_sum, spec
    ).alias("squares")

    blocks = Blocks.of(chains, spec, labelled=True).stored()
    state = blocks.rows.sparkSession.sql(
        "SELECT '' AS parameter, array(0D) AS weight, array(0D) AS squares LIMIT 0"
    )
    can_broadcast = True
    for step in range(optimizer.steps if spec.labels else 0):
        weights = broadcast_weights(state) if can_broadcast else state
        counts = blocks.map_with_weights(compute_counts, _COUNTS_SCHEMA, weights)
        state = checkpoint(
            counts.unionByName(state, allowMissingColumns=True)
            .groupBy("parameter")
            .agg(*updates)
        )
        if can_broadcast:
            weights.destroy()
        # The state gains no rows after the first step, so its size only needs checking once.
        if step == 0:
            can_broadcast = fits_broadcast(state.drop("squares"))
    return _explode_by_label(state, spec, "weight")


def _loss_terms(block: Block, weights: np.ndarray) -> pa.RecordBatch:
    """Compute a block's negative log-likelihood, gradient and curvature. The curvature assumes independent tokens."""
    posterior = forward_backward(*block.lattice(weights), pairs=True)
    observed = _aggregate_by_parameter(
        block, *_encode_gold_labels(block, weights.shape[1])
    )
    expected = _aggregate_by_parameter(block, posterior.probs, posterior.pairs)
    variances = posterior.probs * (1 - posterior.probs)
    # Approximate a transition's variance-to-mean ratio by the larger ratio of its two labels.
    variance_ratios = variances.sum(axis=1) / (posterior.probs.sum(axis=1) + 1e-300)
    curvature = _aggregate_by_parameter(
        block,
        variances,
        posterior.pairs
        * np.maximum.outer(variance_ratios, variance_ratios)[:, :, None],
    )
    loss = np.zeros(len(weights))
    loss[0] = posterior.log_z.sum() - (observed * weights).sum()
    derivatives = {
        "gradient": to_list_array(expected - observed),
        "curvature": to_list_array(curvature),
    }
    return pa.record_batch({"parameter": block.parameters, **derivatives, "loss": loss})


def fit_to_convergence(
    chains: DataFrame | Blocks,
    spec: ChainSpec,
    settings: QuasiNewtonSettings = QuasiNewtonSettings(),
) -> OptimizationResult:
    """Minimize the regularized negative log-likelihood with L-BFGS, from zero weights to the tolerance in `settings`.

    The result's `parameters` has rows (factor, feature, label, observed, weight, gradient); empty input gives no rows.
    """

    def count_observed(block: Block) -> pa.RecordBatch:
        counts = _aggregate_by_parameter(
            block, *_encode_gold_labels(block, len(spec.labels))
        )
        return pa.record_batch(
            {"parameter": block.parameters, "observed": to_list_array(counts)}
        )

    def sum_by_parameter(
        df: DataFrame, *array_cols: str, **extra_aggs: Column
    ) -> DataFrame:
        aggs = {
            name: _per_label_array(_label_sum_sql(name), spec).cast("array<double>")
            for name in array_cols
        } | extra_aggs
        return df.groupBy("parameter").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )

    blocks = Blocks.of(chains, spec, labelled=True).stored()
    observed = checkpoint(
        sum_by_parameter(
            blocks.map(count_observed, "parameter string, observed array<double>"),
            "observed",
        )
    )
    can_broadcast = fits_broadcast(observed)
    broadcast_cleanup = contextlib.ExitStack()

    def objective(weights: DataFrame) -> DataFrame:
        broadcast_cleanup.close()
        if can_broadcast:
            weights = broadcast_weights(weights)
            broadcast_cleanup.callback(weights.destroy)
        terms = blocks.map_with_weights(_loss_terms, _LOSS_SCHEMA, weights)
        return sum_by_parameter(terms, "gradient", "curvature", loss=F.sum("loss"))

    with broadcast_cleanup:
        zeros = array_repeat(lit(0.0), len(spec.labels))
        result = minimize(
            objective, observed.select("parameter", zeros.alias("weight")), settings
        )
    rows = _explode_by_label(
        result.parameters.join(observed, "parameter"),
        spec,
        "observed",
        "weight",
        "gradient",
    )
    return result._replace(
        parameters=rows.withColumn("observed", col("observed").cast("bigint"))
    )


def _fit_per_chain_models(
    block: Block, n_labels: int, optimizer: AdaGrad
) -> pa.RecordBatch:
    # Every chain gets its own copy of the parameters it uses; slot 0 is the bias.
    n_parameters = len(block.parameters)
    slots_with_bias = np.vstack([np.zeros_like(block.given), block.slots])
    chain_parameter_ids, slots = np.unique(
        slots_with_bias + get_segment_ids(block.lengths) * n_parameters,
        return_inverse=True,
    )
    slots = slots.reshape(slots_with_bias.shape)
    gold_probs, gold_pairs = _encode_gold_labels(
        block, n_labels, n_models=len(block.lengths)
    )
    emission_weights = np.zeros((n_labels, len(chain_parameter_ids)))
    transition_weights = np.zeros_like(gold_pairs)
    squared_grad_sums = np.zeros_like(emission_weights), np.zeros_like(
        transition_weights
    )

    def compute_posterior() -> Posterior:
        return forward_backward(
            emission_scores(slots, emission_weights),
            transition_weights,
            block.lengths,
            pairs=True,
        )

    for _ in range(optimizer.steps):
        posterior = compute_posterior()
        gradients = (
            emission_counts(
                slots, gold_probs - posterior.probs, len(chain_parameter_ids)
            ),
            gold_pairs - posterior.pairs,
        )
        for weights, squared_grad_sum, gradient in zip(
            (emission_weights, transition_weights), squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            weights += (
                optimizer.rate
                * gradient
                / (optimizer.delta + np.sqrt(squared_grad_sum))
            )
    posterior = compute_posterior()
    return build_keyed_batch(
        block.keys,
        n_tokens=block.lengths.astype(np.int32),
        n_features=(np.bincount(chain_parameter_ids // n_parameters) - 1).astype(
            np.int32
        ),
        log_z=posterior.log_z,
        first_probs=to_list_array(
            posterior.probs[:, get_segment_offsets(block.lengths)].T
        ),
    )


def fit_each_chain(
    chains: DataFrame, spec: ChainSpec, optimizer: AdaGrad = AdaGrad()
) -> DataFrame:
    """Train a separate model per chain and return its `n_tokens`, `n_features`, `log_z` and `first_probs`.

    The models are independent, so updates are vectorized within each block and no shuffle is needed.
    """
    blocks = Blocks.of(chains, spec, labelled=True)
    schema = f"{blocks.key_schema}, n_tokens int, n_features int, log_z double, first_probs array<double>"
    return blocks.map(
        lambda block: _fit_per_chain_models(block, len(spec.labels), optimizer), schema
    )
