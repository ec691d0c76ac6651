"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over a table of token sequences.

The score of a label sequence is the sum of a `bias` weight per token, an `emit` weight per token feature and a
`trans` weight per adjacent pair of labels. Models are represented as rows (factor, feature, label, weight).
"""

from litlode.models.chain.blocks import Blocks, ChainSpec, Template
from litlode.models.chain.inference import (
    chain_best_labels,
    chain_marginals,
    chain_spans,
    chain_summaries,
)
from litlode.models.chain.training import (
    AdaGrad,
    IterativeScaling,
    chain_likelihood,
    fit_chain_model,
    fit_each_chain,
    fit_to_convergence,
    occurring_labels,
)

__all__ = [
    "AdaGrad",
    "Blocks",
    "ChainSpec",
    "IterativeScaling",
    "Template",
    "chain_spans",
    "chain_summaries",
    "fit_each_chain",
    "fit_to_convergence",
    "occurring_labels",
]
