"""Prepare wiki texts as input for the linear-chain model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from litlode.models.chain import ChainSpec
from litlode.operators.sequences import label_sequences, with_token_features

WIKI_CHAIN_SPEC = ChainSpec(keys=("entry_id", "rev_idx"), labels=("A", "B"))


def wiki_chains(texts: DataFrame) -> DataFrame:
    """Build one sequence per text that has tokens, with word and case features and every token labelled A."""
    return with_token_features(
        label_sequences(
            texts.select(*WIKI_CHAIN_SPEC.keys, "text"), WIKI_CHAIN_SPEC.labels[0]
        )
    )
