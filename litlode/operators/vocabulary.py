"""Vocabulary operators. A vocabulary is three ordered term lists stored as (kind, term_ord, term) rows.

Duplicates are allowed and order matters: when a sentence contains two terms, the one listed later takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    nullif,
    transform,
    when,
)

from litlode.operators.ordering import number_rows

KINDS = ("chemical", "protein", "disease")

# Tree number prefix for each kind, most specific first, because proteins are a sub-branch of chemicals.
KIND_BRANCHES = {"protein": "D12", "disease": "C", "chemical": "D"}


def descriptor_kind() -> Column:
    """Return the kind of the descriptor's first tree number that matches a known branch, or null if none does."""
    kinds = transform(
        "tree_numbers",
        lambda number: coalesce(
            *[
                when(number.startswith(branch), kind)
                for kind, branch in KIND_BRANCHES.items()
            ]
        ),
    )
    return get(array_compact(kinds), 0)


def flag_nameless_descriptors(descriptors: DataFrame) -> DataFrame:
    """Set `error` on parsed descriptors with a null name, preserving any existing error."""
    return descriptors.withColumn(
        "error", coalesce("error", when(isnull("name"), "no name"))
    )


def classify_descriptors(descriptors: DataFrame) -> DataFrame:
    """Build a vocabulary, including `tree_numbers`, from the descriptors that have a name and a kind.

    `term_ord` is the record's position in the file, so it orders each list but is not contiguous. This is
    sufficient for mining; use `renumber_terms` to get contiguous list indices.
    """
    entries = descriptors.select(
        descriptor_kind().alias("kind"),
        col("record_no").alias("term_ord"),
        col("name").alias("term"),
        "tree_numbers",
    )
    return entries.filter("kind IS NOT NULL AND term IS NOT NULL")


def renumber_terms(vocabulary: DataFrame) -> DataFrame:
    """Renumber `term_ord` consecutively from 0 within each kind, preserving order."""
    return number_rows(
        vocabulary.select("kind", "term_ord", "term"),
        "term_ord",
        ["term_ord"],
        by=["kind"],
    )


def normalize_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Lowercase the terms without trimming or deduplicating them."""
    return vocabulary.withColumn("term", lower("term"))


def term_count_for_kind(vocabulary: DataFrame) -> Column:
    """Return an expression for the number of vocabulary entries with the current row's `kind`."""
    counts = vocabulary.agg(*[count_if(col("kind") == kind) for kind in KINDS]).first()
    return coalesce(
        *[when(col("kind") == kind, count) for kind, count in zip(KINDS, counts)]
    )


def append_terms(
    vocabulary: DataFrame, additions: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Append `additions` (kind, term), in order, to the matching lists of a contiguously numbered vocabulary.

    Extra columns in `additions` are preserved and are null for existing entries.
    """
    numbered = number_rows(
        additions,
        "term_ord",
        order_by,
        by=["kind"],
        start=term_count_for_kind(vocabulary),
    )
    return vocabulary.unionByName(numbered, allowMissingColumns=True)


def validate_additions(requests: DataFrame) -> DataFrame:
    """Deduplicate curator requests by `addition_id`, and set `error` if the kind is unknown or the term is empty."""
    is_known_kind = coalesce(col("kind").isin(*KINDS), lit(False))
    error = when(~is_known_kind, "unknown kind").when(
        coalesce("term", lit("")) == "", "no term"
    )
    return requests.dropDuplicates(["addition_id"]).withColumn("error", error)


def kind_conflicts(thesaurus: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Return the terms listed under more than one kind in the union of two (kind, term) tables."""
    entries = thesaurus.select(
        "kind", "term", col("kind").alias("thesaurus_kind")
    ).unionByName(other_terms.select("kind", "term"), allowMissingColumns=True)
    thesaurus_kinds = [
        when(bool_or(col("thesaurus_kind") == kind), kind) for kind in sorted(KINDS)
    ]
    kind_counts = (
        entries.filter("term != ''")
        .groupBy("term")
        .agg(
            *[count_if(col("kind") == kind).alias(f"{kind}_entries") for kind in KINDS],
            nullif(concat_ws(",", *thesaurus_kinds), lit("")).alias("thesaurus_kinds"),
        )
    )
    return kind_counts.filter(
        sum((col(f"{kind}_entries") > 0).cast("int") for kind in KINDS) > 1
    )


def disease_branches(vocabulary: DataFrame) -> DataFrame:
    """Return distinct (term, branch) rows mapping each disease to its disease tree numbers and all their ancestors."""
    tree_numbers = vocabulary.filter("kind = 'disease'").select(
        "term", explode("tree_numbers").alias("number")
    )
    ancestors_expr = "transform(split(number, '[.]'), (part, depth) -> substring_index(number, '.', depth + 1))"
    disease_numbers = tree_numbers.filter(
        col("number").startswith(KIND_BRANCHES["disease"])
    )
    return disease_numbers.select(
        "term", explode(expr(ancestors_expr)).alias("branch")
    ).distinct()
