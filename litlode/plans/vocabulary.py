"""Jobs that build, validate and extend the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from litlode.models.bounded_search import bounded_nearest_words
from litlode.operators import synonyms, vocabulary
from litlode.operators.neighbours import filter_valid_vectors
from litlode.operators.ordering import number_rows
from litlode.operators.synonyms import SynonymRule
from litlode.plans import stages
from litlode.plans.inputs import Inputs
from litlode.sources import thesaurus
from litlode.sources.archive import list_files, read_files
from litlode.sources.vocabulary import (
    check_vocabulary_files,
    read_vocabulary,
    vocabulary_file_terms,
    write_vocabulary,
)
from litlode.storage.quarantine import split_failures
from litlode.storage.workspace import Workspace


def read_descriptors(
    spark: SparkSession, thesaurus_file: str, work_dir: str | None = None
) -> DataFrame:
    """Parse a thesaurus into numbered records of name and tree numbers, and quarantine malformed records."""
    descriptors = Workspace(spark, work_dir).sift(
        "descriptors", thesaurus.read_descriptors(spark, thesaurus_file)
    )
    return number_rows(descriptors.accepted, "record_ord", ["record_no"]).select(
        "record_ord", "name", "tree_numbers"
    )


def classify_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thesaurus record's name, its tree numbers and the kind derived from those tree numbers."""
    descriptors = thesaurus.read_descriptors(
        spark, Inputs(spark, data_dir).path("descriptor_records")
    )
    classified = vocabulary.classify_descriptors(descriptors)
    return classified.selectExpr(
        "term_ord AS record_no", "term AS name", "tree_numbers", "kind"
    )


def build_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build ordered chemical, protein and disease lists from the thesaurus, saved as JSON and reused on reruns."""
    stage = stages.build_thesaurus_vocabulary(
        Workspace(spark, work_dir), Inputs(spark, data_dir).path("descriptor_records")
    )
    return read_vocabulary(spark, stage.path)


def read_vocabulary_files(
    spark: SparkSession, folder: str, work_dir: str | None = None
) -> DataFrame:
    """Load a folder of manually maintained JSON vocabularies as lower-case term lists, and quarantine invalid files."""
    files = read_files(folder, list_files(spark, folder)).selectExpr(
        "path AS file_name", "string(content)"
    )
    validated = Workspace(spark, work_dir).sift(
        "vocabulary_files", check_vocabulary_files(files)
    )
    return vocabulary_file_terms(validated.accepted)


def append_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append curators' valid terms to the thesaurus vocabulary in request order, and save it as JSON."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    additions = workspace.sift(
        "term_additions", vocabulary.validate_additions(inputs.table("term_additions"))
    )
    extended = vocabulary.append_terms(
        vocabulary.renumber_terms(inputs.vocabulary()),
        vocabulary.normalize_vocabulary(additions.accepted),
        [asc_nulls_last("added_at"), "addition_id"],
    )
    workspace.stage("curated_vocabulary", lambda path: write_vocabulary(extended, path))
    return extended.select("kind", "term_ord", "term", "addition_id")


def vocabulary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with conflicting kinds across the thesaurus, the groups' vocabulary files and curator additions."""
    inputs = Inputs(spark, data_dir)
    additions = split_failures(
        vocabulary.validate_additions(inputs.table("term_additions"))
    ).accepted
    file_terms = vocabulary_file_terms(
        split_failures(
            check_vocabulary_files(inputs.table("vocabulary_files"))
        ).accepted
    )
    curated_terms = (
        vocabulary.normalize_vocabulary(additions)
        .select("kind", "term")
        .union(file_terms.select("kind", "term"))
    )
    return vocabulary.kind_conflicts(inputs.vocabulary(), curated_terms)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which terms the word model can expand, and why the others have no synonyms."""
    inputs = Inputs(spark, data_dir)
    return synonyms.model_coverage(inputs.vocabulary(), inputs.table("word_vectors"))


def embeddable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vector of every term that the word model can expand."""
    inputs = Inputs(spark, data_dir)
    return synonyms.embeddable_terms(
        inputs.vocabulary(), inputs.table("word_vectors")
    ).drop("term_ord")


def nearest_terms(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the exact `k` nearest neighbours of every term covered by the word model."""
    inputs = Inputs(spark, data_dir)
    return synonyms.nearest_terms(
        inputs.vocabulary(), inputs.table("word_vectors", spread=True), k
    ).drop("term_ord")


def nearest_terms_pruned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Compute the same rows as `nearest_terms` while pruning distant tiles, and report the fraction skipped."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.table("word_vectors", spread=True)
    queries = synonyms.embeddable_terms(inputs.vocabulary(), vectors).selectExpr(
        "kind", "term AS word", "vector"
    )
    result = bounded_nearest_words(queries, filter_valid_vectors(vectors), k)
    Workspace(spark, work_dir).report("search_effort", result.effort)
    return result.neighbours.selectExpr(
        "kind", "word AS term", "rank", "neighbour AS synonym", "cosine"
    )


def filter_synonyms(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    threshold: float = 0.15,
    keep: str = "below",
) -> DataFrame:
    """Return the (term, neighbour) pairs that pass a threshold rule, for review before extending a vocabulary."""
    return synonyms.filter_synonyms(
        nearest_terms(spark, data_dir, k), SynonymRule(k, threshold, keep)
    )


def expand_vocabulary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = 3,
    threshold: float = 0.15,
    keep: str = "below",
) -> DataFrame:
    """Extend each kind with one hop of word-model neighbours. The result is saved as JSON and reused on reruns."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    base_stage = stages.build_thesaurus_vocabulary(
        workspace, inputs.path("descriptor_records")
    )
    base_terms = read_vocabulary(spark, base_stage.path)
    rule = SynonymRule(k, threshold, keep)
    extended_stage = stages.build_extended_vocabulary(
        workspace, base_stage, inputs.path("word_vectors"), rule, base_terms
    )
    is_added = col("term_ord") >= vocabulary.term_count_for_kind(base_terms)
    return read_vocabulary(spark, extended_stage.path).withColumn("added", is_added)


def expand_vocabulary_close(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = 3,
    threshold: float = 0.15,
    keep: str = "above",
) -> DataFrame:
    """Extend each kind with close neighbours, save it as JSON and return each addition with its source term."""
    inputs = Inputs(spark, data_dir)
    base_terms = vocabulary.renumber_terms(inputs.vocabulary())
    vectors = inputs.table("word_vectors", spread=True)
    extended = synonyms.expand_vocabulary(
        base_terms, vectors, SynonymRule(k, threshold, keep)
    )
    Workspace(spark, work_dir).stage(
        "close_vocabulary", lambda path: write_vocabulary(extended, path)
    )
    return extended.filter("source_term IS NOT NULL").select(
        "kind", "term", "term_ord", "source_term", "source_rank", "cosine"
    )


def synonym_closure(
    spark: SparkSession, data_dir: str, k: int = 3, threshold: float = 0.15
) -> DataFrame:
    """Compute the transitive closure over close neighbours, with each word's distance from the thesaurus terms."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.table("word_vectors", spread=True)
    return synonyms.synonym_closure(
        inputs.vocabulary(), vectors, SynonymRule(k, threshold, "above")
    )
