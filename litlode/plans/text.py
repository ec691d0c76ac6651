"""Jobs for sentence splitting, tokenization and term matching in articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from litlode.models.sentence_ends import split_learned_sentences
from litlode.operators import (
    contexts,
    matching,
    sketches,
    spelling,
    substrings,
    summaries,
    tagging,
)
from litlode.operators.suffix_index import SuffixIndex
from litlode.operators.vocabulary import (
    validate_additions,
    renumber_terms,
    normalize_vocabulary,
)
from litlode.plans.inputs import Inputs
from litlode.plans.stages import MiningRun, suffix_index
from litlode.storage.quarantine import split_failures
from litlode.storage.scratch import checkpoint, materialize
from litlode.storage.workspace import Workspace


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every paragraph into ordered sentences."""
    return Inputs(spark, data_dir).sentences()


def learn_sentence_boundaries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a sentence boundary model on the articles and use it to split every paragraph.

    No abbreviation list is required; detected abbreviations are reported. The model is saved and reused on reruns.
    """
    paths = map(Inputs(spark, data_dir).path, ("article_files", "descriptor_records"))
    run = MiningRun(Workspace(spark, work_dir), *paths, learn_sentences=True)
    return split_learned_sentences(run.read_paragraphs(), run.read_sentence_model())


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every sentence into ordered word and punctuation tokens."""
    return Inputs(spark, data_dir).tokens().drop("sentence")


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every token a part-of-speech tag from the tagger's dictionary."""
    inputs = Inputs(spark, data_dir)
    return tagging.tag_tokens(inputs.tokens().drop("sentence"), inputs.tags)


def match_terms(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Find every sentence with a token that matches a vocabulary term."""
    inputs = Inputs(spark, data_dir)
    return matching.match_terms(
        inputs.tokens(),
        matching.build_term_lookup(renumber_terms(inputs.vocabulary())),
        ignore_case,
    )


def match_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all term mentions case-insensitively, including multi-word terms."""
    inputs = Inputs(spark, data_dir)
    mentions = matching.phrase_mentions(
        inputs.sentences(), matching.build_phrase_lookup(inputs.vocabulary())
    )
    return mentions.select(
        "path", "para_idx", "sent_idx", "tok_idx", "kind", "term", "n_tokens"
    )


def substring_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every sentence that contains a term as a substring, even inside a longer word."""
    inputs = Inputs(spark, data_dir)
    return substrings.substring_hits(
        inputs.sentences(), renumber_terms(inputs.vocabulary())
    )


def match_misspelt_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of terms that exact matching misses, such as typos, plurals and missing accents.

    The maximum edit distance is one for terms of five or more characters, and two for terms of nine or more.
    """
    inputs = Inputs(spark, data_dir)
    return spelling.find_spelling_variants(
        inputs.vocabulary(), spelling.spelling_counts(inputs.articles())
    )


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    terms: Sequence[str] = (),
) -> DataFrame:
    """Find substring matches for `terms` in article sentences, using a suffix index that is saved once and reused.

    If `terms` is empty, search for the curators' valid additions, in lower case.
    """
    inputs = Inputs(spark, data_dir)
    index = SuffixIndex(
        spark,
        suffix_index(Workspace(spark, work_dir), inputs.path("article_files")).path,
    )
    if terms:
        return index.search(
            spark.range(1, numPartitions=1).select(
                explode(lit(list(terms))).alias("term")
            )
        )
    return index.search(
        normalize_vocabulary(
            split_failures(validate_additions(inputs.table("term_additions"))).accepted
        )
    )


def matching_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sentences per term that exact token matching misses compared with substring and phrase matching."""
    inputs = Inputs(spark, data_dir)
    sentences = materialize(inputs.sentences())
    vocabulary = checkpoint(inputs.vocabulary())
    phrase_mentions = matching.phrase_mentions(
        sentences, matching.build_phrase_lookup(vocabulary)
    )
    return summaries.matching_mode_audit(
        substrings.substring_hits(sentences, vocabulary), phrase_mentions
    )


def term_concordance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, width: int = 5
) -> DataFrame:
    """Save every mention with its context window, sorted by term to enable data skipping on lookups."""
    inputs = Inputs(spark, data_dir)
    concordance = contexts.concordance(inputs.sentences(), inputs.terms, width)
    return Workspace(spark, work_dir).save(
        "concordance", concordance.sortWithinPartitions("term", "kind", "mention_no")
    )


def term_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the term abbreviations defined in articles and flag ambiguous ones."""
    inputs = Inputs(spark, data_dir)
    return contexts.abbreviations(
        inputs.sentences(), matching.build_phrase_lookup(inputs.vocabulary())
    )


def relation_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (term, verb, term) relations between adjacent mentions."""
    inputs = Inputs(spark, data_dir)
    mention_pairs = contexts.adjacent_mentions(
        inputs.sentences(), matching.build_term_kinds_lookup(inputs.vocabulary())
    )
    return contexts.count_relation_verbs(mention_pairs, inputs.tags)


def frequent_word_pairs_approx(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find bigrams with an estimated relative frequency of at least 1 / `one_in`, as candidates for missing terms."""
    inputs = Inputs(spark, data_dir)
    frequent_bigrams = sketches.frequent_values(
        sketches.extract_bigrams(inputs.paragraphs()), "phrase", one_in
    )
    joined = frequent_bigrams.join(
        matching.build_term_kinds_lookup(inputs.vocabulary()),
        expr("phrase = term"),
        "left",
    )
    return joined.selectExpr(
        "phrase", "count_estimate", "term IS NOT NULL AS in_vocabulary"
    )
