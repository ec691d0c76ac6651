"""Jobs that aggregate mining results into the knowledge base and into views by term, year, journal and article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, flatten, transform

from litlode.functions.paths import get_parent_dir, is_article
from litlode.functions.text import remove_non_ascii, sentences_of
from litlode.operators import cooccurrence, sketches, summaries
from litlode.operators.articles import parse_articles, sample_articles
from litlode.operators.matching import (
    index_mentions,
    build_term_kinds_lookup,
    term_mentions,
    build_term_lookup,
)
from litlode.operators.similar_articles import related_articles
from litlode.operators.triples import (
    attach_evidence,
    evidence_by_triple,
    find_triples,
    mine_paragraphs,
)
from litlode.operators.vocabulary import disease_branches
from litlode.plans.inputs import Inputs
from litlode.plans.stages import readable_paragraphs
from litlode.storage.scratch import checkpoint
from litlode.storage.workspace import Workspace


def _load_all_articles(inputs: Inputs, *keep: str) -> DataFrame:
    """Load all articles, including parse failures, with a `readable` flag, `paragraphs` and a paragraph count."""
    parsed = parse_articles(inputs.article_files(*keep))
    return parsed.selectExpr(
        "path",
        *keep,
        "paragraphs",
        "error IS NULL AS readable",
        "coalesce(array_size(paragraphs), 0) AS n_paragraphs",
    )


def stage_counts(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Count the records at each mining stage, from files to triples, in a single pass over the text."""
    inputs = Inputs(spark, data_dir)
    files = inputs.table("article_files").select("path")
    article_paths = files.filter(is_article())
    sentence_lists = transform(
        "paragraphs", lambda text: sentences_of(remove_non_ascii(text))
    )
    n_sentences = array_size(flatten(array_compact(sentence_lists)))
    index = index_mentions(
        _load_all_articles(inputs).withColumn("n_sentences", n_sentences), inputs.terms
    )
    totals = index.articles.selectExpr(
        "count_if(readable) AS readable",
        "sum(n_paragraphs) AS paragraphs",
        "sum(n_sentences) AS sentences",
    )
    tables = {
        "files": files,
        "articles": article_paths,
        "folders": article_paths.select(get_parent_dir()).distinct(),
        "sampled": sample_articles(article_paths, fraction, seed),
        "triples": find_triples(index.mentions),
    }
    return summaries.stage_counts(tables).union(
        totals.fillna(0).unpivot([], totals.columns, "stage", "n")
    )


def triple_knowledge_base(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each distinct relationship with its support, publication years and an example source."""
    triples = Inputs(spark, data_dir).triples("journal", "pub_year")
    return Workspace(spark, work_dir).save(
        "knowledge_base", summaries.build_knowledge_base(triples)
    )


def mine_abstracts_and_articles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mine citation abstracts and full-text articles, and save their triples and a combined knowledge base.

    Each abstract is treated as one paragraph, and citations are deduplicated. Relationships found only in abstracts
    have `articles` = 0.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    citations = inputs.table("citation_abstracts", spread=True)
    abstracts = citations.selectExpr(
        "citation_id", "journal", "pub_year", "0 AS para_idx", "abstract AS text"
    )
    with readable_paragraphs(
        workspace, inputs.article_files("journal"), "journal", "pub_year"
    ) as paragraphs:
        # Duplicate citations share a key and aggregate into one triple, so deduplication needs no extra shuffle.
        texts = paragraphs.unionByName(abstracts, allowMissingColumns=True)
        key_cols = [name for name in texts.columns if name != "text"]
        evidence = attach_evidence(
            mine_paragraphs(texts, inputs.terms, sentences=True), inputs.tags, key_cols
        )
        triples = workspace.save(
            "literature_triples", evidence_by_triple(evidence, key_cols)
        )
    return workspace.save(
        "literature_knowledge_base", summaries.build_literature_knowledge_base(triples)
    )


def all_term_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all chemical-protein-disease combinations that co-occur in a paragraph, not just the selected triple."""
    return cooccurrence.all_term_triples(Inputs(spark, data_dir).mentions())


def top_chemicals_per_disease(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each disease's top `k` chemicals by support, with the protein that co-occurs with them most often."""
    return summaries.top_chemicals_per_disease(Inputs(spark, data_dir).triples(), k)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's mention frequency and coverage, including terms with no mentions."""
    inputs = Inputs(spark, data_dir)
    vocabulary = checkpoint(inputs.vocabulary())
    return summaries.term_frequencies(
        term_mentions(inputs.tokens("journal"), build_term_lookup(vocabulary)),
        vocabulary,
    )


def term_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and context words for each term and each kind."""
    return sketches.term_reach(Inputs(spark, data_dir).mentions())


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's share of the literature by publication year."""
    return summaries.term_trends(Inputs(spark, data_dir).mention_index("pub_year"))


def journal_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare journals by their counts of parseable articles and mined relationships."""
    inputs = Inputs(spark, data_dir)
    return summaries.journal_yield(
        index_mentions(_load_all_articles(inputs, "journal"), inputs.terms)
    )


def disease_branch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mentions and triples along the thesaurus's disease hierarchy, for browsing by branch."""
    inputs = Inputs(spark, data_dir)
    vocabulary = checkpoint(inputs.vocabulary())
    index = index_mentions(inputs.articles(), build_term_lookup(vocabulary))
    return summaries.branch_rollup(
        index.mentions, checkpoint(disease_branches(vocabulary))
    )


def article_key_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` most characteristic terms for each article."""
    inputs = Inputs(spark, data_dir)
    return summaries.key_terms(
        index_mentions(
            inputs.articles(),
            build_term_kinds_lookup(inputs.vocabulary()).select("term"),
        ),
        k,
    )


def related_articles_approx(
    spark: SparkSession, data_dir: str, k: int = 5, threshold: float = 0.25
) -> DataFrame:
    """Recommend related articles for each article, based on the similarity of the terms they mention."""
    return related_articles(Inputs(spark, data_dir).mentions(), k, threshold)
