"""Jobs that find paragraphs relating a chemical, a protein and a disease."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat_ws,
    expr,
    size,
    sort_array,
    struct,
)

from litlode.models.count_vectors import CountVectorSettings
from litlode.models.embeddings import SkipGram
from litlode.operators import triples
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.matching import term_mentions
from litlode.operators.synonyms import SynonymRule, expand_vocabulary
from litlode.operators.vocabulary import KINDS, renumber_terms
from litlode.plans.inputs import Inputs
from litlode.plans.stages import MatchRule, MiningRun
from litlode.plans.tracked_run import MANIFEST, TrackedRun
from litlode.storage.workspace import Workspace


def mine_relationships(
    spark: SparkSession,
    work_dir: str,
    archive: str,
    thesaurus: str,
    lexicon: str | None = None,
    word_model: str | None = None,
    fraction: float = 0.01,
    seed: int = 42,
    k: int = 3,
    threshold: float = 0.15,
    keep: str = "below",
    ignore_case: bool = False,
    phrases: bool = False,
    abbreviations: Sequence[str] = (),
    refresh: bool = False,
    replicas: int | None = None,
    factorize: bool = False,
    sentence_model: str | None = None,
    learn_sentences: bool = False,
    decimals: bool = False,
    tagger_sentences: str | None = None,
    track_changes: bool = False,
    trust_times: bool = False,
) -> DataFrame:
    """Run the full pipeline: sample an archive, learn synonyms, and write the triples with evidence and a report.

    The default `fraction` gives a trial run that reads only the sampled files; 1 mines everything. Every stage is
    persisted in `work_dir`, so a resumed or repeated run builds only missing or stale stages. With `track_changes`,
    the run also detects added, changed and removed files, and does not reparse unchanged ones. Adding
    `trust_times` skips reading files whose size and modification time are unchanged.

    Word vectors are trained with skip-gram in `replicas` tasks, or from counts if `factorize` is set. Sentences are
    not split after `abbreviations` such as `Fig.` and `al.`; `learn_sentences` learns these from the text, and
    `sentence_model` points to a model from a previous run. `decimals` keeps "2.5" as one token. `tagger_sentences`
    points to hand-labelled sentences used to train a context-aware tagger for the evidence.
    """
    run = MiningRun(
        Workspace(spark, work_dir, refresh),
        archive,
        thesaurus,
        lexicon,
        word_model,
        fraction=fraction,
        seed=seed,
        synonyms=SynonymRule(k, threshold, keep),
        matching=MatchRule(ignore_case, phrases, tuple(abbreviations), decimals),
        embedding=(
            CountVectorSettings(seed=seed)
            if factorize
            else SkipGram(seed=seed, replicas=replicas)
        ),
        sentence_model=sentence_model,
        learn_sentences=learn_sentences,
        tagger_sentences=tagger_sentences,
        track_changes=track_changes,
        trust_times=trust_times,
    )
    return run.finish()


def mine_with_learned_models(
    spark: SparkSession,
    work_dir: str,
    archive: str,
    thesaurus: str,
    tagger_sentences: str,
    replicas: int | None = None,
) -> DataFrame:
    """Mine a full archive with learned sentence boundaries, decimal-aware tokenization and a trained tagger.

    Returns three evidence rows per triple, one per kind, with the selected sentence's tokens and tags. Reruns load
    all models instead of retraining them.
    """
    options = {
        "learn_sentences": True,
        "decimals": True,
        "tagger_sentences": tagger_sentences,
    }
    mine_relationships(
        spark, work_dir, archive, thesaurus, fraction=1.0, replicas=replicas, **options
    )
    return Workspace(spark, work_dir).read("tagged_evidence")


def refresh_mining_run(
    spark: SparkSession,
    work_dir: str,
    archive: str,
    thesaurus: str,
    trust_times: bool = False,
) -> DataFrame:
    """Mine an archive, or incrementally refresh the run in `work_dir`, parsing only added and changed articles.

    Returns each article in the current or previous run with its `status`, stored `paragraphs` count and sorted
    `triples`, each formatted as a paragraph index and three terms. See `TrackedRun.refresh` for `trust_times`.
    """
    run = TrackedRun(Workspace(spark, work_dir))
    changes = run.refresh(archive, thesaurus, trust_times=trust_times)
    paragraph_counts = run.articles().accepted.select(
        "path", size("paragraphs").alias("paragraphs")
    )
    entry = struct("para_idx", concat_ws(" ", "para_idx", *KINDS).alias("text"))
    article_triples = (
        run.triples()
        .groupBy("path")
        .agg(sort_array(collect_list(entry))["text"].alias("triples"))
    )
    summary = changes.join(paragraph_counts, "path", "left").join(
        article_triples, "path", "left"
    )
    return summary.fillna(0).withColumn("triples", coalesce("triples", array()))


def refresh_relationship_changes(
    spark: SparkSession,
    work_dir: str,
    archive: str,
    thesaurus: str,
    trust_times: bool = True,
) -> DataFrame:
    """Refresh the run in `work_dir`, and list the relationships that gained or lost support, for curators to review.

    Apart from file listing, the work is incremental: unchanged files are not read and unchanged parts are not re-mined.
    """
    run = TrackedRun(Workspace(spark, work_dir))
    prev_manifest = run.workspace.latest(MANIFEST)
    run.refresh(archive, thesaurus, trust_times=trust_times)
    return run.relationship_changes(since=prev_manifest)


def mine_with_stored_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mine triples and evidence from all mirrored articles, using a vocabulary extended by the saved word model."""
    paths = map(
        Inputs(spark, data_dir).path,
        ("article_files", "descriptor_records", "tag_lexicon", "word_vectors"),
    )
    return MiningRun(
        Workspace(spark, work_dir), *paths, store_paragraphs=False
    ).read_triples()


def find_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paragraphs that mention all three kinds of thesaurus term, and select one term of each kind."""
    return Inputs(spark, data_dir).triples()


def find_phrase_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `find_triples`, but match case-insensitively and include multi-word terms.

    Mentions nested in a longer one of the same kind are dropped, such as the "failure" in "heart failure".
    """
    inputs = Inputs(spark, data_dir)
    rule = MatchRule(ignore_case=True, phrases=True)
    return triples.find_triples(rule.mentions(inputs.paragraphs(), inputs.vocabulary()))


def last_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected term per paragraph and kind, including paragraphs that lack a complete triple."""
    return triples.last_match(Inputs(spark, data_dir).mentions()).drop("term_ord")


def triple_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the full tagged evidence sentence to each term of each triple."""
    inputs = Inputs(spark, data_dir)
    return triples.attach_evidence(inputs.triples(sentences=True), inputs.tags)


def triple_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a text report listing each triple's article and its three terms."""
    workspace = Workspace(spark, work_dir)
    reports = workspace.save(
        "report_entries", triples.triple_report(Inputs(spark, data_dir).triples())
    )
    workspace.stage("report", reports.select("report").write.text)
    return reports


def vocabulary_change_impact(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    threshold: float = 0.15,
    keep: str = "below",
) -> DataFrame:
    """List the paragraphs whose triple would be added or changed by adopting an extended vocabulary."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs.table("word_vectors", spread=True)
    extended = expand_vocabulary(
        renumber_terms(inputs.vocabulary()), vectors, SynonymRule(k, threshold, keep)
    )
    terms = extended.groupBy("kind", "term").agg(
        expr("max(term_ord) FILTER (WHERE source_term IS NULL) AS old_ord"),
        F.max("term_ord").alias("new_ord"),
    )
    return triples.changed_triples(
        term_mentions(inputs.tokens(), materialize_lookup_table(terms))
    )
