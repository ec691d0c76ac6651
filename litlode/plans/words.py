"""Jobs that build a corpus, train word vectors and analyse a word model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, size

from litlode.models import embeddings, word_clusters, word_kinds
from litlode.models.count_vectors import CountVectorSettings
from litlode.models.induced_vectors import induce_vectors
from litlode.operators import corpus
from litlode.operators.contexts import merge_phrase_tokens
from litlode.operators.matching import build_phrase_lookup, build_term_kinds_lookup
from litlode.operators.neighbours import nearest_words, filter_valid_vectors
from litlode.plans.inputs import Inputs
from litlode.plans.stages import MiningRun
from litlode.sources.corpus import read_corpus
from litlode.sources.tables import scan
from litlode.sources.thesaurus import read_descriptors
from litlode.storage.scratch import checkpoint, materialize
from litlode.storage.workspace import Workspace


def _create_full_archive_run(
    spark: SparkSession, data_dir: str, work_dir: str | None, **options
) -> MiningRun:
    paths = map(Inputs(spark, data_dir).path, ("article_files", "descriptor_records"))
    return MiningRun(
        Workspace(spark, work_dir), *paths, store_paragraphs=False, **options
    )


def build_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all readable articles as text with one tokenized paragraph per line. The files are reused on reruns."""
    lines = read_corpus(
        spark, _create_full_archive_run(spark, data_dir, work_dir).corpus.path
    )
    return lines.select("line", size("words").alias("n_words"))


def read_corpus_lines(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read an external corpus, tokenized as for training, and count the total and empty tokens per line."""
    lines = read_corpus(spark, corpus_path)
    return lines.selectExpr(
        "words",
        "size(words) AS n_words",
        "size(words) - size(array_remove(words, '')) AS n_empty",
    )


def corpus_word_counts(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Build the corpus dictionary: each word's count and rank, and whether it meets a word model's `min_count`."""
    return corpus.word_counts(
        corpus.build_corpus(Inputs(spark, data_dir).paragraphs()), min_count
    )


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    replicas: int | None = None,
) -> DataFrame:
    """Train word vectors on the article corpus in `replicas` tasks. The vectors are saved and reused on reruns."""
    run = _create_full_archive_run(
        spark, data_dir, work_dir, embedding=embeddings.SkipGram(replicas=replicas)
    )
    return spark.read.schema(embeddings.MODEL_SCHEMA).parquet(run.vectors.path)


def factorize_word_contexts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Factorize the word co-occurrence matrix into word vectors. The vectors are saved and reused on reruns.

    No single process holds the whole model, so this suits vocabularies too large for `train_word_vectors`. The saved
    table can be used as a mining run's `word_model`.
    """
    return spark.read.parquet(
        _create_full_archive_run(
            spark, data_dir, work_dir, embedding=CountVectorSettings()
        ).vectors.path
    )


def induce_term_synonyms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Suggest synonyms for the word model's out-of-vocabulary terms: rare, capitalised and multi-word terms.

    Each term's vector is induced from the context of its mentions, so a new thesaurus requires no retraining. Uses
    the model from `factorize_word_contexts`, loading it from `work_dir` if present. Saves the induced vectors and
    reports the mean cosine similarity between the induced and true vectors of held-out model words.
    """
    run = _create_full_archive_run(
        spark, data_dir, work_dir, embedding=CountVectorSettings()
    )
    model = spark.read.parquet(run.vectors.path)
    oov_terms = (
        Inputs(spark, data_dir)
        .vocabulary()
        .join(model, col("term") == col("word"), "anti")
    )
    induced = induce_vectors(read_corpus(spark, run.corpus.path), model, oov_terms)
    accuracy = induced.held_out.selectExpr(
        "count(*) AS words", "avg(cosine) AS mean_cosine"
    )
    run.workspace.report("induction_accuracy", accuracy)
    term_vectors = run.workspace.save(
        "induced_vectors", induced.terms.withColumnRenamed("term", "word")
    )
    neighbours = nearest_words(
        term_vectors,
        filter_valid_vectors(
            scan(spark, run.vectors.path, "word_vectors", spread=True)
        ),
        k,
    )
    return neighbours.selectExpr(
        "word AS term", "rank", "mentions", "neighbour AS synonym", "cosine"
    )


def learn_phrase_synonyms(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = 3,
    replicas: int | None = None,
) -> DataFrame:
    """Train and save vectors with each mention merged into one token, to find synonyms for multi-word terms too."""
    inputs = Inputs(spark, data_dir)
    phrases = build_phrase_lookup(inputs.vocabulary())
    phrase_corpus = materialize(merge_phrase_tokens(inputs.sentences(), phrases))
    vectors = embeddings.fit_embeddings(
        phrase_corpus, embeddings.SkipGram(replicas=replicas)
    )
    model_stage = Workspace(spark, work_dir).stage(
        "phrase_model", vectors.write.parquet
    )
    model = spark.read.schema(embeddings.MODEL_SCHEMA).parquet(model_stage.path)
    term_vectors = checkpoint(
        model.join(phrases, col("word") == concat_ws(" ", "phrase"), "semi")
    )
    neighbours = nearest_words(
        term_vectors, scan(spark, model_stage.path, "word_vectors", spread=True), k
    )
    return neighbours.selectExpr(
        "word AS term", "rank", "occurrences", "neighbour AS synonym", "cosine"
    )


def nearest_words_approx(
    spark: SparkSession, data_dir: str, k: int = 3, recall: float = 0.95
) -> DataFrame:
    """Build a synonym table for the whole word model, using approximate search to avoid an all-pairs comparison."""
    vectors = filter_valid_vectors(
        Inputs(spark, data_dir).table("word_vectors", spread=True)
    )
    return word_clusters.nearest_words_approx(vectors, k, recall)


def cluster_word_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, clusters: int = 50
) -> DataFrame:
    """Cluster the model's words for curators to review, and save the cluster centroids."""
    inputs = Inputs(spark, data_dir)
    assignments, centroids = word_clusters.cluster_words(
        filter_valid_vectors(inputs.table("word_vectors", spread=True)), clusters
    )
    Workspace(spark, work_dir).save("cluster_means", centroids)
    joined = assignments.join(
        build_term_kinds_lookup(inputs.vocabulary()), expr("word = term"), "left"
    )
    return joined.selectExpr(*assignments.columns, "term IS NOT NULL AS is_term")


def classify_word_kinds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict a kind for every model word from its vector, and report the held-out accuracy on thesaurus words."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    labels = word_kinds.known_kinds(
        read_descriptors(spark, inputs.path("descriptor_records"))
    )
    vectors = filter_valid_vectors(inputs.table("word_vectors", spread=True))
    predictions = workspace.save(
        "word_kinds", word_kinds.classify_words(vectors, labels)
    )
    workspace.report("word_kind_accuracy", word_kinds.held_out_accuracy(predictions))
    return predictions
