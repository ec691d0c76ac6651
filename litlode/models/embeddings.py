"""Skip-gram word vectors (Mikolov et al., 2013), stored as a table (word, occurrences, vector).

Model replicas are trained in parallel on corpus partitions, then averaged. Spark ML updates after every word pair,
which works best on small corpora. Above `spark.litlode.pairwiseWords`, `skip_gram` uses much cheaper mini-batch
updates. Every replica holds the full model, about `8 * dimensions` bytes per word, as does the driver when using
Spark ML. If the vocabulary is too large to fit in memory, see `count_vectors`.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size

from litlode.models.count_vectors import CountVectorSettings, fit_count_vectors
from litlode.models.skip_gram import SkipGram, fit_in_batches
from litlode.session import PAIRWISE_WORDS, REPLICA_WORDS, get_parallelism
from litlode.sources.corpus import read_corpus
from litlode.storage import filesystem
from litlode.storage.scratch import checkpoint
from litlode.storage.workspace import Stage, Workspace, get_input_version

MODEL_SCHEMA = "word string, occurrences bigint, vector array<float>"

_MIN_REPLICAS = 8


def _choose_replica_count(spark: SparkSession, n_tokens: int) -> int:
    """Scale replicas with corpus and cluster size. Each runs in one task, so a fixed count underuses large clusters."""
    return max(
        _MIN_REPLICAS, min(get_parallelism(spark), n_tokens // REPLICA_WORDS.of(spark))
    )


def fit_embeddings(corpus: DataFrame, settings: SkipGram = SkipGram()) -> DataFrame:
    """Train a vector for each word occurring at least `min_count` times.

    `corpus` must be materialized and have a `words` column. Long lines are never split.
    """
    words = corpus.select(
        size("words").alias("line_words"), explode("words").alias("word")
    )
    counts = words.groupBy("word").agg(
        count("*").alias("occurrences"), F.max("line_words").alias("line_words")
    )
    vocab = checkpoint(counts.filter(col("occurrences") >= settings.min_count))
    max_line_length, n_tokens = vocab.agg(
        F.max("line_words"), F.sum("occurrences")
    ).first()
    if max_line_length is None:
        return corpus.sparkSession.createDataFrame([], MODEL_SCHEMA)
    n_replicas = (
        _choose_replica_count(corpus.sparkSession, n_tokens)
        if settings.replicas is None
        else settings.replicas
    )
    if n_tokens > PAIRWISE_WORDS.of(corpus.sparkSession):
        return vocab.drop("line_words").join(
            fit_in_batches(corpus, vocab, settings, n_replicas), "word"
        )
    word2vec = Word2Vec(
        inputCol="words",
        vectorSize=settings.dimensions,
        windowSize=settings.window,
        minCount=settings.min_count,
        stepSize=settings.step_size,
        seed=settings.seed,
        numPartitions=n_replicas,
        maxSentenceLength=max_line_length,
        maxIter=1,
    )
    vectors = (
        word2vec.fit(corpus)
        .getVectors()
        .select("word", vector_to_array("vector", "float32").alias("vector"))
    )
    return vocab.drop("line_words").join(vectors, "word")


def load_or_fit_embeddings(
    workspace: Workspace,
    corpus_path: str | None = None,
    settings: SkipGram | CountVectorSettings = SkipGram(),
) -> Stage:
    """Return the workspace's 'word_model' stage, training on the text files at `corpus_path` unless it is up to date.

    The type of `settings` selects the algorithm. Without a corpus, fall back to the latest saved model.
    """
    spark = workspace.spark
    if corpus_path and filesystem.exists(spark, corpus_path):
        inputs = [get_input_version(spark, corpus_path), settings]
        fit = fit_embeddings if isinstance(settings, SkipGram) else fit_count_vectors
        return workspace.snapshot(
            "word_model", lambda: fit(read_corpus(spark, corpus_path), settings), inputs
        )
    if saved_model := workspace.latest("word_model"):
        return Stage(saved_model, reused=True)
    raise FileNotFoundError(
        f"There is neither a saved word model in {workspace.folder} nor a corpus at {corpus_path}"
    )
