"""Jobs that run the operators on the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from litlode.llm import byte_pairs, whitening
from litlode.llm.collocations import score_collocations, get_top_collocations
from litlode.llm.embedding_duplicates import group_duplicate_embeddings
from litlode.llm.identifiers import RECOGNISERS
from litlode.llm.labelled import in_fold
from litlode.llm.licenses import scan_licenses
from litlode.llm.packing import CAPACITY, pack_chunks
from litlode.llm.personal_data import find_personal_data, format_spans
from litlode.llm.phrase_graph import build_phrase_graph
from litlode.llm.pieces import tokenize_and_chunk
from litlode.llm.pseudo_likelihood import fit_masked_model, score_likelihood
from litlode.llm.quality import QualityModel, fit_quality, score_quality
from litlode.llm.simhash import group_near_duplicates
from litlode.llm.token_ids import count_ids, get_tokenizer_path
from litlode.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from litlode.sources.tables import table_path
from litlode.storage.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000

# The fold held out of training, as (fold index, number of folds).
_QUALITY_TEST_FOLD = (0, 5)
_TOXICITY_TEST_FOLD = (1, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside its test fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*_QUALITY_TEST_FOLD))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside its test fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*_TOXICITY_TEST_FOLD)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, each with its token ids and their CRC-32."""
    chunks = tokenize_and_chunk(
        docs,
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        CAPACITY,
        END_OF_DOCUMENT,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of its ids and decoded bytes."""
    vocabulary = byte_pairs.BytePairVocabulary.read(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the masked language model on all documents, and use it to score each one."""
    docs = read_table(spark, data_dir, "documents")
    return score_likelihood(docs, fit_masked_model(docs)).select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity of at least 0.9, and mark the first of each group as kept."""
    return group_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's longest license match (nulls if it has none) and the list of all its matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    match_lengths = col("licenses.matched_words")
    longest_match = get(
        "licenses",
        array_position(match_lengths, array_max(match_lengths)).cast("int") - 1,
    )
    return scanned.select("doc_id", longest_match.alias("longest"), "licenses").select(
        "doc_id", "longest.*", "licenses"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(
        scored, in_fold(*_TOXICITY_TEST_FOLD), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, and flag those held out of training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return _select_predictions(scored, in_fold(*_QUALITY_TEST_FOLD), QUALITY_THRESHOLD)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, and return each chunk with its checksum and position."""
    return pack_chunks(
        build_training_chunks(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those occurring at least 30 times.

    `a` is the phrase count, `l` and `r` the counts of its parts at the weakest split, and `n` the language's word count.
    """
    graph = build_phrase_graph(
        read_table(spark, data_dir, "documents"), longest=4, min_count=30
    )
    return get_top_collocations(score_collocations(graph), 2000).selectExpr(
        "scope AS lang",
        "rank",
        "phrase",
        "uses AS a",
        "head_uses AS l",
        "rest_uses AS r",
        "scope_words AS n",
        "score",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the embeddings to fixed point, whiten them, and return their coordinates on the first eight components.

    Vectors that cannot be whitened are dropped. `deviation` and `wide_deviation` hold a vector's exact distance measure
    (see `whitening.with_deviation`), `explained` is a component's explained variance ratio, and `identity_error` is how
    far the covariance of the whitened coordinates is from the identity matrix.
    """
    fixed_point = whitening.to_fixed_point(
        "embedding", FIXED_POINT_SCALE, FIXED_POINT_OFFSET
    )
    vectors = materialize(
        read_table(spark, data_dir, "embeddings").select(
            "vec_id", fixed_point.alias("embedding")
        )
    )
    model = whitening.fit_whitening(vectors, components=8)
    valid_vectors = vectors.filter(
        whitening.is_finite_vector("embedding") & (size("embedding") == len(model.axes))
    )
    whitened = materialize(
        whitening.whiten(
            whitening.with_deviation(valid_vectors, "embedding"), model
        ).drop("embedding")
    )
    return whitened.select(
        "*", posexplode("whitened").alias("at", "coordinate")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.moments.count).cast("bigint").alias("n"),
        "deviation",
        col("coordinate").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
        "wide_deviation",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in every document, with counts and a digest of those found by `plain` recognisers."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))
    plain_kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.plain]
    count_exprs = [
        f"bigint(size(filter(personal_data, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in plain_kinds
    ]
    return scanned.select("doc_id", "personal_data").select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(
            format_spans(F.filter("personal_data", lambda span: span.plain)), 256
        ).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )
