"""Unsupervised discovery of relation types.

Patterns that connect the same terms tend to have the same meaning (Lin and Pantel, 2001). Each pattern is
therefore represented by the term pairs it connects and by its verbs, and the patterns are then clustered.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from litlode.models.word_clusters import k_means
from litlode.operators.contexts import PAIR_KEY
from litlode.operators.joins import materialize_lookup_table
from litlode.operators.neighbours import unit_vector
from litlode.operators.tagging import tag_tokens
from litlode.operators.text import TOKEN_KEY
from litlode.operators.vocabulary import KINDS
from litlode.storage.scratch import checkpoint

RELATION_PATTERN_KEY = ("left_kind", "right_kind", "wording")

# Verbs, modals, prepositions and particles express the relation; nouns and modifiers only add detail.
_LINKING_TAG_PATTERN = r"\A(VB.*|MD|IN|TO|RP)\z"
_NUM_HASH_FEATURES = 256
_VERB_STEM_PATTERN = "([^ ]+?)(?:ing|e?[ds]|e)?/VB"
_VERB_WEIGHT = 0.5
_MIN_FRACTION_OF_MEAN = 0.2


def count_relation_patterns(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the `uses` of each pattern (`wording`, as `word/TAG ...`) between adjacent mentions. A verb is required."""
    between_tokens = pairs.select(
        *TOKEN_KEY, *PAIR_KEY, posexplode("between").alias("at", "token")
    )
    patterns = (
        tag_tokens(between_tokens, dictionary)
        .filter(col("tag").rlike(_LINKING_TAG_PATTERN))
        .withColumn("word", concat_ws("/", lower("token"), "tag"))
        .groupBy(*TOKEN_KEY, *PAIR_KEY)
        .agg(
            concat_ws(
                " ", sort_array(collect_list(struct("at", "word")))["word"]
            ).alias("wording")
        )
    )
    return (
        patterns.filter("contains(wording, '/VB')")
        .groupBy(*PAIR_KEY, "wording")
        .agg(count("*").alias("uses"))
    )


def _hash_pattern_features(pattern_counts: DataFrame) -> DataFrame:
    """Build each pattern's `profile` by signed feature hashing of its square-rooted term pair and verb stem counts.

    Term pairs are unordered, so the active and passive forms of a pattern share features.
    """
    pair_expr = "least(left_term, right_term) || ' ' || greatest(left_term, right_term)"
    stems_expr = f"regexp_extract_all(wording, '{_VERB_STEM_PATTERN}')"
    features = pattern_counts.selectExpr(
        *RELATION_PATTERN_KEY,
        "uses",
        f"posexplode(array({pair_expr}) || {stems_expr}) AS (at, trait)",
    )
    feature_counts = features.groupBy(*RELATION_PATTERN_KEY, "at", "trait").agg(
        F.sum("uses").alias("uses")
    )
    profile = expr(
        f"transform(sequence(0, {_NUM_HASH_FEATURES - 1}), axis -> coalesce(axes[axis], 0D))"
    )
    return (
        feature_counts.groupBy(
            *RELATION_PATTERN_KEY,
            pmod(F.hash("trait"), lit(_NUM_HASH_FEATURES)).alias("axis"),
        )
        .agg(
            expr(
                f"sum(sign(xxhash64(trait)) * IF(at = 0, 1, {_VERB_WEIGHT}) * sqrt(uses)) AS weight"
            )
        )
        .groupBy(*RELATION_PATTERN_KEY)
        .agg(map_from_entries(collect_list(struct("axis", "weight"))).alias("axes"))
        .select(*RELATION_PATTERN_KEY, array_to_vector(profile).alias("profile"))
    )


def _build_clustering_features(pattern_counts: DataFrame, num_types: int) -> DataFrame:
    """Build each pattern's `point`: its PCA-reduced, unit-length profile followed by a multi-hot encoding of its kinds.

    Keeping only one principal component per type removes most of the noise from pairs seen once.
    """
    profiles = checkpoint(_hash_pattern_features(pattern_counts))
    if profiles.count() > 1:
        pca = PCA(
            k=min(max(num_types, 1), _NUM_HASH_FEATURES),
            inputCol="profile",
            outputCol="reduced",
        )
        profiles = (
            pca.fit(profiles).transform(profiles).withColumn("profile", col("reduced"))
        )
    # Append an epsilon component so that even an all-zero projection can be normalised.
    vectors = profiles.withColumn(
        "vector", array_append(vector_to_array("profile"), 1e-9)
    )
    kind_indicators = ", ".join(
        f"double('{kind}' IN (left_kind, right_kind))" for kind in KINDS
    )
    return vectors.select(
        *RELATION_PATTERN_KEY,
        concat(unit_vector(), expr(f"array({kind_indicators})")).alias("point"),
    )


def type_agreement(pattern_counts: DataFrame, typed_patterns: DataFrame) -> DataFrame:
    """Return one row of unsupervised quality metrics, assuming that a term pair mostly has a single relation type.

    `agreement` is the rate at which two different patterns of one pair share a type, `chance` is that rate for any
    two patterns of the same kinds, and `kappa` is the chance-corrected agreement.
    """

    def compute_same_type_rate(*group_columns: str) -> float | None:
        counts = (
            typed_counts.groupBy(*group_columns, "relation_type")
            .count()
            .groupBy(*group_columns)
        )
        pair_counts = counts.agg(
            expr("sum(count * (count - 1D)) AS same"),
            expr("sum(count) * (sum(count) - 1D) AS all"),
        )
        return pair_counts.selectExpr("try_divide(sum(same), sum(all))").first()[0]

    typed_counts = pattern_counts.join(
        typed_patterns.select(*RELATION_PATTERN_KEY, "relation_type"),
        list(RELATION_PATTERN_KEY),
    )
    rates = {
        "agreement": compute_same_type_rate(*PAIR_KEY),
        "chance": compute_same_type_rate("left_kind", "right_kind"),
    }
    cluster_sizes = typed_patterns.groupBy("relation_type").agg(
        F.sum("uses").alias("uses")
    )
    size_stats = cluster_sizes.selectExpr(
        "count(*) AS types", "min(uses) AS least_uses"
    )
    metrics = size_stats.withColumns(
        {name: lit(rate).cast("double") for name, rate in rates.items()}
    )
    return metrics.withColumn(
        "kappa", expr("try_divide(agreement - chance, 1 - chance)")
    )


def learn_relation_types(
    pattern_counts: DataFrame, num_types: int = 20, seed: int = 42
) -> DataFrame:
    """Assign a `relation_type` to each pattern in the materialised output of `count_relation_patterns`.

    A type's `type_name` comes from its most frequent pattern. Clusters are fitted on patterns of at least average
    frequency, so a rare pattern joins an existing cluster instead of forming its own. If some clusters have under a
    fifth of the mean `uses`, clustering is rerun with that many fewer clusters.
    """
    example = min_by(
        struct("left_term", "right_term"),
        struct(-col("uses"), "left_term", "right_term"),
    )
    totals = pattern_counts.groupBy(*RELATION_PATTERN_KEY).agg(
        F.sum("uses").alias("uses"),
        count("*").alias("term_pairs"),
        example.alias("example"),
    )
    points = totals.join(
        _build_clustering_features(pattern_counts, num_types),
        list(RELATION_PATTERN_KEY),
    )
    is_common = col("uses") >= totals.agg(avg("uses")).first()[0]
    while True:
        typed_patterns = k_means(
            points, num_types, seed, is_common, weightCol="uses"
        ).withColumnRenamed("cluster", "relation_type")
        cluster_sizes = [
            size
            for _, size in typed_patterns.groupBy("relation_type").sum("uses").collect()
        ]
        if not (
            num_small_clusters := sum(
                size < _MIN_FRACTION_OF_MEAN * sum(cluster_sizes) / len(cluster_sizes)
                for size in cluster_sizes
            )
        ):
            break
        num_types -= num_small_clusters
    pattern_label = concat_ws(" ", "left_kind", "wording", "right_kind")
    type_names = typed_patterns.groupBy("relation_type").agg(
        min_by(pattern_label, struct(-col("uses"), pattern_label)).alias("type_name")
    )
    return typed_patterns.join(
        materialize_lookup_table(type_names), "relation_type"
    ).selectExpr(
        "relation_type",
        "type_name",
        *RELATION_PATTERN_KEY,
        "uses",
        "term_pairs",
        "example.left_term AS example_left_term",
        "example.right_term AS example_right_term",
    )
