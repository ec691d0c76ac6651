"""Link prediction: rank unlinked chemical-disease pairs by the probability of a future link.

Training uses a temporal split. Candidate pairs come from the oldest articles and are labelled by whether
they were linked in the last years up to the cutoff. Articles after the cutoff are held out for evaluation.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, when

from litlode.operators.cooccurrence import LINK_KEY, links_between, term_links
from litlode.operators.discovery import protein_bridges
from litlode.operators.joins import materialize_lookup_table
from litlode.storage.scratch import checkpoint

log = logging.getLogger(__name__)


def _build_labelled_candidates(
    known_links: DataFrame, future_links: DataFrame
) -> DataFrame:
    """Build `features` for pairs connected only indirectly in `known_links`, and label them from `future_links`."""
    pair_key = ["chemical", "disease"]
    endpoints = known_links.selectExpr(
        "stack(2, kind_a, term_a, kind_b, term_b) AS (kind, term)", "articles"
    )
    term_features = materialize_lookup_table(
        endpoints.groupBy("kind", "term").agg(
            expr("array(ln(count(*)), ln(sum(articles))) AS prominence")
        )
    )
    bridge_stats = (
        protein_bridges(known_links)
        .groupBy(*pair_key)
        .agg(count("*").alias("bridges"), F.sum("strength").alias("strength"))
    )
    candidates = bridge_stats.join(
        links_between(known_links, *pair_key), pair_key, "anti"
    )
    for kind in pair_key:
        kind_features = term_features.filter(col("kind") == kind).selectExpr(
            f"term AS {kind}", f"prominence AS {kind}_prominence"
        )
        candidates = candidates.join(kind_features, kind)
    return candidates.join(
        links_between(future_links, *pair_key, "true AS linked"), pair_key, "left"
    ).selectExpr(
        *pair_key,
        "bridges",
        "linked IS NOT NULL AS linked_later",
        "array(ln(bridges), ln(strength)) || chemical_prominence || disease_prominence AS features",
    )


def predict_future_links(
    mentions: DataFrame, cutoff_year: int = 2011, training_years: int = 3
) -> DataFrame:
    """Return the candidate links from articles up to `cutoff_year`, each with a `score` and a `linked_later` label.

    `mentions` must have a `pub_year` column; undated articles are excluded. If the training data lacks
    either positive or negative examples, no model is fitted: the score is derived from `bridges` and
    `is_learned` is false.
    """
    year = col("pub_year")
    era = (
        when(year > cutoff_year, "later")
        .when(year > cutoff_year - training_years, "recent")
        .otherwise("oldest")
    )
    links = checkpoint(
        term_links(mentions.filter(year.isNotNull()).withColumn("era", era), "era")
    )
    oldest_links, recent_links, holdout_links = (
        links.filter(col("era") == name) for name in ("oldest", "recent", "later")
    )
    known_links = checkpoint(
        links.filter("era != 'later'")
        .groupBy(*LINK_KEY)
        .agg(F.sum("articles").alias("articles"))
    )

    feature_vector = array_to_vector("features").alias("features")
    train_df = checkpoint(
        _build_labelled_candidates(oldest_links, recent_links).select(
            feature_vector, col("linked_later").cast("double").alias("label")
        )
    )
    candidates = _build_labelled_candidates(known_links, holdout_links)
    if is_learned := train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=20).fit(train_df)
        # Score manually: the model would serialise its session into tasks, which fails once it has observed a metric.
        margin = sum(
            col("features")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        scored = candidates.withColumn(
            "score", 1 / (1 + exp(-(margin + model.intercept)))
        )
    else:
        log.warning(
            "The articles up to %d give nothing to learn from; pairs are ranked by their bridges",
            cutoff_year,
        )
        scored = candidates.withColumn("score", expr("bridges / (bridges + 1)"))
    predictions = scored.select(
        "chemical", "disease", "bridges", "linked_later", "score"
    )
    return predictions.withColumn("is_learned", lit(is_learned))


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: the number of pairs, the number linked later, `is_learned` and `auc`.

    The AUC is the probability that a pair linked later scores higher than a pair that was not.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    totals = predictions.selectExpr(
        "count(*) AS pairs",
        "count_if(linked_later) AS linked_later",
        "bool_and(is_learned) AS is_learned",
    )
    num_pairs, num_linked, _ = totals.first()
    scores_and_labels = predictions.selectExpr("score", "double(linked_later) AS label")
    return totals.withColumn(
        "auc",
        lit(
            evaluator.evaluate(scores_and_labels)
            if 0 < num_linked < num_pairs
            else None
        ).cast("double"),
    )
