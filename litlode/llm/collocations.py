"""Score collocations (phrases whose words occur together far more often than separately) from a `PhraseGraph`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from litlode.llm.phrase_graph import PhraseGraph
from litlode.operators.joins import broadcast_if_small
from litlode.operators.ordering import number_rows
from litlode.storage.scratch import materialize

# DuckDB SQL for the default report over a `documents` table. It counts n-grams of every length directly.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size FROM pieces),
grams AS (SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words FROM lists),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM lists WHERE size = 1 GROUP BY lang),
counts AS (SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL HAVING f >= 30),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
parts AS (
    SELECT lang, f, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS words
    FROM counts
),
weakest AS (
    SELECT cuts.lang, cuts.words, cuts.f AS a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM weakest
    ANTI JOIN parts ON parts.lang = weakest.lang AND parts.words = weakest.words
        AND parts.size > len(weakest.words) AND 100 * parts.f >= 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def score_collocations(graph: PhraseGraph, subsumption_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase in the graph at its lowest-scoring split point.

    `score` is the Dice coefficient, in integer millionths, of the phrase frequency (`uses`) against the frequencies of
    its prefix (`head_uses`) and suffix (`rest_uses`). Ties go to the first split, and decimal arithmetic prevents overflow.
    A phrase is dropped if a longer one in the graph contains it and has at least `subsumption_percent` percent of its
    frequency. `scope_words` is the scope's total word count. Returns no rows if the graph has no multi-word phrases.
    """
    counts_df = materialize(graph.counts())
    key_cols = ["scope", "phrase"]
    frequencies_df = broadcast_if_small(
        counts_df.filter(f"size < {graph.longest}").select(*key_cols, "uses")
    )

    # Frequency never increases as a phrase grows, so only containing phrases that are one word longer need checking.
    subphrases_expr = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase"
    subphrases_df = (
        counts_df.filter("size > 2")
        .selectExpr("scope", subphrases_expr, "uses")
        .groupBy(*key_cols)
        .agg(F.max("uses").alias("longer"))
    )
    candidates_df = counts_df.filter("size > 1").join(subphrases_df, key_cols, "left")
    unsubsumed_df = candidates_df.filter(
        f"longer IS NULL OR 100BD * longer < {subsumption_percent:d}BD * uses"
    )

    splits_df = unsubsumed_df.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - size) AS rest",
    )
    for part_col in ("head", "rest"):
        splits_df = splits_df.join(
            frequencies_df.toDF("scope", part_col, f"{part_col}_uses"),
            ["scope", part_col],
        )
    dice_expr = "2000000BD * uses div (1BD * head_uses + rest_uses) AS score"
    min_scores_df = splits_df.groupBy(*key_cols, "uses", "path_words").agg(
        expr(f"min(struct({dice_expr}, cut, head_uses, rest_uses)) AS weakest")
    )
    totals_df = broadcast_if_small(
        counts_df.filter("size = 0").selectExpr("scope", "uses AS scope_words")
    )
    return min_scores_df.join(totals_df, "scope").select(
        *key_cols, "uses", "weakest.*", "scope_words", "path_words"
    )


def get_top_collocations(scored_df: DataFrame, top_n: int = 2000) -> DataFrame:
    """Return the `top_n` rows per scope with a one-based `rank`, by descending score and frequency, then phrase bytes."""
    ranked_df = number_rows(
        scored_df,
        "rank",
        [desc("score"), desc("uses"), "phrase"],
        by=["scope"],
        start=1,
    )
    return ranked_df.filter(col("rank") <= top_n)
