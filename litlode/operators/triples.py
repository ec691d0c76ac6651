"""Extraction of (chemical, protein, disease) triples from paragraphs that mention all three kinds.

The last match of each kind is selected: it comes from the last sentence that mentions the kind, and
ties within that sentence go to the term that comes last in the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    format_string,
    isnotnull,
    sort_array,
    struct,
    when,
)

from litlode.operators.articles import extract_paragraphs, parse_articles
from litlode.operators.matching import term_mentions
from litlode.operators.tagging import tag_tokens
from litlode.operators.text import (
    PARAGRAPH_KEY,
    split_sentences,
    strip_non_ascii,
    tokenize,
)
from litlode.operators.vocabulary import KINDS

# Format string for one report entry: the article path, then its three terms.
REPORT_FORMAT = "%s contains \n: \tchemical:%s\n\tprotein:%s\n\tdisease:%s"


def _last_match_aggregate(
    kind: str, *extra_columns: str, position: str = "term_ord"
) -> Column:
    is_candidate = (col("kind") == kind) & isnotnull(position)
    return F.max(
        when(is_candidate, struct("sent_idx", position, "term", *extra_columns))
    )


def last_match(mentions: DataFrame) -> DataFrame:
    """Return the last match per paragraph and kind, whether or not the paragraph mentions the other kinds."""
    last = F.max(struct("sent_idx", "term_ord", "term")).alias("last")
    return (
        mentions.groupBy(*PARAGRAPH_KEY, "kind")
        .agg(last)
        .select(*PARAGRAPH_KEY, "kind", "last.*")
    )


def find_triples(
    mentions: DataFrame, keys: Sequence[str] = PARAGRAPH_KEY, sentences: bool = False
) -> DataFrame:
    """Return one row per paragraph with all three kinds: each selected term and its sentence index as `<kind>_sent`.

    `keys` identifies a paragraph and may include article columns to keep. With `sentences`, the selected
    sentences are included as `<kind>_sentence`, which avoids a join back to the text. Matches are
    aggregated map-side, so at most one row per paragraph is shuffled.
    """
    suffixes = {
        "term": "",
        "sent_idx": "_sent",
        **({"sentence": "_sentence"} if sentences else {}),
    }
    extra_columns = ["sentence"] if sentences else []
    last_matches = mentions.groupBy(*keys).agg(
        *[_last_match_aggregate(kind, *extra_columns).alias(kind) for kind in KINDS]
    )
    return last_matches.dropna(subset=KINDS).select(
        *keys,
        *[
            col(f"{kind}.{field}").alias(kind + suffix)
            for field, suffix in suffixes.items()
            for kind in KINDS
        ],
    )


def evidence_sentences(
    triples: DataFrame, keys: Sequence[str] = PARAGRAPH_KEY
) -> DataFrame:
    """Return each distinct (sent_idx, sentence) of `find_triples(..., sentences=True)` with its selected terms.

    A kind's column is null if its term was selected from another sentence.
    """
    structs_sql = ", ".join(
        f"struct({kind}_sent AS sent_idx, {kind}_sentence AS sentence)"
        for kind in KINDS
    )
    term_exprs = [
        f"IF({kind}_sent = sent_idx, {kind}, NULL) AS {kind}" for kind in KINDS
    ]
    sentences = triples.selectExpr("*", f"inline(array_distinct(array({structs_sql})))")
    return sentences.selectExpr(*keys, "sent_idx", "sentence", *term_exprs)


def attach_evidence(
    triples: DataFrame,
    dictionary: DataFrame | None = None,
    keys: Sequence[str] = PARAGRAPH_KEY,
    decimals: bool = False,
) -> DataFrame:
    """Return one row per triple and kind, with the selected sentence and its `evidence` as `token/TAG ...`.

    Expects the output of `find_triples(..., sentences=True)`. Only selected sentences are tagged, once each,
    and their tokens are reassembled within the triples' existing partitions.
    """
    sentence_key = [*keys, "sent_idx"]
    tagged = tag_tokens(
        tokenize(evidence_sentences(triples, keys), decimals=decimals), dictionary
    ).select(
        *sentence_key,
        struct("tok_idx", concat_ws("/", "token", "tag").alias("text")).alias("token"),
        when(col("tok_idx") == 0, struct("sentence", *KINDS)).alias("heading"),
    )
    sentences = tagged.groupBy(*sentence_key).agg(
        first("heading", ignorenulls=True).alias("heading"),
        concat_ws(" ", sort_array(collect_list("token"))["text"]).alias("evidence"),
    )
    by_kind = sentences.select("*", "heading.*").unpivot(
        [*sentence_key, "sentence", "evidence"], KINDS, "kind", "term"
    )
    return by_kind.filter("term IS NOT NULL").select(
        *keys, "kind", "term", "sent_idx", "sentence", "evidence"
    )


def evidence_by_triple(
    evidence: DataFrame, keys: Sequence[str] = PARAGRAPH_KEY
) -> DataFrame:
    """Pivot the output of `attach_evidence` to one row per triple, with `<kind>` and `<kind>_evidence` columns."""
    columns = [
        F.max(when(col("kind") == kind, col(source))).alias(kind + suffix)
        for source, suffix in (("term", ""), ("evidence", "_evidence"))
        for kind in KINDS
    ]
    return evidence.groupBy(*keys).agg(*columns)


def triple_report(triples: DataFrame) -> DataFrame:
    """Format each triple as a human-readable `report`."""
    return triples.select(
        *PARAGRAPH_KEY, format_string(REPORT_FORMAT, "path", *KINDS).alias("report")
    )


def changed_triples(mentions: DataFrame) -> DataFrame:
    """Find paragraphs whose triple differs between the original and expanded vocabularies, in a single pass.

    Each mention has its term's position in both, as `old_ord` (null for a new term) and `new_ord`.
    """
    old_columns, new_columns = (
        [f"{version}_{kind}" for kind in KINDS] for version in ("old", "new")
    )
    last_matches = mentions.groupBy(*PARAGRAPH_KEY).agg(
        *[
            _last_match_aggregate(kind, position=f"{version}_ord")["term"].alias(
                f"{version}_{kind}"
            )
            for version in ("old", "new")
            for kind in KINDS
        ]
    )
    had_triple = concat(*old_columns).isNotNull()
    changed = last_matches.dropna(subset=new_columns).filter(
        ~had_triple | (array(*old_columns) != array(*new_columns))
    )
    return changed.select(
        *PARAGRAPH_KEY,
        when(had_triple, "changed").otherwise("added").alias("change"),
        *[when(had_triple, col(name)).alias(name) for name in old_columns],
        *new_columns,
    )


def mine_paragraphs(
    paragraphs: DataFrame, terms: DataFrame, sentences: bool = False
) -> DataFrame:
    """Extract triples from raw paragraph `text`. All other columns form the paragraph key and are preserved."""
    mentions = term_mentions(
        tokenize(split_sentences(strip_non_ascii(paragraphs))), terms
    )
    return find_triples(
        mentions, [name for name in paragraphs.columns if name != "text"], sentences
    )


def mine_files(files: DataFrame, terms: DataFrame) -> DataFrame:
    """Extract triples from the `content` of article files, keeping their other columns. Skip unreadable files."""
    return mine_paragraphs(
        extract_paragraphs(parse_articles(files)).drop("content", "error"), terms
    )
