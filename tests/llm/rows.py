"""Synthetic test documents, including edge cases that every operator must handle."""

import random

SYLLABLES = "an be ca do el fi go hu in ja ké lo mü na or pi ra so tu ve".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's  2024:\tİstanbul, ΟΔΟΣ, naïve é J̌ 日本語 🙂!!\r\n\r\n  we'll\x1cgo\x00 <|endoftext|> ",
    "a" * 30_000,
    "same words again " * 3,
    "same words again " * 3,
]


def prose(seed: int, words: int) -> str:
    """Generate deterministic text from random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3], k=words)
    return (
        "".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + sep
            for sep in separators
        )
        + "end."
    )


def make_documents(spark, texts):
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_documents(spark, *conflicting_cols: str):
    """Create a DataFrame with edge-case texts, a very long text, a duplicate row, a null ID and extra named columns."""
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 70_000)]),
        (3, "one"),
        (None, "a text without an id"),
    ]
    extra_cols = [
        f"'unrelated' AS `{name}`" for name in ("odd.name", *conflicting_cols)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", *extra_cols
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
