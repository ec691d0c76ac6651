"""Tests for merging multi-word terms into single tokens. The sentences and terms are synthetic."""

import pytest

from litlode.operators.contexts import merge_phrase_tokens
from litlode.operators.matching import build_phrase_lookup
from tests.compare import assert_same_rows

TERMS = ["a b", "a b c d", "b c", "c c", "d", "x,y"]
UNITS = {
    ("A b c D a B c",): ["a b c d", "a b", "c"],
    ("d a", "b c c c c"): ["d", "a", "b c", "c c", "c"],
    ("X , y x,y x,", "y a"): ["x , y", "x , y", "x", ",", "y", "a"],
    ("b",): ["b"],
}


def make_sentences(spark):
    rows = [
        ("p", para_idx, *sentence)
        for para_idx, texts in enumerate(UNITS)
        for sentence in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows[::-1], "path string, para_idx int, sent_idx int, sentence string"
    )


def make_phrases(spark, terms):
    rows = [("disease", term, term_ord) for term_ord, term in enumerate(terms)]
    return build_phrase_lookup(
        spark.createDataFrame(rows, "kind string, term string, term_ord int")
    )


def test_phrase_merge_scans_input_once_and_respects_sentence_boundaries(spark):
    sentences_df = make_sentences(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    merged = merge_phrase_tokens(
        sentences_df.mapInArrow(count_rows, sentences_df.schema),
        make_phrases(spark, TERMS),
    )
    assert_same_rows(merged, [(tokens,) for tokens in UNITS.values()])
    assert rows_read.value == sum(map(len, UNITS)) and not merged.inputFiles()


@pytest.mark.usefixtures("nothing_is_small")
def test_phrase_merge_gives_same_result_when_lookup_is_too_large_to_broadcast(spark):
    merged = merge_phrase_tokens(make_sentences(spark), make_phrases(spark, TERMS))
    assert_same_rows(merged, [(tokens,) for tokens in UNITS.values()])


def test_tokens_are_not_merged_without_multi_word_terms(spark):
    merged = merge_phrase_tokens(
        make_sentences(spark).filter("para_idx = 1"), make_phrases(spark, ["d"])
    )
    assert_same_rows(merged, [(list("dabcccc"),)])
