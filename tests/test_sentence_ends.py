"""Tests for learned sentence boundary detection. The test text is synthetic and was split into sentences by hand."""

import itertools
import random
import re

import pytest

from litlode.models.sentence_ends import (
    SENTENCE_MODEL_SCHEMA,
    fit_sentence_model,
    split_learned_sentences,
)
from litlode.plans import text
from litlode.storage.scratch import checkpoint
from litlode.storage.workspace import Workspace
from tests.brute_force.text import group_by_key
from tests.compare import assert_same_rows, rows_of

TRAINING_SENTENCES = [
    "The dose was doubled in the second week.",
    "The effect is shown in Fig. 2 and Fig. 3 for both groups.",
    "We follow Lind et al. (1999) in this.",
    "Lind et al. found no such effect in mice.",
    "We thank Dr. Lind and Dr. Okafor for the samples.",
    "This was first seen by Okafor and later by Lind in a larger group.",
    "Some acids, e.g. the weak ones, did not bind at all.",
    "The levels rose by 4 and 9 units, respectively.",
    "It was given to mice.",
    "Did the fever return in the second week?",
    "12 mice were left out of the study.",
]
EXPECTED_SENTENCE_SPLITS = [
    [
        "The curve (Fig.\n 7) is flat.",
        "It fell by 2.5 and 3, respectively.",
        "40 rats were used.",
    ],
    ["We asked Dr. Novak.", "Novak et al. disagree, e.g. on doses!", "Why?"],
    ["This was shown by Novak et al.", "The rest is new"],
    ["We ate a fig.", "2 were left in the ConFig.", "3 were not."],
]


def paragraphs(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "para_idx int, ascii_text string"
    )


def make_training_texts():
    rng = random.Random(0)
    return [" ".join(rng.choices(TRAINING_SENTENCES, k=6)) for _ in range(100)]


def abbreviations(model):
    return {row.word for row in model.filter("role = 'abbreviation'").collect()}


@pytest.fixture(scope="module")
def model(spark):
    return checkpoint(fit_sentence_model(paragraphs(spark, make_training_texts())))


def test_distinguishes_abbreviations_from_common_sentence_final_words(model):
    assert abbreviations(model) == {"Fig", "al", "Dr", "e.g"}


def test_abbreviation_detection_is_independent_of_spelling_and_corpus_size(spark):
    respelled = [
        paragraph.replace("Fig.", "Qzx.").replace(" al.", " wv.")
        for paragraph in make_training_texts()
    ]
    assert abbreviations(fit_sentence_model(paragraphs(spark, respelled * 50))) == {
        "Qzx",
        "wv",
        "Dr",
        "e.g",
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_unseen_text_matches_manual_sentence_splits(spark, model, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    expected = [
        *EXPECTED_SENTENCE_SPLITS,
        EXPECTED_SENTENCE_SPLITS[0],
        ["See Fig. 1."] * 3000,
    ]
    texts = [" " + " \t".join(sentences) + "\n" for sentences in expected]
    result_df = split_learned_sentences(
        paragraphs(spark, [*texts, None, "", " \n"]), model
    )
    assert_same_rows(
        result_df,
        [
            (i, *sentence)
            for i, para in enumerate(expected)
            for sentence in enumerate(para)
        ],
    )
    assert (
        "Exchange" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == is_large


def test_empty_input_yields_empty_model_that_accepts_all_boundaries(spark, odd):
    assert fit_sentence_model(paragraphs(spark, [None, ""])).collect() == []
    articles = spark.createDataFrame(
        odd.ingest_articles, "path string, para_idx int, text string, ascii_text string"
    )
    result_df = split_learned_sentences(
        articles, spark.createDataFrame([], SENTENCE_MODEL_SCHEMA)
    )
    assert_same_rows(result_df, odd.split_sentences)


def test_sample_keeps_figure_references_and_citations_intact_and_rerun_reuses_model(
    spark, sample, tmp_path
):
    def index_by_boundary(rows):
        """Index each sentence by its paragraph key and the paragraph text up to its end, ignoring whitespace."""
        return {
            (key, "".join(prefix.split())): sentence
            for key, sentences in group_by_key(
                (row[:2], row[3]) for row in sorted(rows)
            ).items()
            for prefix, sentence in zip(itertools.accumulate(sentences), sentences)
        }

    workspace = Workspace(spark, str(tmp_path))
    accepted = index_by_boundary(
        rows_of(
            text.learn_sentence_boundaries(spark, sample.data_dir, workspace.folder)
        )
    )
    candidates = index_by_boundary(sample.split_sentences)
    false_boundaries = {
        key
        for key, sentence in candidates.items()
        if re.search(r"\b(Fig|et al)\.\Z", sentence)
    }
    assert accepted.keys() <= candidates.keys() and len(false_boundaries) > 600
    assert len(false_boundaries & accepted.keys()) <= 0.05 * len(false_boundaries)
    assert len(accepted.keys() - false_boundaries) >= 0.98 * (
        len(candidates) - len(false_boundaries)
    )
    assert {"Fig", "al"} <= {
        row.word for row in workspace.read("learned_abbreviations").collect()
    }

    model_path = workspace.latest("sentence_model")
    text.learn_sentence_boundaries(spark, sample.data_dir, workspace.folder)
    assert workspace.latest("sentence_model") == model_path
