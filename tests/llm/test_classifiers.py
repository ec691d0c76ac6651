import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from litlode.llm import jobs
from litlode.llm.labelled import sample_training_examples
from litlode.llm.quality import extract_document_features, fit_quality, score_quality
from litlode.llm.toxicity import (
    MARGIN_THRESHOLDS,
    WINDOW_BYTES,
    build_compressor,
    fit_toxicity,
    score_toxicity,
)
from tests.brute_force.text import group_by_key
from tests.compare import assert_same_rows
from tests.files import sample_folder
from tests.llm.rows import (
    make_edge_case_documents,
    make_documents,
    get_executed_plan,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


@pytest.mark.parametrize(
    "job, label, rare, fold, threshold, least_f1",
    [
        (jobs.quality_scores, "quality", 0, (0, 5), 0.3, 0.97),
        (jobs.toxicity_scores, "toxic", 1, (1, 3), 0.7, 0.9),
    ],
)
def test_held_out_accuracy(spark, job, label, rare, fold, threshold, least_f1):
    folder = sample_folder("sf0.1")
    true_labels = dict(
        jobs.read_table(spark, folder, "labels").select("doc_id", label).collect()
    )
    rows = job(spark, folder).collect()
    assert len(rows) == jobs.read_table(spark, folder, "documents").count()
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    flagged, actual = np.array(held_out).T == rare
    assert 2 * (flagged & actual).sum() / (flagged.sum() + actual.sum()) >= least_f1
    assert flagged[~actual].mean() < 0.01


def test_sampling_caps_examples_per_class_and_skips_invalid_labels(spark):
    labels = [(doc_id, int(doc_id > 5), 0) for doc_id in range(500)]
    labels += [(0, 1, 0), (1, 0, 0), (500, None, 0), (501, 7, 0), (None, 1, 0)]
    sample = sample_training_examples(
        make_documents(spark, ["x"] * 502),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        "quality",
        20,
    )
    assert sample.totals == (5, 494)
    assert dict(sample.rows.groupBy("label").count().collect()) == {0: 5, 1: 20}


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    texts = [
        prose(seed, 30 + seed) + " BUY 4!" * (seed % 3 == 0) * (seed % 2)
        for seed in range(90)
    ]
    labels = np.arange(90) % 3 > 0
    labels_df = spark.createDataFrame(
        [(i, int(label), 0) for i, label in enumerate(labels)], LABELS_SCHEMA
    )
    model = fit_quality(
        make_documents(spark, texts), labels_df, pooling=0.3, shrinkage=0.2
    )

    features = extract_document_features(pa.array(texts))
    densities = []
    class_covariances = [
        np.cov(features[labels == label].T, bias=True) for label in (0, 1)
    ]
    for label, prior in enumerate([31 / 92, 61 / 92]):
        pooled = (
            0.7 * class_covariances[label]
            + 0.3 * (class_covariances[0] + 2 * class_covariances[1]) / 3
        )
        covariance = 0.8 * pooled + np.diag(0.2 * np.diag(pooled) + 1e-4)
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = [
        row.score
        for row in score_quality(make_documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


def test_toxicity_detects_unseen_word_forms_at_end_of_long_document(spark):
    # The insults are invented for the test.
    insults = ["grubwix", "grubwixes", "snorkwitz", "snorkwitzy"]
    texts = [prose(seed, 20 + seed * 5) for seed in range(200)]
    texts[::4] = [
        f"{insults[i % 4]} {text} {insults[i % 3]}" for i, text in enumerate(texts[::4])
    ]
    labels_df = spark.createDataFrame(
        [(i, 1, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    assert {
        word.decode()
        for word in re.findall(rb" ([a-z]+)[\x80-\xff]", model.dictionaries.toxic)
    } == set(insults)
    assert b"grubwix" not in model.dictionaries.ordinary

    unseen_texts = [prose(999, 20_000), prose(999, 20_000) + " Grubwixed, SNORKWITZ!"]
    clean_score, toxic_score = (
        row.score
        for row in score_toxicity(make_documents(spark, unseen_texts), model).collect()
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_toxicity_detects_short_insult_when_most_frequent(spark):
    # The insults are invented for the test.
    texts = [prose(seed, 60) for seed in range(200)]
    texts[::4] = [
        f"{text} zwurx zwurx {'snorkwitz' * (i % 4 > 0)}"
        for i, text in enumerate(texts[::4])
    ]
    labels_df = spark.createDataFrame(
        [(i, 1, int(i % 4 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, texts), labels_df)
    assert b" zwurx" in model.dictionaries.toxic
    assert (
        score_toxicity(
            make_documents(spark, [prose(999, 60) + " Zwurx, zwurx!"]), model
        )
        .first()
        .score
        > 0.7
    )


def make_toxic_text(rng):
    return " ".join(
        "".join(random.Random(rng.randrange(3000)).choices("bdkqwxyz", k=9))
        for _ in range(60)
    )


def ideographs(seed, count):
    return "".join(
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(40), k=3 * count)
    )


# Synthetic toxic text: a very large vocabulary, a phrase of harmless words, text without spaces, and a very long word.
@pytest.mark.parametrize(
    "harmless, abuse, examples",
    [
        (
            lambda seed, num_words: prose(seed, 4 * num_words),
            lambda rng: f" {make_toxic_text(rng)} ",
            4000,
        ),
        (prose, lambda rng: " go do an el ", 400),
        (ideographs, lambda rng: "一七三不", 400),
        (prose, lambda rng: f" {'grubwixsnorkwitz'[::-1] * 5} ", 400),
    ],
    ids=["3,000 words", "phrase", "no blanks", "long word"],
)
def test_toxicity_learns_varied_toxic_patterns(spark, harmless, abuse, examples):
    rng = random.Random(0)
    toxic_spans = [abuse(rng) * (i % 4 == 0) for i in range(examples + 400)]
    texts = [
        harmless(2 * i, 20) + span + harmless(2 * i + 1, i % 40)
        for i, span in enumerate(toxic_spans)
    ]
    labels_df = spark.createDataFrame(
        [(i, 1, int(i % 4 == 0)) for i in range(examples)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        make_documents(spark, texts[examples:]),
        fit_toxicity(make_documents(spark, texts), labels_df),
    )
    flagged = np.array([row.score >= 0.7 for row in scored_df.collect()]).reshape(-1, 4)
    assert flagged[:, 0].mean() >= 0.9 and flagged[:, 1:].mean() <= 0.01


def test_toxic_dictionary_excludes_harmless_words_from_duplicated_documents(spark):
    # The insult is invented for the test.
    texts = [
        prose(i, 30) + " snorkwitz " * (i % 4 == 0) + prose(i + 500, 30)
        for i in range(400)
    ]
    texts += [f"{prose(1000, 200)} snorkwitz {i}" for i in range(60)]
    labels_df = spark.createDataFrame(
        [(i, 1, int("snorkwitz" in text)) for i, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    toxic_dict = fit_toxicity(
        make_documents(spark, texts), labels_df
    ).dictionaries.toxic
    assert b"snorkwitz" in toxic_dict and set(
        re.findall(rb" ([a-z]+)[\x80-\xff]", toxic_dict)
    ) <= {b"end", b"snorkwitz"}


def test_toxicity_scores_match_reference_implementation(spark):
    model = jobs.train_toxicity_model(spark, sample_folder())
    docs = jobs.read_table(spark, sample_folder(), "documents")
    ordinary_dict, toxic_dict = model.dictionaries
    compress_baseline = build_compressor(ordinary_dict).compress
    compress_combined = build_compressor(toxic_dict + ordinary_dict).compress
    for row in score_toxicity(docs.filter("doc_id < 300"), model).collect():
        windowed_words, offset = [], 0
        for word in map(str.encode, re.findall(r"[^\W_]+", row.text.lower())):
            checksum = (xxhash.xxh64_intdigest(word) & 0xFFFF | 0x8080).to_bytes(
                2, "little"
            )
            windowed_words.append((offset // WINDOW_BYTES, b" " + word + checksum))
            offset += len(word) + 3
        windows = [
            b"".join(words) + b"\x01" * 32
            for words in group_by_key(windowed_words).values()
        ]
        margins = [
            len(compress_baseline(window)) - len(compress_combined(window))
            for window in windows
        ]
        threshold_counts = [
            sum(margin >= threshold for margin in margins)
            for threshold in MARGIN_THRESHOLDS
        ]
        max_rolling_sum = max(
            sum(min(max(m - 2, 0), 4) for m in margins[i : i + 16])
            for i in range(len(margins))
        )
        features = np.log1p(
            [
                len(margins),
                *threshold_counts,
                *sorted([0, 0, 0, *margins])[-3:],
                max_rolling_sum,
            ]
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-features @ model.weights - model.bias))
        )


@pytest.mark.parametrize(
    "job, fold", [(jobs.quality_scores, "% 5 = 0"), (jobs.toxicity_scores, "% 3 = 1")]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, fold):
    flipped_labels = [
        f"IF(crc32(string(doc_id)) {fold}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    ]
    for name, columns in {
        "documents": ["*"],
        "labels": ["doc_id", *flipped_labels],
    }.items():
        jobs.read_table(spark, sample_folder(), name).selectExpr(
            *columns
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, sample_folder()).collect())


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_classifiers_handle_edge_case_documents(spark, fit, score):
    docs = make_edge_case_documents(spark, "score", "label", "profile")
    model = fit(
        docs,
        spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)], LABELS_SCHEMA),
    )
    scored_df = score(docs, model)
    rows = scored_df.collect()
    assert len(rows) == docs.count() and sorted(scored_df.columns) == sorted(
        docs.columns
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[
        6
    ].score == pytest.approx(rows[7].score)
    assert get_executed_plan(scored_df.filter("score > 0.5")).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_empty_training_set_falls_back_to_base_rate(spark, fit, score):
    with pytest.warns(UserWarning, match="base rate"):
        model = fit(make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score(make_documents(spark, []), model).collect() == []
    assert score(
        make_documents(spark, ["Some words."]), model
    ).first().score == pytest.approx(0.5)
