import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from litlode.llm import jobs
from litlode.llm.pseudo_likelihood import fit_masked_model, score_likelihood
from litlode.llm.window_network import WindowNetwork
from litlode.llm.words import split_words
from tests.files import sample_folder
from tests.llm.rows import make_edge_case_documents, make_documents, prose

# Synthetic sentences in which each animal always co-occurs with the same sound.
SENTENCES = ["the cat purrs.", "the dog barks.", "the cow moos.", "the owl hoots."]
TOKEN_PATTERN = r"\w+|\S"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return make_documents(
        spark, [" ".join(rng.choices(SENTENCES, k=300)) for _ in range(400)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_masked_model(corpus, replica_tokens=200_000)


def compute_token_probabilities(model, *texts):
    return np.exp(
        model.token_log_probabilities(split_words(pa.array(texts), marks=True))
    )


def test_split_words_tokenizes_words_and_punctuation():
    words = split_words(
        pa.array(["skipped", "Né 2x,“a” b", "", "c!"]).slice(1), marks=True
    )
    assert [word.decode() for word in words.values.to_pylist()] == [
        "Né",
        "2x",
        ",",
        "a",
        "b",
        "c",
        "!",
    ]
    assert words.per_text.tolist() == [5, 0, 2]


def test_gradient_matches_finite_differences():
    network = WindowNetwork(bits=8, input_bits=3, embedding=3, hidden=5)
    rng = np.random.default_rng(0)
    weights = 0.5 * rng.normal(size=len(network.initial_weights(0)))
    batch = (
        network.paths(rng.uniform(1, 9, 256)),
        rng.integers(9, size=(9, 4)),
        rng.integers(256, size=9),
    )
    baseline = network.log_probabilities(weights, *batch).mean()
    perturbed = [
        network.log_probabilities(weights + 1e-6 * step, *batch).mean()
        for step in np.eye(len(weights))
    ]
    assert network.gradient(weights, *batch) == pytest.approx(
        (baseline - np.array(perturbed)) / 1e-6, abs=1e-4
    )


def test_predictions_use_bidirectional_context(model):
    assert (
        compute_token_probabilities(model, "the cat purrs. the owl hoots.").min() > 0.8
    )
    _, animal_prob, sound_prob, _ = compute_token_probabilities(model, "the cat barks.")
    assert animal_prob < 0.1 and sound_prob < 0.1


def test_masked_token_probabilities_sum_to_one(model):
    vocabulary = [word.decode() for word in model.lexicon.words.to_pylist()]
    assert (
        0.99
        < sum(
            compute_token_probabilities(model, f"the {word} moos.")[1]
            for word in vocabulary
        )
        <= 1 + 1e-6
    )


def test_model_is_independent_of_partitioning(corpus, model):
    repartitioned_model = fit_masked_model(
        corpus.repartition(7), replica_tokens=200_000
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-3)


def test_edge_case_scores_equal_sum_of_token_log_probabilities(spark):
    docs_df = make_edge_case_documents(spark, "n_tokens", "perplexity", "draw")
    model = fit_masked_model(docs_df)
    rows = score_likelihood(docs_df, model).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        log_probs = model.token_log_probabilities(
            split_words(pa.array([row.text or ""]), marks=True)
        )
        assert (row.n_tokens, row.log_likelihood) == (
            len(log_probs),
            pytest.approx(log_probs.sum(), rel=1e-5),
        )
        assert math.isfinite(row.log_likelihood) and (row.perplexity is None) == (
            row.n_tokens == 0
        )


def reference_log_likelihood(model, counts, text):
    """Compute the log-likelihood per token and bit, using the trained weights and independently computed counts."""

    def hash_token(word):
        hashed = 0
        for chunk in (word.encode()[:8], word.encode()[-8:]):
            hashed = (
                (hashed ^ hashed >> 32 ^ int.from_bytes(chunk, "little"))
                * 0x9E3779B97F4A7C15
                % 2**64
            )
        return hashed // 2**49 + 2**15 * ("A" <= word[0] <= "Z")

    bucket_counts = np.full(2**16, (list(counts.values()).count(1) + 0.5) / 2**16)
    np.add.at(bucket_counts, list(map(hash_token, counts)), list(counts.values()))
    embeddings, hidden_weights, hidden_bias, output_weights = model.network.layers(
        model.weights.astype(float)
    )
    tokens, total = re.findall(TOKEN_PATTERN, text), 0
    input_ids = [0, 0, *(1 + hash_token(token) // 4 for token in tokens), 0, 0]
    for i, token in enumerate(tokens):
        window = embeddings[input_ids[i : i + 2] + input_ids[i + 3 : i + 5]].ravel()
        hidden = (window @ hidden_weights + hidden_bias[0]).clip(0)
        candidates = bucket_counts
        for bit, logit in zip(
            map(int, f"{hash_token(token):016b}"), hidden @ output_weights
        ):
            branches = candidates.reshape(2, -1)
            odds = np.exp([0, logit]) * branches.sum(axis=1)
            candidates = branches[bit]
            total += math.log(odds[bit] / odds.sum())
        total += math.log(counts[token] / bucket_counts[hash_token(token)])
    return total


def test_scores_match_reference_forward_pass_for_any_lexicon_size(
    spark, nothing_is_small
):
    texts = [prose(seed % 8, 200) for seed in range(10)] + [
        prose(10, 200).title(),
        f"wren {'long' * 5000} " * 3,
    ]
    counts = Counter(re.findall(TOKEN_PATTERN, " ".join(texts)))
    scores = []
    eval_df = make_documents(spark, [texts[0], texts[0], *texts[-2:], prose(11, 200)])
    for lexicon_bytes in (0, 700, 1 << 20):
        model = fit_masked_model(
            make_documents(spark, texts), lexicon_bytes=lexicon_bytes
        )
        lexicon = dict(zip(model.lexicon.words.to_pylist(), model.lexicon.uses))
        assert sum(map(len, lexicon)) <= lexicon_bytes
        assert lexicon | dict(model.rare_counts.collect()) == {
            word.encode(): count for word, count in counts.items()
        }
        *seen, unseen = rows = sorted(score_likelihood(eval_df, model).collect())
        for row in seen:
            assert row.log_likelihood == pytest.approx(
                reference_log_likelihood(model, counts, row.text), rel=1e-5
            )
        assert unseen.log_likelihood == pytest.approx(
            np.log(compute_token_probabilities(model, unseen.text)).sum(), rel=1e-5
        )
        assert -math.inf < unseen.log_likelihood < seen[0].log_likelihood
        scores.append([row.log_likelihood for row in rows])
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(
        scores[2]
    )


def test_context_disambiguates_equally_frequent_words(spark):
    rng = random.Random(0)
    pairs = [f"cue{i} word{i}." for i in range(500)]
    model = fit_masked_model(
        make_documents(spark, [" ".join(rng.sample(pairs, 500)) for _ in range(1200)])
    )
    candidates = [
        f". cue{cue} word{i}. cue0" for cue in range(0, 500, 5) for i in range(500)
    ]
    probs = compute_token_probabilities(model, *candidates).reshape(100, 500, 5)[
        :, :, 2
    ]
    assert np.mean(probs.argmax(axis=1) == np.arange(0, 500, 5)) >= 0.9


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = fit_masked_model(make_documents(spark, []))
    assert score_likelihood(make_documents(spark, []), model).collect() == []
    assert (
        -100
        < score_likelihood(make_documents(spark, ["Some words."]), model)
        .first()
        .log_likelihood
        < 0
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    docs_df = jobs.read_table(spark, sample_folder(), "documents")
    model = fit_masked_model(docs_df.filter("doc_id >= 200"))
    rng = random.Random(0)
    held_out_df = docs_df.filter("doc_id < 200").join(
        jobs.read_table(spark, sample_folder(), "labels"), "doc_id"
    )
    texts = [row.text.split() for row in held_out_df.filter("quality = 1").collect()]
    variants = [
        " ".join(ordering)
        for words in texts
        for ordering in (words, rng.sample(words, len(words)))
    ]
    scores = np.array(
        [
            row.log_likelihood
            for row in score_likelihood(
                make_documents(spark, variants), model
            ).collect()
        ]
    )
    assert np.mean(scores[::2] > scores[1::2]) > 0.95
