"""Tests for linear-chain inference, against exhaustive enumeration and sequential dynamic programming."""

import itertools

import numpy as np
import pytest

from litlode.functions import lattice
from litlode.functions.lattice import (
    viterbi_decode,
    forward_backward,
    compute_span_probabilities,
)


def make_random_block(seed, lengths, n_labels, scale, one_model):
    """Return random (scores, transitions, lengths), with weights in {-scale, 0, scale} so that many labellings tie."""
    rng = np.random.default_rng(seed)
    scores = rng.integers(-1, 2, (n_labels, sum(lengths)))
    trans = rng.integers(-1, 2, (n_labels, n_labels, 1 if one_model else len(lengths)))
    return scores * scale, trans * scale, np.array(lengths)


def iter_chains(scores, trans, lengths):
    for chain, (end, length) in enumerate(zip(np.cumsum(lengths), lengths)):
        yield chain, slice(end - length, end), scores[:, end - length : end], trans[
            :, :, chain % trans.shape[2]
        ]


@pytest.mark.parametrize("one_model", [True, False])
@pytest.mark.parametrize("scale", [0.1, 1.0, 2000.0])
@pytest.mark.parametrize("n_labels", [1, 2, 3])
@pytest.mark.parametrize("seed", range(3))
def test_short_chains_match_enumeration(seed, n_labels, scale, one_model):
    block = make_random_block(seed, [4, 1, 6, 2, 1], n_labels, scale, one_model)
    posterior, (path, best_scores) = forward_backward(
        *block, pairs=True
    ), viterbi_decode(*block)
    expected_pairs = np.zeros(block[1].shape)
    for chain, tokens, scores, trans in iter_chains(*block):
        all_paths = np.array(
            list(itertools.product(range(n_labels), repeat=scores.shape[1]))
        )
        totals = scores[all_paths, np.arange(all_paths.shape[1])].sum(axis=1) + trans[
            all_paths[:, :-1], all_paths[:, 1:]
        ].sum(axis=1)
        log_z = np.logaddexp.reduce(totals)
        probs = np.exp(totals - log_z)
        one_hot = np.eye(n_labels)[all_paths]
        assert posterior.log_z[chain] == pytest.approx(log_z)
        assert np.allclose(
            posterior.probs[:, tokens], np.einsum("p,ptl->lt", probs, one_hot)
        )
        expected_pairs[:, :, 0 if one_model else chain] += np.einsum(
            "p,pti,ptj->ij", probs, one_hot[:, :-1], one_hot[:, 1:]
        )
        assert list(path[tokens]) == list(all_paths[totals.round(6).argmax()])
        assert best_scores[chain] == pytest.approx(totals.max())
    assert np.allclose(posterior.pairs, expected_pairs)


@pytest.mark.parametrize("one_model", [True, False])
@pytest.mark.parametrize("scale", [1.0, 64.0, 512.0])
@pytest.mark.parametrize("lengths", [[47, 48, 49, 96, 97], [3, 12_000, 1, 700]])
def test_chunked_chains_match_sequential_recursion(lengths, scale, one_model):
    block = make_random_block(0, lengths, 3, scale, one_model)
    posterior, (path, _) = forward_backward(*block, pairs=True), viterbi_decode(*block)
    for chain, tokens, scores, trans in iter_chains(*block):
        forward = scores.copy()
        backward = np.zeros_like(scores)
        best = scores.copy()
        for t in range(1, scores.shape[1]):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, None] + trans)
            backward[:, -t - 1] = np.logaddexp.reduce(
                trans + scores[:, -t] + backward[:, -t], axis=1
            )
            best[:, -t - 1] += (trans + best[:, -t]).max(axis=1)
        labels = [best[:, 0].argmax()]
        for t in range(1, scores.shape[1]):
            labels.append((trans[labels[-1]] + best[:, t]).argmax())
        log_z = np.logaddexp.reduce(forward[:, -1])
        assert posterior.log_z[chain] == pytest.approx(log_z, rel=1e-12)
        assert np.allclose(
            posterior.probs[:, tokens], np.exp(forward + backward - log_z), atol=1e-6
        )
        assert list(path[tokens]) == labels
    assert posterior.pairs.sum() == pytest.approx(sum(lengths) - len(lengths))


@pytest.mark.parametrize("one_model", [True, False])
def test_short_chains_decode_with_one_argmax_per_token_regardless_of_label_count(
    monkeypatch, one_model
):
    block = make_random_block(0, [1, 12, 30] * 40, 20, 1.0, one_model)
    batch_sizes = []
    original_first_best = lattice._first_best
    expected_paths = [
        viterbi_decode(scores, trans[:, :, None], np.array(scores.shape[1:]))[0]
        for _, _, scores, trans in iter_chains(*block)
    ]

    def spy_first_best(suffix_scores, transitions):
        batch_sizes.append(suffix_scores.shape[1])
        return original_first_best(suffix_scores, transitions)

    monkeypatch.setattr(lattice, "_first_best", spy_first_best)
    assert list(viterbi_decode(*block)[0]) == list(np.concatenate(expected_paths))
    assert sum(batch_sizes) == block[2].sum()


def test_tie_break_at_first_token_propagates_through_long_chain():
    path, _ = viterbi_decode(
        np.zeros((2, 20_000)), -np.eye(2)[:, :, None], np.array([20_000])
    )
    assert list(path) == [0, 1] * 10_000


@pytest.mark.parametrize("scale", [0.1, 1.0, 2000.0])
@pytest.mark.parametrize("n_labels", [1, 2, 3])
@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize(
    "sequel",
    [lambda label: label, lambda label: 2 * (label > 0)],
    ids=["repeats", "O, B and I"],
)
def test_span_probabilities_match_enumeration(seed, n_labels, scale, sequel):
    block = make_random_block(seed, [4, 1, 7, 2, 1], n_labels, scale, one_model=True)
    continues_span = sequel(np.arange(n_labels))[:, None] == np.arange(n_labels)
    path, expected = viterbi_decode(*block)[0], []
    for _, tokens, scores, trans in iter_chains(*block):
        all_paths = np.array(
            list(itertools.product(range(n_labels), repeat=scores.shape[1]))
        )
        totals = scores[all_paths, np.arange(all_paths.shape[1])].sum(axis=1) + trans[
            all_paths[:, :-1], all_paths[:, 1:]
        ].sum(axis=1)
        probs = np.exp(totals - np.logaddexp.reduce(totals))
        matches_path = all_paths == path[tokens]
        boundaries = np.pad(
            ~continues_span[all_paths[:, :-1], all_paths[:, 1:]],
            [(0, 0), (1, 1)],
            constant_values=True,
        )
        for start, stop in itertools.pairwise(
            np.flatnonzero(boundaries[matches_path.all(axis=1)])
        ):
            covers_span = matches_path[:, start:stop].all(axis=1)
            is_exact = covers_span & boundaries[:, start] & boundaries[:, stop]
            expected.append(
                (
                    tokens.start + start,
                    stop - start,
                    probs @ covers_span,
                    probs @ is_exact,
                )
            )
    assert np.allclose(
        np.column_stack(compute_span_probabilities(*block, path, continues_span)),
        expected,
    )


def test_span_probability_retains_precision_in_very_long_chain():
    scores = np.tile([[30.0], [0.0]], 200_000)
    scores[:, 70_000:70_050] = [[0.0], [1.0]]
    block = scores, np.zeros((2, 2, 1)), np.array([200_000])
    spans = compute_span_probabilities(
        *block, viterbi_decode(*block)[0], np.eye(2, dtype=bool)
    )
    assert spans.lengths[1] == 50 and spans.exact[1] == pytest.approx(
        (1 + np.exp(-1)) ** -50, rel=1e-7
    )
