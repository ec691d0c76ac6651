"""Reference implementations of the wiki and chain model jobs, using token-by-token forward-backward and Viterbi."""

import itertools
import re
import unicodedata
from collections import Counter, namedtuple
from fractions import Fraction
from functools import cached_property

import numpy as np

from tests.brute_force import text
from tests.brute_force.articles import inner_text, parse

Revision = namedtuple(
    "Revision", "entry_id export_file page_id title rev_idx revision_id text"
)
LABELS = ("A", "B")


def find_children(element, name):
    return [child for child in element if child.tag.split("}")[-1] == name]


def child_text(element, name):
    return next(map(inner_text, find_children(element, name)), None)


def child_id(element):
    digits = (child_text(element, "id") or "").strip()
    return (
        int(digits)
        if re.fullmatch("[-+]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
        else None
    )


def extract_features(token):
    return "W=" + token.lower(), "IsCapitalized=" + (
        "true" if unicodedata.category(token[0]) == "Lu" else "false"
    )


def parameters(tokens, labelling):
    """Yield the key of every weight that contributes to a labelling's score, once per occurrence."""
    for token, label in zip(tokens, labelling):
        yield "bias", "", label
        yield from (("emit", feature, label) for feature in extract_features(token))
    yield from (("trans", *pair) for pair in itertools.pairwise(labelling))


def infer(tokens, weights, labels=LABELS):
    """Run forward-backward and return log_z, per-token label marginals and expected transition counts."""
    scores = np.array(
        [
            [sum(weights[key] for key in parameters([t], [label])) for label in labels]
            for t in tokens
        ],
        float,
    )
    trans = np.array([[weights["trans", a, b] for b in labels] for a in labels], float)
    alpha, beta = scores.copy(), np.zeros_like(scores)
    for pos in range(1, len(tokens)):
        alpha[pos] += np.logaddexp.reduce(alpha[pos - 1][:, None] + trans, axis=0)
        beta[-pos - 1] = np.logaddexp.reduce(trans + scores[-pos] + beta[-pos], axis=1)
    log_z = float(np.logaddexp.reduce(alpha[-1]))
    pair_probs = np.exp(
        alpha[:-1, :, None] + trans + (scores + beta)[1:, None, :] - log_z
    )
    marginals = np.exp(alpha + beta - log_z)
    return (
        log_z,
        marginals / marginals.sum(1, keepdims=True),
        (pair_probs / pair_probs.sum((1, 2), keepdims=True)).sum(0),
    )


def counts(chains, weights, labels=LABELS):
    observed, expected = Counter(), Counter()
    for tokens, gold_labels in chains:
        observed.update(parameters(tokens, gold_labels))
        _, marginals, transition_counts = infer(tokens, weights, labels)
        for token, row in zip(tokens, marginals.tolist()):
            for label, probability in zip(labels, row):
                for key in parameters([token], [label]):
                    expected[key] += probability
        for pair, count in zip(
            itertools.product(labels, labels), transition_counts.ravel().tolist()
        ):
            expected[("trans", *pair)] += count
    return observed, expected


def train(chains, labels=LABELS, steps=10):
    weights, squared_grad_sums = Counter(), Counter()
    for _ in range(steps):
        observed, expected = counts(chains, weights, labels)
        for key, count in expected.items():
            squared_grad_sums[key] += (observed[key] - count) ** 2
            weights[key] += (observed[key] - count) / (
                0.1 + squared_grad_sums[key] ** 0.5
            )
    return weights


def best_labelling(tokens, weights):
    """Return the Viterbi labelling and its score, using exact arithmetic so rounding cannot affect ties."""

    def sum_weights(keys):
        return sum(Fraction(str(weights[key])) for key in keys)

    suffix_scores = [dict.fromkeys(LABELS, 0)]
    for i, token in enumerate(reversed(tokens)):
        next_scores = {
            a: (
                max(
                    sum_weights([("trans", a, b)]) + suffix_scores[-1][b]
                    for b in LABELS
                )
                if i
                else 0
            )
            for a in LABELS
        }
        suffix_scores.append(
            {
                label: sum_weights(parameters([token], [label])) + next_scores[label]
                for label in LABELS
            }
        )
    best_path = []
    for scores in reversed(suffix_scores[1:]):
        best_path.append(
            max(
                LABELS,
                key=lambda b: scores[b]
                + sum_weights(("trans", a, b) for a in best_path[-1:]),
            )
        )
    return best_path, float(max(suffix_scores[-1].values()))


def constrained_log_partition(tokens, weights, constraints):
    """Return the log partition function over labellings that satisfy `constraints`, a position-to-label mapping."""
    alpha = {None: 0.0}
    for pos, token in enumerate(tokens):
        alpha = {
            label: sum(weights[key] for key in parameters([token], [label]))
            + np.logaddexp.reduce(
                [
                    score + weights["trans", prev_label, label]
                    for prev_label, score in alpha.items()
                ]
            )
            for label in constraints.get(pos, LABELS)
        }
    return np.logaddexp.reduce(list(alpha.values()))


class ChainJobs:
    @cached_property
    def revisions(self):
        revisions = []
        for row in sorted(self.table("wiki_pages"), key=lambda row: row["entry_id"]):
            page = parse(row["page_xml"])
            if page is not None and page.tag.split("}")[-1] == "page":
                page_fields = (
                    row["entry_id"],
                    row["export_file"],
                    child_id(page),
                    child_text(page, "title"),
                )
                for rev_idx, revision in enumerate(find_children(page, "revision")):
                    if find_children(revision, "text"):
                        revisions.append(
                            Revision(
                                *page_fields,
                                rev_idx,
                                child_id(revision),
                                child_text(revision, "text"),
                            )
                        )
        return revisions

    @cached_property
    def read_wiki_texts(self):
        return [revision[1:] for revision in self.revisions]

    @cached_property
    def chains(self):
        tokenized = {
            (revision.entry_id, revision.rev_idx): text.tokens(revision.text)
            for revision in self.revisions
        }
        return {key: tokens for key, tokens in tokenized.items() if tokens}

    @cached_property
    def label_sequences(self):
        return [
            (*key, tokens, ["A"] * len(tokens)) for key, tokens in self.chains.items()
        ]

    @cached_property
    def wiki_token_features(self):
        return [
            (*key, pos, t, *extract_features(t), "A")
            for key, tokens in self.chains.items()
            for pos, t in enumerate(tokens)
        ]

    @cached_property
    def index_categories(self):
        feature_counts = Counter(
            feature for row in self.wiki_token_features for feature in row[4:6]
        )
        labels = [
            ("label", "A", 0, len(self.wiki_token_features)),
            ("label", "B", 1, 0),
        ]
        return [
            ("feature", feature, idx, count)
            for idx, (feature, count) in enumerate(feature_counts.items())
        ] + labels

    @cached_property
    def weights(self):
        return Counter(
            {
                (row["factor"], row["feature"], row["label"]): row["weight"]
                for row in self.table("chain_weights")
            }
        )

    @cached_property
    def inferred(self):
        return {
            key: infer(tokens, self.weights)[:2] for key, tokens in self.chains.items()
        }

    @cached_property
    def chain_marginals(self):
        return [
            (*key, pos, *row, log_z)
            for key, (log_z, marginals) in self.inferred.items()
            for pos, row in enumerate(marginals.tolist())
        ]

    @cached_property
    def stream_wiki_labels(self):
        return [
            (*key, len(marginals), log_z, marginals[0, 0], marginals[:, 1].sum())
            for key, (log_z, marginals) in self.inferred.items()
        ]

    @cached_property
    def labelled_chains(self):
        return [(tokens, "A" * len(tokens)) for tokens in self.chains.values()]

    @cached_property
    def chain_likelihood(self):
        observed, expected = counts(self.labelled_chains, self.weights)
        score = sum(self.weights[key] * count for key, count in observed.items())
        loglik_row = (
            "loglik",
            "",
            "",
            float(score),
            float(sum(log_z for log_z, _ in self.inferred.values())),
        )
        required_keys = [("bias", "", a) for a in LABELS] + [
            ("trans", a, b) for a in LABELS for b in LABELS
        ]
        return [
            (*key, float(observed[key]), float(expected[key]))
            for key in {*expected, *required_keys}
        ] + [loglik_row]

    @cached_property
    def chain_best_labels(self):
        rows = []
        for key, tokens in self.chains.items():
            labelling, score = best_labelling(tokens, self.weights)
            rows += [
                (*key, pos, *pair, score)
                for pos, pair in enumerate(zip(tokens, labelling))
            ]
        return rows

    @cached_property
    def chain_span_probabilities(self):
        rows = []
        for (*key, label), span_rows in itertools.groupby(
            self.chain_best_labels, lambda row: (*row[:2], row[4])
        ):
            if label == "B":
                tokens, span = self.chains[tuple(key)], {
                    row[2]: "B" for row in span_rows
                }
                constraint_sets = (
                    {},
                    span,
                    span | {min(span) - 1: "A", max(span) + 1: "A"},
                )
                log_z, *constrained_log_zs = (
                    constrained_log_partition(tokens, self.weights, constraints)
                    for constraints in constraint_sets
                )
                mention = " ".join(tokens[pos] for pos in span)
                rows.append(
                    (
                        *key,
                        min(span),
                        len(span),
                        mention,
                        *np.exp(constrained_log_zs - log_z).tolist(),
                    )
                )
        return rows

    @cached_property
    def label_wiki(self):
        weights = train(self.labelled_chains)
        inferred = {key: infer(tokens, weights) for key, tokens in self.chains.items()}
        return [
            (*key, len(marginals), log_z, marginals[0, 0])
            for key, (log_z, marginals, _) in inferred.items()
        ]

    @cached_property
    def label_wiki_per_text(self):
        rows = []
        for key, tokens in self.chains.items():
            log_z, marginals, _ = infer(tokens, train([(tokens, "A" * len(tokens))]))
            rows.append(
                (
                    *key,
                    len(
                        {
                            feature
                            for token in tokens
                            for feature in extract_features(token)
                        }
                    ),
                    log_z,
                    marginals[0, 0],
                )
            )
        return rows

    @cached_property
    def label_export_per_text(self):
        scores = {row[:2]: row[3:] for row in self.label_wiki_per_text}
        rows = []
        for export_file, revisions in text.group_by_key(
            (rev.export_file, rev) for rev in self.revisions
        ).items():
            for text_no, rev in enumerate(revisions):
                if (key := (rev.entry_id, rev.rev_idx)) in scores:
                    rows.append(
                        (
                            export_file,
                            text_no,
                            rev.page_id,
                            rev.revision_id,
                            len(self.chains[key]),
                            *scores[key],
                        )
                    )
        return rows

    @cached_property
    def phrase_kinds(self):
        return text.group_by_key(
            (tuple(text.tokens(term)), kind) for kind, _, term in self.build_vocabulary
        )

    def term_labels(self, tokens):
        labels, last_stop = ["O"] * len(tokens), 0
        for start, stop, kind in sorted(
            text.find_term_spans(tokens, self.phrase_kinds),
            key=lambda s: (s[0], -s[1], s[2]),
        ):
            if start >= last_stop:
                labels[start:stop], last_stop = [f"B-{kind}"] + [f"I-{kind}"] * (
                    stop - start - 1
                ), stop
        return labels

    @cached_property
    def score_term_matching(self):
        counts = Counter()
        for row in self.usable_sentences("entity_labels"):
            tokens, labels, gold = row["tokens"], row["entity_labels"], set()
            for pos, label in enumerate(labels):
                inside_labels = list(
                    itertools.takewhile(f"I-{label[2:]}".__eq__, labels[pos + 1 :])
                )
                gold |= (
                    {(pos, pos + 1 + len(inside_labels), label[2:])}
                    if label.startswith("B-")
                    else set()
                )
            term_spans = text.find_term_spans(tokens, self.phrase_kinds)
            predictions_by_mode = {
                "token": {
                    (pos, pos + 1, kind)
                    for pos, token in enumerate(tokens)
                    for kind in self.terms.get(token, ())
                },
                "phrase": {
                    span
                    for span in term_spans
                    if not text.is_nested_span(span, term_spans)
                },
            }
            for mode, predicted in predictions_by_mode.items():
                counts.update(
                    (mode, span[2], i)
                    for i, spans in enumerate((gold, predicted, gold & predicted))
                    for span in spans
                )
        keys = itertools.product(("token", "phrase"), text.KINDS)
        rows = [(*key, *(counts[(*key, i)] for i in range(3))) for key in keys]
        return [
            (*row, *(row[4] / total if total else None for total in (row[3], row[2])))
            for row in rows
        ]

    def usable_sentences(self, label_col):
        deduplicated = {
            row["sentence_id"]: row for row in self.table("annotated_sentences")
        }.values()
        return [
            row
            for row in deduplicated
            if row["tokens"]
            and row[label_col]
            and len(row["tokens"]) == len(row[label_col])
            if all(row["tokens"] + row[label_col])
        ]

    @cached_property
    def fit_chain_model(self):
        chains = [
            (row["tokens"], row["entity_labels"])
            for row in self.usable_sentences("entity_labels")
        ]
        labels = sorted({label for _, gold_labels in chains for label in gold_labels})
        return [(*key, weight) for key, weight in train(chains, labels).items()]
