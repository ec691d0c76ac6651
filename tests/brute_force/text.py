"""Reference text processing and triple selection, implemented character by character and token by token."""

import unicodedata
from collections import defaultdict

KINDS = ("chemical", "protein", "disease")
WHITESPACE = " \t\r\n"


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def ascii_only(text):
    return text.encode("ascii", "ignore").decode()


def sentences(text, abbreviations=()):
    def ends_with_abbreviation(prefix):
        return any(
            prefix.endswith(abbrev) and not prefix[: -len(abbrev)][-1:].isalnum()
            for abbrev in abbreviations
        )

    result, current = [], ""
    for char in text.strip(WHITESPACE):
        if (
            char in WHITESPACE
            and current.endswith((".", "!", "?"))
            and not ends_with_abbreviation(current)
        ):
            result.append(current)
            current = ""
        elif current or char not in WHITESPACE:
            current += char
    return result + [current] if current else result


def tokens(text, decimals=False):
    def is_word_char(i):
        return i < len(text) and unicodedata.category(text[i])[0] in "LN"

    def is_connector(i):
        is_decimal_point = (
            decimals
            and text[i : i + 1] == "."
            and (text[i - 1] + text[i + 1 : i + 2]).isdecimal()
        )
        return (text[i : i + 1] == "-" or is_decimal_point) and is_word_char(i + 1)

    result, start = [], 0
    while start < len(text):
        end = start + 1
        while is_word_char(start) and (is_word_char(end) or is_connector(end)):
            end += 1
        if text[start] not in WHITESPACE:
            result.append(text[start:end])
        start = end
    return result


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def find_substring_offsets(term, sentence):
    return (
        [i for i in range(len(sentence)) if sentence.startswith(term, i)]
        if term in sentence
        else []
    )


def find_term_spans(words, kinds_by_phrase):
    """Return the (start, stop, kind) spans where the lowercased words match a phrase in `kinds_by_phrase`."""
    lowered = [word.lower() for word in words]
    max_length = 12
    spans = [
        (i, stop)
        for i in range(len(words))
        for stop in range(i + 1, min(len(words), i + max_length) + 1)
    ]
    return {
        (i, stop, kind)
        for i, stop in spans
        for kind in kinds_by_phrase.get(tuple(lowered[i:stop]), ())
    }


def is_nested_span(span, spans):
    return any(
        other != span
        and other[2] == span[2]
        and other[0] <= span[0]
        and span[1] <= other[1]
        for other in spans
    )


def index_term_positions(vocabulary):
    """Build a {term: {kind: highest term_ord}} index from rows starting with (kind, term_ord, term)."""
    index = defaultdict(dict)
    for kind, term_ord, term, *_ in sorted(vocabulary, key=lambda row: row[1]):
        index[term][kind] = term_ord
    return dict(index)


def select_triple_terms(text, terms, abbreviations=()):
    """Return {kind: (term, sent_idx)} if the paragraph mentions all three kinds, otherwise None."""
    best = {}
    for sent_idx, sentence in enumerate(sentences(ascii_only(text), abbreviations)):
        for token in tokens(sentence):
            for kind, term_ord in terms.get(token, {}).items():
                best[kind] = max(best.get(kind, ()), (sent_idx, term_ord, token))
    return (
        {kind: (best[kind][2], best[kind][0]) for kind in KINDS}
        if len(best) == 3
        else None
    )


def triples(paragraphs, terms):
    """Return (para_idx, chemical, protein, disease) for each paragraph that mentions all three kinds."""
    candidates = (
        (para_idx, select_triple_terms(text, terms))
        for para_idx, text in enumerate(paragraphs)
    )
    return [
        (para_idx, *(triple[kind][0] for kind in KINDS))
        for para_idx, triple in candidates
        if triple
    ]
