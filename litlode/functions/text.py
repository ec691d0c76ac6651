"""Column expressions for text cleaning, sentence splitting and tokenization."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    decode,
    encode,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    when,
)

WHITE_SPACE = " \t\r\n"
_SPACE = r"[ \t\r\n]"

# Matches an alphanumeric sequence with single internal hyphens, or any other single non-whitespace character.
# The group is possessive so that a very long hyphenated token cannot overflow the regex engine's stack.
TOKEN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*+|[^ \t\r\n]"
# Like TOKEN, but also allows a decimal point between two digits.
DECIMAL_TOKEN = (
    r"[\p{L}\p{N}]+(?:(?:-|(?<=\p{Nd})\.(?=\p{Nd}))[\p{L}\p{N}]+)*+|[^ \t\r\n]"
)
NUMERIC_CHAR_REF = r"&#(?:[0-9]+|[xX][0-9A-Fa-f]+);"

# Abbreviations that are common in articles and do not end a sentence.
COMMON_ABBREVIATIONS = ("Fig.", "Figs.", "al.", "e.g.", "i.e.", "vs.", "Dr.")

# Maps bytes to characters one-to-one, so a regex can operate on raw bytes in any encoding.
_BYTE_CHARSET = "ISO-8859-1"


def remove_non_ascii(text: Column | str) -> Column:
    """Remove characters above U+007F."""
    has_non_ascii = octet_length(text) > length(text)
    return coalesce(when(has_non_ascii, regexp_replace(text, r"\P{ASCII}", "")), text)


def remove_char_refs(content: Column | str) -> Column:
    """Remove numeric character references such as `&#945;` from raw bytes."""
    return encode(
        regexp_replace(decode(content, _BYTE_CHARSET), NUMERIC_CHAR_REF, ""),
        _BYTE_CHARSET,
    )


def count_char_refs(content: Column | str) -> Column:
    """Count the numeric character references in raw bytes, returning 0 for null."""
    return coalesce(
        regexp_count(decode(content, _BYTE_CHARSET), lit(NUMERIC_CHAR_REF)), lit(0)
    )


def sentences_of(text: Column | str, abbreviations: Sequence[str] = ()) -> Column:
    """Split trimmed text into sentences on whitespace after `.`, `!` or `?`. Return null for blank text.

    Text is not split after any of `abbreviations` (given with the trailing dot, as in `Fig.`),
    unless the abbreviation directly follows a letter or digit.
    """
    lookbehinds = "".join(
        rf"(?<!(?<![\p{{L}}\p{{N}}]){re.escape(word)}{_SPACE})"
        for word in abbreviations
    )
    separator = rf"{_SPACE}(?<=[.!?]{_SPACE}){lookbehinds}{_SPACE}*+"
    return split(nullif(btrim(text, lit(WHITE_SPACE)), lit("")), separator)


def tokens_of(text: Column | str, decimals: bool = False) -> Column:
    """Tokenize text into words and punctuation, preserving order and case. With `decimals`, "2.5" is a single token."""
    return regexp_extract_all(text, lit(DECIMAL_TOKEN if decimals else TOKEN), 0)


def is_lower_case_word(word: Column | str) -> Column:
    """Check whether a word consists only of lowercase letters."""
    return regexp_like(word, lit(r"\A\p{Ll}+\z"))


def is_capitalized(word: Column | str) -> Column:
    """Check whether a word starts with an uppercase letter."""
    return regexp_like(word, lit(r"\A\p{Lu}"))
