"""PII parsers for `personal_data`. Each starts at an anchor, scans to the value's boundaries, and validates it.

A parser takes ASCII-lowercased text, the anchor's span, and `floor`, the offset up to which it has already scanned.
It never backtracks past `floor`, so scanning takes linear time on any input.
"""

from __future__ import annotations

import ipaddress
import itertools
import string
from collections.abc import Callable
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_lowercase) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_USER_INFO_CHARS = _EMAIL_LOCAL_CHARS | set("~!$&'()*,;=:")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = _DIGITS | set("abcdef:")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.")
_ACCESS_KEY_CHARS = _ALPHANUMERIC | set("_-+/~")
_ACCESS_KEY_SEPARATORS = frozenset(" \t:=\"'")

_SPELLED_AT = (" [at] ", "[at]", " (at) ", "(at)")
_SPELLED_DOT = (" [dot] ", "[dot]", " (dot) ", "(dot)", ".")
_SCHEMES = "http https ftp ftps sftp ssh smtp imap ldap amqp redis mysql postgres postgresql mongodb".split()
_PHONE_KEYWORDS = ("tel", "phone", "phone number", "telephone", "mobile", "fax", "sms")
_ACCOUNT_KEYWORDS = (
    "account number",
    "account no",
    "account #",
    "acct",
    "acct no",
    "customer number",
    "kontonummer",
)
_SSN_KEYWORDS = ("ssn", "social security number", "social security no")
_ACCESS_KEY_KEYWORDS = (
    "token",
    "secret",
    "bearer",
    "apikey",
    "api key",
    "api-key",
    "access key",
    "_key",
)
_STREET_TYPES = (" street", " avenue", " road", " boulevard", " lane")
_STREET_STOP_WORDS = frozenset(
    "a along and at by down for from in of off on per the to up with".split()
)
_MAX_STREET_WORDS = 3
_IBAN_LENGTHS = range(15, 35)
_SHORTEST_KEY, _LEAST_KEY_SWITCHES = 20, 4


class ParseResult(NamedTuple):
    """A parsed span and whether it passed validation. Invalid spans are not retried."""

    start: int
    end: int
    is_valid: bool


class Recogniser(NamedTuple):
    """A parser and the anchors that trigger it. `plain` marks standard formats that need no context keyword."""

    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult | None]
    plain: bool = False


def _scan_right(text: str, at: int, allowed: frozenset) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _scan_left(text: str, at: int, allowed: frozenset, floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def _find_group_ends(
    text: str,
    at: int,
    allowed: frozenset,
    separators: tuple[str, ...],
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of up to `most` consecutive runs of allowed characters joined by single separators."""
    ends = []
    while len(ends) != most and (end := _scan_right(text, at, allowed)) > at:
        ends.append(end)
        at = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )
    return ends


def _extract_digits(span: str) -> str:
    return "".join(filter(_DIGITS.__contains__, span))


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def passes_luhn(digits: str) -> bool:
    doubled = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    label_ends = _find_group_ends(
        text, end, _HOST_LABEL_CHARS, (".",) if text[start] == "@" else _SPELLED_DOT
    )
    return (
        ParseResult(span_start, label_ends[-1], True)
        if span_start < start and len(label_ends) > 1
        else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    span_start = _scan_left(text, start, _DIGITS, floor)
    octet_ends = _find_group_ends(text, span_start, _DIGITS, (".",), most=4)
    if len(octet_ends) < 4:
        return None
    octets = (
        part.lstrip("0").zfill(3)
        for part in text[span_start : octet_ends[-1]].split(".")
    )
    return ParseResult(
        span_start,
        octet_ends[-1],
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card_number(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_end = _find_group_ends(text, start, _DIGITS, (" ", "-"))[-1]
    digits = _extract_digits(text[start:span_end])
    return ParseResult(start, span_end, 14 <= len(digits) <= 19 and passes_luhn(digits))


def _extract_phone_number(text: str, at: int) -> str:
    return text[at : _scan_right(text, at, _PHONE_CHARS)].rstrip(" ().-")


def _parse_international_phone(
    text: str, start: int, end: int, floor: int
) -> ParseResult:
    number = _extract_phone_number(text, start + 1)
    return ParseResult(
        start, start + 1 + len(number), 10 <= len(_extract_digits(number)) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    span_start = _scan_left(text, start, _IPV6_CHARS, floor)
    span_end = _scan_right(text, start, _IPV6_CHARS)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end, False)
    # A match with fewer than three groups is more likely a source code identifier, such as `face::add`.
    num_groups = sum(map(bool, text[span_start:span_end].split(":")))
    return ParseResult(
        span_start,
        span_end,
        num_groups > 2 and _has_word_boundaries(text, span_start, span_end),
    )


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    span_end = _scan_right(text, end, _USER_INFO_CHARS)
    return (
        ParseResult(end, span_end, True)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    at = start
    for num_words in range(_MAX_STREET_WORDS + 1):
        word_start = _scan_left(text, at, _ALPHANUMERIC, floor)
        if num_words and text[word_start:at].isdigit():
            return ParseResult(
                word_start,
                end,
                at - word_start <= 5 and _has_word_boundaries(text, word_start, end),
            )
        if (
            word_start in (at, floor)
            or text[word_start - 1] != " "
            or text[word_start:at] in _STREET_STOP_WORDS
        ):
            break
        at = word_start - 1
    return None


def _parse_access_key(
    text: str, start: int, end: int, floor: int
) -> ParseResult | None:
    """Parse a long value after a keyword. Frequent digit/non-digit transitions distinguish keys from names and placeholders.

    An invalid value is skipped, except for any trailing keyword, as in `token: the_service_access_token = ...`.
    """
    span_start = _scan_right(text, end, _ACCESS_KEY_SEPARATORS)
    group_ends = (
        _find_group_ends(text, span_start, _ACCESS_KEY_CHARS, (".",))
        if span_start > end
        else []
    )
    if not group_ends:
        return None
    value = text[span_start : group_ends[-1]]
    num_transitions = sum(
        (prev_char in _DIGITS) != (char in _DIGITS)
        for prev_char, char in itertools.pairwise(value)
    )
    if len(value) >= _SHORTEST_KEY and num_transitions >= _LEAST_KEY_SWITCHES:
        return ParseResult(span_start, group_ends[-1], True)
    return ParseResult(
        span_start,
        max(span_start, group_ends[-1] - max(map(len, _ACCESS_KEY_KEYWORDS))),
        False,
    )


def _parse_local_phone(text: str, at: int) -> ParseResult:
    number = _extract_phone_number(text, at)
    return ParseResult(at, at + len(number), 7 <= len(_extract_digits(number)) <= 15)


def _parse_account_number(text: str, at: int) -> ParseResult:
    span_end = max(_find_group_ends(text, at, _DIGITS, (" ", "-")), default=at)
    return ParseResult(at, span_end, 6 <= len(_extract_digits(text[at:span_end])) <= 20)


def _parse_ssn(text: str, at: int) -> ParseResult:
    span_end = max(_find_group_ends(text, at, _DIGITS, (" ", "-"), most=3), default=at)
    digits = _extract_digits(text[at:span_end])
    is_issuable = (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )
    return ParseResult(at, span_end, len(digits) == 9 and is_issuable)


def _parse_iban(text: str, at: int) -> ParseResult:
    """Parse an IBAN, stopping at the first group that gives a valid checksum because ordinary words may follow."""
    for group_end in _find_group_ends(text, at, _ALPHANUMERIC, (" ",), most=9):
        iban = text[at:group_end].replace(" ", "")
        if len(iban) in _IBAN_LENGTHS and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return ParseResult(at, group_end, True)
    return ParseResult(at, at, False)


def _make_keyword_parser(
    parse_value: Callable[[str, int], ParseResult],
) -> Callable[[str, int, int, int], ParseResult | None]:
    """Build a parser for a keyword-prefixed value, requiring word boundaries before the keyword and after the value."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        if text[start - 1 : start].isalnum():
            return None
        result = parse_value(text, _scan_right(text, end, _KEYWORD_SEPARATORS))
        return result._replace(
            is_valid=result.is_valid and not text[result.end : result.end + 1].isalnum()
        )

    return parse


def _expand_anchors(*alternatives) -> tuple[str, ...]:
    return tuple(map("".join, itertools.product(*alternatives)))


# Spans with the same start offset are listed in this order.
RECOGNISERS = (
    Recogniser("email", ("@",), _parse_email, plain=True),
    Recogniser(
        "ip",
        _expand_anchors(string.digits, ".", string.digits),
        _parse_ipv4,
        plain=True,
    ),
    Recogniser(
        "card",
        _expand_anchors(string.digits, ("", " ", "-"), string.digits),
        _parse_card_number,
        plain=True,
    ),
    Recogniser(
        "phone",
        _expand_anchors("+", string.digits),
        _parse_international_phone,
        plain=True,
    ),
    Recogniser("spelled_email", _SPELLED_AT, _parse_email),
    Recogniser(
        "ipv6",
        ("::", *_expand_anchors(string.digits, ":", "0123456789abcdef")),
        _parse_ipv6,
    ),
    Recogniser("login", _expand_anchors(_SCHEMES, ("://",)), _parse_url_credentials),
    Recogniser("street_address", _STREET_TYPES, _parse_street_address),
    Recogniser(
        "local_phone", _PHONE_KEYWORDS, _make_keyword_parser(_parse_local_phone)
    ),
    Recogniser(
        "account", _ACCOUNT_KEYWORDS, _make_keyword_parser(_parse_account_number)
    ),
    Recogniser("iban", ("iban",), _make_keyword_parser(_parse_iban)),
    Recogniser("social_security", _SSN_KEYWORDS, _make_keyword_parser(_parse_ssn)),
    Recogniser("access_key", _ACCESS_KEY_KEYWORDS, _parse_access_key),
)
