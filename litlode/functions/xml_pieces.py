"""Find top-level node boundaries in XML that may contain truncated records."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from xml.parsers import expat

# These patterns behave the same in Spark and Python. An unparsed section is a comment, CDATA or processing instruction.
PREFIX = r"(?:[\w.-]+:)?"
UNPARSED_SECTION = r"(?s:<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>)"
UNPARSED_SECTION_DELIMITER = r"<!--|-->|<!\[CDATA\[|\]\]>|<\?|\?>"
_TAG_REST = r"""(?=[\s/>])(?:[^<>"']|"[^<"]*"|'[^<']*')*+>"""
TAG = rf"<(/?)([^\s<>/!?]+){_TAG_REST}"

_CLOSING_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
_TAG = re.compile(TAG)


def find_spanned_ranges(
    fragments: Iterable[tuple[int, list[str]]], container: str
) -> list[tuple[int, int]]:
    """Return the maximal fragment ranges spanned by a single element or unparsed section.

    `fragments` holds ordered (index, tokens) pairs. Tokens are tags and the delimiters of unparsed sections that
    cross a fragment boundary. Balanced fragments may be omitted. Anything left open by a truncated record is
    never closed, so it produces no range.
    """
    ranges = []
    # One entry for the top level and each open unparsed section: (closing delimiter, fragment index, open elements).
    stack = [(None, 0, [])]
    for fragment_idx, tokens in fragments:
        start = fragment_idx
        for token in tokens:
            open_elements = stack[-1][2]
            tag = _TAG.fullmatch(token)
            if token in _CLOSING_DELIMITERS:
                stack.append((_CLOSING_DELIMITERS[token], fragment_idx, []))
                break
            if not tag:
                if closed_depth := max(
                    (depth for depth, frame in enumerate(stack) if frame[0] == token),
                    default=0,
                ):
                    start = min(start, stack[closed_depth][1])
                    del stack[closed_depth:]
            elif token.endswith("/>") or tag[2].rpartition(":")[2] == container:
                continue
            elif not tag[1]:
                open_elements.append((tag[2], fragment_idx))
            elif open_elements and open_elements[-1][0] == tag[2]:
                start = min(start, open_elements.pop()[1])
            else:
                open_elements.clear()
        if start < fragment_idx:
            while ranges and ranges[-1][1] >= start:
                start = min(start, ranges.pop()[0])
            ranges.append((start, fragment_idx))
    return ranges


def _find_element_end(xml: str, start_tag: re.Match) -> int | None:
    """Return an element's end offset by balancing tags of the same name, ignoring those in unparsed sections."""
    depth = 0
    for tag in re.compile(
        f"{UNPARSED_SECTION}|<(/?){re.escape(start_tag[2])}{_TAG_REST}"
    ).finditer(xml, start_tag.start()):
        if tag[1] is not None:
            depth += -1 if tag[1] else not tag[0].endswith("/>")
            if depth == 0:
                return tag.end()
    return None


def _is_well_formed(segment: str) -> bool:
    try:
        expat.ParserCreate().Parse(f"<piece>{segment}</piece>".replace("\0", " "), True)
    except expat.ExpatError:
        return False
    return True


class RecordScanner:
    """Splits part of a `container` element into its children and any malformed content between them."""

    def __init__(self, container: str, record_tag: str):
        self._record_start = re.compile(rf"<{PREFIX}{record_tag}[\s/>]")
        prolog = r"﻿|<\?[^<]*?\?>|<!DOCTYPE[^<>\[]*(?:\[[^]]*])?\s*>"
        self._framing = re.compile(rf"\s+|{prolog}|</?{PREFIX}{container}{_TAG_REST}")

    def pieces(self, xml: str) -> Iterator[str]:
        """Yield each top-level segment, skipping whitespace, comments, the prolog and container tags."""
        pos = 0
        while pos < len(xml):
            framing = self._framing.match(xml, pos)
            segment = framing[0] if framing else xml[pos : self._piece_end(xml, pos)]
            if not framing and not (
                segment.startswith("<!--") and segment.endswith("-->")
            ):
                yield segment
            pos += len(segment)

    def _piece_end(self, xml: str, pos: int) -> int:
        """Return the end offset of the complete element or comment at `pos`, or else the start of the next record."""
        end = None
        if xml.startswith("<!--", pos):
            end = close_pos + 3 if (close_pos := xml.find("-->", pos + 4)) > 0 else None
        elif (start_tag := _TAG.match(xml, pos)) and not start_tag[1]:
            end = _find_element_end(xml, start_tag)
        next_match = self._record_start.search(xml, pos + 1)
        next_record = next_match.start() if next_match else len(xml)
        # A segment may only extend past an apparent record start if it is well-formed.
        return (
            end
            if end and (end <= next_record or _is_well_formed(xml[pos:end]))
            else next_record
        )
