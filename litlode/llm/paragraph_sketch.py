"""Subtractable document fingerprints using invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A document is treated as a set of paragraphs. Each paragraph digest is hashed to one cell in each of three
equal-width tables. A cell holds a count, the XOR of its digests and the XOR of their checksums. Subtracting two
sketches cancels their shared paragraphs. The difference is decoded by peeling: digests are recovered from pure
cells (those with a single digest) and removed, exposing more pure cells, until all cells are empty or decoding
stalls because the sketch is too small.

All operations use built-in Spark array functions within a row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    cbrt,
    ceil,
    coalesce,
    concat,
    concat_ws,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

WIDTH = 16
_PARAGRAPH_PATTERN = r"[^\r\n]{1,240}+[^\r\n.!?]*+[.!?]*+"
_NUM_HASH_TABLES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_POSITION_BITS = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checks")
    )


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    xors = (cell[name].bitwiseXOR(other[name]) for name in ("digests", "checks"))
    return _make_cell(cell["count"] + sign * other["count"], *xors)


def _make_entries(digests: Column, count: int) -> Column:
    return transform(
        digests, lambda digest: _make_cell(lit(count), digest, F.hash(digest))
    )


def _insert_entries(cells: Column, entries: Column) -> Column:
    """Add each entry to its three cells using a single sort. Both arguments should be bound values (see `_let`).

    Each sort key packs a cell index and a one-based entry position. A sentinel at position 0 marks each cell's start.
    """
    width = floor(size(cells) / _NUM_HASH_TABLES)

    def make_sort_keys(entry: Column, i: Column) -> Column:
        cell_indices = (
            table * width + pmod(xxhash64(entry.digests, width + table), width)
            for table in range(_NUM_HASH_TABLES)
        )
        return array(
            *[shiftleft(cell_idx, _POSITION_BITS) + i + 1 for cell_idx in cell_indices]
        )

    def get_position(key: Column) -> Column:
        return key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

    def apply_entries(keys: Column) -> Column:
        def aggregate_cell(cell: Column, first: Column, last: Column) -> Column:
            cell_entries = transform(
                sequence(first, last), lambda i: entries[get_position(keys[i]) - 1]
            )
            total = aggregate(
                cell_entries, cell, lambda acc, entry: _combine_cells(acc, entry, 1)
            )
            return when(first > last, cell).otherwise(total)

        def update_cells(offsets: Column) -> Column:
            return transform(
                cells,
                lambda cell, i: aggregate_cell(
                    cell, offsets[i] + 1, offsets[i + 1] - 1
                ),
            )

        return _let(
            F.filter(
                sequence(lit(0), size(keys) - 1), lambda i: get_position(keys[i]) == 0
            ),
            update_cells,
        )

    sentinels = sequence(
        lit(0),
        shiftleft(size(cells).cast("bigint"), _POSITION_BITS),
        lit(1 << _POSITION_BITS),
    )
    return _let(
        sort_array(concat(sentinels, flatten(transform(entries, make_sort_keys)))),
        apply_entries,
    )


def _build_sketch(digests: Column, width: Column) -> Column:
    empty = array_repeat(
        _make_cell(lit(0), lit(0).cast("bigint"), lit(0)),
        (width * _NUM_HASH_TABLES).cast("int"),
    )
    return _let(
        empty,
        lambda cells: _let(
            _make_entries(digests, 1), lambda entries: _insert_entries(cells, entries)
        ),
    )


def _decode_difference(old_cells: Column, new_cells: Column) -> Column:
    """Decode the difference of two sketches into (removed, added, complete). `complete` means no digests remain."""

    def make_state(
        cells: Column, removed: Column, added: Column, stalled: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stalled.alias("stuck"),
        )

    def get_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell.checks == F.hash(cell.digests)),
        )
        return array_distinct(pure_cells.digests)

    def peel(state: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            inverse_entries = concat(
                _make_entries(digests[0], -1), _make_entries(digests[1], 1)
            )
            cells = _let(
                inverse_entries, lambda entries: _insert_entries(state.cells, entries)
            )
            next_state = make_state(
                cells,
                concat(state.removed, digests[0]),
                concat(state.added, digests[1]),
                lit(False),
            )
            stalled_state = make_state(
                state.cells, state.removed, state.added, lit(True)
            )
            return when(size(digests[0]) + size(digests[1]) > 0, next_state).otherwise(
                stalled_state
            )

        return _let(
            array(get_pure_digests(state.cells, 1), get_pure_digests(state.cells, -1)),
            remove_digests,
        )

    def build_result(state: Column) -> Column:
        complete = forall(
            state.cells,
            lambda cell: (cell["count"] == 0)
            & (cell.digests == 0)
            & (cell.checks == 0),
        )
        recovered = (
            sort_array(state[name]).alias(name) for name in ("removed", "added")
        )
        return struct(*recovered, complete.alias("complete"))

    def peel_all(cells: Column) -> Column:
        empty = array().cast("array<bigint>")
        # Each step that recovers a digest permanently empties a cell, so the cell count bounds the number of steps.
        # F.aggregate cannot exit early, but nesting three of them leaves only a few no-op iterations.
        steps = array_repeat(lit(0), ceil(cbrt(size(cells))).cast("int"))

        def repeat(step: Callable[[Column], Column]) -> Callable[[Column], Column]:
            return lambda initial: aggregate(
                steps, initial, lambda acc, _: when(acc.stuck, acc).otherwise(step(acc))
            )

        return _let(
            repeat(repeat(repeat(peel)))(make_state(cells, empty, empty, lit(False))),
            build_result,
        )

    return _let(
        zip_with(old_cells, new_cells, lambda old, new: _combine_cells(old, new, -1)),
        peel_all,
    )


def _with_similarity(decoded: Column, num_old_paragraphs: Column) -> Column:
    def add_jaccard(diff: Column) -> Column:
        intersection = num_old_paragraphs - size(diff.removed)
        union = num_old_paragraphs + size(diff.added)
        return diff.withField(
            "likeness",
            when(diff.complete, coalesce(try_divide(intersection, union), lit(1.0))),
        )

    return _let(decoded, add_jaccard)


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 digest of each distinct paragraph.

    A paragraph ends at a line break or at the first sentence boundary after 240 characters, so a small
    edit to a text without line breaks does not mark the entire text as changed.
    """
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def fingerprint(text: Column, width: int | Column = WIDTH) -> Column:
    """Serialize a text's sketch to a string, with `count:digests:checks` for each of its 3 x `width` cells.

    Texts with the same set of paragraphs have the same fingerprint. Null or empty text produces all-zero cells.
    """
    cells = _build_sketch(paragraph_digests(text), lit(width))
    serialized = transform(
        cells, lambda cell: concat_ws(":", cell["count"], cell.digests, cell.checks)
    )
    return array_join(serialized, " ")


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Diff two serialized fingerprints without their source texts, returning (removed, added, complete, likeness).

    About 2 x `width` differing paragraphs can be recovered. Beyond that, `complete` is false and `likeness` is
    null. Returns null if either fingerprint is null or their widths differ.
    """

    def parse_cells(serialized: Column) -> Column:
        fields = transform(split(serialized, " "), lambda cell: split(cell, ":"))
        return transform(
            fields,
            lambda cell: _make_cell(
                cell[0].cast("int"), cell[1].cast("bigint"), cell[2].cast("int")
            ),
        )

    num_paragraphs = (
        aggregate(parse_cells(old)["count"], lit(0), lambda acc, count: acc + count)
        / _NUM_HASH_TABLES
    )
    result = _with_similarity(
        _decode_difference(parse_cells(old), parse_cells(new)), num_paragraphs
    )
    return when(regexp_count(old, lit(" ")) == regexp_count(new, lit(" ")), result)


def compare_versions(
    pairs: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "difference",
    width: int = WIDTH,
) -> DataFrame:
    """Diff two text columns and add `output_col`, a struct of (removed, added, complete, width, likeness).

    `removed` and `added` are the sorted digests of paragraphs unique to the old and new text, respectively.
    Sketches start at `width` and grow fourfold until decoding is `complete`; the `width` field is the final width.
    `likeness` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. Null or empty text has no
    paragraphs. Duplicate rows are compared independently, and an existing `output_col` is replaced.
    """

    def reconcile(digests: Column) -> Column:
        def try_decode(previous: Column, _: Column) -> Column:
            next_width = when(previous.width == 0, width).otherwise(
                previous.width * _GROWTH_FACTOR
            )
            sketches = transform(
                digests, lambda version: _build_sketch(version, next_width)
            )
            decoded = _let(sketches, lambda pair: _decode_difference(pair[0], pair[1]))
            return when(previous.complete, previous).otherwise(
                _let(decoded, lambda diff: diff.withField("width", next_width))
            )

        initial_state = expr(
            "struct(array(0L) AS removed, array(0L) AS added, false AS complete, 0L AS width)"
        )
        final_state = aggregate(
            array_repeat(lit(0), _MAX_ATTEMPTS), initial_state, try_decode
        )
        return _with_similarity(final_state, size(digests[0]))

    return pairs.withColumn(
        output_col,
        _let(transform(array(old_col, new_col), paragraph_digests), reconcile),
    )
