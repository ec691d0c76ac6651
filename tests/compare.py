"""Helpers for comparing tables regardless of row order."""

import math


def rows_of(frame):
    return [tuple(row) for row in frame.collect()]


def _sort_key(row):
    return [(value is None, value) for value in row if not isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = actual if isinstance(actual, list) else rows_of(actual)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)
