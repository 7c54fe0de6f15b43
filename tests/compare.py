"""Order-insensitive row comparison with a floating-point tolerance."""

import math


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(df, expected, tolerance=1e-9):
    actual_rows = sorted(collect_rows(df), key=_order)
    expected_rows = sorted(map(tuple, expected), key=_order)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right, tolerance
        ), f"{left!r:.600} differs from {right!r:.600}"


def _order(row):
    """Return a sort key with exact values first, since floats may differ in their last digits."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
