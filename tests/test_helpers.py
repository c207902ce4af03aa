"""Test that assert_same_rows detects mismatches, since the rest of the suite relies on it."""

from __future__ import annotations

import math

import pytest

from tests.helpers import assert_same_rows


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([(1, 0.1 + 0.2), (None, math.nan)], [(None, math.nan), (1, 0.3)])


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("", 1.0)] * 2,
        [(None, 1.0)],
        [("", None)],
        [("", 1.00001)],
        [("", math.nan)],
        [("", 1.0, 0)],
    ],
)
def test_raises_on_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("", 1.0)], other)
