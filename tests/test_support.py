"""Tests for assert_same_rows, the comparison helper that most other tests rely on."""

import pytest

from tests.support import assert_same_rows

ROWS = [{"id": 1, "cost": 1.5}, {"id": 1, "cost": 1.5}, {"id": 2, "cost": None}]


def test_ignores_row_order_column_order_and_rounding_error():
    reordered = [
        {"cost": None, "id": 2},
        {"cost": 1.5 + 1e-12, "id": 1},
        {"cost": 1.5, "id": 1},
    ]
    assert_same_rows(ROWS, reordered)


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [ROWS[0], ROWS[2], ROWS[2]],
        [*ROWS[:2], {"id": 2, "cost": 0.0}],
        [{"id": 1, "cost": 1.50001}, *ROWS[1:]],
        [{"id": 1, "cost": float("nan")}, *ROWS[1:]],
        [{"id": row["id"], "price": row["cost"]} for row in ROWS],
    ],
)
def test_detects_row_value_and_column_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
