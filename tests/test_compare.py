"""Tests that ``assert_same``, which most other tests rely on, detects every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.compare import assert_same

TABLE = {"name": ["a", None, "b"], "size": [1.0, 2.0, None]}


def test_assert_same_ignores_row_order_and_rounding_error():
    assert_same(
        pa.table(TABLE),
        pa.table({"name": ["b", "a", None], "size": [None, 1.0 + 1e-12, 2.0]}),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", "c", "b"]},
        {"name": ["A", None, "b"]},
        {"size": [1.0, 2.000001, None]},
        {"size": [1.0, 2.0, float("nan")]},
        {"size": [1, 2, None]},
        {"name": ["a"], "size": [1.0]},
    ],
)
def test_assert_same_detects_value_type_and_row_count_mismatches(change):
    with pytest.raises(AssertionError, match="instead of"):
        assert_same(pa.table(TABLE), pa.table(TABLE | change))
