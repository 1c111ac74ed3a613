"""Tests that `assert_rows_equal`, which the rest of the suite relies on, detects mismatches."""

import pytest

from tests.support import assert_rows_equal, table


@pytest.mark.parametrize(
    "expected",
    [[], [(1, 0.5)], [(1, 0.5)] * 3, [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)]],
)
def test_assert_rows_equal_raises_on_mismatch(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows_equal(
            table(spark, "id int, share double", [(1, 0.5)] * 2), expected
        )
