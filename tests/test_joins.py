"""Salted joins give the same rows as plain joins."""

from collections import Counter

import pytest

from racetables.operators import joins
from racetables.operators.joins import null_safe_join, salted_join


@pytest.fixture(scope="module")
def sides(spark):
    big = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 10), (1, None, 11), (2, "b", 12), (None, "a", 13), (None, None, 14), (3, "c", 15)] * 3,
        "k1 int, k2 string, v int",
    )
    small = spark.createDataFrame(
        [(1, "a", "x"), (1, None, "y"), (None, "a", "z"), (None, None, "w"), (2, "b", "u"), (2, "b", "u2")],
        "k1 int, k2 string, s string",
    )
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(sides, how):
    big, small = sides
    got = Counter(map(tuple, salted_join(big, small, ["k1", "k2"], how, salts=4).collect()))
    want = Counter(map(tuple, big.join(small, ["k1", "k2"], how).collect()))
    assert got == want


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_null_safe_salted_equals_null_safe(sides, how):
    big, small = sides
    got = Counter(map(tuple, salted_join(big, small, ["k1", "k2"], how, salts=4, null_safe=True).collect()))
    want = Counter(map(tuple, null_safe_join(big, small, ["k1", "k2"], how).collect()))
    assert got == want


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salts_that_follow_the_rows_equal_plain(sides, how, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    big, small = sides
    got = Counter(map(tuple, salted_join(big, small, ["k1", "k2"], how, salts=None).collect()))
    want = Counter(map(tuple, big.join(small, ["k1", "k2"], how).collect()))
    assert got == want
