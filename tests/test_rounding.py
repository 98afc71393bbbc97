"""Exact ratios and money text against Python's decimal arithmetic on generated values."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.functions import div_half_up, money_text

cents = st.integers(min_value=-10**13, max_value=10**13)
counts = st.integers(min_value=-10**6, max_value=10**6)


def _expected(num: Decimal, den: Decimal, scale: int):
    if den == 0:
        return None
    exact = num * Decimal(10) ** scale
    # Round half away from zero on the exact integer quotient.
    q, r = divmod(abs(exact), abs(den))
    if 2 * r >= abs(den):
        q += 1
    sign = -1 if (num < 0) != (den < 0) and q != 0 else 1
    return (sign * q).scaleb(-scale).quantize(Decimal(1).scaleb(-scale))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, counts), min_size=1, max_size=200))
def test_div_half_up_matches_decimal(spark, pairs):
    rows = [(Decimal(n).scaleb(-2), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(div_half_up("n", "d", 2, 2, 0)).collect()]
    for (n, d), value in zip(rows, got):
        assert value == _expected(n, Decimal(d), 2)


@settings(max_examples=20, deadline=None)
@given(st.lists(cents, min_size=1, max_size=100))
def test_money_text_groups_thousands(spark, values):
    rows = [(Decimal(v).scaleb(-2),) for v in values]
    df = spark.createDataFrame(rows, "x decimal(20,2)")
    got = [r[0] for r in df.select(money_text("x")).collect()]
    for (x,), text in zip(rows, got):
        sign = "-" if x < 0 else ""
        assert text == f"${sign}{abs(x):,.2f}"
