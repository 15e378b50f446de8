"""Exact rounding of ratios, against Python's exact fractions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickcredit.functions.exact import rounded_percent, rounded_ratio, truncated_quotient


def half_away(fr: Fraction, places: int) -> Decimal:
    q = Decimal(fr.numerator) / Decimal(fr.denominator)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_percent_of_small_counts_is_exact(spark):
    row = spark.range(1).select(
        rounded_percent(F.lit(23), F.lit(160)).alias("a"),
        rounded_percent(F.lit(-1), F.lit(8)).alias("b"),
        rounded_percent(F.lit(5), F.lit(0)).alias("c"),
        rounded_ratio(F.lit(5), F.lit(2)).alias("d"),
        rounded_ratio(F.lit(-5), F.lit(2)).alias("e"),
        truncated_quotient(F.lit(-7), F.lit(2)).alias("f"),
    ).first()
    assert row.a == 14.38
    assert row.b == -12.5
    assert row.c is None
    assert row.d == 3 and row.e == -3
    assert row.f == -3


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9).filter(bool)),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([0, 2]),
)
def test_rounding_matches_exact_fractions(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), places).alias("r")).collect()
    for r in got:
        assert r.r == half_away(Fraction(r.n, r.d), places)
