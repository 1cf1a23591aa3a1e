"""The exact rounded mean equals decimal arithmetic on the values' shortest decimal text."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trilha.functions import exact_mean_round2

# Values with up to four decimals, like published rates and scores, plus repeats that make ties,
# and values with 9 to 15 decimals.
values = st.lists(
    st.one_of(st.none(), st.integers(-10_000_000, 10_000_000).map(lambda i: i / 10_000),
              st.tuples(st.integers(-999_999, 999_999), st.integers(9, 15)).map(lambda p: float(f"{p[0]}e-{p[1]}")),
              st.sampled_from([0.004999999, 0.005, 0.015, 1.005])),
    min_size=1, max_size=40,
)


def expected(xs):
    ds = [Decimal(repr(x)) for x in xs if x is not None]
    if not ds:
        return None
    mean = sum(ds) / Decimal(len(ds))
    return float((mean * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP) / 100)


@settings(max_examples=40, deadline=None)
@given(values)
def test_exact_mean_matches_decimal_arithmetic(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(3)
    got = df.agg(exact_mean_round2(F.col("x"))).first()[0]
    want = expected(xs)
    assert got == want or (want is not None and got == want + 0.0)


def test_large_values_stay_in_the_mean(spark):
    mean = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x double").agg(exact_mean_round2(F.col("x"))).first()[0]
    assert mean(1e20, 1.0) == 5e19 and mean(1e300, None) == 1e300 and mean(0.004999999) == 0.0
    assert mean(3e15, -3e15, 3.0) == 1.0
