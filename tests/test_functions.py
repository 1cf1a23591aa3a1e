import pytest
from pyspark.sql import functions as F

from trilha.functions import (
    exact_mean_round2,
    pad_left_zeros,
    parse_decimal_text,
    parse_whole_number,
    round_half_away2,
    round_half_even2,
    strip_whitespace,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text,expected", [
    ("1e3", 1000.0), ("12,5", None), ("NaN", None), ("1d", None), (" 61.5 ", 61.5), ("\t7\t", 7.0),
    ("-1.0", -1.0), ("6.694e1", 66.94), ("NA", None), ("n/d", None), ("", None), (None, None), ("+.5", 0.5),
    ("Infinity", None), ("1.2.3", None),
])
def test_parse_decimal_text(spark, text, expected):
    assert one(spark, parse_decimal_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" 2023 ", 2023), ("2023.0", 2023), ("abc", None), ("20x4", None), ("2023.5", None), (None, None), ("2", 2),
    ("2023.00000000001", None), ("2023.0000000000000000000001", None), ("2.023e3", 2023), ("20235e-1", None), ("-7.000", -7),
])
def test_parse_whole_number(spark, text, expected):
    assert one(spark, parse_whole_number, text) == expected


@pytest.mark.parametrize("text,expected", [("123", "0000123"), ("12345678", "12345678"), ("3550308", "3550308")])
def test_pad_never_truncates(spark, text, expected):
    assert one(spark, lambda c: pad_left_zeros(c, 7), text) == expected


def test_strip_removes_tabs(spark):
    assert one(spark, strip_whitespace, "\t 3 \t") == "3"


@pytest.mark.parametrize("x,expected", [(0.125, 0.12), (1.005, 1.0), (1.015, 1.01), (-0.004, 0.0)])
def test_round_half_even2(spark, x, expected):
    assert one(spark, round_half_even2, x, "double") == expected


@pytest.mark.parametrize("x,expected", [(0.125, 0.13), (1.005, 1.0), (0.285, 0.28), (-0.125, -0.13)])
def test_round_half_away2(spark, x, expected):
    assert one(spark, round_half_away2, x, "double") == expected


def test_negative_zero_is_positive(spark):
    v = one(spark, round_half_away2, -0.001, "double")
    assert v == 0.0 and str(v) == "0.0"


def test_exact_mean_rounds_true_ties_away(spark):
    # Mean of 0.01 and 0.02 is exactly 0.015: away from zero gives 0.02.
    df = spark.createDataFrame([(0.01,), (0.02,), (None,)], "x double")
    assert df.agg(exact_mean_round2(F.col("x"))).first()[0] == 0.02
    neg = spark.createDataFrame([(-0.01,), (-0.02,)], "x double")
    assert neg.agg(exact_mean_round2(F.col("x"))).first()[0] == -0.02


def test_exact_mean_ignores_summation_order(spark):
    # 0.1 + 0.2 + 0.3 in doubles is not 0.6; the exact mean is 0.2 whatever the order.
    rows = [(v,) for v in (0.1, 0.2, 0.3)] * 50
    df = spark.createDataFrame(rows, "x double").repartition(7)
    assert df.agg(exact_mean_round2(F.col("x"))).first()[0] == 0.2


def test_exact_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.agg(exact_mean_round2(F.col("x"))).first()[0] is None


def test_cluster_conf_is_sized_from_cores():
    from trilha.session import cluster_conf

    conf = cluster_conf(4000, "hdfs:///shared/literacy")
    assert conf["spark.sql.shuffle.partitions"] == "12000"
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/literacy"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_decimal_parser_agrees_with_the_plain_decimal_pattern(spark):
    import re

    from trilha.functions.numbers import PLAIN_DECIMAL

    texts = ["1e3", "1E+05", "+.5", "5.", ".", "1.e5", "1e", "e5", "+-1", "1.2.3", "1e5.5", "0x1p3", "1d", "1f",
             "NaN", "-Infinity", "Infinity", "01.5", ".5e-3", "5e+", "--5", "1,5", "", "-0", "+0.0", "1e400",
             "12 3", "١٢", "1_000", "0.1e-2", "-.5E+2"]
    pattern = re.compile(PLAIN_DECIMAL.replace(r"\A", "^").replace(r"\z", "$"))
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("x"))).collect()]
    for text, value in zip(texts, got):
        assert (value is not None) == bool(pattern.match(text)) or (value is None and text == "1e400"), text
