"""Properties: results do not depend on partitioning, and the ordering operators order."""

import os

import pytest
from trilha.operators import analytics as an
from trilha.operators import standardize as st
from trilha.operators import targets as tg
from trilha.plans import queries as Q


def canon(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["state_indicator_plan", "temporal_evolution_plan", "check_reconciliation",
                                  "event_duplicate_ids"])
def test_results_ignore_partition_count(spark, data_dir, name):
    src = os.path.join(data_dir, "odd")
    fn = {
        "state_indicator_plan": lambda s, d: Q._state_indicator_plan(Q._tables(s, d)),
        "temporal_evolution_plan": lambda s, d: Q.G.temporal_evolution(Q._tables(s, d).results, Q._tables(s, d).dim()),
    }.get(name) or getattr(Q, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = canon(fn(spark, src))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = canon(fn(spark, src))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_sort_by_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, None), (1, "a")], "ano int, id string")
    rows = [(r["ano"], r["id"]) for r in st.sort_by_key(df, ["ano", "id", "absent"]).collect()]
    assert rows == [(1, "a"), (1, None), (2, "b"), (None, "a")]


def test_presentation_order_mixed_directions(spark):
    df = spark.createDataFrame([(2024, 1.0), (2024, None), (2023, 5.0), (2024, 3.0)], "ano int, v double")
    rows = [(r["ano"], r["v"]) for r in an.presentation_order(df, [("ano", True), ("v", False)]).collect()]
    assert rows == [(2023, 5.0), (2024, 3.0), (2024, 1.0), (2024, None)]


def test_drop_incomplete_and_filters(spark):
    df = spark.createDataFrame([(3, "atingiu", 1.0), (3, "avaliado", None), (5, "abaixo", 2.0)],
                               "rede_codigo int, situacao string, v double")
    assert tg.drop_incomplete(df, ["v"]).count() == 2
    assert tg.filter_network(df, 3).count() == 2
    assert tg.filter_comparable(df, ["atingiu", "abaixo"]).count() == 2


def test_coverage_gap_operator(spark):
    a = spark.createDataFrame([("SP",), ("RR",), (None,), ("RR",)], "sigla_uf string")
    b = spark.createDataFrame([("SP",)], "sigla_uf string")
    assert [r[0] for r in an.coverage_gap(a, b, "sigla_uf").collect()] == ["RR"]
