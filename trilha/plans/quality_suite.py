"""The literacy quality suite: 41 checks over silver and integrated tables.

Checks are grouped by the table they read, and each group is one fused
aggregation (see ``trilha.operators.quality``). Every check runs even when
another fails; the report is the union of all groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.functions import is_ascii_digits, round_half_away2
from trilha.operators import quality as Q
from trilha.operators import targets as tg
from trilha.operators.quality import ERROR, WARNING, Check
from trilha.plans import gold as G
from trilha.plans import preset as P

CATEGORY_ORDER = ("duplicidade", "nulos", "chaves", "consistencia", "dominio", "invariante")

# Natural keys checked for uniqueness, per silver and integrated table.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    **{s.name: s.key for s in P.SOURCE_SPECS},
    P.MUNICIPAL_INTEGRATED: P.INTEGRATION_KEY_MUNICIPAL,
    P.STATE_INTEGRATED: P.INTEGRATION_KEY_STATE,
}
REQUIRED_RESULT = ("ano", "{entity}", "rede_codigo", "taxa_alfabetizacao_observada", "media_portugues")
REQUIRED_TARGET = ("ano", "{entity}", "rede_codigo")


def _required(spec: P.TableSpec, pattern: tuple[str, ...]) -> list[str]:
    return [c.format(entity=spec.entity) for c in pattern]


def required_columns(spec: P.TableSpec) -> list[str]:
    """The columns of a silver table in which nulls are checked."""
    return _required(spec, REQUIRED_RESULT if spec.role == "resultado" else REQUIRED_TARGET) if spec.entity else []


def unique_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """check_unique_key rows, one per table given."""
    out = None
    for name, key in UNIQUE_KEYS.items():
        if name in tables:
            part = Q.duplicate_key_check(tables[name], name, key)
            out = part if out is None else out.unionByName(part)
    return out


def not_null_result_checks(spec: P.TableSpec) -> list[Check]:
    return Q.not_null_checks(spec.name, _required(spec, REQUIRED_RESULT))


def not_null_target_checks(spec: P.TableSpec) -> list[Check]:
    return Q.not_null_checks(spec.name, _required(spec, REQUIRED_TARGET))


def profile_check() -> Check:
    return Q.null_share_profile(
        f"profile_null_share:{P.RESULT_MUNICIPAL.name}.{P.LEVEL_COLUMNS[0]}",
        P.LEVEL_COLUMNS[0], F.col("ano") == F.lit(P.TREND_YEARS[0]),
    )


def id_length_check() -> Check:
    c = F.col(P.ID_COLUMN)
    return Q.zero_count_check(
        "chaves", f"check_id_length:{P.RESULT_MUNICIPAL.name}", ERROR,
        c.isNull() | (F.length(c) != P.ID_WIDTH), f"with an id not {P.ID_WIDTH} characters long",
    )


def id_digits_check() -> Check:
    c = F.col(P.ID_COLUMN)
    return Q.zero_count_check(
        "chaves", f"check_id_digits:{P.RESULT_MUNICIPAL.name}", ERROR,
        c.isNull() | ~is_ascii_digits(c), "with an id not made of ASCII digits",
    )


def known_codes_check() -> Check:
    return Q.zero_count_check(
        "chaves", f"check_known_codes:{P.RESULT_MUNICIPAL.name}", ERROR,
        F.col("rede_codigo") == F.lit(P.NETWORK_UNKNOWN[0]), "with an unmapped network",
    )


def rate_range_check(table: str) -> Check:
    return Q.range_check("dominio", f"check_rate_range:{table}", "taxa_alfabetizacao_observada", *P.RATE_RANGE)


def score_range_check(table: str) -> Check:
    return Q.range_check("dominio", f"check_score_range:{table}", "media_portugues", *P.SCORE_RANGE)


def max_cardinality_check(limit: int = P.MAX_MUNICIPALITIES) -> Check:
    return Q.distinct_count_check(
        "dominio", f"check_max_cardinality:{P.RESULT_MUNICIPAL.name}", P.ID_COLUMN,
        lambda d: d <= F.lit(limit), ERROR, f"limit {limit}",
    )


def target_coverage_check() -> Check:
    return Q.distinct_count_check(
        "consistencia", f"check_target_coverage:{P.TARGET_STATE.name}", "sigla_uf",
        lambda d: d == F.lit(P.STATE_COUNT), ERROR, f"expected {P.STATE_COUNT}",
    )


def integrated_checks() -> list[Check]:
    """Checks over municipio_integrado: orphans, comparable rows, attainment, gap, status."""
    s = F.col("situacao")
    comparable = s.isin(*P.COMPARABLE_STATUSES)
    name = P.MUNICIPAL_INTEGRATED
    orphan = Check(
        "chaves", f"check_orphans:{name}", WARNING,
        {"n": Q.count_rows_if(~F.col("tem_meta")),
         "ids": F.count_distinct(F.when(~F.col("tem_meta"), F.col(P.ID_COLUMN)))},
        lambda m: m["n"], lambda m: m["n"] == 0,
        lambda m: F.format_string("%d rows without a target, %d distinct municipalities", m["n"], m["ids"]),
    )
    exists = Check(
        "invariante", f"check_comparable_exists:{name}", ERROR,
        {"n": Q.count_rows_if(comparable)},
        lambda m: m["n"], lambda m: m["n"] > 0,
        lambda m: F.format_string("%d comparable rows", m["n"]),
    )
    plausible = Check(
        "invariante", f"check_attainment_plausible:{name}", ERROR,
        {"met": Q.count_rows_if(s == P.STATUS_MET), "n": Q.count_rows_if(comparable)},
        lambda m: m["met"],
        lambda m: F.coalesce(
            (F.try_divide(m["met"] * 100.0, m["n"]) > 0) & (F.try_divide(m["met"] * 100.0, m["n"]) < 100),
            F.lit(False),
        ),
        lambda m: F.format_string("%.1f%% of %d comparable rows met their target",
                                  F.try_divide(m["met"] * 100.0, m["n"]), m["n"]),
        emit=lambda m: m["n"] > 0,
    )
    obs, tgt, gap = F.col("taxa_alfabetizacao_observada"), F.col("meta_do_ano"), F.col("diferenca_para_meta")
    recomputed = Check(
        "invariante", f"check_gap_recomputed:{name}", ERROR,
        {"n": Q.count_rows_if(tgt.isNotNull() & gap.isNotNull()
                          & (F.abs(obs - tgt - gap) > F.lit(P.RECOMPUTATION_TOLERANCE))),
         "checked": Q.count_rows_if(tgt.isNotNull() & gap.isNotNull())},
        lambda m: m["n"], lambda m: m["n"] == 0,
        lambda m: F.format_string("%d of %d gaps differ from observed minus target by more than %s",
                                  m["n"], m["checked"], F.lit(str(P.RECOMPUTATION_TOLERANCE))),
    )
    filled = Q.zero_count_check("invariante", f"check_status_filled:{name}", ERROR, s.isNull(), "without a status")
    return [orphan, exists, plausible, recomputed, filled]


def result_coverage(state_results: DataFrame, state_targets: DataFrame) -> DataFrame:
    """check_result_coverage: states with results must be 27; names target states with no result.

    Both inputs are stacked with a flag and folded per state, then once more;
    the listed states are bounded by the number of distinct target states.
    """
    r = state_results.select("sigla_uf", F.lit(True).alias("r"), F.lit(False).alias("t"))
    t = state_targets.select("sigla_uf", F.lit(False).alias("r"), F.lit(True).alias("t"))
    per_state = (
        r.unionByName(t).filter(F.col("sigla_uf").isNotNull())
        .groupBy("sigla_uf").agg(F.max("r").alias("r"), F.max("t").alias("t"))
    )
    chk = Check(
        "consistencia", f"check_result_coverage:{P.RESULT_STATE.name}", WARNING,
        {"n": Q.count_rows_if(F.col("r")),
         "missing": F.array_sort(F.collect_list(F.when(F.col("t") & ~F.col("r"), F.col("sigla_uf"))))},
        lambda m: m["n"], lambda m: m["n"] == F.lit(P.STATE_COUNT),
        lambda m: F.format_string("%d states with results; with targets but no result: %s",
                                  m["n"], F.array_join(m["missing"], ", ")),
    )
    return Q.run_checks(per_state, [chk])


_ENVELOPE_RATES = tuple(f"taxa_rede_{n}" for n in (P.STATE_NETWORK, P.MUNICIPAL_NETWORK, P.PUBLIC_NETWORK))


def outside_envelope(tolerance: float = P.ENVELOPE_TOLERANCE) -> Column:
    """True for rows of the network pivot whose public-network rate lies outside the other two, all three given."""
    t2, t3, t5 = (F.col(c) for c in _ENVELOPE_RATES)
    complete = t2.isNotNull() & t3.isNotNull() & t5.isNotNull()
    return complete & ((t5 < F.least(t2, t3) - F.lit(tolerance)) | (t5 > F.greatest(t2, t3) + F.lit(tolerance)))


def envelope(results: DataFrame, tolerance: float = P.ENVELOPE_TOLERANCE) -> DataFrame:
    """check_aggregate_envelope: the public-network rate lies between the other two, within tolerance.

    No row when some network has no rate anywhere in the pivot.
    """
    pv = G.network_pivot(results)
    t2, t3, t5 = (F.col(c) for c in _ENVELOPE_RATES)
    complete = t2.isNotNull() & t3.isNotNull() & t5.isNotNull()
    chk = Check(
        "consistencia", f"check_aggregate_envelope:{P.RESULT_MUNICIPAL.name}", ERROR,
        {"n": Q.count_rows_if(outside_envelope(tolerance)), "groups": Q.count_rows_if(complete),
         "h2": Q.count_rows_if(t2.isNotNull()), "h3": Q.count_rows_if(t3.isNotNull()), "h5": Q.count_rows_if(t5.isNotNull())},
        lambda m: m["n"], lambda m: m["n"] == 0,
        lambda m: F.format_string("%d of %d groups outside the envelope", m["n"], m["groups"]),
        emit=lambda m: (m["h2"] > 0) & (m["h3"] > 0) & (m["h5"] > 0),
    )
    return Q.run_checks(pv, [chk])


def reconciliation(results: DataFrame, targets: DataFrame,
                   tolerance: float = P.RECONCILIATION_TOLERANCE) -> DataFrame:
    """check_reconciliation: target reference rates against observed municipal-network rates."""
    r = results.filter(F.col("rede_codigo") == F.lit(P.MUNICIPAL_NETWORK))
    counts = Q.pairs_within_tolerance(
        targets, r, ["ano", P.ID_COLUMN], "taxa_alfabetizacao_referencia", "taxa_alfabetizacao_observada", tolerance,
    )
    chk = Check(
        "consistencia", f"check_reconciliation:{P.TARGET_MUNICIPAL.name}", WARNING,
        {"n": F.first("divergentes"), "pairs": F.first("pares")},
        lambda m: m["n"], lambda m: m["n"] == 0,
        lambda m: F.format_string("%d of %d pairs differ by more than %s", m["n"], m["pairs"], F.lit(str(tolerance))),
    )
    return Q.run_checks(counts, [chk])


def reconciliation_deviations(results: DataFrame, targets: DataFrame) -> DataFrame:
    """How far reference rates lie from the observed municipal-network rates, per year.

    One row per year and difference, rounded to 2 decimals: the pairs of target and result
    row that have it, and the percentage of the year's pairs with this difference or a
    smaller one. Pairs with a null rate are left out. Columns: ano, desvio, pares,
    percentual_ate.
    """
    r = tg.filter_network(results, P.MUNICIPAL_NETWORK)
    pairs = Q.value_pairs(targets, r, ["ano", P.ID_COLUMN], "taxa_alfabetizacao_referencia", "taxa_alfabetizacao_observada")
    counted = pairs.groupBy("ano", round_half_away2(F.abs(F.col("left_value") - F.col("right_value"))).alias("desvio")).agg(F.sum("pairs").alias("pares"))
    # One row for each year and difference from here on.
    year = Window.partitionBy("ano")
    return counted.withColumn("percentual_ate", F.sum("pares").over(year.orderBy("desvio")) * F.lit(100.0) / F.sum("pares").over(year))


def quality_report(
    results: DataFrame,
    state_results: DataFrame,
    targets: DataFrame,
    state_targets: DataFrame,
    national_targets: DataFrame,
    municipal_integrated: DataFrame,
    state_integrated: DataFrame,
    max_municipalities: int = P.MAX_MUNICIPALITIES,
) -> DataFrame:
    """All checks, ordered by category and test name."""
    tables = {
        P.RESULT_MUNICIPAL.name: results,
        P.RESULT_STATE.name: state_results,
        P.TARGET_MUNICIPAL.name: targets,
        P.TARGET_STATE.name: state_targets,
        P.TARGET_NATIONAL.name: national_targets,
        P.MUNICIPAL_INTEGRATED: municipal_integrated,
        P.STATE_INTEGRATED: state_integrated,
    }
    parts = [
        unique_key_checks(tables),
        Q.run_checks(results, [
            *not_null_result_checks(P.RESULT_MUNICIPAL), profile_check(), id_length_check(), id_digits_check(),
            known_codes_check(), rate_range_check(P.RESULT_MUNICIPAL.name), score_range_check(P.RESULT_MUNICIPAL.name),
            max_cardinality_check(max_municipalities),
        ]),
        Q.run_checks(state_results, [
            *not_null_result_checks(P.RESULT_STATE), rate_range_check(P.RESULT_STATE.name),
            score_range_check(P.RESULT_STATE.name),
        ]),
        Q.run_checks(targets, not_null_target_checks(P.TARGET_MUNICIPAL)),
        Q.run_checks(state_targets, [*not_null_target_checks(P.TARGET_STATE), target_coverage_check()]),
        Q.run_checks(municipal_integrated, integrated_checks()),
        result_coverage(state_results, state_targets),
        envelope(results),
        reconciliation(results, targets),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    order = F.array_position(F.array(*[F.lit(c) for c in CATEGORY_ORDER]), F.col("categoria"))
    # One row per check (a fixed, small number): sorted in a single task.
    return report.repartition(1).sortWithinPartitions(order, "teste")
