"""Ready-made queries over a folder of raw sources: ``query(spark, source_dir) -> DataFrame``.

Each reads the tables of ``source_dir`` (one file per table, named after the
table) and returns a DataFrame. Analyses are lazy plans from the raw files.
Queries whose job is to store tables (bronze, silver, gold, the event
consumer) write under the warehouse that ``default_warehouse`` derives from the
cluster's shared folder, then return what they stored or a report of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.operators import events as E
from trilha.operators import standardize as st
from trilha.operators.parallelism import spread_partitions
from trilha.operators.quality import gate_summary, run_checks
from trilha.plans import dossier, forecast, peers, quarantine
from trilha.plans import gold as G
from trilha.plans import insights as I
from trilha.plans import jobs as J
from trilha.plans import preset as P
from trilha.plans import quality_suite as QS
from trilha.plans.tables import LiteracySources
from trilha.sources import writers as W
from trilha.sources.raw import source_path
from trilha.sources.volume import layer_volume
from trilha.sources.warehouse import BRONZE, GOLD, SILVER, STREAMING, Warehouse, default_warehouse
from trilha.streaming import compaction, history
from trilha.streaming import derived as D
from trilha.streaming.topic import read_topic

RAW_TABLES = tuple(s.name for s in P.SOURCE_SPECS)
LOG = logging.getLogger("trilha")


def _sources(source_dir: str) -> dict[str, str]:
    return {name: source_path(source_dir, name) for name in RAW_TABLES}


def _tables(spark: SparkSession, source_dir: str) -> LiteracySources:
    return LiteracySources(spark, source_dir)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return default_warehouse(spark, source_dir)


# ------------------------------------------------------------------ bronze and silver

def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the five raw sources as bronze text tables; one report row per source."""
    return J.ingest_bronze(spark, _sources(source_dir), _warehouse(spark, source_dir))


def silver_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze then silver for the five sources; rows and repeated natural keys per table."""
    wh = _warehouse(spark, source_dir)
    J.ingest_bronze(spark, _sources(source_dir), wh)
    return J.standardize_silver(spark, wh)


def _silver_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    t = _tables(spark, source_dir)
    wh = _warehouse(spark, source_dir)
    spec = P.SPEC_BY_NAME[name]
    written = J.store_silver(t.silver(name), spec, wh)
    stored = J.read_silver(spark, wh, name)
    LOG.info("silver %s: %d rows, %d beyond the first per natural key", name, written,
             J.duplicate_count(stored, spec.key))
    return stored


def silver_resultado_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver municipal results, stored in natural-key order."""
    return _silver_table(spark, source_dir, "resultado_municipio")


def silver_resultado_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver state results, stored in natural-key order."""
    return _silver_table(spark, source_dir, "resultado_uf")


def silver_meta_municipio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver municipal targets, stored in natural-key order."""
    return _silver_table(spark, source_dir, "meta_municipio")


def silver_meta_uf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver state targets, stored in natural-key order."""
    return _silver_table(spark, source_dir, "meta_uf")


def silver_meta_brasil(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed silver national targets, stored in natural-key order."""
    return _silver_table(spark, source_dir, "meta_brasil")


def _integrated(spark: SparkSession, source_dir: str, name: str, df: DataFrame, key) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    W.write_counted(df, wh.path(SILVER, name), [F.asc_nulls_last(k) for k in key], (), "snappy")
    return J.read_silver(spark, wh, name)


def municipal_integration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal-network results matched to the trajectory of their year, stored as municipio_integrado."""
    t = _tables(spark, source_dir)
    return _integrated(spark, source_dir, P.MUNICIPAL_INTEGRATED, t.municipal_integrated,
                       P.INTEGRATION_KEY_MUNICIPAL)


def state_integration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public-network state results matched to the trajectory of their year, stored as uf_integrado."""
    t = _tables(spark, source_dir)
    return _integrated(spark, source_dir, P.STATE_INTEGRATED, t.state_integrated, P.INTEGRATION_KEY_STATE)


def unmapped_values(spark: SparkSession, source_dir: str, table: str = "resultado_municipio") -> DataFrame:
    """Distinct raw network tokens of ``table`` that the network map does not recognise."""
    return st.unmapped_values(_tables(spark, source_dir).text(table), P.NETWORK_COLUMN, P.NETWORK_MAP)


def duplicate_key_count(spark: SparkSession, source_dir: str, table: str = "resultado_municipio") -> DataFrame:
    """Natural keys of a silver table held by two or more rows, with their row counts."""
    spec = P.SPEC_BY_NAME[table]
    return st.duplicate_keys(_tables(spark, source_dir).silver(table), spec.key, "linhas")


# ------------------------------------------------------------------ gold

def _store_gold(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    J.store_gold(df, name, wh)
    # The schema keeps the year a bigint, which partition discovery would read as an int.
    return spark.read.schema(df.schema).parquet(wh.path(GOLD, name)).select(*df.columns)


def municipal_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every municipal result with geography and the cut-off flag, stored as indicador_municipio."""
    t = _tables(spark, source_dir)
    return _store_gold(spark, source_dir, P.GOLD_MUNICIPAL_INDICATOR, G.municipal_indicator(t.results, t.dim()))


def state_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published state rate beside the municipal mean, ranked per year, stored as indicador_uf."""
    t = _tables(spark, source_dir)
    df = G.state_indicator(t.results, t.state_results, t.dim())
    return _store_gold(spark, source_dir, P.GOLD_STATE_INDICATOR, df)


def target_vs_result_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The target comparison as a plan over the raw tables, without storing it."""
    t = _tables(spark, source_dir)
    return G.target_vs_result(t.municipal_integrated, t.dim())


def target_vs_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap, status, distance to the final target and band, stored as meta_vs_resultado."""
    return _store_gold(spark, source_dir, P.GOLD_TARGET_VS_RESULT, target_vs_result_plan(spark, source_dir))


def temporal_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both trend years side by side with the change and trend, stored as evolucao_temporal."""
    t = _tables(spark, source_dir)
    return _store_gold(spark, source_dir, P.GOLD_TEMPORAL_EVOLUTION, G.temporal_evolution(t.results, t.dim()))


def _refresh_silver(spark: SparkSession, source_dir: str) -> Warehouse:
    wh = _warehouse(spark, source_dir)
    J.refresh_silver(spark, _sources(source_dir), wh)
    return wh


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, then write the four gold datasets from it; rows stored per dataset."""
    wh = _refresh_silver(spark, source_dir)
    return J.publish_gold(spark, wh, _tables(spark, source_dir).dim())


def gated_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sources to gold in one job, publishing gold only if no blocking check fails."""
    return J.gated_refresh(spark, _sources(source_dir), _tables(spark, source_dir).dim(),
                           _warehouse(spark, source_dir))


def quarantine_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sources to gold without the rows that break a blocking rule; returns these rows with their reasons."""
    rows, released = quarantine.refresh_with_quarantine(spark, _sources(source_dir), _tables(spark, source_dir).dim(),
                                                        _warehouse(spark, source_dir))
    LOG.info("refresh with quarantine: gold %s", "published" if released else "left as it was")
    return rows


def trend_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities per trend label, largest first."""
    t = _tables(spark, source_dir)
    return G.trend_distribution(G.temporal_evolution(t.results, t.dim()))


def mean_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the displayed municipal rate changes."""
    t = _tables(spark, source_dir)
    return G.mean_change(G.temporal_evolution(t.results, t.dim()))


def state_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal-network results per year and id prefix: rows and rounded means."""
    return G.state_rollup(_tables(spark, source_dir).results)


def year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal-network rates and scores of both trend years, one row per municipality."""
    return G.year_pivot(_tables(spark, source_dir).results)


def network_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, municipal and public-network rates side by side per year and municipality."""
    return G.network_pivot(_tables(spark, source_dir).results)


def coverage_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with published targets but no published result."""
    t = _tables(spark, source_dir)
    return G.coverage_gap(t.state_targets, t.state_results)


def integration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, unmatched rows and rows with a status, for municipalities and states."""
    t = _tables(spark, source_dir)
    return G.integration_summary(t.municipal_integrated, t.state_integrated)


def attainment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of comparable rows that met their target, per level."""
    t = _tables(spark, source_dir)
    return G.attainment_rate(t.municipal_integrated, t.state_integrated)


# ------------------------------------------------------------------ quality

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh silver, then run every quality check over the stored silver and integrated tables."""
    wh = _refresh_silver(spark, source_dir)
    return J.stored_quality_report(spark, wh)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the quality report and whether gold may be published."""
    return gate_summary(quality_report(spark, source_dir))


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows repeating a natural key, per silver and integrated table."""
    t = _tables(spark, source_dir)
    return QS.unique_key_checks({
        "resultado_municipio": t.results, "resultado_uf": t.state_results, "meta_municipio": t.targets,
        "meta_uf": t.state_targets, "meta_brasil": t.national_targets,
        P.MUNICIPAL_INTEGRATED: t.municipal_integrated, P.STATE_INTEGRATED: t.state_integrated,
    })


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the required columns of the silver result and target tables."""
    t = _tables(spark, source_dir)
    return (
        run_checks(t.results, QS.not_null_result_checks(P.RESULT_MUNICIPAL))
        .unionByName(run_checks(t.state_results, QS.not_null_result_checks(P.RESULT_STATE)))
        .unionByName(run_checks(t.targets, QS.not_null_target_checks(P.TARGET_MUNICIPAL)))
        .unionByName(run_checks(t.state_targets, QS.not_null_target_checks(P.TARGET_STATE)))
    )


def _results_check(spark: SparkSession, source_dir: str, *checks) -> DataFrame:
    return run_checks(_tables(spark, source_dir).results, list(checks))


def profile_null_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many 2023 municipal results lack the level-0 share (always passes)."""
    return _results_check(spark, source_dir, QS.profile_check())


def check_id_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results whose id is not seven characters long."""
    return _results_check(spark, source_dir, QS.id_length_check())


def check_id_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results whose id is not made only of ASCII digits."""
    return _results_check(spark, source_dir, QS.id_digits_check())


def check_known_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results whose network token is not a known code."""
    return _results_check(spark, source_dir, QS.known_codes_check())


def check_max_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct municipalities with results, against the limit."""
    return _results_check(spark, source_dir, QS.max_cardinality_check())


def check_rate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed rates outside 0 to 100 in both result tables."""
    t = _tables(spark, source_dir)
    return run_checks(t.results, [QS.rate_range_check(P.RESULT_MUNICIPAL.name)]).unionByName(
        run_checks(t.state_results, [QS.rate_range_check(P.RESULT_STATE.name)]))


def check_score_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean scores outside 500 to 1000 in both result tables."""
    t = _tables(spark, source_dir)
    return run_checks(t.results, [QS.score_range_check(P.RESULT_MUNICIPAL.name)]).unionByName(
        run_checks(t.state_results, [QS.score_range_check(P.RESULT_STATE.name)]))


def _integrated_check(spark: SparkSession, source_dir: str, prefix: str) -> DataFrame:
    checks = [c for c in QS.integrated_checks() if c.teste.startswith(prefix + ":")]
    return run_checks(_tables(spark, source_dir).municipal_integrated, checks)


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated municipal rows that matched no target row."""
    return _integrated_check(spark, source_dir, "check_orphans")


def check_comparable_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether some integrated municipal row can be compared with its target."""
    return _integrated_check(spark, source_dir, "check_comparable_exists")


def check_attainment_plausible(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the share of comparable rows that met the target is strictly between 0 and 100%."""
    return _integrated_check(spark, source_dir, "check_attainment_plausible")


def check_gap_recomputed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gaps that disagree with observed minus target by more than 0.011."""
    return _integrated_check(spark, source_dir, "check_gap_recomputed")


def check_status_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrated municipal rows without a status."""
    return _integrated_check(spark, source_dir, "check_status_filled")


def check_result_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with results (27 expected) and target states without a result."""
    t = _tables(spark, source_dir)
    return QS.result_coverage(t.state_results, t.state_targets)


def check_target_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with targets (27 expected)."""
    return run_checks(_tables(spark, source_dir).state_targets, [QS.target_coverage_check()])


def check_aggregate_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public-network rates outside the state and municipal networks' range."""
    return QS.envelope(_tables(spark, source_dir).results)


def check_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target reference rates more than 0.06 away from the observed rate."""
    t = _tables(spark, source_dir)
    return QS.reconciliation(t.results, t.targets)


def reconciliation_deviations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many reference rates lie how far from the observed rate, per year."""
    t = _tables(spark, source_dir)
    return QS.reconciliation_deviations(t.results, t.targets)


# ------------------------------------------------------------------ storage reports

def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze, then report rows, columns, sizes, layout and size reduction per table."""
    wh = _warehouse(spark, source_dir)
    J.ingest_bronze(spark, _sources(source_dir), wh)
    return J.load_report(spark, _sources(source_dir), wh)


def layer_volume_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh bronze and silver, then count Parquet files and kilobytes per stored layer."""
    wh = _refresh_silver(spark, source_dir)
    return layer_volume(spark, {layer: wh.layer(layer) for layer in (BRONZE, SILVER, GOLD)})


# ------------------------------------------------------------------ further analyses

def approx_distinct_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct municipalities with results, per year."""
    return I.approx_distinct_municipalities(_tables(spark, source_dir).results)


def approx_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of municipal-network rates per state and year."""
    t = _tables(spark, source_dir)
    return I.approx_rate_quantiles(t.results, t.dim())


def national_target_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """National trajectories as one row per publication and target year."""
    return I.national_target_path(_tables(spark, source_dir).national_targets)


def target_trajectory_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal trajectories as one row per publication, municipality and target year."""
    return I.target_trajectory_long(_tables(spark, source_dir).targets)


def target_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets published in 2024 against those published in 2023."""
    return I.target_revision(_tables(spark, source_dir).targets)


def _target_vs_result_plan(t: LiteracySources) -> DataFrame:
    return G.target_vs_result(t.municipal_integrated, t.dim())


def attainment_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comparable municipal results that met their target, per year and state."""
    return I.attainment_by_state(_target_vs_result_plan(_tables(spark, source_dir)))


def band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results per year, region and performance band."""
    return I.band_distribution(_target_vs_result_plan(_tables(spark, source_dir)))


def cutoff_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of municipal results at or above the literacy cut-off, per year, state and network."""
    t = _tables(spark, source_dir)
    return I.cutoff_share_by_state(G.municipal_indicator(t.results, t.dim()))


def proficiency_levels_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean share of pupils per proficiency level, per year and state."""
    t = _tables(spark, source_dir)
    return I.proficiency_levels_by_state(G.municipal_indicator(t.results, t.dim()))


def orphan_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities whose results matched no trajectory, with the years affected."""
    return I.orphan_municipalities(_tables(spark, source_dir).municipal_integrated)


def _state_indicator_plan(t: LiteracySources) -> DataFrame:
    return G.state_indicator(t.results, t.state_results, t.dim())


def published_vs_municipal_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published state rate minus the municipal mean, per year and state."""
    return I.published_vs_municipal_gap(_state_indicator_plan(_tables(spark, source_dir)))


def state_rank_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's national rank in 2023 and 2024 and how it moved."""
    return I.state_rank_change(_state_indicator_plan(_tables(spark, source_dir)))


def peer_comparison(spark: SparkSession, source_dir: str, largest_difference: float = 2.0) -> DataFrame:
    """Each municipality's 2024 rate against those of its region that had a similar rate in 2023."""
    t = _tables(spark, source_dir)
    return peers.compare_with_peers(G.temporal_evolution(t.results, t.dim()), largest_difference)


def suspect_changes(spark: SparkSession, source_dir: str, limit: float = 5.0) -> DataFrame:
    """Municipalities whose rate moved far out of line with their state."""
    t = _tables(spark, source_dir)
    return peers.suspect_changes(G.temporal_evolution(t.results, t.dim()), limit)


def proficiency_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities grouped by how their pupils spread over the proficiency levels."""
    return peers.proficiency_profiles(_tables(spark, source_dir).results)


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every column of the five raw sources holds."""
    t = _tables(spark, source_dir)
    return I.source_profile({name: t.text(name) for name in RAW_TABLES})


def rate_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's rate forecast one year ahead, with a fifth of them kept out of training."""
    t = _tables(spark, source_dir)
    return forecast.forecast_rates(G.with_geography(G.year_pivot(t.results), t.dim()))


# ------------------------------------------------------------------ events

def _topic_path(source_dir: str) -> str:
    return source_path(source_dir, P.EVENT_TOPIC_TABLE)


def _classified_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.classify(spread_partitions(read_topic(spark, _topic_path(source_dir))))


def event_line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic line as blank, accepted, or rejected with its first failing reason."""
    return E.line_states(spread_partitions(read_topic(spark, _topic_path(source_dir))))


def event_reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected topic lines per reason kind."""
    return I.event_reject_reasons(_classified_topic(spark, source_dir))


def event_duplicate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted event ids delivered more than once."""
    return I.event_duplicate_ids(_classified_topic(spark, source_dir))


def state_target_trajectory_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """State trajectories as one row per publication, state and target year."""
    return I.state_target_trajectory_long(_tables(spark, source_dir).state_targets)


def state_vs_national_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's yearly target against the national target published in the same year."""
    t = _tables(spark, source_dir)
    return I.state_vs_national_target(t.state_targets, t.national_targets)


def attainment_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of comparable municipal results that met their target, per year and region."""
    return I.attainment_by_region(_target_vs_result_plan(_tables(spark, source_dir)))


def event_delivery_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of arrival: accepted events, late events and publication-to-arrival delay."""
    return I.event_delivery_delay(_classified_topic(spark, source_dir))


def target_revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal targets raised, lowered or kept between the two publications, per state and target year."""
    t = _tables(spark, source_dir)
    return I.target_revision_summary(I.target_revision(t.targets), t.dim())


def event_rate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest accepted event rate per municipality over the whole topic, and the change."""
    return I.event_rate_trend(_classified_topic(spark, source_dir))


def final_target_progress_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal results already at their 2030 target, per year and state, with the mean distance to it."""
    return I.final_target_progress_by_state(_target_vs_result_plan(_tables(spark, source_dir)))


def network_gap_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal-network minus state-network rate in the same municipality, summarised per year and state."""
    t = _tables(spark, source_dir)
    return I.network_gap_by_state(G.network_pivot(t.results), t.dim())
