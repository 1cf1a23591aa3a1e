"""Physical plans of the analyses: no Python evaluation, no Cartesian product, pruned scans."""

import os

import pytest

from trilha.plans import queries as Q

LAZY = [
    "target_vs_result", "state_rollup", "year_pivot", "network_pivot", "coverage_gap", "integration_summary",
    "attainment_rate", "approx_distinct_municipalities", "approx_rate_quantiles", "national_target_path",
    "target_trajectory_long", "target_revision", "attainment_by_state", "band_distribution",
    "cutoff_share_by_state", "proficiency_levels_by_state", "orphan_municipalities", "published_vs_municipal_gap",
    "state_rank_change", "trend_distribution", "mean_change", "event_line_validation", "event_reject_reasons",
    "event_duplicate_ids", "check_unique_key", "check_not_null", "check_reconciliation", "check_aggregate_envelope",
    "check_result_coverage", "duplicate_key_count", "unmapped_values", "target_revision_summary",
    "state_vs_national_target", "attainment_by_region", "event_delivery_delay",
    "event_rate_trend", "final_target_progress_by_state",
    "network_gap_by_state",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_is_jvm_only_and_has_no_product(spark, data_dir, name):
    fn = Q.target_vs_result_plan if name == "target_vs_result" else getattr(Q, name)
    text = plan_text(fn(spark, os.path.join(data_dir, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, word


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(Q.state_rollup(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema" in text
    assert "proporcao_aluno_nivel_0" not in text and "serie" not in text
