"""Silver layer of the literacy preset: typed source tables and integrated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.operators import standardize as st
from trilha.operators import targets as tg
from trilha.plans import preset as P


def standardize_source(bronze: DataFrame, spec: P.TableSpec) -> DataFrame:
    """Bronze text table to its typed silver form; one output row per input row.

    Network token to code and name, whole numbers and measures parsed, the id
    padded and the state code normalised, the rate renamed by the table's role,
    then key columns first and audit columns last. Duplicates are kept.
    """
    df = st.map_codes(bronze, P.NETWORK_COLUMN, P.NETWORK_MAP, P.NETWORK_UNKNOWN, "rede_codigo", "rede_nome")
    df = st.coerce_integers(df, P.INTEGER_COLUMNS)
    df = st.pad_identifier(df, P.ID_COLUMN, P.ID_WIDTH)
    df = st.normalize_code(df, P.STATE_COLUMN)
    df = st.coerce_measures(df, P.MEASURE_COLUMNS)
    df = st.rename_by_role(df, P.RATE_COLUMN, spec.role, P.RATE_SUFFIX_BY_ROLE, "_referencia")
    return st.order_columns(df, spec.key)


def silver_order(spec: P.TableSpec, columns) -> list:
    """Stored order of a silver table: its natural key ascending, nulls last."""
    return st.key_order(spec.key, columns)


_STATUS_LABELS = {
    "no_row": P.STATUS_NO_TARGET_ROW,
    "before": P.STATUS_BEFORE_TRAJECTORY,
    "missing": P.STATUS_NO_TARGET_THAT_YEAR,
    "met": P.STATUS_MET,
    "below": P.STATUS_BELOW,
    "evaluated": P.STATUS_EVALUATED,
}

_TARGET_EXTRAS = P.TARGET_COLUMNS + ("percentual_participacao", "nivel_alfabetizacao")


def integrate(results: DataFrame, targets: DataFrame, key: tuple[str, ...], network: int) -> DataFrame:
    """Results of one network matched to the trajectory published in their own year.

    Left join on ``key`` (null equals null); the matched row's target for the
    result's year, the rounded gap, and the status. Targets of other networks
    can never match (the results' network is fixed), so they are filtered out
    before the join to keep them out of the shuffle.
    """
    r = tg.filter_network(results, network)
    t = tg.target_projection(targets, key, "taxa_alfabetizacao_referencia", _TARGET_EXTRAS)
    t = tg.filter_network(t, network)
    joined = tg.left_join_match_flag(r, t, key, "tem_meta")
    return with_target_status(joined, "taxa_alfabetizacao_observada")


def with_target_status(joined: DataFrame, rate: str) -> DataFrame:
    """Add the target for each row's year, the gap of ``rate`` to it and the status.

    ``joined`` has the year's targets in one column each and says in ``tem_meta`` whether a
    trajectory was found.
    """
    by_year = dict(zip(P.TARGET_YEARS, P.TARGET_COLUMNS))
    target = tg.target_for_year(F.col("ano"), by_year, joined.columns)
    gap = tg.gap_to_target(F.col(rate), F.col("meta_do_ano"))
    status = tg.target_status(
        F.col("tem_meta"), F.col("ano"), F.col("meta_do_ano"), F.col("diferenca_para_meta"),
        P.FIRST_TARGET_YEAR, _STATUS_LABELS,
    )
    return (
        joined.withColumn("meta_do_ano", target)
        .withColumn("diferenca_para_meta", gap)
        .withColumn("situacao", status)
    )


def integrate_municipal(results: DataFrame, targets: DataFrame) -> DataFrame:
    """``municipio_integrado``: municipal-network results against municipal trajectories."""
    return integrate(results, targets, P.INTEGRATION_KEY_MUNICIPAL, P.MUNICIPAL_NETWORK)


def integrate_state(results: DataFrame, targets: DataFrame) -> DataFrame:
    """``uf_integrado``: public-network state results against state trajectories."""
    return integrate(results, targets, P.INTEGRATION_KEY_STATE, P.PUBLIC_NETWORK)
