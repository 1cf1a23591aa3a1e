"""Jobs of the literacy refresh: each stores tables and returns a small report.

bronze: raw sources as audited text; silver: typed tables and the integrated
tables; gold: the four published datasets. ``gated_refresh`` runs them in
order in one session and publishes gold only when no blocking check fails.
Reports are DataFrames of a few rows, one per table handled; the table data
itself never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trilha.operators.parallelism import spread_partitions
from trilha.operators.quality import gate_summary
from trilha.plans import gold as G
from trilha.plans import preset as P
from trilha.plans import quality_suite as QS
from trilha.plans import silver as S
from trilha.sources import writers as W
from trilha.sources.raw import file_name_of, read_text_table, try_read_text_table, utc_now_text, with_audit_columns
from trilha.sources.volume import file_sizes
from trilha.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


class MissingSourceError(RuntimeError):
    """A raw source named in the catalogue does not exist."""


class QualityGateError(RuntimeError):
    """A blocking quality check failed, so gold was not published."""


BRONZE_REPORT = T.StructType([
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("colunas", T.LongType()),
    T.StructField("particionada", T.BooleanType()),
    T.StructField("carregada", T.BooleanType()),
])
SILVER_REPORT = T.StructType([
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("chaves_duplicadas", T.LongType()),
])
GOLD_REPORT = T.StructType([
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("particionada_por_ano", T.BooleanType()),
])
REFRESH_REPORT = T.StructType([
    T.StructField("camada", T.StringType()),
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("publicada", T.BooleanType()),
])


def in_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent table jobs concurrently from driver threads; results in task order.

    Tables of one layer do not depend on each other, so their Spark jobs can
    share the cluster instead of queueing; with small tables most of a job's
    time is planning and scheduling, which then overlaps.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _count_while_writing(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# ---------------------------------------------------------------- bronze

def ingest_source(spark: SparkSession, name: str, path: str, warehouse: Warehouse,
                  ingested_at: str | None = None) -> tuple:
    """Land one raw source as bronze text with audit columns; a report row."""
    text = try_read_text_table(spark, path)
    if text is None:
        return (name, None, None, False, False)
    bronze = with_audit_columns(text, ingested_at or utc_now_text(), file_name_of(path))
    counted, obs = _count_while_writing(bronze)
    partitioned = W.write_adaptive(counted, warehouse.path(BRONZE, name), P.PARTITION_COLUMN, P.PARTITION_MIN_ROWS)
    return (name, int(obs.get["rows"]), len(text.columns), partitioned, True)


def ingest_bronze(spark: SparkSession, sources: Mapping[str, str], warehouse: Warehouse,
                  ingested_at: str | None = None) -> DataFrame:
    """Land every source of a name-to-path catalogue; a missing one is reported and skipped.

    Columns: tabela, linhas, colunas, particionada, carregada.
    """
    rows = in_parallel([
        (lambda n=name, p=path: ingest_source(spark, n, p, warehouse, ingested_at)) for name, path in sources.items()
    ])
    return spark.createDataFrame(rows, BRONZE_REPORT)


def land_csv_deliveries(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], warehouse: Warehouse, name: str,
                        ingested_at: str | None = None) -> DataFrame:
    """Land CSV deliveries of one table, whose headers may differ, as one bronze table of text.

    Columns are matched by name. One that a delivery lacks is null there, and one that
    ``columns`` doesn't name comes after those it does. An empty field is null, quoted or
    not; every other value is kept character for character, line breaks included.
    """
    instant, landed = ingested_at or utc_now_text(), None
    for path in paths:
        text = read_text_table(spark, path, quoted_line_breaks=True)
        text = text.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in text.columns])
        part = with_audit_columns(text, instant, file_name_of(path))
        landed = part if landed is None else landed.unionByName(part, allowMissingColumns=True)
    data = [c for c in landed.columns if c not in (P.AUDIT_FILE, P.AUDIT_TIME)]
    missing = {c: F.lit(None).cast("string") for c in columns if c not in data}
    ordered = [*columns, *[c for c in data if c not in columns], P.AUDIT_FILE, P.AUDIT_TIME]
    table = warehouse.path(BRONZE, name)
    W.overwrite_parquet((landed.withColumns(missing) if missing else landed).select(*ordered), table)
    return spark.read.parquet(table)


def read_bronze(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame | None:
    """A bronze table with every column as text, partition column included; None if absent.

    Partition discovery would type a year directory as a number, so the
    table is read with an all-text schema taken from its own footers.
    """
    path = warehouse.path(BRONZE, name)
    try:
        inferred = spark.read.parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in inferred.fields])
    return spark.read.schema(text_schema).parquet(path)


# ---------------------------------------------------------------- silver

def store_silver(df: DataFrame, spec: P.TableSpec, warehouse: Warehouse) -> int:
    """Write one silver table in natural-key order (nulls last); returns rows written."""
    order = S.silver_order(spec, df.columns)
    return W.write_counted(df, warehouse.path(SILVER, spec.name), order, (), "snappy")


def read_silver(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """A stored silver table; raises if it is missing."""
    return spark.read.parquet(warehouse.path(SILVER, name))


def _silver_reader(spark: SparkSession, warehouse: Warehouse):
    def read(name: str) -> DataFrame:
        return read_silver(spark, warehouse, name)
    return read


def duplicate_count(df: DataFrame, key) -> int:
    """Rows beyond the first per key value (a single-number aggregate)."""
    from trilha.operators.standardize import duplicate_row_count

    return int(duplicate_row_count(df, key).first()[0])


def standardize_silver(spark: SparkSession, warehouse: Warehouse, specs=P.SOURCE_SPECS,
                       count_duplicates: bool = True) -> DataFrame:
    """Bronze to silver for each spec; a missing bronze table is reported and skipped.

    Columns: tabela, linhas (rows written), chaves_duplicadas (null when not counted).
    """
    def one(spec: P.TableSpec) -> tuple:
        bronze = read_bronze(spark, warehouse, spec.name)
        if bronze is None:
            return (spec.name, None, None)
        written = store_silver(S.standardize_source(spread_partitions(bronze), spec), spec, warehouse)
        dups = duplicate_count(read_silver(spark, warehouse, spec.name), spec.key) if count_duplicates else None
        return (spec.name, written, dups)

    rows = in_parallel([(lambda s=spec: one(s)) for spec in specs])
    return spark.createDataFrame(rows, SILVER_REPORT)


def integrate_silver(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    """Write municipio_integrado and uf_integrado from stored silver; rows written per table."""
    rd = _silver_reader(spark, warehouse)
    out = {}
    plans = {
        P.MUNICIPAL_INTEGRATED: (S.integrate_municipal(rd(P.RESULT_MUNICIPAL.name), rd(P.TARGET_MUNICIPAL.name)),
                                 P.INTEGRATION_KEY_MUNICIPAL),
        P.STATE_INTEGRATED: (S.integrate_state(rd(P.RESULT_STATE.name), rd(P.TARGET_STATE.name)),
                             P.INTEGRATION_KEY_STATE),
    }
    def one(name: str, df: DataFrame, key) -> int:
        order = [F.asc_nulls_last(k) for k in key]
        return W.write_counted(df, warehouse.path(SILVER, name), order, (), "snappy")

    written = in_parallel([(lambda n=n, v=v: one(n, *v)) for n, v in plans.items()])
    out.update(zip(plans, written))
    return out


def register_views(spark: SparkSession, warehouse: Warehouse, dim: DataFrame | None = None) -> list[str]:
    """Expose the stored silver and integrated tables (and the state dimension) to SQL.

    Each becomes a temporary view named after its table, so analysts can
    query them with ``spark.sql``. Tables not stored yet are skipped.
    Returns the names registered.
    """
    names = []
    for name in [s.name for s in P.SOURCE_SPECS] + [P.MUNICIPAL_INTEGRATED, P.STATE_INTEGRATED]:
        try:
            read_silver(spark, warehouse, name).createOrReplaceTempView(name)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        names.append(name)
    if dim is not None:
        dim.createOrReplaceTempView(P.DIMENSION_TABLE)
        names.append(P.DIMENSION_TABLE)
    return names


# ---------------------------------------------------------------- quality

def stored_quality_report(spark: SparkSession, warehouse: Warehouse,
                          max_municipalities: int = P.MAX_MUNICIPALITIES) -> DataFrame:
    """The quality report over the stored silver and integrated tables."""
    rd = _silver_reader(spark, warehouse)
    return QS.quality_report(
        rd(P.RESULT_MUNICIPAL.name), rd(P.RESULT_STATE.name), rd(P.TARGET_MUNICIPAL.name),
        rd(P.TARGET_STATE.name), rd(P.TARGET_NATIONAL.name), rd(P.MUNICIPAL_INTEGRATED),
        rd(P.STATE_INTEGRATED), max_municipalities,
    )


# ---------------------------------------------------------------- gold

def gold_plans(spark: SparkSession, warehouse: Warehouse, dim: DataFrame) -> dict[str, DataFrame]:
    """The four gold datasets as plans over the stored silver tables."""
    rd = _silver_reader(spark, warehouse)
    results = rd(P.RESULT_MUNICIPAL.name)
    return {
        P.GOLD_MUNICIPAL_INDICATOR: G.municipal_indicator(results, dim),
        P.GOLD_STATE_INDICATOR: G.state_indicator(results, rd(P.RESULT_STATE.name), dim),
        P.GOLD_TARGET_VS_RESULT: G.target_vs_result(rd(P.MUNICIPAL_INTEGRATED), dim),
        P.GOLD_TEMPORAL_EVOLUTION: G.temporal_evolution(results, dim),
    }


def store_gold(df: DataFrame, name: str, warehouse: Warehouse) -> int:
    """Write one gold dataset as ZSTD Parquet in its stated order, by year where stated."""
    order = [F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in P.GOLD_ORDER[name]]
    parts = (P.PARTITION_COLUMN,) if P.GOLD_PARTITIONED[name] else ()
    return W.write_counted(df, warehouse.path(GOLD, name), order, parts, "zstd")


def publish_gold(spark: SparkSession, warehouse: Warehouse, dim: DataFrame) -> DataFrame:
    """Write the four gold datasets; columns tabela, linhas, particionada_por_ano."""
    plans = gold_plans(spark, warehouse, dim)
    written = in_parallel([(lambda n=n, d=d: store_gold(d, n, warehouse)) for n, d in plans.items()])
    rows = [(name, n, P.GOLD_PARTITIONED[name]) for name, n in zip(plans, written)]
    return spark.createDataFrame(rows, GOLD_REPORT)


# ---------------------------------------------------------------- refresh

def refresh_silver(spark: SparkSession, sources: Mapping[str, str], warehouse: Warehouse,
                   ingested_at: str | None = None) -> list[tuple]:
    """Bronze, silver and integrated tables, each layer's tables written concurrently.

    Returns the (camada, tabela, linhas, publicada) rows. A missing source raises ``MissingSourceError`` before silver.
    Duplicate keys are not counted here: the quality report counts them.
    """
    report: list[tuple] = []
    bronze = in_parallel([(lambda n=n, p=p: ingest_source(spark, n, p, warehouse, ingested_at))
                          for n, p in sources.items()])
    missing = [r[0] for r in bronze if not r[4]]
    if missing:
        raise MissingSourceError(f"missing raw sources: {', '.join(missing)}")
    report += [(BRONZE, r[0], r[1], True) for r in bronze]

    specs = [P.SPEC_BY_NAME[n] for n in sources if n in P.SPEC_BY_NAME]
    silver = standardize_silver(spark, warehouse, specs, count_duplicates=False).collect()
    report += [(SILVER, r["tabela"], r["linhas"], True) for r in silver]
    integrated = integrate_silver(spark, warehouse)
    report += [(SILVER, n, rows, True) for n, rows in integrated.items()]
    return report


def gated_refresh(spark: SparkSession, sources: Mapping[str, str], dim: DataFrame, warehouse: Warehouse,
                  ingested_at: str | None = None,
                  max_municipalities: int = P.MAX_MUNICIPALITIES) -> DataFrame:
    """Raw sources to gold in one job; gold is published only if the gate passes.

    Order: bronze, silver, integrated, quality report (computed in full), gate,
    then gold. A missing source raises ``MissingSourceError`` before silver.
    When the gate fails, silver stays written, gold is not touched, and every
    gold row of the report has ``publicada`` false and ``linhas`` null.
    Columns: camada, tabela, linhas, publicada.
    """
    report = refresh_silver(spark, sources, warehouse, ingested_at)

    quality = stored_quality_report(spark, warehouse, max_municipalities)
    gate = gate_summary(quality).first()
    if gate["liberado"]:
        plans = gold_plans(spark, warehouse, dim)
        written = in_parallel([(lambda n=n, d=d: store_gold(d, n, warehouse)) for n, d in plans.items()])
        report += [(GOLD, name, rows, True) for name, rows in zip(plans, written)]
    else:
        report += [(GOLD, name, None, False) for name in P.GOLD_ORDER]
    return spark.createDataFrame(report, REFRESH_REPORT)


# ---------------------------------------------------------------- storage reports

LOAD_REPORT = T.StructType([
    T.StructField("tabela", T.StringType()),
    T.StructField("linhas", T.LongType()),
    T.StructField("colunas", T.LongType()),
    T.StructField("kb_origem", T.DoubleType()),
    T.StructField("kb_armazenado", T.DoubleType()),
    T.StructField("layout", T.StringType()),
    T.StructField("reducao_percentual", T.DoubleType()),
])


def load_report(spark: SparkSession, sources: Mapping[str, str], warehouse: Warehouse) -> DataFrame:
    """Per stored bronze table: rows, columns, source and stored KB, layout, size reduction.

    Reduction is ``(1 - stored / source) * 100``, and 0 for an empty source.
    Sizes come from file listings; row counts from Parquet metadata.
    """
    parts = []
    for name, src in sources.items():
        stored = file_sizes(spark, warehouse.path(BRONZE, name))
        origin = file_sizes(spark, src, "*")
        if stored is None or origin is None:
            continue
        table = read_bronze(spark, warehouse, name)
        data_cols = [c for c in table.columns if not c.startswith("_")]
        size_in = origin.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("b_in"))
        size_out = stored.agg(
            F.coalesce(F.sum("length"), F.lit(0)).alias("b_out"),
            F.max(F.instr(F.col("path"), f"/{P.PARTITION_COLUMN}=") > 0).alias("part"),
        )
        rows = table.agg(F.count(F.lit(1)).alias("linhas"))
        stacked = (
            size_in.select("b_in", F.lit(None).cast("bigint").alias("b_out"), F.lit(None).cast("boolean").alias("part"),
                           F.lit(None).cast("bigint").alias("linhas"))
            .unionByName(size_out.select(F.lit(None).cast("bigint").alias("b_in"), "b_out", "part",
                                         F.lit(None).cast("bigint").alias("linhas")))
            .unionByName(rows.select(F.lit(None).cast("bigint").alias("b_in"), F.lit(None).cast("bigint").alias("b_out"),
                                     F.lit(None).cast("boolean").alias("part"), "linhas"))
            .agg(F.max("b_in").alias("b_in"), F.max("b_out").alias("b_out"), F.max("part").alias("part"),
                 F.max("linhas").alias("linhas"))
        )
        parts.append(stacked.select(
            F.lit(name).alias("tabela"),
            F.col("linhas").cast("bigint"),
            F.lit(len(data_cols)).cast("bigint").alias("colunas"),
            F.round(F.col("b_in") / 1024.0, 1).alias("kb_origem"),
            F.round(F.col("b_out") / 1024.0, 1).alias("kb_armazenado"),
            F.when(F.coalesce(F.col("part"), F.lit(False)), F.lit("particionada_por_ano"))
            .otherwise(F.lit("arquivo_unico")).alias("layout"),
            F.when(F.col("b_in") > 0, F.round((F.lit(1.0) - F.col("b_out") / F.col("b_in")) * 100, 1))
            .otherwise(F.lit(0.0)).alias("reducao_percentual"),
        ))
    if not parts:
        return spark.createDataFrame([], LOAD_REPORT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
