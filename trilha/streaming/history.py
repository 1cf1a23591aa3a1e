"""Event-reported rates as periods of validity, so that the rate of any past moment can be looked up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.functions import iso_instant
from trilha.operators import targets as tg
from trilha.plans import preset as P
from trilha.streaming.consumer import ConsumerLayout
from trilha.streaming.derived import catch_up
from trilha.streaming.versions import Versions

_SERIES = ["ano", "id_municipio"]
_PERIODS = "ano long, id_municipio string, inicio timestamp, fim timestamp, taxa double"


def _reports_table(layout: ConsumerLayout) -> Versions:
    return Versions(f"{layout.root}/taxas_informadas")


def _periods_table(layout: ConsumerLayout) -> Versions:
    return Versions(f"{layout.root}/periodos_de_taxa")


def _with_neighbour(rows: DataFrame, value: str, name: str, later: bool) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the row before it in its series, or of that after it if ``later``.

    A window holds one hour of a series, so one municipality with very many events is
    spread over many tasks. The neighbours of an hour's first and last row come from a
    list with one row per hour.
    """
    near, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    rows = rows.withColumn("hora", F.floor(F.unix_seconds("inicio") / 3600))
    hours = rows.groupBy(*_SERIES, "hora").agg(edge(value, "inicio").alias("vizinha")).withColumn(
        "vizinha", near("vizinha").over(Window.partitionBy(*_SERIES).orderBy("hora")))
    within = near(value).over(Window.partitionBy(*_SERIES, "hora").orderBy("inicio"))
    return (rows.withColumn(name, within).join(hours, [*_SERIES, "hora"])
            .withColumn(name, F.coalesce(name, "vizinha")).drop("hora", "vizinha"))


def periods_of(reports: DataFrame) -> DataFrame:
    """The periods that ``reports(ano, id_municipio, inicio, posicao, taxa)`` amount to.

    Of several reports at one instant, the line with the smallest position counts. A
    period lasts until a report with another rate; the last one of a series has no end.
    """
    rates = reports.groupBy(*_SERIES, "inicio").agg(F.min_by("taxa", "posicao").alias("taxa"))
    changes = _with_neighbour(rates, "taxa", "antes", later=False).filter("antes is null or antes != taxa")
    return _with_neighbour(changes, "inicio", "fim", later=True).select(*_SERIES, "inicio", "fim", "taxa")


def update_rate_history(spark: SparkSession, layout: ConsumerLayout, network: int = P.MUNICIPAL_NETWORK) -> None:
    """Bring the stored periods up to date with the events of new micro-batches.

    Only these are read from the event table. What they report is stored beside earlier
    reports, and the periods of the municipalities and years concerned are made anew, so
    a late line splits, shortens or joins the periods that it falls into.
    """
    def reported(events: DataFrame) -> DataFrame:
        lines = tg.filter_network(events, network).select(
            *_SERIES, iso_instant(F.col("publicado_em")).alias("inicio"), "posicao", F.col("taxa_alfabetizacao").alias("taxa"))
        return lines.filter("ano is not null and inicio is not null")

    reports, periods = _reports_table(layout), _periods_table(layout)
    catch_up(spark, layout, reports, reported)
    done, stored = periods.newest(spark), reports.folders(spark)
    new = [path for number, path in stored if number > done]
    if not new:
        return
    touched = spark.read.parquet(*new).select(*_SERIES).distinct()
    current = periods_of(spark.read.parquet(*[path for _, path in stored]).join(touched, _SERIES, "left_semi"))
    if done:
        current = current.unionByName(periods.read(spark, done).join(touched, _SERIES, "left_anti"))
    periods.write(current, stored[-1][0])


def rate_history(spark: SparkSession, layout: ConsumerLayout) -> DataFrame:
    """The stored periods. Columns: ano, id_municipio, inicio, fim (not included), taxa."""
    table = _periods_table(layout)
    done = table.newest(spark)
    return table.read(spark, done) if done else spark.createDataFrame([], _PERIODS)
