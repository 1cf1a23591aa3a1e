"""Tables derived from the accepted events, brought up to date after each consumption.

Each table remembers the last micro-batch that it covers and reads only the events of
later ones. A run that was stopped leaves no trace in it and is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.functions import first_chars, iso_instant, utc_date
from trilha.operators import targets as tg
from trilha.plans import preset as P
from trilha.plans import silver as S
from trilha.streaming.consumer import ConsumerLayout, last_batch, read_stored_events
from trilha.streaming.versions import Versions


def published_day() -> F.Column:
    """The UTC date on which an event was published; null if its text is no instant."""
    return utc_date(iso_instant(F.col("publicado_em")))


def catch_up(spark: SparkSession, layout: ConsumerLayout, table: Versions, step: Callable[[DataFrame], DataFrame]) -> None:
    """Store what ``step`` makes of the events that ``table`` doesn't cover yet."""
    done, last = table.newest(spark), last_batch(spark, layout)
    if last > done:
        table.write(step(read_stored_events(spark, layout, after=done).filter(F.col("_lote") <= last)), last)


# ------------------------------------------------------------------ daily series

_COUNTED = ("posicao", "dia", "id_municipio", "taxa")


def _counted_table(layout: ConsumerLayout) -> Versions:
    return Versions(f"{layout.root}/eventos_contados")


def _first_lines(events: DataFrame) -> DataFrame:
    """For each event id the line with the smallest position.

    The values are numbers and dates, which partial aggregation keeps in a hash table, so
    an id that is delivered very often costs one row per partition.
    """
    return events.groupBy("evento_id").agg(*[F.min_by(c, "posicao").alias(c) for c in _COUNTED])


def count_new_events(spark: SparkSession, layout: ConsumerLayout) -> None:
    """Add to the counted events those of new micro-batches whose ids haven't been counted.

    Every row counts an event (``sinal`` 1) or takes one back (-1): an event is replaced if
    a line with its id and a smaller position arrives later. Earlier rows stay as they
    are, so an update writes no more than the new batches bring.
    """
    table = _counted_table(layout)

    def step(events: DataFrame) -> DataFrame:
        lines = events.select("evento_id", "posicao", published_day().alias("dia"), F.col("id_municipio").cast("int"),
                              F.col("taxa_alfabetizacao").alias("taxa"))
        first = _first_lines(lines.filter(F.col("evento_id").isNotNull()))
        without_id = lines.filter(F.col("evento_id").isNull()).withColumn("sinal", F.lit(1))
        earlier = [path for _, path in table.folders(spark)]
        if not earlier:
            return first.withColumn("sinal", F.lit(1)).unionByName(without_id)
        counted = spark.read.parquet(*earlier).filter("sinal = 1 and evento_id is not null").join(first.select("evento_id"), "evento_id", "left_semi")
        before = _first_lines(counted).select("evento_id", F.struct(*_COUNTED).alias("antes"))
        met = first.join(before, "evento_id", "left").filter("antes is null or posicao < antes.posicao")
        replaced = met.filter("antes is not null").select("evento_id", "antes.*", F.lit(-1).alias("sinal"))
        return met.drop("antes").withColumn("sinal", F.lit(1)).unionByName(replaced).unionByName(without_id)

    catch_up(spark, layout, table, step)


def daily_state_rates(spark: SparkSession, layout: ConsumerLayout, dim: DataFrame) -> DataFrame:
    """Per day of publication and state: events, municipalities and the mean reported rate.

    Redelivered events count once, and late ones on the day they were published. Rates
    are added as decimals, so that an event taken back leaves nothing behind. Columns:
    dia, sigla_uf, eventos, municipios, taxa_media.
    """
    folders = [path for _, path in _counted_table(layout).folders(spark)]
    counted = spark.read.parquet(*folders) if folders else spark.createDataFrame([], "dia date, id_municipio int, taxa double, sinal int")
    per_municipality = counted.groupBy("dia", "id_municipio").agg(
        F.sum("sinal").alias("n"), F.sum(F.col("taxa").cast("decimal(21,18)") * F.col("sinal")).alias("soma")).filter("n > 0")
    states = dim.select("codigo_uf", "sigla_uf")
    coded = per_municipality.withColumn("codigo_uf", first_chars(F.lpad(F.col("id_municipio").cast("string"), P.ID_WIDTH, "0"), 2))
    return coded.join(states, "codigo_uf", "left").groupBy("dia", "sigla_uf").agg(
        F.sum("n").alias("eventos"), F.count(F.lit(1)).alias("municipios"),
        (F.sum("soma").cast("double") / F.sum("n")).alias("taxa_media"))


# ------------------------------------------------------------------ current results

_RESULT_KEY = ("ano", "id_municipio")


def _current_table(layout: ConsumerLayout) -> Versions:
    return Versions(f"{layout.root}/resultados_atuais")


def update_current_results(spark: SparkSession, layout: ConsumerLayout, network: int = P.MUNICIPAL_NETWORK) -> None:
    """Fold the events of new micro-batches into the current result per year and municipality.

    The event published last holds. Of several published at the same time, or whose time
    can't be read, it is the one whose line has the smallest position, so a late or
    repeated line replaces nothing. Each update stores the table anew: it has one row
    for each year and municipality, however many events there are.
    """
    table = _current_table(layout)

    def step(events: DataFrame) -> DataFrame:
        lines = tg.filter_network(events, network).filter(F.col("ano").isNotNull()).select(
            *_RESULT_KEY, iso_instant(F.col("publicado_em")).alias("publicado"), "posicao", "taxa_alfabetizacao")
        done = table.newest(spark)
        if done:
            lines = lines.unionByName(table.read(spark, done))
        # Null is smaller than any instant.
        last = F.max(F.struct("publicado", (-F.col("posicao")).alias("antes"), "taxa_alfabetizacao")).alias("r")
        return lines.groupBy(*_RESULT_KEY).agg(last).select(
            *_RESULT_KEY, "r.publicado", (-F.col("r.antes")).alias("posicao"), "r.taxa_alfabetizacao")

    catch_up(spark, layout, table, step)


def current_results(spark: SparkSession, layout: ConsumerLayout) -> DataFrame:
    """Columns ano, id_municipio, publicado, posicao, taxa_alfabetizacao."""
    table = _current_table(layout)
    done = table.newest(spark)
    if not done:
        return spark.createDataFrame([], "ano long, id_municipio string, publicado timestamp, posicao long, taxa_alfabetizacao double")
    return table.read(spark, done)


def results_against_targets(results: DataFrame, targets: DataFrame, network: int = P.MUNICIPAL_NETWORK) -> DataFrame:
    """Each current result against the latest trajectory published for its municipality up to its year.

    A trajectory that is listed several times repeats the result. Columns: ano,
    id_municipio, taxa_alfabetizacao, posicao, ano_publicacao, meta_do_ano,
    diferenca_para_meta, situacao.
    """
    published = tg.filter_network(targets, network).select(
        F.col(P.ID_COLUMN), F.col("ano").alias("ano_publicacao"), *P.TARGET_COLUMNS)
    years = published.select(P.ID_COLUMN, "ano_publicacao").distinct()
    latest = (results.join(years, P.ID_COLUMN).filter("ano_publicacao <= ano")
              .groupBy(*_RESULT_KEY).agg(F.max("ano_publicacao").alias("ano_publicacao")))
    joined = results.join(latest, list(_RESULT_KEY), "left").join(published, [P.ID_COLUMN, "ano_publicacao"], "left")
    return S.with_target_status(joined.withColumn("tem_meta", F.col("ano_publicacao").isNotNull()), "taxa_alfabetizacao").select(
        "ano", "id_municipio", "taxa_alfabetizacao", "posicao", "ano_publicacao", "meta_do_ano", "diferenca_para_meta", "situacao")
