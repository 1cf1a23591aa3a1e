"""Literacy rates forecast one year ahead by a regression on the year before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.plans import preset as P

_BUCKETS = 1000
_LOW, _HIGH = P.RATE_RANGE


def kept_out(rows: DataFrame, share: float = 0.2) -> DataFrame:
    """Add ``reservado``, true for about ``share`` of the municipalities, always the same ones for the same rows."""
    bucket = F.pmod(F.xxhash64(P.ID_COLUMN), F.lit(_BUCKETS))
    # A fixed number of counts comes to the driver.
    counts = dict(rows.groupBy(bucket.alias("b")).count().collect())
    wanted, taken, limit = share * sum(counts.values()), 0, 0
    while limit < _BUCKETS and taken < wanted:
        taken, limit = taken + counts.get(limit, 0), limit + 1
    return rows.withColumn("reservado", bucket < limit)


def _inputs(rows: DataFrame, year: int) -> DataFrame:
    """What is known of a year: its rate, its score where there is a plausible one, state and region."""
    score, plausible = F.col(f"media_{year}"), F.col(f"media_{year}").between(*P.SCORE_RANGE)
    return rows.select("*", F.greatest(F.lit(_LOW), F.least(F.lit(_HIGH), f"taxa_{year}")).alias("taxa"),
                       F.when(plausible, score).alias("nota"), F.coalesce(plausible, F.lit(False)).cast("double").alias("tem_nota"),
                       *[F.coalesce(c, F.lit("?")).alias(f"__{c}") for c in ("sigla_uf", "regiao")])


def forecast_rates(pivot: DataFrame) -> DataFrame:
    """Forecasts for both years after those of ``pivot``, the rates and scores of two years side by side.

    The model learns the second year's rate from the first year's values, on the
    municipalities that aren't kept out; the second forecast applies it to the second
    year's. The loss grows evenly for large errors, so single mistyped rates hardly count.
    Without anything to learn from, the rate before is the forecast. Columns: id_municipio,
    both rates, reservado, previsao_2024, previsao_2025.
    """
    first, second = P.TREND_YEARS
    rows = kept_out(pivot.filter(F.col(P.ID_COLUMN).isNotNull() & F.col(f"taxa_{first}").isNotNull())).select(
        P.ID_COLUMN, "sigla_uf", "regiao", "reservado", *[f"{kind}_{year}" for kind in ("taxa", "media") for year in P.TREND_YEARS])
    training = _inputs(rows.filter(~F.col("reservado") & F.col(f"taxa_{second}").between(_LOW, _HIGH)), first).withColumn("label", F.col(f"taxa_{second}")).persist()
    try:
        known = training.agg(F.count(F.lit(1)), F.count("nota")).first()
        model = _pipeline(scores=known[1] > 0).fit(training) if known[0] > 1 else None
    finally:
        training.unpersist()

    def forecast(df: DataFrame, year: int, name: str) -> DataFrame:
        given = _inputs(df, year)
        told = model.transform(given.withColumn("taxa", F.coalesce("taxa", F.lit(_LOW)))) if model else given.withColumn("prediction", F.col("taxa"))
        value = F.greatest(F.lit(_LOW), F.least(F.lit(_HIGH), "prediction"))
        return told.select(*df.columns, F.when(F.col(f"taxa_{year}").isNotNull(), value).alias(name))

    both = forecast(forecast(rows, first, f"previsao_{second}"), second, f"previsao_{second + 1}")
    return both.select(P.ID_COLUMN, f"taxa_{first}", f"taxa_{second}", "reservado", f"previsao_{second}", f"previsao_{second + 1}")


def _pipeline(scores: bool) -> Pipeline:
    places = ["__sigla_uf", "__regiao"]
    coded = [f"{c}_n" for c in places]
    stages = [StringIndexer(inputCols=places, outputCols=coded, handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=coded, outputCols=[f"{c}_v" for c in places], handleInvalid="keep")]
    if scores:
        stages.append(Imputer(inputCols=["nota"], outputCols=["nota_cheia"]))
    columns = ["taxa", *(["nota_cheia", "tem_nota"] if scores else []), *[f"{c}_v" for c in places]]
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=columns, outputCol="features"),
                            LinearRegression(loss="huber", regParam=0.01, maxIter=200)])
