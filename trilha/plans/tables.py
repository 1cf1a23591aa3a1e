"""Lazy access to the literacy tables derived from a folder of raw sources.

Nothing here is computed eagerly: each accessor returns a DataFrame plan that
starts at the raw files, so a query built on it is one plan that Catalyst can
prune and push filters through end to end.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trilha.operators.parallelism import spread_partitions
from trilha.plans import preset as P
from trilha.plans import silver as S
from trilha.sources.raw import file_name_of, read_text_table, source_path, utc_now_text, with_audit_columns


DIMENSION_SCHEMA = "codigo_uf string, sigla_uf string, nome_uf string, regiao string"


def state_dimension(spark: SparkSession) -> DataFrame:
    """The state dimension as a literal relation of the 27 states (for sources that lack it)."""
    return spark.createDataFrame(list(P.STATES), DIMENSION_SCHEMA)


class LiteracySources:
    """Raw, silver and integrated tables of one source folder.

    ``extension`` names the raw file format (``parquet`` or ``csv``);
    ``ingested_at`` fixes the audit instant (default: now, once per table).
    """

    def __init__(self, spark: SparkSession, source_dir: str, extension: str = "parquet",
                 ingested_at: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.extension = extension
        self.ingested_at = ingested_at
        self._instants: dict[str, str] = {}

    def path(self, name: str) -> str:
        return source_path(self.source_dir, name, self.extension)

    def text(self, name: str) -> DataFrame:
        """The raw source as text, without audit columns."""
        return read_text_table(self.spark, self.path(name))

    def parsed_input(self, name: str) -> DataFrame:
        """The raw source spread over the cluster's cores when it arrives in fewer partitions.

        Parsing text into typed columns is CPU-bound; a source packed into a
        single split would otherwise be parsed by one task.
        """
        return spread_partitions(self.text(name))

    def raw(self, name: str) -> DataFrame:
        """The raw source as bronze text with audit columns."""
        instant = self.ingested_at or self._instants.setdefault(name, utc_now_text())
        return with_audit_columns(self.parsed_input(name), instant, file_name_of(self.path(name)))

    def silver(self, name: str) -> DataFrame:
        return S.standardize_source(self.raw(name), P.SPEC_BY_NAME[name])

    def dim(self) -> DataFrame:
        return self.spark.read.parquet(source_path(self.source_dir, P.DIMENSION_TABLE, "parquet"))

    def topic(self) -> DataFrame:
        return self.spark.read.parquet(source_path(self.source_dir, P.EVENT_TOPIC_TABLE, "parquet"))

    @cached_property
    def results(self) -> DataFrame:
        return self.silver(P.RESULT_MUNICIPAL.name)

    @cached_property
    def state_results(self) -> DataFrame:
        return self.silver(P.RESULT_STATE.name)

    @cached_property
    def targets(self) -> DataFrame:
        return self.silver(P.TARGET_MUNICIPAL.name)

    @cached_property
    def state_targets(self) -> DataFrame:
        return self.silver(P.TARGET_STATE.name)

    @cached_property
    def national_targets(self) -> DataFrame:
        return self.silver(P.TARGET_NATIONAL.name)

    @cached_property
    def municipal_integrated(self) -> DataFrame:
        return S.integrate_municipal(self.results, self.targets)

    @cached_property
    def state_integrated(self) -> DataFrame:
        return S.integrate_state(self.state_results, self.state_targets)
