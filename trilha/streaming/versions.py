"""Tables stored as one folder per micro-batch or version, each complete or ignored.

A folder counts only once Spark has marked its write as successful. What a stopped job
has left behind is therefore never read, and the next write of that number replaces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trilha.streaming.topic import on_file_system

_PREFIX = "lote="


@dataclass(frozen=True)
class Versions:
    """The numbered folders ``<root>/lote=<n>``."""

    root: str

    def path(self, number: int) -> str:
        return f"{self.root}/{_PREFIX}{number}"

    def is_complete(self, spark: SparkSession, number: int) -> bool:
        marker, fs = on_file_system(spark, f"{self.path(number)}/_SUCCESS")
        return fs.exists(marker)

    def _numbers(self, spark: SparkSession) -> list[int]:
        root, fs = on_file_system(spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX))

    def folders(self, spark: SparkSession) -> list[tuple[int, str]]:
        """Number and path of every complete folder, in order."""
        return [(n, self.path(n)) for n in self._numbers(spark) if self.is_complete(spark, n)]

    def newest(self, spark: SparkSession) -> int:
        """Number of the last complete folder; 0 without one."""
        return next((n for n in reversed(self._numbers(spark)) if self.is_complete(spark, n)), 0)

    def read(self, spark: SparkSession, number: int) -> DataFrame:
        return spark.read.parquet(self.path(number))

    def write(self, df: DataFrame, number: int) -> None:
        df.write.mode("overwrite").parquet(self.path(number))
