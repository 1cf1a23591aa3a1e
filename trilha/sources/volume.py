"""Storage measurements: file counts and sizes read through Spark's binary file source.

Only the ``path`` and ``length`` columns are selected, so file contents are
never read; listing happens on the cluster's file system, not a local walk.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_sizes(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame | None:
    """``path``, ``length`` of every file under ``path`` matching ``glob``; None if absent."""
    try:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(path)
            .select("path", "length")
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


VOLUME_SCHEMA = T.StructType([
    T.StructField("camada", T.StringType()),
    T.StructField("arquivos", T.LongType()),
    T.StructField("kb", T.DoubleType()),
])


def layer_volume(spark: SparkSession, layers: Mapping[str, str]) -> DataFrame:
    """Per layer (name to folder): Parquet file count and kilobytes to 1 decimal; absent layers omitted."""
    parts = []
    for name, path in layers.items():
        files = file_sizes(spark, path)
        if files is None:
            continue
        parts.append(files.agg(
            F.lit(name).alias("camada"),
            F.count(F.lit(1)).alias("arquivos"),
            F.round(F.coalesce(F.sum("length"), F.lit(0)) / 1024.0, 1).alias("kb"),
        ).filter(F.col("arquivos") > 0))
    if not parts:
        return spark.createDataFrame([], VOLUME_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
