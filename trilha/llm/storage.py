"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage: what follows reads files that every executor
can reach, so a lost executor costs a reread and never the work behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trilha.sources.warehouse import shared_folder

#: Spark's setting that removes the shuffle files of a query when it ends, not when its plan is garbage-collected.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, label: str) -> str:
    """A path, not yet in use, under ``spark.checkpoint.dir``."""
    return f"{shared_folder(spark)}/trilha-llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, computed once, written to the shared folder and read back.

    What the computation has shuffled is dropped as soon as the table is written, so that
    the steps of a long job don't add up on the executors' disks.
    """
    spark, folder = df.sparkSession, new_folder(df.sparkSession, label)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
