"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_partitions(df: DataFrame, target: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``target`` partitions when it has fewer (default: default parallelism).

    A source with few large splits (one Parquet row group, one text file) would
    otherwise parse every line on a single core. Inputs that already have
    enough partitions are returned unchanged, so large inputs pay no shuffle.
    """
    spark = df.sparkSession
    target = target or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
