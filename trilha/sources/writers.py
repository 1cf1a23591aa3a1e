"""Write policies: whole-table overwrite, conditional partitioning, sorted and gold writes.

A write replaces the whole table (static partition overwrite), so a rerun leaves no
stale file or partition behind and gives identical tables. Only where the caller asks for
it are the partitions that get no rows left as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def overwrite_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
    max_records_per_file: int | None = None,
    keep_other_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing every previous file and partition.

    With ``keep_other_partitions``, only partitions that ``df`` has rows for are replaced.
    """
    w = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_partitions else "static")
        .option("compression", compression)
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def has_at_least(df: DataFrame, n: int) -> bool:
    """True when ``df`` has ``n`` rows or more; partitions are read only until ``n`` rows are found."""
    return len(df.select(F.lit(1)).take(n)) >= n


def write_adaptive(
    df: DataFrame,
    path: str,
    partition_column: str,
    min_rows: int,
    compression: str = "snappy",
) -> bool:
    """Partition by ``partition_column`` only if it exists and there are ``min_rows`` rows.

    Partitioning a tiny table multiplies files and metadata for no pruning
    benefit, so small tables are written unpartitioned as a single file.
    Returns whether the table was partitioned.
    """
    large = has_at_least(df, min_rows)
    partitioned = large and partition_column in df.columns
    # Fewer than min_rows rows: one task writes one file.
    overwrite_parquet(df if large else df.coalesce(1), path, (partition_column,) if partitioned else (), compression)
    return partitioned


def write_counted(df: DataFrame, path: str, order: Sequence[Column], partition_by: Sequence[str] = (),
                  compression: str = "zstd", keep_other_partitions: bool = False) -> int:
    """Write ``df`` so that files in name order hold its rows in ``order``; returns the rows written.

    Rows are range-partitioned by all columns of ``order`` and sorted within each
    task, so lead it with the partition columns and end it with columns that tell
    rows apart: a frequent value is then spread over several tasks. Adaptive
    execution merges the ranges of a small table. The count is an observed metric of
    the write itself, taken after the exchange, so that the pass that samples range
    boundaries isn't counted and the writer sees the order and sorts no more.
    """
    obs = Observation("rows_written")
    ranges = df.repartitionByRange(*order).observe(obs, F.count(F.lit(1)).alias("rows"))
    overwrite_parquet(ranges.sortWithinPartitions(*order), path, partition_by, compression,
                      keep_other_partitions=keep_other_partitions)
    return int(obs.get["rows"])
