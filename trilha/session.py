"""Session settings suited to running the pipeline on a cluster.

Nothing here is applied implicitly: the library runs in whatever session it is
given. ``cluster_conf`` returns settings a deployment can pass to
``SparkSession.builder.config`` (or ``spark-submit --conf``).
"""

from __future__ import annotations


def cluster_conf(total_cores: int, shared_folder: str, target_partition_mb: int = 128) -> dict[str, str]:
    """Settings for a cluster of ``total_cores`` executor cores.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions; the initial shuffle
    partition count starts at a few waves of tasks and is coalesced down.
    ``shared_folder`` must be reachable by every executor (checkpoints,
    stream progress and the warehouse default live under it).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.checkpoint.dir": shared_folder,
        "spark.sql.streaming.checkpointLocation": f"{shared_folder.rstrip('/')}/streaming",
    }
