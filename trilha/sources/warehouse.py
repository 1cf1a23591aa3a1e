"""Where each layer's tables live.

Tables are directories under one root: ``<root>/<layer>/<table>``. The root is
chosen by the caller; ``default_warehouse`` derives one from the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so that on a cluster every
executor sees the same storage and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
STREAMING = "streaming"
LAYERS = (BRONZE, SILVER, GOLD)


@dataclass(frozen=True)
class Warehouse:
    """Root folder of the layered tables."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    When neither is set, a single-machine session (``local`` master) gets a
    fresh temporary folder, since its one JVM is the whole cluster; any other
    master raises, because a machine-local folder would not be shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="trilha-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def default_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse under the shared folder, one per source folder and library version.

    The version keeps outputs (and stream progress) written by another release
    of the library apart from this one's.
    """
    from trilha import __version__

    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Warehouse(f"{shared_folder(spark)}/trilha/v{__version__}/warehouse-{digest}")
