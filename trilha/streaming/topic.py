"""The event topic: an append-only folder of immutable files of (posicao, gravado_em, linha)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("posicao", T.LongType()),
    T.StructField("gravado_em", T.TimestampType()),
    T.StructField("linha", T.StringType()),
])


def on_file_system(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = on_file_system(spark, path)
    return fs.exists(hpath)


def split_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """(folder, file glob) of a topic given as a folder or as one file inside it.

    The file system tells which it is, whatever the name looks like. A path that
    does not exist yet is a folder.
    """
    hpath, fs = on_file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path.rstrip("/"), "*"


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` on its file system if it does not exist yet (a consumer may start first)."""
    hpath, fs = on_file_system(spark, folder)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """The topic as a stream; new files are picked up as they land.

    Every file is immutable once written; the source's own log records which
    files each micro-batch read, so a restart never rereads a committed file.
    """
    folder, glob = split_location(spark, path)
    ensure_folder(spark, folder)
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The topic as a batch table."""
    folder, glob = split_location(spark, path)
    return spark.read.schema(TOPIC_SCHEMA).format(fmt).option("pathGlobFilter", glob).load(folder)
