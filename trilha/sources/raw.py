"""Raw sources read as text, with audit columns.

A raw source is a headed CSV file (the published format) or a Parquet file of
text columns (the same content already landed). Either way every column is
read as a string, and only an empty field is null: tokens such as ``NA`` are
kept as text, because deciding what they mean is the silver layer's job.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.plans.preset import AUDIT_FILE, AUDIT_TIME


def source_path(directory: str, name: str, extension: str = "parquet") -> str:
    """Conventional location of raw source ``name`` inside ``directory``."""
    return f"{directory.rstrip('/')}/{name}.{extension}"


def _format_of(path: str) -> str:
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    return {".csv": "csv", ".txt": "csv", ".json": "json", ".jsonl": "json"}.get(ext, "parquet")


def read_text_table(spark: SparkSession, path: str, quoted_line_breaks: bool = False) -> DataFrame:
    """Read a raw table with every column as text; raise ``AnalysisException`` if missing.

    CSV fields may stand in double quotes, with quotes inside doubled. Line breaks inside
    quotes need ``quoted_line_breaks``: each file is then read by a single task, as it
    can't be split at line breaks any more.
    """
    fmt = _format_of(path)
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("multiLine", quoted_line_breaks)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def try_read_text_table(spark: SparkSession, path: str) -> DataFrame | None:
    """``read_text_table``, or None when the path does not exist."""
    try:
        return read_text_table(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def utc_now_text() -> str:
    """The current instant as ISO-8601 UTC text (one per table load)."""
    return _dt.datetime.now(_dt.timezone.utc).isoformat()


def with_audit_columns(df: DataFrame, ingested_at: str | None = None, file_name: str | None = None) -> DataFrame:
    """Append ``_arquivo_origem`` (source file name) and ``_ingerido_em`` (one UTC instant).

    With ``file_name`` the name is a constant, which costs nothing per row and
    lets the scan prune the column away when it is not used. Without it the
    name of the file each row came from is read from the file source's hidden
    ``_metadata`` column (for sources spread over several files).
    """
    instant = ingested_at if ingested_at is not None else utc_now_text()
    name = F.lit(file_name) if file_name is not None else F.col("_metadata.file_name")
    return df.select(*df.columns, name.alias(AUDIT_FILE), F.lit(instant).alias(AUDIT_TIME))


def file_name_of(path: str) -> str:
    """The last element of a path (the source's file name)."""
    return os.path.basename(path.rstrip("/"))
