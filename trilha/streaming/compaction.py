"""Compaction of the accepted-event table: many small files become few per publication day.

New files are written beside the old ones. A list of the folder that each day now lives in
takes effect as a whole once it is complete, so readers see the table either as it was or
as it has become, and a stopped run changes nothing. Only days that got new events are
rewritten. The files that a compaction replaces are no longer read and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trilha.streaming.consumer import STORED_EVENT_SCHEMA, ConsumerLayout, last_batch, read_stored_events
from trilha.streaming.derived import published_day
from trilha.streaming.versions import Versions

#: Data of a file before compression; on disk it takes a fraction of that.
FILE_BYTES = 512 << 20

_DAYS = "dia date, pasta string, bytes long"


def _plain_bytes() -> F.Column:
    """Size of an event's values before compression."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.simpleString() == "string" else F.lit(8) for f in STORED_EVENT_SCHEMA.fields]
    return sum(sizes[1:], sizes[0]).cast("long")


def compact_events(spark: SparkSession, layout: ConsumerLayout, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the events of all finished micro-batches since the last compaction, day by day.

    A day whose data fits into ``file_bytes`` gets one file; a larger one is spread over as
    many as it needs, each written by its own task. Without new batches nothing happens.
    """
    days = Versions(layout.compacted_days)
    done, last = days.newest(spark), last_batch(spark, layout)
    if last == done:
        return
    # One row for each publication day comes to the driver, never an event.
    known = {r["dia"]: r for r in days.read(spark, done).collect()} if done else {}
    arrived = read_stored_events(spark, layout, after=done).filter(F.col("_lote") <= last).withColumn("dia", published_day())
    sizes = {r["dia"]: r["bytes"] for r in arrived.groupBy("dia").agg(F.sum(_plain_bytes()).alias("bytes")).collect()}
    touched = [known[day] for day in sizes if day in known]
    total = {day: size + (known[day]["bytes"] if day in known else 0) for day, size in sizes.items()}

    rows = arrived
    if touched:
        before = spark.read.schema(STORED_EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(*[r["pasta"] for r in touched])
        rows = rows.unionByName(before.withColumn("dia", published_day()))
    files = spark.createDataFrame([(day, -(-size // file_bytes)) for day, size in total.items()], "__dia date, __n long")
    folder = f"{layout.root}/eventos_compactados/lote={last}"
    if total:
        _write_days(rows, files, folder)
    name = lambda day: f"{folder}/dia={day or '__HIVE_DEFAULT_PARTITION__'}"
    listed = [(r["dia"], r["pasta"], r["bytes"]) for day, r in known.items() if day not in total]
    listed += [(day, name(day), size) for day, size in total.items()]
    days.write(spark.createDataFrame(listed, _DAYS).coalesce(1), last)


def _write_days(rows: DataFrame, files: DataFrame, folder: str) -> None:
    """Write ``rows`` into one folder per day, split into the number of parts that ``files`` gives for it."""
    part = F.pmod(F.xxhash64("posicao"), F.col("__n")).cast("int")
    dealt = rows.join(F.broadcast(files), F.col("dia").eqNullSafe(F.col("__dia"))).withColumn("parte", part).drop("__dia", "__n")
    count = int(files.agg(F.sum("__n")).first()[0])
    (dealt.repartition(count, "dia", "parte").sortWithinPartitions("dia", "parte", "posicao")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dia", "parte").parquet(folder))


def files_by_day(spark: SparkSession, layout: ConsumerLayout) -> DataFrame:
    """Per publication day: stored events, and the data files that hold them. Columns: dia, eventos, arquivos."""
    per_file = (read_stored_events(spark, layout).select(published_day().alias("dia"), F.col("_metadata.file_path").alias("arquivo"))
                .groupBy("dia", "arquivo").agg(F.count(F.lit(1)).alias("n")))
    return per_file.groupBy("dia").agg(F.sum("n").alias("eventos"), F.count(F.lit(1)).alias("arquivos"))
