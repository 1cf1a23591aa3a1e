"""Shards of near-equal size by sampled splitters.

Splitters are quantiles of a sample in which a record's chance follows its size, so
the ranges between them hold about equally many bytes whatever the keys look like.
Ranges that turn out overfull, because one key is very frequent, are subdivided;
such a key gets a place in one shard first, if it fits, and all others fill the room left.
Exact running totals over the ranges then place every record: nothing depends on the
sample but the balance of the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.storage import stored

#: Sampled keys for each range.
OVERSAMPLING = 8


def splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """At most ``2 * ranges`` boundaries from a size-weighted sample of the column ``key``.

    About ``OVERSAMPLING * ranges`` keys come to the driver, however many rows there
    are. A key drawn at several quantiles gets a range of its own.
    """
    chance = F.col("size") * (OVERSAMPLING * ranges / max(total, 1))
    drawn = np.array([r[0] for r in rows.where(F.rand(7) < chance).select("key").collect()], np.int64)
    drawn.sort()
    quantiles, often = np.unique(drawn[OVERSAMPLING // 2::OVERSAMPLING], return_counts=True)
    hot = quantiles[(often > 1) & (quantiles < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate([quantiles, hot + 1]))


def homes(groups: dict[int, int], shards: int, capacity: float) -> tuple[dict[int, int], np.ndarray]:
    """A shard for each group (number to size) that still fits one, largest first, and the room left in every shard."""
    room, chosen = np.full(shards, capacity), {}
    for number, size in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        widest = int(room.argmax())
        if size <= room[widest]:
            chosen[number] = widest
            room[widest] -= size
    return chosen, room


def shard(records: DataFrame, key: Column, size: Column, tie: Column, shards: int, ranges_per_shard: int = 64) -> DataFrame:
    """``record`` (a struct of all columns), ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Records are ordered by ``key`` (bigint) and, within a key, by ``tie``. A shard is
    a stretch of that order, followed by very frequent keys of its own, and shards
    differ by little more than the largest record or range. Records of one key share a
    shard, unless they don't fit one beside other frequent keys. ``size`` must be positive and not null;
    a null key sorts as the least one. Repeated rows are placed one by one. Columns
    are carried in the struct, so their names can't clash; an empty table gives no
    rows. ``records`` should carry what identifies a record, not its text: the rows
    are shuffled once.
    """
    least = -(1 << 63)
    rows = stored(records.select(F.struct("*").alias("record"), F.coalesce(key, F.lit(least)).alias("key"),
                                 size.cast("long").alias("size"), F.coalesce(tie.cast("long"), F.lit(least)).alias("tie")), "records")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    bounds = splitters(rows, total, ranges)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    rows = rows.withColumn("range", range_of("key"))
    limit = 4 * max(1, total // ranges)
    loads = rows.groupBy("range").agg(F.sum("size").alias("load"), F.min("key").alias("low"), F.max("key").alias("high"))
    # Each of these holds more than four ranges' share, so there are fewer than a quarter as many as ranges.
    frequent = {r["range"]: r["load"] for r in loads.where((F.col("load") > limit) & (F.col("low") == F.col("high"))).collect()}
    home, room = homes(frequent, shards, total / shards)
    overfull = records.sparkSession.createDataFrame([(n, -(-load // limit), home.get(n)) for n, load in frequent.items()], "range int, parts int, home int")
    ends = np.cumsum(room)

    @F.arrow_udf("int")
    def shard_at(places: pa.Array) -> pa.Array:
        found = np.searchsorted(ends, places.to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.minimum(found, shards - 1).astype(np.int32))

    rows = rows.join(F.broadcast(overfull), "range", "left").withColumn(
        "part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("tie", "record"), F.col("parts"))).cast("int"))
    order = Window.partitionBy("range", "part").orderBy("key", "tie")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("range", "part", "key")
    rows = (rows.withColumn("end", F.sum("size").over(so_far)).withColumn("rank", F.row_number().over(order))
            .withColumn("middle", F.when(F.col("parts").isNull(), (F.min(F.col("end") - F.col("size")).over(same) + F.max("end").over(same)) / 2)
                        .otherwise(F.col("end") - F.col("size") / 2)))
    placed = stored(rows.select("record", "size", "range", "part", "home", "rank", "middle", "end"), "placed")
    before = Window.partitionBy("home").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("home", "range", "part").agg(F.max("end").alias("load"), F.max("rank").alias("rows")).select(
        "range", "part", F.coalesce(F.sum("load").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    placed = placed.join(F.broadcast(offsets.drop("home")), ["range", "part"]).select(
        "record", "size", "home", (F.col("rows_before") + F.col("rank")).alias("rank"),
        F.coalesce("home", shard_at((F.col("bytes_before") + F.col("middle")).cast("double"))).alias("shard"))
    in_order = F.col("home").isNull()
    stretches = placed.groupBy("shard").agg(F.min(F.when(in_order, F.col("rank"))).alias("first"), F.count_if(in_order).alias("rows"))
    slot = F.when(in_order, F.col("rank") - F.col("first")).otherwise(F.col("rows") + F.col("rank") - 1)
    return placed.join(F.broadcast(stretches), "shard").select("record", "size", "shard", slot.alias("slot"))
