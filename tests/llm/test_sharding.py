import random

import pytest
from pyspark.sql import functions as F

from trilha.llm import sharding


@pytest.mark.parametrize("hot", [0, 900])
def test_shards_are_even_gapless_and_keep_keys_together(spark, hot):
    rng = random.Random(5)
    rows = [(i, rng.getrandbits(40) if i >= hot else 77, rng.randint(16, 400)) for i in range(3000)]
    rows += [(5, 5, 20)] * 3 + [(None, None, 30)]
    df = spark.createDataFrame(rows, "id long, key long, size long")
    out = sharding.shard(df, F.col("key"), F.col("size"), F.col("id"), 8).select("record.*", "shard", "slot").collect()
    assert sorted(((r.id, r.key, r["size"]) for r in out), key=str) == sorted(rows, key=str)
    shards = {}
    for r in out:
        shards.setdefault(r.shard, []).append(r)
    assert set(shards) == set(range(8))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    loads = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 8 + 2 * 400
    assert len({r.shard for r in out if r.key == 5}) == 1


def test_frequent_keys_stay_together_where_they_fit(spark):
    # 30 keys with 100 records each, one that fills two shards, and single ones.
    rows = [(i, i % 30, 50) for i in range(3000)] + [(3000 + i, 99, 50) for i in range(1500)] + [(5000 + i, 1000 + i, 50) for i in range(1500)]
    out = sharding.shard(spark.createDataFrame(rows, "id long, key long, size long"), F.col("key"), F.col("size"), F.col("id"), 8).select("record.*", "shard", "slot").collect()
    shards, of_key = {}, {}
    for r in out:
        shards.setdefault(r.shard, []).append(r.slot)
        of_key.setdefault(r.key, set()).add(r.shard)
    assert len(out) == len(rows) and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(found) == 1 for key, found in of_key.items() if key != 99)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) < 0.15 * len(rows) / 8


def test_empty_table_and_fewer_records_than_shards(spark):
    df = spark.createDataFrame([(1, 2, 3), (2, 9, 3)], "shard long, slot long, size long")
    place = lambda d: sharding.shard(d, F.col("slot"), F.col("size"), F.col("shard"), 40)
    assert place(df.limit(0)).count() == 0
    assert sorted(r.slot for r in place(df).collect()) == [0, 0]
