"""Intermediate tables in the shared folder."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from trilha.llm.storage import DROP_SHUFFLES, stored


def test_stored_table_leaves_no_shuffle_files(spark):
    def shuffled():
        return {p for p in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data")}

    before, setting = shuffled(), spark.conf.get(DROP_SHUFFLES)
    df = spark.range(2000).select(F.xxhash64("id").alias("h")).repartition("h")
    table = stored(df, "test")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 2000 == df.count()
    assert spark.conf.get(DROP_SHUFFLES) == setting
