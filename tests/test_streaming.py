import json
import os
import threading
import time
from trilha.streaming.topic import TOPIC_SCHEMA


def topic_rows(start, n):
    # Made-up topic lines: valid events, blanks and a rejected line every few positions.
    rows = []
    for p in range(start, start + n):
        if p % 7 == 0:
            text = "   "
        elif p % 5 == 0:
            text = '{"evento_id": "x"'
        else:
            text = json.dumps({"evento_id": f"e{p % 11}", "publicado_em": "2025-03-03T00:00:00Z", "tipo": "nova_medicao",
                               "ano": 2025, "id_municipio": f"35{p % 3:05d}", "taxa_alfabetizacao": 40 + p % 50})
        rows.append((p, None, text))
    return rows


def land(spark, folder, name, rows):
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging)
    produced = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, produced[0]), os.path.join(folder, f"{name}.parquet"))


def expected_counts(rows):
    from tests.test_events import brute
    states = [brute(r[2])[0] for r in rows]
    return {s: states.count(s) for s in ("aceito", "rejeitado", "em_branco")}


def test_topic_as_one_file_or_as_a_folder_of_part_files(spark, scratch):
    from pathlib import Path

    from trilha.streaming import topic

    rows = spark.range(20).selectExpr("id as posicao", "timestamp'2025-03-01' as gravado_em", "'x' as linha")
    rows.repartition(3).write.parquet(f"{scratch}/topico.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    single = next(str(p) for p in Path(scratch, "one").glob("part-*"))
    for path in (f"{scratch}/topico.parquet", single):
        assert topic.read_topic(spark, path).count() == 20
    topic.read_topic_stream(spark, f"{scratch}/later.v2")
    assert topic.read_topic(spark, f"{scratch}/later.v2").count() == 0
