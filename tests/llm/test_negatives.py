import math
import random

import numpy as np
import pytest

from trilha.llm import negatives, queries


def mined(rows):
    """Every score by its definition."""
    known = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
             if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, own, vector in known:
        if anchor % 50:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, label, other in known if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
            near = [(n, i) for n, i, label in ranked if label != own and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


def test_same_triples_as_every_score_computed(spark, scratch, monkeypatch):
    for name, value in (("ANCHORS", 5), ("ROWS", 90), ("AT_ONCE", 3)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(10, 70))
    rows = []
    for i in range(900):
        label = int(rng.integers(4))
        vector = middle[label] + 2 * rng.normal(size=70)
        rows.append((i, np.float32(vector / np.linalg.norm(vector)).tolist(), label))
    rows += [(1000 + i, rows[3][1], i % 2) for i in range(60)]  # copies, whose scores are equal
    rows += [(1100, None, 1), (1150, rows[5][1], None), (1200, [None] + rows[5][1][1:], 1), (1250, [float("nan")] + rows[5][1][1:], 1),
             (1300, [float("-inf")] + rows[5][1][1:], 1), (1350, [], 2), (1400, [0.5], 2), (None, rows[5][1], 1), (1450, [30.0] * 70, 3)]
    spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, rank int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = sorted(tuple(r) for r in queries.mined_negatives(spark, scratch).collect())
    assert found == mined(rows) and len(found) > 100


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.75], 0), (2, [0.75], 0), (3, [0.1], 0)], "vec_id long, embedding array<double>, label long")
    wanted = rows["vec_id"] == 0
    assert [tuple(r) for r in negatives.hard_negatives(rows, wanted).orderBy("rank").collect()] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    assert negatives.hard_negatives(rows.limit(0), wanted).count() == negatives.hard_negatives(rows, rows["vec_id"] > 9).count() == 0


def test_products_are_exact_up_to_64_bits():
    rng = random.Random(6)
    for largest, width in ((3, 1), (511, 200), (10**6, 130), (2 * 10**8, 150)):
        a, b = (np.array([[rng.choice([-largest, largest, rng.randint(-largest, largest)]) for _ in range(width)] for _ in range(5)]) for _ in range(2))
        primes = negatives.primes_for(width * largest**2)
        assert negatives.inner_products(a, b, primes).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    with pytest.raises(ValueError):
        negatives.primes_for(1 << 63)
