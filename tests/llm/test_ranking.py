import math
import random
import re
from collections import Counter

from trilha.llm import queries, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, top=10):
    """Every score by its definition."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_texts, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_texts // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            found += [(-score, i is None, i or 0)] * (score > 0)
        out += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def texts(rng, count, longest):
    words = [w for n in range(400) for w in [f"w{n}", f"Été{n}", f"É{n}x", f"W{n}"]]
    return [" -,\t_".join(rng.sample("\n ,", 1) + [words[min(int(rng.expovariate(0.01)), len(words) - 1)] for _ in range(rng.randint(0, longest))]) for _ in range(count)]


def test_same_ranks_and_scores_as_every_score_computed(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE", 60)
    monkeypatch.setattr(ranking, "BLOCK", 9)
    rng = random.Random(5)
    docs = list(enumerate(texts(rng, 400, 60)))
    docs += [(1000 + i, docs[7][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "... !"), (7, docs[7][1]), (2003, "w1 w2 " * 40_000)]
    items = list(enumerate(texts(rng, 30, 25))) + [(50, None), (51, docs[7][1]), (52, "unheardof"), (51, "w3 w3 w3"), (53, "w300 w300 Été2")]
    spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int").write.parquet(f"{scratch}/benchmark.parquet")
    found = sorted((tuple(r) for r in queries.benchmark_matches(spark, scratch).collect()), key=str)
    assert found == ranked(docs, items) and len(found) > 200


def test_null_ids_and_empty_tables(spark):
    kind = "doc_id long, text string"
    docs, items = spark.createDataFrame([(None, "a b"), (3, "a b"), (4, "c")], kind), spark.createDataFrame([(None, "a"), (2, "c")], "item_id long, text string")
    found = [tuple(r) for r in ranking.best_texts(docs, items).collect()]
    assert sorted(found, key=str) == ranked([(None, "a b"), (3, "a b"), (4, "c")], [(None, "a"), (2, "c")])
    assert ranking.best_texts(docs.limit(0), items).count() == ranking.best_texts(docs, items.limit(0)).count() == 0
