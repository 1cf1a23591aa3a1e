import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trilha.llm import maxent


def corpus(spark):
    """Two made-up languages, so that the words before tell which words come next."""
    rng = random.Random(13)
    lexicons = [[a + b + end for a in "bcdfg" for b in "aeiou"] for end, in (["ka"], ["zu"])]
    rows = [(i, " ".join(rng.choice(lexicons[i % 2]) for _ in range(rng.randint(20, 80)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, "UNSEEN words here"), (None, "baka baka"), (3, rows[3][1])]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_counts_base_score_and_gain_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(maxent, "COMMON", 20)  # so that other words take the join
    docs = corpus(spark).withColumn("word", F.lit("a column of the same name"))
    training = F.col("doc_id") % 5 != 0
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    words = lambda text: [*(text or "").lower().split(), "\n"]
    counts = Counter(w for i, t in rows if i is not None and i % 5 for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    found = maxent.score(docs, training).collect()
    expected = sorted((str(i), len(words(t)), sum(w in counts for w in words(t)), total,
                       round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(t)), 6)) for i, t in rows)
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held = [r for r in found if r.id is not None and r.id % 5 == 0 and r.id < 400]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held) and all(r.score < 0 for r in found)


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(14)
    weights = rng.normal(size=(maxent.FEATURES + 1, maxent.CLASSES))
    features = maxent.contexts(rng.integers(-1, 50, 30), rng.integers(0, maxent.CLASSES, 30), np.array([10, 11, 30]))
    assert np.allclose(np.exp(maxent.log_softmax(weights, features)).sum(axis=1), 1)
    features = features.T
    assert (features[0] == features[10]).all() and (features[10] == features[11]).all() and features.max() < maxent.FEATURES


def test_gradients_are_summed_by_feature():
    rng = np.random.default_rng(15)
    features, pull = rng.integers(0, 50, (4, 300)), rng.normal(size=(300, maxent.CLASSES)).astype(np.float32)
    rows, sums = maxent.summed(features, pull)
    plain = np.zeros((maxent.FEATURES + 1, maxent.CLASSES))
    for token, change in enumerate(pull):
        for feature in (*features[:, token], maxent.ALWAYS):
            plain[feature] += change
    assert sorted(rows) == np.flatnonzero(plain.any(axis=1)).tolist() and np.allclose(sums, plain[rows], atol=1e-4)


def test_nothing_to_learn_from(spark):
    docs = corpus(spark)
    assert maxent.score(docs.limit(0), F.lit(True)).count() == 0
    found = maxent.score(docs.where("doc_id < 5"), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in found)
