import random
import re
from collections import Counter

from pyspark.sql import functions as F

from trilha.llm import quality


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    dups = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated)


def test_counts_equal_the_plain_definition(spark):
    rng = random.Random(3)
    texts = ["", " ", "é ñ ö", "a b c a b c", "a\na\n\n\nb\r\na", "x " * 9, "# * | <b>", "    x"]
    texts += [" ".join(rng.choice("ab\ncd|É") for _ in range(rng.randint(0, 60))) for _ in range(60)]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    rows = [tuple(r.c)[:5] for r in df.select(quality.measures(F.col("text")).alias("c")).collect()]
    assert rows == [slow_counts(t) for t in texts] + [(0, 0, 0, 0, 0)]


def test_chance_is_the_binomial_sum():
    assert abs(quality.chance_of_at_most(0, 100, 0.01) - 0.99 ** 100) < 1e-12
    assert abs(quality.chance_of_at_most(1, 3, 0.5) - 0.5) < 1e-12


def documents(spark, n):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    rows = []
    for i in range(n):
        bad = i % 5 == 0
        rows.append((i, " ".join(word() + ("###" if bad else "") for _ in range(60)), "xx", 0 if bad else 1))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_certified_cutoffs_reject_the_bad_and_keep_the_good(spark):
    docs = documents(spark, 3000)
    kept = quality.keep_good(docs.drop("quality").withColumn("counts", F.lit("a column of the same name")), docs.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "lang", "counts"]
    assert kept.join(docs.select("doc_id", "quality"), "doc_id").groupBy("quality").count().collect() == [(1, 2400)]


def test_without_enough_labels_only_the_base_rule_acts(spark):
    docs = documents(spark, 60).drop("quality").union(spark.createDataFrame([(None, None, None), (1, "short", "xx")], "doc_id long, text string, lang string"))
    labels = documents(spark, 60).select("doc_id", "quality")
    for given in (labels, labels.limit(0), labels.withColumn("quality", F.lit(None).cast("int"))):
        assert quality.keep_good(docs, given).count() == 60
    assert quality.keep_good(docs.limit(0), labels).count() == 0
