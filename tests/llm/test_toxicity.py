import random

from pyspark.sql import functions as F

from trilha.llm import toxicity


def labelled(spark, n=1200):
    """Made-up texts in which words that begin with "zorg" stand for insults."""
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5)))
    rows = []
    for i in range(n):
        sentences = [[word() for _ in range(6)] for _ in range(rng.randint(1, 12))]
        if i % 6 == 0:
            rng.choice(sentences)[2] = "zorg" + rng.choice(["ak", "ul", "imo", "esta"])
        rows.append((i, ". ".join(map(" ".join, sentences)), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_and_their_sentences(spark):
    rows = labelled(spark)
    train = rows.where("doc_id % 4 != 1")
    model = toxicity.fit(rows.drop("toxic"), train.select("doc_id", "toxic"))
    scored = rows.where("doc_id % 4 = 1 or doc_id % 4 = 2").withColumn("t", toxicity.toxicity(F.col("text"), model)).collect()
    right = sum((r.t.score >= 0.7) == bool(r.toxic) for r in scored)
    assert right > 0.98 * len(scored)
    for r in scored:
        if r.toxic and r.t.score >= 0.7:
            assert any("zorg" in r.text[s.start:s.end] for s in r.t.sentences)


def test_odd_rows_and_missing_labels(spark):
    rows = labelled(spark, 60).drop("toxic")
    odd = spark.createDataFrame([(None, None), (3, ""), (3, "...\n!"), (4, "zorgak " * 50_000)], "doc_id long, text string")
    for labels in (spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([(1, 0), (2, None), (None, 1), (999, 1)], "doc_id long, toxic int")):
        model = toxicity.fit(rows, labels)
        assert model == (0.0, {})
        assert [r.s for r in odd.select(toxicity.toxicity(F.col("text"), model).score.alias("s")).collect()] == [0.0] * 4
    assert 0.7 < odd.select(toxicity.toxicity(F.col("text"), (-1.0, {"zorg-": 5.0})).score.alias("s")).collect()[3].s <= 1.0


def test_positions_fit_the_original_text(spark):
    # The capital I with a dot becomes two characters when it is lower-cased.
    text = "İİİ fine. Such a ZORGAK thing. Fine."
    rows = spark.createDataFrame([(text,)], "text string")
    (found,) = rows.select(toxicity.toxicity(F.col("text"), (-1.0, {"zorg-": 5.0})).sentences.alias("s")).first().s
    assert text[found.start:found.end] == " Such a ZORGAK thing"
