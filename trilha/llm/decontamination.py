"""Documents that contain benchmark items, also with some words replaced.

Spaced seeds are masks over a run of words: only the words at their 1s are hashed, so a
replaced word at a 0 doesn't hide a match. Hashes of the benchmark are joined with those
of the documents; each hit fixes how item and text lie to each other. Every such
alignment is then judged by itself: the item's words are compared one by one with those
that stand at their places, or next to them where words were inserted or left out. Words
that are scattered over a text therefore never add up to an item. Everything is a built-in
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored, unused_name

#: Seeds of five words each. Wherever three in ten words are replaced, one of them fits between, in any run of 15 words or more.
MASKS = ("1101011", "11100101", "110100011", "11111", "101001101", "110111")
#: Words inserted or left out between a hit and another word of the item, at most.
DRIFT = 2
#: Items with fewer words are found only where all of their words stand in a row.
SHORT = 5
#: Benchmark hashes are sent to every executor up to this count (some 50 MB); beyond it the join shuffles.
BROADCAST_HASHES = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, without case, punctuation and the white space between them."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """``(seed, at)`` and the columns ``keep`` for every place of every mask in the array ``words``."""
    def hashed(number: int, mask: str) -> Column:
        ones = [i for i, c in enumerate(mask) if c == "1"]
        places = F.when(F.size("words") >= len(mask), F.sequence(F.lit(0), F.size("words") - len(mask))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.xxhash64(F.lit(number), *[F.get("words", at + i) for i in ones]))

    each = texts.select(*keep, F.explode(F.array(*[F.struct(hashed(n, m).alias("seeds")) for n, m in enumerate(masks)])).alias("mask"))
    return each.select(*keep, F.posexplode("mask.seeds").alias("at", "seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", least_share: float = 0.7) -> DataFrame:
    """``(id, text_hash, item, matched_words, item_words)`` for each row of ``docs`` and each item it contains.

    An item is contained if at least ``least_share`` of its words stand in the text as
    one alignment has it, each at most ``DRIFT`` words from its place; the best alignment
    counts. So words may be replaced, and a few inserted or left out. With the default
    share, items of 15 words or more are found wherever the replaced words stand; shorter
    ones may be missed if many are replaced. Items of fewer than ``SHORT`` words have to
    stand in the text word for word. Those without a word match nothing. Null
    texts and items match nothing, repeated rows are reported as often as they
    occur, null ids are kept as null, and an item that is listed twice is reported
    for each listing. Other columns aren't read.
    """
    items = stored(benchmark.select(F.col(item_column).alias("item"), F.xxhash64(item_column, item_text_column).alias("item_key"),
                                    word_hashes(F.col(item_text_column)).alias("words")), "items")
    distinct = items.dropDuplicates(["item_key"]).where(F.size("words") > 0)
    # At most SHORT - 1 lengths, which are rarely in use.
    lengths = sorted(r[0] for r in distinct.select(F.size("words")).where(F.size("words") < SHORT).distinct().collect())
    masks = (*MASKS, *("1" * n for n in lengths))
    short = F.size("words") < SHORT
    wanted = seeds(distinct.where(~short), MASKS, "item_key")
    for number, length in enumerate(lengths, len(MASKS)):
        whole = F.xxhash64(F.lit(number), *[F.get("words", F.lit(i)) for i in range(length)])
        wanted = wanted.unionByName(distinct.where(F.size("words") == length).select("item_key", F.lit(0).alias("at"), whole.alias("seed")))
    wanted = wanted.withColumnRenamed("at", "item_at")
    if wanted.count() <= BROADCAST_HASHES:
        wanted = F.broadcast(wanted)
    texts = docs.select(F.xxhash64(text_column).alias("text_hash"), word_hashes(F.col(text_column)).alias("words"))
    hits = stored(seeds(texts, masks, "text_hash").join(wanted, "seed").groupBy("text_hash", "item_key").agg(
        F.collect_set(F.col("at") - F.col("item_at")).alias("offsets")), "hits")
    aligned = (docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
               .join(hits, "text_hash").withColumn("text_words", word_hashes(F.col("text"))).drop("text").join(items, "item_key"))

    def matches(offset: Column) -> Column:
        near = lambda at: F.slice("text_words", F.greatest(offset + at - DRIFT, F.lit(0)) + 1, F.greatest(F.least(offset + at, F.lit(DRIFT)) + DRIFT + 1, F.lit(0)))
        exact = lambda at: F.get("text_words", F.greatest(offset + at, F.lit(0)))
        there = lambda word, at: F.when(short, (offset + at >= 0) & (exact(at) == word)).otherwise(F.array_contains(near(at), word))
        return F.size(F.filter("words", lambda word, at: F.coalesce(there(word, at), F.lit(False))))

    matched = F.array_max(F.transform("offsets", matches))
    return (aligned.select("id", "text_hash", "item", matched.alias("matched_words"), F.size("words").alias("item_words"))
            .where(F.col("matched_words") >= F.when(F.col("item_words") < SHORT, F.col("item_words")).otherwise(least_share * F.col("item_words"))))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item, columns unchanged; null texts stay."""
    found = contaminated(docs, benchmark, id_column, text_column).select("text_hash").distinct()
    key = unused_name(docs, "text_hash")
    return docs.withColumn(key, F.xxhash64(text_column)).join(found.withColumnRenamed("text_hash", key), key, "left_anti").select(*docs.columns)
