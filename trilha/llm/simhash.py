"""Near-duplicate documents by SimHash fingerprints.

The index lists fingerprints by the bytes they hold at given positions. Two
64-bit fingerprints that differ in at most ``d`` bits agree in at least ``8 - d``
of their eight bytes, so a pair is a candidate only if that many positions match;
its bits are then compared. One byte has only 256 values, so the index joins the
bytes of several positions into one key, with position sets chosen such that any
guaranteed match holds at least one whole set.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.components import connected_components
from trilha.llm.storage import stored
from trilha.llm.texts import utf8, word_bounds

#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16
#: Fingerprint bytes.
POSITIONS = 8


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """The SimHash of ``text`` as an unsigned integer; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined, starts, ends = word_bounds(words)
    width = min(shingle, len(words))
    count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        stop = min(at + BLOCK, count)
        spans = zip(starts[at:stop].tolist(), ends[at + width - 1:stop + width - 1].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in spans), np.uint64, stop - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """SimHash of each text over ``shingle``-word shingles, as a bigint of the same 64 bits."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64))

    return hashed(text)


def position_sets(key_bytes: int) -> list[tuple[int, ...]]:
    """Sets of ``key_bytes`` byte positions; any four positions contain at least one of them.

    For three bytes the positions fall into three classes in a ring, and a set
    lies in one class or takes two from a class and one from the class before it:
    20 sets in place of all 56.
    """
    if key_bytes == 4:
        return list(combinations(range(POSITIONS), 4))
    if key_bytes != 3:
        raise ValueError("key_bytes must be 3 or 4")
    taken = [[0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 2], [0, 1, 1], [1, 2, 2]]
    return [s for s in combinations(range(POSITIONS), 3) if sorted(p % 3 for p in s) in taken]


def links_within(prints: DataFrame, max_distance: int = 4, key_bytes: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``prints(print)`` within ``max_distance`` bits.

    Every returned link is within the distance, and fingerprints that are within
    it are connected, directly or over others. In each posting list the members
    near its least fingerprint are linked to that one; pairs are compared only
    where a member lies farther off. A large family of close fingerprints
    therefore costs one link each, not one per pair. Take ``key_bytes=4`` beyond
    some billions of distinct fingerprints: more postings, in shorter lists.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0 to 4: more bits may leave fewer than four equal bytes")
    byte = lambda p: F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255))

    def key(number: int, positions: tuple[int, ...]) -> Column:
        value = F.lit(number).cast("long")
        for p in positions:
            value = F.shiftleft(value, 8).bitwiseOR(byte(p))
        return value

    distance = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b)))
    postings = prints.select("print", F.explode(F.array(*[key(i, s) for i, s in enumerate(position_sets(key_bytes))])).alias("key"))
    lists = postings.groupBy("key").agg(F.min("print").alias("hub"), F.count("*").alias("members")).where("members > 1")
    postings = stored(postings.join(lists.drop("members"), "key").withColumn("near", distance("print", "hub") <= max_distance),
                      "postings")
    far = postings.where("not near").select("key", F.col("print").alias("a"))
    others = postings.select("key", F.col("print").alias("b"), "near")
    matches = sum(F.when(F.shiftrightunsigned(F.col("a").bitwiseXOR(F.col("b")), 8 * p).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
                  for p in range(POSITIONS))
    pairs = far.join(others, (far["key"] == others["key"]) & (F.col("near") | (F.col("a") < F.col("b")))
                     & (matches >= POSITIONS - max_distance) & (distance("a", "b") <= max_distance))
    return postings.where("near and print != hub").select(F.col("print").alias("a"), F.col("hub").alias("b")).unionByName(
        pairs.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
                    max_distance: int = 4, key_bytes: int = 3) -> DataFrame:
    """``(id, print, component)`` for every row of ``docs``.

    ``component`` is the smallest id that can be reached over links of at most
    ``max_distance`` differing bits, the row's own included. Texts without a word
    (null, empty, blank) have fingerprint 0 and are linked like any other.
    Repeated rows are returned as often as they occur. A row with a null id takes
    the smallest id of its component, or null if no member has one. Other columns
    are not read, whatever their names; an empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle).alias("print")),
                  "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "prints")
    roots = connected_components(links_within(prints.select("print"), max_distance, key_bytes)).withColumnRenamed("node", "print")
    joined = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = joined.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(joined.join(least, "root").select("print", "component"), "print").select("id", "print", "component")


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4,
               max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group, columns unchanged.

    Of repeated rows with that id, all stay, and so do rows with a null id, since no id
    tells them from the others.
    """
    dropped = near_duplicates(docs, id_column, text_column, shingle, max_distance).where("id > component").select("id").distinct()
    return docs.join(dropped, docs[id_column] == dropped["id"], "left_anti")
