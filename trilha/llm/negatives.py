"""Hard negatives: for each anchor, rows of another label that are nearly as close as a positive.

Scores are exact inner products of whole-number vectors. They come from matrix products
modulo several small primes: residues are small enough that a product in single precision
is exact, which is the fastest arithmetic there is for it, and the Chinese remainder
theorem gives the signed score back.

Anchors and rows are dealt out to blocks, each pair of which is multiplied in one task,
first to find the positives and then again to find the negatives in the window that each
positive's score opens. No score is stored but those of the few rows chosen in each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.storage import stored

#: Products of residues are summed over so many components at a time: 64 * 510**2 is below 2**24, up to which single precision is exact.
PRIMES, COMPONENTS = (1021, 1019, 1013, 1009, 997, 991, 983), 64
#: Anchors and rows in a block on average, and anchors multiplied at a time.
ANCHORS, ROWS, AT_ONCE = 2048, 8192, 128


def primes_for(largest: int) -> tuple[int, ...]:
    """As many primes as tell apart all scores from ``-largest`` to ``largest``."""
    if largest >= 1 << 63:
        raise ValueError("inner products may not fit in 64 bits")
    product = 1
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2 * largest:
            break
    return PRIMES[:n]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The residues of ``values`` that are nearest to 0."""
    rest = np.mod(values, prime)
    return rest - prime * (rest > prime // 2)


def inner_products(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """``a @ b.T`` of two matrices of whole numbers, exactly."""
    digits: list[np.ndarray] = []
    for prime in primes:
        left, right = centred(a, prime).astype(np.float32), centred(b, prime).astype(np.float32)
        rest = np.zeros((len(a), len(b)), np.int64)
        for at in range(0, a.shape[1], COMPONENTS):
            rest += (left[:, at:at + COMPONENTS] @ right[:, at:at + COMPONENTS].T).astype(np.int64)
        # Mixed-radix digits: the score is the sum of each digit times all primes before its own.
        for digit, before in zip(digits, primes):
            rest = (rest - digit) % prime * pow(before, -1, prime)
        digits.append(centred(rest, prime))
    score = digits[-1]
    for digit, prime in zip(digits[-2::-1], primes[-2::-1]):
        score = score * prime + digit
    return score


def _best(scores: np.ndarray, allowed: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest allowed scores; of equal ones the first."""
    at = np.flatnonzero(allowed)
    if len(at) > top:
        at = at[scores[at] >= np.partition(scores[at], -top)[-top]]
    return at[np.argsort(-scores[at], kind="stable")[:top]]


def _matrix(table: pa.Table, width: int, scale: float) -> np.ndarray:
    """The vectors as whole numbers, filled up with zeros to ``width``."""
    lengths = pa.compute.list_value_length(table["vector"]).to_numpy()
    values = np.floor(scale * table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _scored(anchors: pa.Table, rows: pa.Table, width: int, scale: float, primes: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """For each anchor its number and the scores of all ``rows``."""
    left, right = _matrix(anchors, width, scale), _matrix(rows, width, scale)
    for at in range(0, len(left), AT_ONCE):
        yield from enumerate(inner_products(left[at:at + AT_ONCE], right, primes), at)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: float = 256.0) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, negative_score)`` for each anchor and each of its positives.

    A vector's components are multiplied by ``scale`` and rounded down, and a score is the
    inner product with the anchor. An anchor's ``positives`` are the highest-scoring other
    rows of its label. For each of them, the ``negatives`` highest-scoring rows of other
    labels are returned whose score lies within ``window``, in percent of the positive's.
    Equal scores are ordered by id. ``is_anchor`` is a condition on the columns of ``rows``.

    Rows take no part if their id, label or vector is null or a component is null or not
    finite. Shorter vectors count as filled up with zeros. Rows with the anchor's id are
    never its partners; other repeated rows count one by one, while equal anchors are
    taken once. Inner products that might not fit in 64 bits raise ``ValueError``.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
    known = stored(known, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2.0)))
    count, chosen, width, largest = known.agg(F.count("*"), F.count_if("chosen"), F.max(F.size("vector")), F.max(squares)).first()
    primes = primes_for(int(min(largest or 0, 1e30)) + 1)
    parts, blocks, width = -(-count // ROWS) or 1, -(-chosen // ANCHORS) or 1, width or 0

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    candidates = known.select("id", "label", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"),
                              F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).groupBy("part", "block")
    key = F.xxhash64("id", "label", "vector")
    anchors = known.where("chosen").select(key.alias("key"), F.pmod(key, F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector").dropDuplicates(["key"])
    kind = known.schema["id"].dataType.simpleString()

    def closest(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        own = list(zip(*(anchors[c].to_pylist() for c in ("key", "id", "label"))))
        for n, scores in _scored(anchors, rows, width, scale, primes):
            anchor, name, label = own[n]
            found += [(anchor, ids[i], scores[i]) for i in _best(scores, (labels == label) & (ids != name), positives)]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 3, (pa.int64(), rows.schema.field("id").type, pa.int64()))], ["key", "positive", "positive_score"])

    def windowed(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels, found = rows["id"].to_numpy(), rows["label"].to_numpy(), []
        own = list(zip(*(anchors[c].to_pylist() for c in ("key", "id", "label", "positives"))))
        for n, scores in _scored(anchors, rows, width, scale, primes):
            anchor, name, label, chosen = own[n]
            others = (labels != label) & (ids != name)
            for number, p in enumerate(chosen):
                within = others & (100 * scores >= window[0] * p["positive_score"]) & (100 * scores <= window[1] * p["positive_score"])
                found += [(anchor, number, ids[i], scores[i]) for i in _best(scores, within, negatives)]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, (pa.int64(), pa.int32(), rows.schema.field("id").type, pa.int64()))],
                        ["key", "number", "negative", "negative_score"])

    def first(found: DataFrame, keys: list[str], score: str, name: str, top: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    near = first(anchors.select("*", part).groupBy("part", "block").cogroup(candidates).applyInArrow(closest, f"key long, positive {kind}, positive_score long"),
                 ["key"], "positive_score", "positive", positives)
    paired = stored(anchors.join(near.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "positive", "positive_score"))).alias("positives")), "key"), "positives")
    far = first(paired.select("*", part).groupBy("part", "block").cogroup(candidates).applyInArrow(windowed, f"key long, number int, negative {kind}, negative_score long"),
                ["key", "number"], "negative_score", "negative", negatives)
    return far.join(paired.select("key", F.col("id").alias("anchor"), F.posexplode("positives").alias("number", "p")), ["key", "number"]).select(
        "anchor", "p.positive", "rank", "negative", "p.positive_score", "negative_score")
