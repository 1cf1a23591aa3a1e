"""Log-probability of texts under a hashed maximum-entropy model.

The softmax over words is factored by classes: a word's probability is that of its class
given the words before it, times that of the word within its class. Classes are common
word endings, so they tell languages and word forms apart. The class model has weights for
hashed features of the context: the last word, the last two classes, and, skipping words
between, the second and third last word. It is trained by gradient steps in every
partition, whose results are averaged. Within a class a word's indicator is its only
feature, for which the best fit is its relative frequency; the share of words seen once
is set aside for unseen words of the class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored
from trilha.llm.texts import slices, utf8

#: The token after the last word of each text; no word can contain it.
END = b"\n"
CLASSES, FEATURES = 64, 1 << 13
#: The feature that every token has, after the hashed ones.
ALWAYS = FEATURES
#: Words whose counts every worker knows, and words with a context feature of their own.
COMMON, CONTEXT_WORDS = 50_000, 1000
#: Distinct words that a counting task holds before it passes them on.
HELD = 500_000
BATCH, RATE = 2048, 0.15


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, count)`` over all tokens of ``texts(text)``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def given() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()).cast(pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "count"])

        for batch in batches:
            for text in utf8(batch["text"]):
                held.update(tokens(text))
                if len(held) > HELD:
                    yield given()
                    held.clear()
        yield given()

    return texts.mapInArrow(counted, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """What workers know of words: ranks and counts of the common ones, and the class of each ending."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]

    def class_of(self, word: bytes) -> int:
        """0 for the end token, else the class of the last two characters; rare endings share some by length."""
        if word == END:
            return 0
        ending = word[-2:] if word[-2:].isascii() else word.decode()[-2:].encode()
        return self.endings.get(ending, CLASSES - 1 - min(len(word), 24) // 4)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """Rank (-1: not common) and class of every token, the end of each text among them, and its words that aren't common."""
        common = np.array([self.class_of(w) for w in self.ranks], np.int64) if not hasattr(self, "_common") else self._common
        self._common = common
        cut = [tokens(text) for text in texts]
        words, ends = list(chain.from_iterable(cut)), np.cumsum([len(c) for c in cut])
        ranks = np.fromiter(map(self.ranks.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(ranks < 0)
        rare = [words[i] for i in unknown.tolist()]
        classes = common[ranks] if len(common) else np.zeros(len(words), np.int64)
        classes[unknown] = [self.class_of(w) for w in rare]
        bounds = [0, *np.searchsorted(unknown, ends).tolist()]
        return ranks, classes, ends, [rare[start:stop] for start, stop in zip(bounds, bounds[1:])]


def _slots(codes: int, kind: int) -> np.ndarray:
    """The feature that each code of one kind of context is hashed to."""
    return (((np.arange(codes) + (kind << 20)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)).astype(np.int64)


_CODES = CONTEXT_WORDS + CLASSES + 1
_LAST, _CLASS_PAIR, _SECOND_LAST, _THIRD_LAST = _slots(_CODES, 0), _slots((CLASSES + 1) ** 2, 1), _slots(_CODES, 2), _slots(_CODES, 3)


def contexts(ranks: np.ndarray, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The four hashed features of what stands before each token, one row each; nothing reaches beyond the start of its text."""
    code = np.where((ranks >= 0) & (ranks < CONTEXT_WORDS), ranks + CLASSES, classes) + 1
    starts = np.append(0, ends[:-1])

    def before(values: np.ndarray, n: int) -> np.ndarray:
        moved = np.concatenate([np.zeros(n, np.int64), values])
        for i in range(n):
            moved[starts + i] = 0
        return moved[:len(values)]

    pair = before(classes + 1, 1) * (CLASSES + 1) + before(classes + 1, 2)
    return np.stack([_LAST[before(code, 1)], _CLASS_PAIR[pair], _SECOND_LAST[before(code, 2)], _THIRD_LAST[before(code, 3)]])


def class_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The score of every class for each token, kept within what single precision can raise e to."""
    scores = weights[features[0]]
    for row in features[1:]:
        scores += weights[row]
    scores += weights[ALWAYS]
    return np.clip(scores, -80, 80, out=scores)


def log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The log-probability of every class for each token."""
    scores = class_scores(weights, features)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def summed(features: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features in use and the sum of ``pull`` over the tokens that have each."""
    flat = features.ravel()
    used = np.flatnonzero(np.bincount(flat))
    place = np.zeros(FEATURES, np.int64)
    place[used] = np.arange(len(used))
    place, repeated = place[flat], np.empty(features.shape)
    sums = np.empty((CLASSES, len(used) + 1), np.float32)
    for number, column in enumerate(np.ascontiguousarray(pull.T)):
        repeated[:] = column
        sums[number, :-1] = np.bincount(place, repeated.ravel(), len(used))
    sums[:, -1] = pull.sum(axis=0)
    return np.append(used, ALWAYS), sums.T


def train(texts: DataFrame, lexicon: Lexicon, priors: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Class weights after ``rounds`` passes of averaging, each over its own part of ``texts(text)``.

    A task returns its weights in one row for each feature, however much it read, and Spark
    averages them by the tokens behind them.
    """
    weights = np.zeros((FEATURES + 1, CLASSES), np.float32)
    weights[ALWAYS] = np.log(priors)
    names = [f"w{i}" for i in range(CLASSES)]

    for number in range(rounds):
        def stepped(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            own, squares, seen = start.copy(), np.full((FEATURES + 1, 1), 1e-3, np.float32), 0
            for batch in batches:
                for part in slices(batch, "text", 1 << 21):
                    ranks, classes, ends, _ = lexicon.read(utf8(part["text"]))
                    features = contexts(ranks, classes, ends)
                    for at in range(0, len(classes), BATCH):
                        block, truth = features[:, at:at + BATCH], classes[at:at + BATCH]
                        raised = np.exp(class_scores(own, block))
                        pull = raised / -raised.sum(axis=1, keepdims=True)
                        pull[np.arange(len(truth)), truth] += 1
                        rows, gradient = summed(block, pull)
                        squares[rows] += (gradient ** 2).mean(axis=1, keepdims=True)
                        own[rows] += RATE * gradient / np.sqrt(squares[rows])
                    seen += len(classes)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1, dtype=np.int32)), pa.array(np.full(FEATURES + 1, seen)), *map(pa.array, own.T.copy())],
                                                 names=["feature", "tokens", *names])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        sums = part.mapInArrow(stepped, "feature int, tokens long, " + ", ".join(f"{n} float" for n in names)).groupBy("feature").agg(
            F.sum("tokens").alias("tokens"), *[F.sum(F.col(n) * F.col("tokens")).alias(n) for n in names])
        rows = sums.collect()
        if rows:
            weights = np.zeros_like(weights)
            weights[[r["feature"] for r in rows]] = [[r[n] / r["tokens"] for n in names] for r in rows]
    return weights


def score(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, training, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model and all counts are learned from every row for which ``training`` is
    true. ``base_score`` is the log10 probability under word frequencies with one
    added to each count, ``score`` that under the model; unseen words count as one
    event in the former and as one for each class in the latter. Null texts are
    empty ones and hold the end token only; repeated rows are scored alike; null ids
    are kept. Without training rows every word is unseen.

    Counts of the ``COMMON`` most frequent words travel to every worker. Those of
    all other words are joined by word.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).alias("text"))
    known = rows.where("training").select("text")
    words = stored(count_words(known), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("count"), "word").limit(COMMON).collect()
    endings = (words.where(F.col("word") != END.decode()).groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("count").alias("n"))
               .orderBy(F.desc("n"), "ending").limit(CLASSES - 8).collect())
    lexicon = Lexicon({r["word"].encode(): i for i, r in enumerate(common)}, np.array([r["count"] for r in common], np.int64),
                      {r["ending"].encode(): i + 1 for i, r in enumerate(endings)})

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = np.array([lexicon.class_of(w) for w in utf8(batch["word"])], np.int64)
            count = batch["count"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), *(pa.array(np.bincount(kind, v, CLASSES)) for v in (count, count == 1))], names=["class", "tokens", "once"])

    in_class, once = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.mapInArrow(by_class, "class long, tokens double, once double").groupBy("class").agg(F.sum("tokens"), F.sum("once")).collect():
        in_class[r[0]], once[r[0]] = r[1], r[2]
    weights = train(known, lexicon, (in_class + 1) / (in_class.sum() + CLASSES))
    unseen = (once + 1) / (in_class + 2)
    base_of = lambda count: np.log10((count + 1) / (total + distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        base = base_of(lexicon.counts)
        kinds = np.array([lexicon.class_of(w) for w in lexicon.ranks], np.int64)
        within = np.log10((1 - unseen[kinds]) * lexicon.counts / np.maximum(in_class[kinds], 1))
        for batch in batches:
            for part in slices(batch, "text", 1 << 21):
                ranks, classes, ends, rare = lexicon.read(utf8(part["text"]))
                features, chosen = contexts(ranks, classes, ends), np.zeros(len(classes))
                for at in range(0, len(classes), BATCH):
                    block = log_softmax(weights, features[:, at:at + BATCH])
                    chosen[at:at + BATCH] = block[np.arange(len(block)), classes[at:at + BATCH]] / np.log(10)
                is_common, starts = ranks >= 0, np.append(0, ends[:-1])
                if len(base):
                    chosen[is_common] += within[ranks[is_common]]
                sums = [np.add.reduceat(v, starts) for v in (is_common.astype(np.int64), np.where(is_common, base[ranks], 0.0) if len(base) else np.zeros(len(ranks)), chosen)]
                keys = row + np.arange(len(ends))
                row += len(ends)
                nothing = pa.nulls(len(ends), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(keys), part["id"], part["training"], pa.array(np.diff(np.append(0, ends))), *map(pa.array, sums), nothing, nothing.cast(pa.int32())], names=names)
                counted = [(key, word, n) for key, missing in zip(keys.tolist(), rare) for word, n in Counter(missing).items()]
                if counted:
                    key, word, n = zip(*counted)
                    gap = lambda kind: pa.nulls(len(key), kind)
                    yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), gap(part["id"].type), gap(pa.bool_()), pa.array(n, pa.int64()), gap(pa.int64()), gap(pa.float64()), gap(pa.float64()),
                                                      pa.array(word, pa.binary()).cast(pa.string()), pa.array([lexicon.class_of(w) for w in word], pa.int32())], names=names)

    names = ["row", "id", "training", "n", "known", "base", "model", "word", "class"]
    kind = rows.schema["id"].dataType.simpleString()
    parts = stored(rows.mapInArrow(scored, f"row long, id {kind}, training boolean, n long, known long, base double, model double, word string, class int"), "scored")
    per_class = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("class"))
    count = F.coalesce("count", F.lit(0))
    rest = parts.where("word is not null").select("row", "n", "word", "class").join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("rare_known"), F.sum(F.col("n") * F.log10((count + 1) / F.lit(float(total + distinct + 1)))).alias("rare_base"),
        F.sum(F.col("n") * F.log10(F.when(count > 0, (1 - per_class(unseen)) * count / per_class(np.maximum(in_class, 1))).otherwise(per_class(unseen)))).alias("rare_model"))
    add = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return parts.where("word is null").join(rest, "row", "left").select(
        "id", "training", F.col("n").alias("n_tokens"), add("known", "rare_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        add("base", "rare_base").alias("base_score"), add("model", "rare_model").alias("score"))
