"""Toxic texts, and the sentences that make them so, learned from labels of whole texts.

A text is a bag of sentences (multiple-instance learning). Each sentence gets a
probability from its words and word beginnings, and a text is toxic if at least one
sentence is: the probabilities are combined by noisy-or, through which the labels of
texts train the weights for sentences.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Labelled texts that training uses at most, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
#: Features that the model holds at most, and the evidence (log-likelihood ratio) each needs.
FEATURES, EVIDENCE = 4096, 20.0
#: Word weights a task remembers.
REMEMBERED = 200_000


def features(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four and five letters, which related words share."""
    return (word, *(word[:n] + "-" for n in (4, 5) if len(word) > n))


def _tied_to_label(texts: DataFrame) -> list[str]:
    """The features whose presence in ``texts(text, toxic)`` speaks most for the label, by text counts."""
    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = list({f for w in set(WORD.findall((text or "").lower())) for f in features(w)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], names=["feature", "toxic"])

    total, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return []
    counts = texts.mapInArrow(present, "feature string, toxic int").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    n, t, base = F.col("n"), F.col("t"), toxic / total
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(t, n * base) + part(n - t, n * (1 - base)) + part(toxic - t, (total - n) * base) + part(total - toxic - n + t, (total - n) * (1 - base)))
    chosen = counts.where(t > n * base).withColumn("evidence", ratio).where(F.col("evidence") > EVIDENCE)
    return [r["feature"] for r in chosen.orderBy(F.desc("evidence"), "feature").limit(FEATURES).select("feature").collect()]


def _bags(texts: DataFrame, number: dict[str, int]) -> list:
    """For each text its label and, for each sentence with a known feature, their numbers."""
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch["text"].to_pylist():
                sentences = [sorted({number[f] for w in WORD.findall(s) for f in features(w) if f in number}) for s in SENTENCE.findall((text or "").lower())]
                bags.append([s for s in sentences if s])
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(bags, pa.list_(pa.list_(pa.int32())))], names=["toxic", "bag"])

    return texts.mapInArrow(known, "toxic int, bag array<array<int>>").collect()


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "toxic",
        texts: int = TRAINING_TEXTS, steps: int = 400) -> tuple[float, dict[str, float]]:
    """Bias and feature weights from up to ``texts`` labelled texts.

    The driver receives feature numbers of these texts only. Labels other than 0 and
    1 and labels without a text are ignored; without both kinds of label, or without
    any telling feature, the model is empty and scores 0.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1) and _id is not null")
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(texts))
    sample = stored(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "_id").select("text", "toxic"), "toxicity-sample")
    names = _tied_to_label(sample)
    if not names:
        return 0.0, {}
    bags = _bags(sample, {f: i for i, f in enumerate(names)})
    toxic = np.array([r["toxic"] for r in bags])
    owner = np.array([i for i, r in enumerate(bags) for _ in r["bag"]], np.int64)
    sentence = np.array([i for i, s in enumerate(s for r in bags for s in r["bag"]) for _ in s], np.int64)
    feature = np.array([f for r in bags for s in r["bag"] for f in s], np.int64)
    weights, squares, rate = np.zeros(len(names) + 1), np.full(len(names) + 1, 1e-6), 0.3
    weights[-1] = -1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(weights[-1] + np.bincount(sentence, weights[feature], len(owner)))))
        p = np.clip(p, 1e-9, 1 - 1e-9)
        none = np.exp(np.bincount(owner, np.log1p(-p), len(bags)))  # probability that no sentence is toxic
        pull = np.where(toxic[owner] == 1, p * (none / np.maximum(1 - none, 1e-9))[owner], -p)
        gradient = np.append(np.bincount(feature, pull[sentence], len(names)), pull.sum()) - 0.05 * weights
        squares += gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
    return float(weights[-1]), dict(zip(names, weights[:-1].tolist()))


def toxicity(text: Column, model: tuple[float, dict[str, float]], offending: float = 0.5) -> Column:
    """A struct of ``score`` (0 to 1) and ``sentences``, those with a probability of at least ``offending``.

    Sentences are given as character positions ``start`` and ``end`` with their own
    ``score``. Sentences without a known feature don't count, so a null, empty or
    unremarkable text scores 0.
    """
    bias, weights = model

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def scored(texts: pa.Array) -> pa.Array:
        known: dict[str, float] = {}
        scores, found = [], []
        for value in texts.to_pylist():
            none, bad = 1.0, []
            for match in SENTENCE.finditer(value or ""):
                words, total = WORD.findall(match[0].lower()), 0.0
                for word in words:
                    if word not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = sum(weights.get(f, 0.0) for f in features(word))
                    total += known[word]
                if total:
                    p = 1 / (1 + math.exp(min(700.0, -(bias + total))))
                    none *= 1 - p
                    if p >= offending:
                        bad.append({"start": match.start(), "end": match.end(), "score": p})
            scores.append(1.0 - none)
            found.append(bad)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, kind)], ["score", "sentences"])

    return scored.asNondeterministic()(text)
