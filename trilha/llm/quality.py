"""Quality rules whose cutoffs come with a bound on the good texts they reject.

A text is measured once. Labelled texts are split in two: one half proposes, per
stratum and measure, the cutoff that separates bad from good best; the other half,
the holdout, certifies the proposal. An exact binomial test must show that the rules
of a stratum together reject at most ``risk`` of its good texts; the tests of all
strata and slacks share one error level (Bonferroni). What can't be certified isn't
applied.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored, unused_name
from trilha.llm.texts import utf8

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations")
#: Shares in 0 to 1 on which cutoffs are learned: how each is computed from the counts.
SHARES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
}
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 64
#: How far, in steps, a proposed cutoff may be relaxed to be certified.
SLACKS = (0, 2, 4, 8)


def count_text(text: bytes, n_chars: int) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text of ``n_chars`` code points."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        mixed = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + ids[2:]
        _, place, often = np.unique(mixed, return_inverse=True, return_counts=True)
        twice = often[place] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= twice
        repeated = int(covered.sum())
    white = len(text) - sum(map(len, words))
    return (len(words), n_chars - white, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(text) - len(text.translate(None, CAPITALS)), text.count(b"!"))


def measures(text: Column) -> Column:
    """A struct of ``COUNTS`` for each text; null counts as a text without characters."""
    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        chars = pa.compute.utf8_length(texts).fill_null(0).to_pylist()
        rows = np.array([count_text(t, n) for t, n in zip(utf8(texts), chars)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(COUNTS))

    return counted.asNondeterministic()(text)


def base_failed(counts: str, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short, or mostly repeat their own three-word windows."""
    words = F.col(f"{counts}.n_words")
    return (words < min_words) | (100 * F.col(f"{counts}.n_repeat_words") > max_repeat_percent * words)


def _steps(counts: str) -> dict[str, Column]:
    """Each share, rounded up to whole steps: a text is rejected if this is above the cutoff."""
    share = lambda part, whole: F.least(F.lit(1.0), F.col(f"{counts}.{part}") / F.greatest(F.lit(1), F.col(f"{counts}.{whole}")))
    return {name: F.ceil(share(*parts) * STEPS).cast("int") for name, parts in SHARES.items()}


def chance_of_at_most(rejected: int, good: int, risk: float) -> float:
    """Probability of ``rejected`` or fewer among ``good`` texts if each is rejected with probability ``risk``."""
    term = lambda k: math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                              + k * math.log(risk) + (good - k) * math.log1p(-risk))
    return min(1.0, sum(map(term, range(rejected + 1))))


def fit_cutoffs(measured: DataFrame, labels: DataFrame, counts: str = "counts", id_column: str = "doc_id",
                stratum: str = "lang", label: str = "quality", risk: float = 0.01, error: float = 0.05) -> dict[str, dict[str, int]]:
    """Certified cutoffs in steps per stratum and share, learned from all labelled rows (label 1: good, 0: bad).

    ``measured`` holds the measures of the texts in the struct column ``counts``.
    The driver receives histograms only: at most ``STEPS + 1`` rows for each
    stratum, share and half, so strata should be few (languages, not hosts). With
    probability ``1 - error`` no stratum loses more than ``risk`` of its good texts.
    Texts that fail the base rule are left out on both sides. Labels other than 0
    and 1 are ignored; strata without enough labels get no cutoffs; a null stratum
    is a stratum of its own.
    """
    steps = _steps(counts)
    marks = labels.select(F.col(id_column).alias("_id"), F.col(label).alias("_good")).where("_good in (0, 1)")
    rows = stored(measured.where(~base_failed(counts)).select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        *[c.alias(name) for name, c in steps.items()]).join(marks, "_id")
        .withColumn("holdout", F.crc32(F.concat(F.lit("holdout"), F.col("_id").cast("string"))) % 2 == 1), "labelled")
    bins = (rows.where("not holdout")
            .select("stratum", "_good", F.explode(F.array(*[F.struct(F.lit(n).alias("share"), F.col(n).alias("step")) for n in SHARES])).alias("x"))
            .groupBy("stratum", "x.share", "x.step").agg(F.sum("_good").alias("good"), F.sum(1 - F.col("_good")).alias("bad")))
    tables: dict = defaultdict(lambda: np.zeros((2, STEPS + 1)))
    for r in bins.collect():
        tables[r["stratum"], r["share"]][:, r["step"]] = r["good"], r["bad"]
    proposed: dict[str, dict[str, int]] = defaultdict(dict)
    for (part, share), table in tables.items():
        good, bad = table.sum(axis=1, keepdims=True) - table.cumsum(axis=1)  # rejected by each cutoff
        gain = bad - good / risk
        if gain.max() > 0:
            best = np.flatnonzero(gain == gain.max())
            proposed[part][share] = int(best[len(best) // 2])  # amid equals, so that there is room on both sides
    if not proposed:
        return {}
    rejects = [_rejected({p: {s: c + slack for s, c in cuts.items()} for p, cuts in proposed.items()}, F.col("stratum"),
                         {name: F.col(name) for name in SHARES}).cast("int") for slack in SLACKS]
    held = rows.where("holdout and _good = 1").groupBy("stratum").agg(F.count("*").alias("good"), *[F.sum(r).alias(f"at_{i}") for i, r in enumerate(rejects)])
    level = error / (len(SLACKS) * max(1, len(proposed)))
    certified = {}
    for r in held.collect():
        for i, slack in enumerate(SLACKS):
            if r["stratum"] in proposed and chance_of_at_most(r[f"at_{i}"], r["good"], risk) <= level:
                certified[r["stratum"]] = {share: cut + slack for share, cut in proposed[r["stratum"]].items()}
                break
    return certified


def _rejected(cutoffs: dict[str, dict[str, int]], stratum: Column, steps: dict[str, Column]) -> Column:
    result = F.lit(False)
    for part, cuts in sorted(cutoffs.items()):
        for share, cut in sorted(cuts.items()):
            result = result | ((stratum == part) & (steps[share] > cut))
    return result


def kept(cutoffs: dict[str, dict[str, int]], counts: str = "counts", stratum: str = "lang") -> Column:
    """True for texts that pass the base rule and the certified cutoffs of their stratum."""
    part = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    return ~base_failed(counts) & ~_rejected(cutoffs, part, _steps(counts))


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, columns unchanged.

    Each row is judged by itself: repeated rows and null ids need no care, and null
    or empty texts fail the base rule. Without usable labels only that rule acts.
    """
    counts = unused_name(docs, "counts")
    measured = docs.withColumn(counts, measures(F.col(text_column)))
    cutoffs = fit_cutoffs(measured.select(id_column, stratum, counts), labels, counts, id_column, stratum)
    return measured.where(kept(cutoffs, counts, stratum)).drop(counts)
