import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trilha.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """The least number of sequences, by trying every way to place the lengths."""
    for n in range(len(lengths) + 1):
        for places in product(range(n), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == s) <= capacity for s in range(n)):
                return n


def test_bound_never_exceeds_the_optimum():
    rng = random.Random(6)
    for _ in range(60):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 6))]
        best = fewest(lengths, 12)
        sequence, _, _ = packing.best_fit(np.array(lengths), 12)
        assert packing.lower_bound(np.array(lengths), 12) <= best <= sequence.max() + 1
    assert packing.lower_bound(np.array([7] * 9), 12) == 9


def check(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("high", [100, 60])
def test_exchange_leaves_few_sequences(spark, high):
    rng = random.Random(7)
    lengths = [rng.randint(1, high) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lengths)), "piece long, length long")
    rows = packing.pack(df, 100, pieces_per_task=1000).collect()
    assert sorted((r.piece, r.length) for r in rows) == list(enumerate(lengths))
    together = len(packing.best_fit(np.array(lengths), 100)[2])
    assert packing.lower_bound(np.array(lengths), 100) <= check(rows, 100) <= together * 1.01 + 1


@pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR is not set")
def test_documents_with_odd_rows(spark):
    texts = [None, "", "a", "spaces   and\n \n tabs\t end ", "word " * 90, "<|endoftext|> ñé " * 40, "\0 zero", "a"]
    rows = [(i if i != 2 else None, t, "x") for i, t in enumerate(texts)] + [(7, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    packed = packing.pack_documents(docs, FILE, end_id=2, capacity=32).collect()
    check(packed, 32)
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for name, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 32 or min(32, len(ids))
        cuts = [0, *range(first, len(ids) + 1, 32)]
        expected += [(name, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.piece, r.start, r.length, r.ids_crc32)) for r in packed)
    assert packing.pack_documents(docs.where(F.lit(False)), FILE).count() == 0
