import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trilha.llm import token_blocks
from trilha.llm.tokenizing import WordEncoder

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
with_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 5000])
def test_segments_come_back_exactly(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 50_000, count), np.full(count, 7), rng.integers(0, 1 << 32, count),
                np.where(rng.random(count) < 0.01, (1 << 32) - 1, rng.integers(100, 120, count))):
        segment = token_blocks.pack(ids.astype(np.uint32))
        assert token_blocks.unpack(segment).tolist() == ids.tolist()
        if count > 1024:
            assert token_blocks.unpack_block(segment, 1).tolist() == ids[1024:2048].tolist()


def test_small_ids_with_rare_large_ones_take_few_bits():
    ids = np.full(10_240, 40, np.uint32)
    ids[::500] = 49_999
    ids[1::2] = 47
    assert len(token_blocks.pack(ids)) < 10_240 * 3 / 8 + 10 * 40


@with_tokenizer
def test_word_by_word_gives_the_ids_of_the_whole_text():
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "B", "é", " ", " ", "\n", "\t", " ", " ", "\x1c", "'s", "12", "!", "_", "\0", "word", "<|endoftext|>"])
                     for _ in range(rng.randint(0, 12))) for _ in range(20_000)]
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole


@with_tokenizer
def test_files_hold_all_documents_in_order(spark, scratch):
    rows = [(9, "last one", 0), (-3, None, 0), (4, "", 0), (4, "again   here", 0), (None, "no id", 0), (5, "long " * 3000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    token_blocks.write_tokens(docs, f"{scratch}/ids", FILE, end_id=0)
    found = token_blocks.read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(FILE)
    expected = {}
    for name, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.setdefault(name, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    at = 0
    for r in found:
        assert r.start == at and (r.n_tokens, r.ids_crc32) in expected[r.doc_id]
        at += r.n_tokens
    assert [r.doc_id for r in found] == [None, -3, 4, 4, 5, 9]
    token_blocks.write_tokens(docs.limit(0), f"{scratch}/none", FILE, end_id=0)
    assert token_blocks.read_tokens(spark, f"{scratch}/none").count() == 0
