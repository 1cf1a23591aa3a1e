import random
from itertools import combinations

import pytest
import xxhash

from trilha.llm import simhash
from trilha.llm.components import connected_components


def slow_fingerprint(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("size", [3, 4])
def test_any_four_positions_hold_a_whole_set(size):
    sets = [set(s) for s in simhash.position_sets(size)]
    assert len(sets) == {3: 20, 4: 70}[size]
    assert all(any(s <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_fingerprint_equals_the_plain_count():
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "a b c", "ÀB cd EF gh ij", " ".join(rng.choice("abcdefgh") * 3 for _ in range(500))]
    assert [simhash.fingerprint(t.encode(), 4) for t in texts] == [slow_fingerprint(t) for t in texts]


@pytest.mark.parametrize("key_bytes", [3, 4])
def test_links_connect_what_all_pairs_connect(spark, key_bytes):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(30):  # families of close fingerprints, one of them large
        base = rng.getrandbits(64)
        for _ in range(60 if len(prints) < 50 else 3):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.links_within(spark.createDataFrame([(p,) for p in signed.values()], "print long"), 4, key_bytes).collect()
    pairs = [(signed[a], signed[b]) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4]
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in pairs}
    assert slow_components(links, signed.values()) == slow_components(pairs, signed.values())


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (300, 301), (301, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper(), 2), (9, text + " more", 3), (1, None, 4), (2, " \n", 5), (7, "alone here", 6), (7, "alone here", 6), (None, text, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print long")
    found = sorted(((r.id, r.component) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 3), (1, 1), (2, 1), (7, 7), (7, 7), (None, 3)], key=str)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 7, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
