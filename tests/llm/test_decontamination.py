import random
from itertools import combinations

from pyspark.sql import functions as F

from trilha.llm import decontamination


def corpus(spark):
    rng = random.Random(9)
    words = lambda n: [rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + str(rng.randint(0, 9)) for _ in range(n)]
    items = [words(n) for n in (20, 35, 50)]
    changed = list(items[1])
    for at in range(3, 35, 7):
        changed[at] = "other"
    longer = items[2][:25] + ["and", "more"] + items[2][25:]
    texts = {
        1: words(40) + items[0] + words(10), 2: changed, 3: words(5) + longer, 4: words(200), 5: words(60) + items[1][:9], 6: [], 7: words(3),
        8: [w.upper() + ",\n" for w in items[0]], 9: items[0] + words(20) + items[2],
    }
    docs = [(k, " ".join(v), "x") for k, v in texts.items()] + [(1, " ".join(texts[1]), "x"), (None, " ".join(items[0]), "x"), (10, None, "x")]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, ""), (9, "too short")]
    return (spark.createDataFrame(docs, "doc_id long, text string, text_hash string"), spark.createDataFrame(bench, "item_id long, text string"))


EXPECTED = [(1, 0), (1, 0), (2, 1), (3, 2), (8, 0), (9, 0), (9, 2), (None, 0)]


def test_finds_items_with_replaced_and_inserted_words(spark, monkeypatch):
    docs, bench = corpus(spark)
    for limit in (decontamination.BROADCAST_HASHES, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_HASHES", limit)
        found = decontamination.contaminated(docs, bench).collect()
        assert sorted(((r.id, r.item) for r in found), key=str) == sorted(EXPECTED, key=str)


def test_removal_keeps_clean_rows_and_columns(spark):
    docs, bench = corpus(spark)
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7, 10]
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.contaminated(docs.where(F.lit(False)), bench).count() == 0


def test_some_seed_fits_between_replaced_words_at_the_threshold():
    for size in (15, 16, 17, 18):
        seeds = [sum(1 << at + i for i, c in enumerate(mask) if c == "1") for mask in decontamination.MASKS for at in range(size - len(mask) + 1)]
        for replaced in combinations(range(size), size * 3 // 10):
            bits = sum(1 << i for i in replaced)
            assert any(not seed & bits for seed in seeds), replaced


def test_finds_items_with_every_fourth_word_replaced(spark):
    words = [f"w{i}" for i in range(40)]
    changed = [w if i % 4 != 3 else "other" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(["before", *changed, "after"]))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    assert [(r.item, r.matched_words, r.item_words) for r in decontamination.contaminated(docs, items).collect()] == [(5, 30, 40)]


def test_scattered_pieces_are_no_item_but_short_items_are_found_whole(spark):
    filler = lambda n: [f"f{n}x{i}" for i in range(300)]
    words = [f"w{i}" for i in range(20)]
    pieces = [words[i:i + 5] for i in (10, 0, 15, 5)]
    scattered = [w for n, piece in enumerate(pieces) for w in piece + filler(n)]
    texts = {1: scattered, 2: ["one", "Two,", "three"], 3: ["one", "two", "and", "three"], 4: words, 5: ["word"] * 5000, 6: ["only"]}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "one two three"), (3, "Only!"), (4, "..."), (5, "word " * 12)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.id, r.item) for r in found) == [(2, 2), (4, 1), (5, 5), (6, 3)]


def best_alignment(text, item):
    """Most words of ``item`` that stand near their places under any alignment that some run of five matching words fixes."""
    best = 0
    for offset in range(-len(item), len(text)):
        word = lambda at: text[offset + at] if 0 <= offset + at < len(text) else None
        if any(all(word(at + i) == item[at + i] for i, c in enumerate(mask) if c == "1") for mask in decontamination.MASKS for at in range(len(item) - len(mask) + 1)):
            drift = decontamination.DRIFT
            best = max(best, sum(w in text[max(0, offset + at - drift):max(0, offset + at + drift + 1)] for at, w in enumerate(item)))
    return best


def test_same_matches_as_comparing_all_alignments(spark):
    rng = random.Random(12)
    items = [[f"v{rng.randrange(60)}" for _ in range(rng.randint(5, 25))] for _ in range(12)]
    texts = []
    for _ in range(150):
        text = [f"v{rng.randrange(60)}" for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 2)):
            piece = [w if rng.random() > 0.2 else "other" for w in rng.choice(items)]
            if rng.random() < 0.5:
                piece.insert(rng.randrange(len(piece)), "more")
            at = rng.randint(0, len(text))
            text[at:at] = piece[rng.randint(0, 3):]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {(i, j, n) for i, t in enumerate(texts) for j, item in enumerate(items) if (n := best_alignment(t, item)) >= 0.7 * len(item)}
    assert {(r.id, r.item, r.matched_words) for r in decontamination.contaminated(docs, bench).collect()} == expected and len(expected) > 50
