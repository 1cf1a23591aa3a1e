"""The texts that match each query best, by integer term weights.

Terms are divided among owners, rare terms first. A bundle of queries with their scores
so far passes from owner to owner: each stage brings bundles and the postings of one
owner together by cogroup and adds what its terms contribute. Since the frequent terms
come last, only the few texts that share a rare term with a query are carried between
stages. The last stage keeps the best texts of each bundle.

Texts are dealt out to slices and queries to blocks, so that a bundle stands for one block
against one slice and needs the same memory however large the corpus is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trilha.llm.storage import stored
from trilha.llm.texts import utf8

#: Owners that a bundle passes.
OWNERS = 3
#: Terms are looked up by a part of their hash, in tables of this many places.
PLACES = 1 << 18
#: Texts in a slice and queries in a block, on average.
SLICE, BLOCK = 4096, 512
#: Words a task remembers.
REMEMBERED = 200_000

# Letters, digits and all bytes beyond ASCII make up terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text, with repeats."""
    return text.translate(_TERM_BYTES).split()


def _counted(places: np.ndarray | None):
    """A function for ``mapInArrow``: number of terms of each text, and hash and count of each of its terms.

    With ``places``, only terms that fall on one of them are listed.
    """
    class Hashes(dict):
        def __missing__(self, term: bytes) -> int | None:
            if len(self) >= REMEMBERED:
                self.clear()
            value = xxhash.xxh64_intdigest(term)
            self[term] = value = None if places is not None and not places[value % PLACES] else value - (1 << 63)
            return value

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Hashes()
        for batch in batches:
            totals, ends, hashes, counts = [], [0], [], []
            for text in utf8(batch["text"]):
                found = Counter(terms_of(text))
                totals.append(found.total())
                for term, n in found.items():
                    if (value := known[term]) is not None:
                        hashes.append(value)
                        counts.append(n)
                ends.append(len(hashes))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, kind)) for v, kind in ((hashes, pa.int64()), (counts, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(totals, pa.int64()), *lists], names=["id", "n", "terms", "counts"])

    return count


def _listed(texts: DataFrame, places: np.ndarray | None = None) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_counted(places), f"id {kind}, n long, terms array<long>, counts array<int>")


def _place(term: str) -> Column:
    """Where a term stands in the tables: its unsigned hash modulo their length, a power of two."""
    return F.col(term).bitwiseAND(F.lit(PLACES - 1)).cast("int")


def _owners(frequencies: DataFrame) -> np.ndarray:
    """The owner of each place: the places in use are dealt out evenly, from those of the rarest terms on."""
    # At most one row for each place comes to the driver, whatever the corpus.
    rows = frequencies.groupBy(_place("term").alias("place")).agg(F.sum("df").alias("df")).toPandas()
    owner = np.zeros(PLACES, np.int8)
    for number, part in enumerate(np.array_split(rows.sort_values(["df", "place"])["place"].to_numpy(), OWNERS)):
        owner[part] = number
    return owner


def _postings(listed: DataFrame, owner: np.ndarray, number: int) -> DataFrame:
    """All rows of ``listed``, each with only those terms that belong to owner ``number``."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["terms"].flatten().to_numpy()
            kept = owner[values & (PLACES - 1)] == number
            before = np.concatenate([[0], np.cumsum(kept)])
            ends = pa.array(before[np.concatenate([[0], np.cumsum(pa.compute.list_value_length(batch["terms"]).to_numpy())])], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(batch[c].flatten().to_numpy()[kept])) for c in ("terms", "counts")]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("slice", "text", "id", "m")), *lists], names=["slice", "text", "id", "m", "terms", "counts"])

    columns = listed.select("slice", "text", "id", "m", "terms", "counts")
    return columns.mapInArrow(own, columns.schema)


def _totals(bundles: pa.Table, texts: pa.Table) -> Iterator[np.ndarray]:
    """For each query of ``bundles`` the scores of all ``texts`` so far, those of the present owner's terms added."""
    texts = texts.combine_chunks()
    m = texts["m"].to_numpy()
    place = np.repeat(np.arange(len(m)), pa.compute.list_value_length(texts["terms"]).to_numpy())
    terms, counts = texts["terms"].combine_chunks().flatten().to_numpy(), texts["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
    order = np.argsort(terms, kind="stable")
    place, gain = place[order], (1_000_000_000 * counts // (1000 * counts + 8 * m[place]))[order]
    owned, starts = np.unique(terms[order], return_index=True)
    starts = np.append(starts, len(terms))
    for terms, weights, at, scores in zip(*(bundles[c].to_pylist() for c in ("terms", "weights", "at", "scores"))):
        total = np.zeros(len(m), np.int64)
        total[at] = scores
        for term, weight, number in zip(terms, weights, np.searchsorted(owned, terms).tolist()):
            if number < len(owned) and owned[number] == term:
                listed = slice(starts[number], starts[number + 1])
                total[place[listed]] += weight * gain[listed]
        yield total


def _pass_on(bundles: pa.Table, texts: pa.Table) -> pa.Table:
    """The bundles with what the texts and terms of one owner add."""
    texts = texts.sort_by("text")
    found = [(at, total[at]) for total in _totals(bundles, texts) for at in [np.flatnonzero(total)]]
    ends = pa.array(np.concatenate([[0], np.cumsum([len(at) for at, _ in found])]), pa.int32())
    joined = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)] or [np.zeros(0, np.int64)] * 2
    for name, values, kind in zip(("at", "scores"), joined, (pa.int32(), pa.int64())):
        bundles = bundles.set_column(bundles.schema.get_field_index(name), name, pa.ListArray.from_arrays(ends, pa.array(values, kind)))
    return bundles


def _choose(top: int):
    """A function that adds the last owner's terms and returns the ``top`` best texts of each query."""
    def choose(bundles: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("text")
        rows = []
        for query, total in zip(bundles["query"].to_pylist(), _totals(bundles, texts)):
            at = np.flatnonzero(total)
            if len(at) > top:
                at = at[total[at] >= np.partition(total[at], -top)[-top]]
            found = pa.table({"query": pa.array([query] * len(at), pa.int64()), "id": texts["id"].take(pa.array(at)), "score": total[at]})
            rows.append(found.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, top))
        return pa.concat_tables(rows) if rows else pa.table({"query": pa.array([], pa.int64()), "id": texts["id"].slice(0, 0), "score": pa.array([], pa.int64())})

    return choose


def best_texts(docs: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
               query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """``(query, rank, id, score)``: the ``top`` texts with the highest scores above 0 for each row of ``queries``.

    A term counts for more the fewer texts hold it, and a text gains less from each
    further repeat and from terms that stand in longer texts. All figures are whole
    numbers, so that scores don't depend on the order of additions. Equal scores are
    ranked by id, null last. Null texts and texts without a term match nothing.
    Repeated rows of either table count and are ranked one by one. Other columns
    aren't read. Terms are told apart by 64-bit hashes.
    """
    queries = stored(_listed(queries.select(F.col(query_column).alias("id"), F.col(query_text_column).alias("text"))).where("n > 0")
                     .withColumn("query", F.monotonically_increasing_id()), "queries")
    places = np.zeros(PLACES, bool)
    places[queries.select(F.explode("terms").alias("term")).select(_place("term").alias("place")).distinct().toPandas()["place"].to_numpy(int)] = True
    listed = stored(_listed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), places)
                    .withColumn("text", F.monotonically_increasing_id()), "terms")
    texts, length, rows = listed.agg(F.count_if(F.col("n") > 0), F.sum("n"), F.count_if(F.size("terms") > 0)).first()
    frequencies = stored(listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")), "frequencies")
    owner = _owners(frequencies)

    slices, blocks = -(-rows // SLICE) or 1, -(-queries.count() // BLOCK) or 1
    listed = (listed.where(F.size("terms") > 0).withColumn("slice", F.pmod(F.xxhash64("text"), F.lit(slices)).cast("int"))
              .withColumn("m", F.expr(f"25 + (75L * n * {texts}L) div {length or 1}L")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * texts + 2) / (2 * F.col("df") + 1)))
    weighted = (queries.select("query", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("query", F.col("t.terms").alias("term"), "t.counts")
                .join(frequencies, "term").groupBy("query").agg(F.collect_list(F.struct("term", (weight * F.col("counts")).alias("weight"))).alias("t")))
    bundles = weighted.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), "query",
                              F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
                              F.array().cast("array<int>").alias("at"), F.array().cast("array<long>").alias("scores"))
    schema = "slice int, block int, query long, terms array<long>, weights array<long>, at array<int>, scores array<long>"
    for number in range(OWNERS):
        postings = _postings(listed, owner, number).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        met = bundles.groupBy("slice", "block").cogroup(postings.groupBy("slice", "block"))
        last = number == OWNERS - 1
        bundles = met.applyInArrow(_choose(top) if last else _pass_on, f"query long, id {listed.schema['id'].dataType.simpleString()}, score long" if last else schema)
    ranked = bundles.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))).where(F.col("rank") <= top)
    return ranked.join(queries.select("query", F.col("id").alias("item")), "query").select(F.col("item").alias("query"), "rank", "id", "score")
