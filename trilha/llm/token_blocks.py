"""Token ids in compressed blocks (patched frame of reference).

A segment holds the ids of whole documents in blocks of ``BLOCK`` ids. Each block
stores its least id, the width that fits a given percentile of the differences to it,
the low bits of all differences packed at that width, and the few larger ones as a list
of exceptions. An index of block starts leads to any block without reading the others.
Segments are binary values of a Parquet table, so that Spark commits them as it does
any table, in any store.

Layout, little-endian: ids and blocks (u32 each), block starts (u32 each, one more than
blocks); per block: least id (u32), width (u8), exceptions (u16), packed bits, exception
places (u16 each), exception ids (u32 each).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trilha.llm.texts import slices
from trilha.llm.tokenizing import word_encoder

BLOCK = 1024
HEAD = 7
#: A segment is closed after the document that brings it to so many ids.
SEGMENT = 1 << 18
#: Bytes of text encoded at a time, so that words that they share are looked up once.
PIECE_BYTES = 1 << 20


def _bit_places(width: int) -> list[tuple[int, int, int]]:
    """For each of 64 values of ``width`` bits in a row: its number, the 64-bit word in which it starts, and the bits before it there."""
    return [(i, *divmod(i * width, 64)) for i in range(64)]


def squeeze(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values, each a multiple of 64, as rows of bytes with the low ``width`` bits of each value, lowest bit first."""
    values = values.astype("<u8").reshape(len(values), -1, 64) & np.uint64((1 << width) - 1)
    words = np.zeros((*values.shape[:2], width + 1), "<u8")
    for i, word, shift in _bit_places(width):
        words[:, :, word] |= values[:, :, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= values[:, :, i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words[:, :, :width]).reshape(len(values), -1).view(np.uint8)


def stretch(rows: np.ndarray, width: int) -> np.ndarray:
    """The values that ``squeeze`` made into ``rows``."""
    if not width:
        return np.zeros((len(rows), BLOCK), "<u4")
    words = np.ascontiguousarray(rows).view("<u8").reshape(len(rows), -1, width)
    values = np.empty((*words.shape[:2], 64), "<u8")
    for i, word, shift in _bit_places(width):
        values[:, :, i] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, :, i] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (values & np.uint64((1 << width) - 1)).astype("<u4").reshape(len(rows), -1)


def pack(ids: np.ndarray, percentile: float = 95) -> bytes:
    """One segment."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    if not count:
        return np.array([0, 0, 0], "<u4").tobytes()
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - count)]).astype(np.uint32).reshape(blocks, BLOCK)
    least = padded.min(axis=1)
    over = padded - least[:, None]
    place = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = np.ceil(np.log2(np.partition(over, place, axis=1)[:, place].astype(np.float64) + 1)).astype(np.int64)
    packed: list[bytes] = [b""] * blocks
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        rows = squeeze(over[chosen], width)
        exceptions = over[chosen] >> np.uint32(width) if width < 32 else np.zeros((len(chosen), BLOCK), np.uint32)
        for block, row, extra in zip(chosen.tolist(), rows, exceptions):
            at = np.flatnonzero(extra)
            packed[block] = b"".join((least[block].astype("<u4").tobytes(), bytes([width]), np.uint16(len(at)).astype("<u2").tobytes(),
                                      row.tobytes(), at.astype("<u2").tobytes(), padded[block][at].astype("<u4").tobytes()))
    starts = np.cumsum([12 + 4 * blocks, *map(len, packed)])
    return np.array([count, blocks, *starts], "<u4").tobytes() + b"".join(packed)


def unpack_blocks(segment: bytes, blocks: list[int]) -> np.ndarray:
    """The ids of some blocks, found through the index, one after the other; the last block of a segment may be shorter."""
    count, total = np.frombuffer(segment, "<u4", 2).tolist()
    starts = np.frombuffer(segment, "<u4", total + 1, 8)[blocks].tolist()
    widths = np.array([segment[at + 4] for at in starts], np.int64)
    ids = np.empty((len(blocks), BLOCK), "<u4")
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        rows = b"".join([segment[starts[i] + HEAD:starts[i] + HEAD + BLOCK * width // 8] for i in chosen.tolist()])
        ids[chosen] = stretch(np.frombuffer(rows, np.uint8).reshape(len(chosen), -1), width)
    for row, at, width in zip(ids, starts, widths.tolist()):
        row += np.frombuffer(segment, "<u4", 1, at)[0]
        exceptions, at = int.from_bytes(segment[at + 5:at + 7], "little"), at + HEAD + BLOCK * width // 8
        if exceptions:
            row[np.frombuffer(segment, "<u2", exceptions, at)] = np.frombuffer(segment, "<u4", exceptions, at + 2 * exceptions)
    ids = ids.ravel()
    return ids[:len(ids) - (total * BLOCK - count if blocks and blocks[-1] == total - 1 else 0)]


def unpack_block(segment: bytes, block: int) -> np.ndarray:
    """The ids of one block."""
    return unpack_blocks(segment, [block])


def unpack(segment: bytes) -> np.ndarray:
    """All ids of a segment."""
    return unpack_blocks(segment, list(range(int(np.frombuffer(segment, "<u4", 1, 4)[0]))))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Writes the ids of every text, each followed by ``end_id``, in ascending order of the document id.

    Documents are range-partitioned by id. Each partition becomes one shard, a file
    whose rows are segments with the ids and lengths of their documents. A null text
    is an empty one, null ids come first, repeated rows are written as often as they
    occur, and an empty table gives an empty folder of segments. Other columns aren't
    read.
    """
    encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, size, before, number = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "segment": number, "ids_before": before, "doc_ids": names, "lengths": [len(p) // 4 for p in parts],
                "tokens": pack(np.frombuffer(b"".join(parts), "<u4"))}], schema=schema)

        for batch in batches:
            for piece in slices(batch, "text", PIECE_BYTES):
                for name, ids in zip(piece["id"].to_pylist(), encoder().encode([t or "" for t in piece["text"].to_pylist()])):
                    names.append(name)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= SEGMENT:
                        yield close()
                        names, parts, size, before, number = [], [], 0, before + size, number + 1
        if names:
            yield close()

    schema = pa.schema([("segment", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary())])
    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    (ordered.mapInArrow(segments, "segment int, ids_before long, doc_ids array<long>, lengths array<long>, tokens binary")
     .select(F.spark_partition_id().alias("shard"), "*").write.option("compression", "none").parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from the decoded ids.

    ``start`` counts the ids of all documents before it.
    """
    table = spark.read.schema("shard int, segment int, ids_before long, doc_ids array<long>, lengths array<long>, tokens binary").parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, names, lengths, tokens = (batch[c][row].as_py() for c in ("shard", "ids_before", "doc_ids", "lengths", "tokens"))
                ids, ends = unpack(tokens).tobytes(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(names), pa.int32()), pa.array(names, pa.int64()), pa.array(before + ends - lengths),
                                                  pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                                                 names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = table.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids")).select(
        "shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    read = table.mapInArrow(documents, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
