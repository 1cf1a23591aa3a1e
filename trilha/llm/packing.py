"""Documents packed into as few training sequences as possible.

Pieces are dealt to partitions, and each is packed by best-fit decreasing. Dual-feasible
functions give a lower bound on the sequences that a partition's pieces need; a partition
that meets it is certified and keeps its sequences. The others give up the pieces of their
loosely filled sequences, and every partition gives up its loosest sequence; these pieces
are mixed and packed anew, until they fit one partition or the bound is met everywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.storage import stored
from trilha.llm.tokenizing import word_encoder

#: Pieces packed together in one task: some 10 MB.
PIECES_PER_TASK = 100_000
#: Rounds of exchange; the last one keeps all its sequences.
ROUNDS = 5


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that ``lengths`` need at least.

    A function f is dual feasible if lengths that fit a sequence have values that
    add up to at most one; the values of all lengths then add up to a lower bound.
    Two families are tried: those that drop lengths under a threshold and round up
    what leaves less than it, and those that round to multiples of ``1 / k``.
    """
    often = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(often @ size) // capacity)
    for least in range(1, capacity // 2 + 1):
        value = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, -(-int(often @ value) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int(often @ value) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, and the room left in each sequence, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []  # bit r of rooms: some sequence has room for exactly r
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        sequence[item], offset[item] = chosen, capacity - room
        left[chosen] = room - size
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return sequence, offset, np.array(left, np.int64)


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """The rows of ``pieces(piece, length)`` with ``sequence_id`` and ``offset``.

    ``length`` must be 1 to ``capacity``. Repeated rows are packed one by one, and
    a table without rows gives none. Sequence ids are unique, not consecutive.
    """
    kind = pieces.schema["piece"].dataType.simpleString()
    columns = f"piece {kind}, length long, sequence_id long, offset long"
    whole = pieces.where(F.col("length") == capacity).select(
        "piece", "length", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_pieces, done = pieces.where(F.col("length") < capacity).select("piece", "length"), [whole]
    for number in range(ROUNDS):
        tasks = max(1, -(-open_pieces.count() // pieces_per_task))
        last = tasks == 1 or number == ROUNDS - 1

        def packed(batches: Iterator[pa.RecordBatch], number: int = number, last: bool = last) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            given = list(batches)
            table = pa.Table.from_batches(given) if given else None
            if table is None or not table.num_rows:
                return
            lengths = table["length"].to_numpy()
            sequence, offset, left = best_fit(lengths, capacity)
            freed = np.zeros(len(left), bool)
            if not last:
                freed[left.argmax()] = True
                if len(left) > lower_bound(lengths, capacity):
                    freed |= left > capacity // 100
            task = TaskContext.get().partitionId()
            ids = ((number << 54) | (task << 30)) + 2 * sequence
            yield from (table.append_column("sequence_id", pa.array(ids, mask=freed[sequence]))
                        .append_column("offset", pa.array(offset)).to_batches())

        result = stored(open_pieces.repartition(tasks).mapInArrow(packed, columns), "packed")
        done.append(result.where("sequence_id is not null"))
        if last:
            break
        open_pieces = result.where("sequence_id is null").select("piece", "length")
    packed_pieces = done[0]
    for part in done[1:]:
        packed_pieces = packed_pieces.unionByName(part)
    return packed_pieces


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``piece(doc_id, piece, start, ids_crc32)`` and ``length`` for the token ids of every text and ``end_id``.

    Only documents of more than ``capacity`` ids are cut, so that all their pieces
    but the first are full. A null text is an empty one; its piece holds the end id.
    """
    encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_column].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows: list[tuple[int, int, int, int, int]] = []
                for row, ids in enumerate(encoder().encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end
                    count = len(ids) // 4
                    cuts = [0, *range(count % capacity or min(count, capacity), count + 1, capacity)]
                    rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                which, *numbers = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(which)), *map(pa.array, numbers)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    cut = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long")
    return cut.select(F.struct("doc_id", F.col("piece").cast("int").alias("piece"), "start", "ids_crc32").alias("piece"), "length")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row for each piece of each document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Repeated rows and null ids are packed like all others; other columns aren't read.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, end_id, capacity, id_column, text_column), "pieces")
    return pack(pieces, capacity).select("piece.doc_id", "piece.piece", "piece.start", "length", "piece.ids_crc32", "sequence_id", "offset")
