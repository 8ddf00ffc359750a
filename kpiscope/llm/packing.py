"""Best-fit decreasing packing of tokenised documents into sequences, exact over the whole corpus.

Pieces of one length are interchangeable, and so are open sequences with the same room left.  So the
driver packs *counts of pieces per length*, longest first, each into the tightest open sequences, which a
segment tree over the remaining capacities finds in logarithmic time.  This takes the same few
thousand steps for any number of documents.  The result is a short list of moves ("the next m
pieces of length L go to these sequences at this offset"); every piece finds its own move by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.llm.tables import broadcast_if_small, map_batches, pinned
from kpiscope.llm.tokens import id_cache, packed, read_tokenizer
from kpiscope.llm.words import text_slices

CAPACITY = 2048
END_ID = 0


class RoomTree:
    """Which remaining capacities have open sequences, as a segment tree of flags."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        i = room + self.leaves
        self.open[i] = is_open
        while i > 1:
            i //= 2
            self.open[i] = self.open[2 * i] or self.open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that is open."""
        i = length + self.leaves
        if self.open[i]:
            return length
        while i > 1:
            if i % 2 == 0 and self.open[i + 1]:
                i += 1
                while i < self.leaves:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.leaves
            i //= 2
        return None


def plan_moves(pieces: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing over ``{length: number of pieces}``.

    Returns rows (length, first rank, sequence, offset, per sequence): pieces from that rank on fill
    consecutive sequences from ``sequence`` on, ``per sequence`` of them in each, starting at ``offset``.
    """
    tree = RoomTree(capacity)
    rooms: dict[int, list[tuple[int, int]]] = {}
    moves, sequences = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            rooms.setdefault(room, []).append((first, count))
            tree.mark(room, True)

    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                moves.append((length, rank, sequences, 0, each))
                leave(capacity - each * length, sequences, full)
                leave(capacity - rest * length, sequences + full, int(rest > 0))
                sequences += full + (rest > 0)
                break
            first, count = rooms[room].pop()
            taken = min(count, left)
            moves.append((length, rank, first, capacity - room, 1))
            if count > taken:
                rooms[room].append((first + taken, count - taken))
            if not rooms[room]:
                tree.mark(room, False)
            leave(room - length, first, taken)
            rank, left = rank + taken, left - taken
    return np.array(moves, np.int64).reshape(-1, 5)


def _pieces(documents: DataFrame, tokenizer: str | None, capacity: int) -> DataFrame:
    """Every document's pieces with their task and their rank among that task's pieces of equal length."""
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = packed([END_ID])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = id_cache(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for top, texts in text_slices(batch.column(1)):
                rows, pieces, starts, lengths, ranks, parts = [], [], [], [], [], []
                for row, text in enumerate(texts, top):
                    ids = b"".join((*words.of(text.as_py()), end))
                    parts.append(ids)
                    for piece, at in enumerate(range(0, len(ids) // 4, capacity)):
                        length = min(capacity, len(ids) // 4 - at)
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(at)
                        lengths.append(length)
                        ranks.append(seen[length])
                        seen[length] += 1
                bounds = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                ids = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(parts), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in (starts, lengths)), ids,
                     *(pa.array(c, pa.int64()) for c in ([task] * len(rows), ranks))],
                    names=["doc_id", "piece", "start", "length", "ids", "task", "rank"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents, run, f"doc_id {kind}, piece int, start long, length long, ids array<int>, task long, rank long")


def pack_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` are the piece's token ids; a sequence is those of its pieces in the order of ``offset``.
    Each document is its token ids and the id 0; only longer ones are cut, into pieces of ``capacity``.
    A null or empty text is the id 0 alone.  Repeated rows are packed each.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    pieces = pinned(_pieces(source, tokenizer, capacity))
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(plan_moves(totals, capacity))
    ranked = pieces.join(broadcast_if_small(before), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = shared.value
        starts = moves[:, 0] * (1 << 48) + moves[:, 1]
        order = np.argsort(starts)
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            move = moves[order[np.searchsorted(starts[order], length * (1 << 48) + rank, side="right") - 1]]
            nth = rank - move[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")),
                 pa.array(move[:, 2] + nth // move[:, 4]), pa.array(move[:, 3] + nth % move[:, 4] * length)],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return map_batches(
        ranked.select("doc_id", "piece", "start", "length", "ids", "rank"), place,
        f"doc_id {kind}, piece int, start long, length long, ids array<int>, sequence_id long, offset long")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the CRC32 of the ids as little-endian 32-bit integers, in place of ``ids``."""
    at = pieces.columns.index("ids")
    names = [*pieces.columns[:at], "ids_crc32", *pieces.columns[at + 1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, ids = batch.column(at).offsets.to_numpy(), batch.column(at).values.to_numpy().astype("<i4", copy=False)
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([sums if i == at else c for i, c in enumerate(batch.columns)], names=names)

    return map_batches(pieces, run, ", ".join(
        f"{name} {'long' if i == at else field.dataType.simpleString()}"
        for i, (name, field) in enumerate(zip(names, pieces.schema))))
