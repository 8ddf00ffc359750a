"""Hard negatives for contrastive training: rows that score close to a positive but carry another label.

Two exact searches per anchor, both by inner product: its best rows of the same label, and for each of these the
best rows of other labels whose score lies in a band below the positive's.  The rows never move.  Anchors go to
them in blocks of bounded size, and every task keeps its own best rows, from which the overall ones are taken.

Inside a task, rows are put into buckets of similar length.  A score of at least t needs an angle of at most
arccos(t / lengths) to the anchor, which bounds every coordinate of the row.  So for the anchor's largest
coordinates, the feasible ranges are looked up in the bucket's sorted coordinate lists.  Where they are narrow,
only rows within all of them are scored; where they are wide, a list would not pay, and the bucket is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.llm.tables import pinned

# Bytes of anchor vectors sent to all tasks at a time, and anchors scored at a time.
BLOCK_BYTES = 16 << 20
TILE_ANCHORS = 256
# Rows of one length bucket, coordinates looked up, and the share of a bucket up to which a list is followed.
BUCKET_ROWS = 2048
FOCUS = 3
LIST_SHARE = 0.25
_ROUNDING = 1e-9


def vector_matrix(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors ``floor(scale * x)`` as rows of ``dims`` columns, and which rows are usable.

    Null vectors and those with a null or non-finite component are not.  Shorter vectors end in zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    row = np.repeat(np.arange(len(column)), sizes)
    usable[row[~np.isfinite(values)]] = False
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = (place < dims) & usable[row]
    matrix = np.zeros((len(column), dims))
    matrix[row[fits], place[fits]] = np.floor(scale * values[fits])
    return matrix, usable


class Bucket:
    """Rows of similar length: vectors, unit vectors, and every coordinate's values in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.unit = vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)
        self.shortest = lengths.min()

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Rows that can score ``least`` with an anchor; None for all of them."""
        if least == -np.inf:
            return None
        reach = length * (self.longest if least > 0 else self.shortest)
        if reach == 0:
            return None if least <= 0 else np.zeros(0, np.int64)
        cosine = least / reach
        if cosine > 1 + _ROUNDING:
            return np.zeros(0, np.int64)
        widest = np.arccos(np.clip(cosine, -1, 1)) + _ROUNDING
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        angle = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, angle + widest)) - _ROUNDING
        high = np.cos(np.maximum(0.0, angle - widest)) + _ROUNDING
        ends = [(np.searchsorted(self.sorted[:, f], a, "left"), np.searchsorted(self.sorted[:, f], b, "right"))
                for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        first, last = ends[best]
        if last - first > LIST_SHARE * len(self.ids):
            return None
        rows = self.order[first:last, focus[best]]
        inside = (self.unit[rows][:, focus] >= low) & (self.unit[rows][:, focus] <= high)
        return rows[inside.all(axis=1)]


def length_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[Bucket]:
    """The rows in buckets, longest first."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), BUCKET_ROWS):
        rows = order[at:at + BUCKET_ROWS]
        yield Bucket(ids[rows], labels[rows], vectors[rows], lengths[rows])


class BestRows:
    """The ``k`` best rows found so far for every anchor and score band: higher scores first, then smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, k), -np.inf)
        self.ids = np.zeros((*low.shape, k), np.int64)

    def least(self) -> np.ndarray:
        """Per anchor and band, the score that a row needs to matter."""
        return np.maximum(self.low, self.scores[:, :, -1])

    def add(self, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        least, k = self.least(), self.scores.shape[2]
        for band in range(self.low.shape[1]):
            hit = (scores >= least[anchor, band]) & (scores <= self.high[anchor, band])
            touched = np.unique(anchor[hit])
            if not len(touched):
                continue
            who = np.concatenate((np.repeat(touched, k), anchor[hit]))
            score = np.concatenate((self.scores[touched, band].ravel(), scores[hit]))
            row = np.concatenate((self.ids[touched, band].ravel(), ids[hit]))
            order = np.lexsort((row, -score, who))
            who, score, row = who[order], score[order], row[order]
            again = (who[1:] == who[:-1]) & (score[1:] == score[:-1]) & (row[1:] == row[:-1]) & (score[1:] > -np.inf)
            new = np.concatenate(([True], ~again))
            who, score, row = who[new], score[new], row[new]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            kept = rank < k
            self.scores[touched, band] = -np.inf
            self.scores[who[kept], band, rank[kept]] = score[kept]
            self.ids[who[kept], band, rank[kept]] = row[kept]


def search_bucket(bucket: Bucket, anchors: dict[str, np.ndarray], best: BestRows, same_label: bool) -> None:
    """Score the bucket's rows with all anchors and keep the best."""
    for top in range(0, len(anchors["ids"]), TILE_ANCHORS):
        tile = slice(top, top + TILE_ANCHORS)
        least = best.least()[tile].min(axis=1)
        some = [bucket.candidates(*args) for args in zip(anchors["unit"][tile], anchors["lengths"][tile], least)]
        whole = np.array([i for i, rows in enumerate(some) if rows is None], np.int64)
        found = [(np.full(len(rows), i), rows, bucket.vectors[rows] @ anchors["vectors"][top + i])
                 for i, rows in enumerate(some) if rows is not None and len(rows)]
        if len(whole):
            scores = anchors["vectors"][top + whole] @ bucket.vectors.T
            who, rows = np.nonzero(scores >= least[whole][:, None])
            found.append((whole[who], rows, scores[who, rows]))
        if not found:
            continue
        who, rows, scores = (np.concatenate(part) for part in zip(*found))
        who = who + top
        fits = ((bucket.labels[rows] == anchors["labels"][who]) == same_label) & (bucket.ids[rows] != anchors["ids"][who])
        best.add(who[fits], scores[fits], bucket.ids[rows[fits]])


def _search(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int,
            same_label: bool, scale: float) -> DataFrame:
    """``anchor_id``, ``row_id`` and ``score`` of the best rows of every task, for every anchor and band."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        best = BestRows(low, high, k)
        for batch in batches:
            matrix, usable = vector_matrix(batch.column(2), anchors["vectors"].shape[1], scale)
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[usable] for i in (0, 1))
            for bucket in length_buckets(ids, labels, matrix[usable]):
                search_bucket(bucket, anchors, best, same_label)
        who, band, place = np.nonzero(best.scores > -np.inf)
        found = np.stack((anchors["ids"][who], best.ids[who, band, place], best.scores[who, band, place].astype(np.int64)))
        found = found[:, np.lexsort(found)]
        found = found[:, np.concatenate(([True], (found[:, 1:] != found[:, :-1]).any(axis=0)))[:found.shape[1]]]
        for at in range(0, found.shape[1], 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c[at:at + (1 << 16)]) for c in found],
                                             names=["anchor_id", "row_id", "score"])

    return rows.mapInArrow(run, "anchor_id long, row_id long, score long").repartition("anchor_id").distinct()


def _block(anchors: DataFrame, dims: int, scale: float) -> dict[str, np.ndarray]:
    table = anchors.toArrow()
    matrix, usable = vector_matrix(table.column(2).combine_chunks(), dims, scale)
    ids, labels = (table.column(i).to_numpy()[usable] for i in (0, 1))
    ids, first = np.unique(ids, return_index=True)
    vectors = matrix[usable][first]
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return {"ids": ids, "labels": labels[first], "vectors": vectors, "lengths": lengths,
            "unit": vectors / np.where(lengths > 0, lengths, 1.0)[:, None]}


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """One row per anchor, positive and negative, with both scores and the negative's ``rank`` from 1.

    Positives are an anchor's best other rows of its label.  Negatives are the best rows of other labels that
    score from ``band[0]`` to ``band[1]`` per cent of the positive.  Scores are inner products of the vectors
    times ``scale``, rounded down; ties go to the smaller key.

    Rows with a null key or label, a null vector or a component that is null or not finite take no part.
    Missing components at the end of a shorter vector count as 0, so an empty vector scores 0.  Repeated rows
    count once.  Scores are exact up to 2^53.  Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"),
        is_anchor.alias("is_anchor"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    size = anchors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("dims")).first()
    dims = max(1, size["dims"] or 1)
    blocks = -(-size["rows"] * dims * 8 // BLOCK_BYTES)
    result = None
    for i in range(max(1, blocks)):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == i)
        found = _mine_block(rows, _block(part, dims, scale), positives, negatives, band, scale)
        result = found if result is None else result.unionByName(found)
    return result


def _mine_block(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int, band: tuple[int, int],
                scale: float) -> DataFrame:
    any_score = np.full((len(anchors["ids"]), 1), np.inf)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    near = pinned(_search(rows, anchors, -any_score, any_score, positives, True, scale)
                  .withColumn("nth", F.row_number().over(best_first)).where(F.col("nth") <= positives)
                  .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"), "nth"))
    # A positive for every anchor and place: at most ``positives`` rows for each anchor of the block.
    known = near.toPandas()
    low, high = np.full((2, len(anchors["ids"]), positives), np.inf)
    at = np.searchsorted(anchors["ids"], known["anchor_id"]), known["nth"] - 1
    score = known["positive_score"].to_numpy(np.int64)
    low[at], high[at] = -(-score * band[0] // 100), score * band[1] // 100
    found = _search(rows, anchors, low, high, negatives, False, scale)
    fits = (F.col("score") * 100 >= F.col("positive_score") * band[0]) & (F.col("score") * 100 <= F.col("positive_score") * band[1])
    by_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return pinned(found.join(F.broadcast(near), "anchor_id").where(fits)
                  .withColumn("rank", F.row_number().over(by_positive)).where(F.col("rank") <= negatives)
                  .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                          F.col("score").alias("negative_score")))
