"""Uniform shuffle into shards of exact size, by a communication matrix drawn from the hypergeometric law.

In a uniform shuffle the numbers of rows that go from each source partition to each shard follow the
multivariate hypergeometric law.  So these numbers are drawn first, from the row counts alone.  Then every
partition puts its rows in random order and deals them out by its row of the matrix, and every
shard puts what it got in random order again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.llm.tables import stored

SHARDS = 40
# Rows that one task puts in order; larger shards are ordered in random parts.
ROWS_PER_PART = 50_000
# Largest communication matrix that every task gets; a larger one is joined by a shuffle.
MATRIX_BYTES = 64 << 20
# The random library draws from populations below this size.
LIBRARY_LIMIT = 10 ** 9


def _draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows taken out of ``good + bad`` are good."""
    if good + bad < LIBRARY_LIMIT:
        return int(rng.hypergeometric(good, bad, sample))
    lowest, highest = max(0, sample - bad), min(good, sample)
    total = good + bad
    mean = sample * good / total
    width = 12 * math.sqrt(max(1.0, mean * (bad / total) * (1 - sample / total))) + 12
    k = np.arange(max(lowest, math.floor(mean - width)), min(highest, math.ceil(mean + width)) + 1, dtype=float)
    steps = np.log(good - k[:-1]) + np.log(sample - k[:-1]) - np.log(k[1:]) - np.log(bad - sample + k[1:])
    weight = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; sums over partitions are exactly ``shards``.

    Partitions are halved again and again, so few draws are from large populations.
    """
    rng = np.random.default_rng(seed)
    before = np.concatenate(([0], np.cumsum(rows, dtype=np.int64)))
    matrix: list[list[int]] = [[] for _ in rows]
    todo = [(0, len(rows), list(shards))] if rows else []
    while todo:
        low, high, room = todo.pop()
        if high - low == 1:
            matrix[low] = room
            continue
        middle = (low + high) // 2
        sample, rest, left = int(before[middle] - before[low]), sum(room), []
        for size in room:
            taken = _draw(rng, size, rest - size, sample) if sample and size else 0
            left.append(taken)
            sample, rest = sample - taken, rest - size
        todo += [(low, middle, left), (middle, high, [a - b for a, b in zip(room, left)])]
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 7, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Whole rows are stored once and exchanged once.  Shard sizes differ by one at most.  Every row is dealt for itself,
    whatever it holds, so nulls, ties, very long texts and repeated rows need no care.  Existing columns of those two
    names are replaced.
    """
    spark = rows.sparkSession
    plain = rows.drop("shard", "slot")
    packed = stored(plain.select(F.struct(*(F.col(f"`{c}`") for c in plain.columns)).alias("row"))).select(
        "row", F.spark_partition_id().alias("source"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"))
    counts = sorted((r["source"], r["count"]) for r in packed.groupBy("source").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    dealt = communication_matrix([n for _, n in counts], sizes, seed)
    ends = [(source, np.cumsum(row).tolist()) for (source, _), row in zip(counts, dealt)]
    matrix = spark.createDataFrame(ends, "source int, ends array<long>")
    if len(ends) * shards * 8 <= MATRIX_BYTES:
        matrix = F.broadcast(matrix)
    # After a sort inside each partition, the low 33 bits of this id are the row's place in it.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    parts = max(1, math.ceil(total / shards / rows_per_part))
    sent = packed.sortWithinPartitions("first").withColumn("nth", place).join(matrix, "source").select(
        "row", "second", "source", "nth", F.size(F.filter("ends", lambda end: end < F.col("nth"))).alias("shard"),
        F.floor(F.col("second") * parts).cast("int").alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sent.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")) if parts > 1 else None
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("second", "source", "nth"))
    placed = sent.withColumn("slot", within - 1)
    if offsets is not None:
        placed = placed.join(offsets, ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("offset"))
    return placed.select("row.*", "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """The place of every document: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    Whole documents go to their shards, and size and checksum are those of the texts that arrive there.
    ``size`` is the text's UTF-8 bytes (null: none) plus 16.  The law is ``rows``: shards differ by one
    row at most.  ``grown_shard`` is null, since a new shuffle would place all rows anew.
    """
    said = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), shards).select(
        "doc_id", (F.octet_length(said) + 16).cast("long").alias("size"), F.crc32(F.encode(said, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
