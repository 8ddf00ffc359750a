"""Benchmark decontamination that also catches questions with other numbers, names or units.

Words become templates: a number, a capitalised name inside a sentence and a unit after a number are each
replaced by a typed placeholder; other words are lower-cased and lose the marks at their end.  Windows
of five template words are matched by hash between documents and benchmark items.  What stood
in the placeholders must correspond: one value of the item always to one value of the document.  Both are
judged for each occurrence of an item by itself, so a document may hold it several times with other values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import broadcast_if_small, free_name, map_batches, pinned
from kpiscope.llm.words import WordTable, text_slices

WINDOW = 5
# Share of an item's windows that a document must hold, and of its placeholders that must correspond.
LEAST_SHARE = 0.8
# Bits of the filter that tasks use to pass over windows that no item has: always 1 MB.
FILTER_BITS = 1 << 23
UNITS = ("%", "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "meters", "metres", "kilometers", "miles", "feet", "inches", "pounds", "grams",
         "liters", "litres", "dollars", "euros", "cents")

_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[48:58] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True
_IS_STOP = np.zeros(256, bool)
_IS_STOP[[ord(c) for c in ".!?:"]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(xxhash.xxh64_intdigest(f"<{kind}>")) for kind in ("number", "name", "unit"))


class TemplateTable(WordTable):
    """Words of a slice with their template keys; ``slot`` marks those that are placeholders."""

    def __init__(self, column: pa.Array):
        super().__init__(column, fold=True)
        data, start, end = self.data, self.start, self.end
        self.template, self.slot = self.key, np.zeros(len(start), bool)
        if not len(start):
            return
        digits, letters = (np.concatenate(([0], np.cumsum(kind[data], dtype=np.int32))) for kind in (_IS_DIGIT, _IS_LETTER))
        number = (digits[end] > digits[start]) & (letters[end] == letters[start])
        first = data[start]
        second = data[np.minimum(start + 1, len(data) - 1)]
        capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        opens = np.concatenate(([True], _IS_STOP[data[end[:-1] - 1]] | (self.row[1:] != self.row[:-1])))
        after = np.concatenate(([False], number[:-1] & (self.row[1:] == self.row[:-1])))
        unit = after & np.isin(self.key, _unit_keys())
        name = capital & ~opens & ~number
        self.slot = number | name | unit
        self.template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, self.key)))

    def template_windows(self) -> tuple[np.ndarray, np.ndarray]:
        return self.windows(WINDOW, self.template)


_units: list[np.ndarray] = []


def _unit_keys() -> np.ndarray:
    if not _units:
        _units.append(np.zeros(0, np.uint64))
        marks = ("", ".", ",", "?", "!")
        listed = pa.array([" ".join(u + mark for u in UNITS for mark in marks)], pa.large_string())
        _units[0] = WordTable(listed, fold=True).key
    return _units[0]


def _windows(texts: DataFrame, id_name: str, chosen=None) -> DataFrame:
    """``id_name``, ``at``, ``key``, ``values`` (of the placeholders) and ``n`` (windows of the text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if chosen is None else chosen.value
        for batch in batches:
            for top, part in text_slices(batch.column(1)):
                words = TemplateTable(part)
                first, keys = words.template_windows()
                count = np.bincount(words.row[first], minlength=len(part)) if len(first) else np.zeros(len(part), int)
                if wanted is not None:
                    bit = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
                    held = (wanted[bit >> 3] >> (bit & 7)) & 1 == 1
                    first, keys = first[held], keys[held]
                at = first[:, None] + np.arange(WINDOW)
                slots = words.slot[at] if len(first) else np.zeros((0, WINDOW), bool)
                values = words.key[at][slots] if len(first) else np.zeros(0, np.uint64)
                offsets = np.concatenate(([0], np.cumsum(slots.sum(axis=1)))).astype(np.int32)
                row = words.row[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(top + row)), pa.array(first - words.bounds[row]),
                     pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64))),
                     pa.array(count[row].astype(np.int64))], names=[id_name, "at", "key", "values", "n"])

    kind = texts.schema[0].dataType.simpleString()
    return map_batches(texts, run, f"{id_name} {kind}, at long, key long, values array<long>, n long")


def best_occurrence(at: np.ndarray, item_at: np.ndarray, slots: list[tuple[list, list]],
                    size: int) -> tuple[float, float]:
    """Share and agreement of placeholders of the occurrence that fits an item of ``size`` windows best.

    Window ``item_at[i]`` of the item is window ``at[i]`` of the text; ``slots[i]`` has the placeholder values of
    both.  Windows of one occurrence are shifted alike, up to half the item's size for words put in or left out.
    Where an item window fits several places, that in the longest unbroken run counts.
    """
    order = np.lexsort((item_at, at - item_at))
    shift, place = (at - item_at)[order], item_at[order]
    breaks = np.flatnonzero((np.diff(shift) != 0) | (np.diff(place) != 1)) + 1
    lengths = np.diff(np.concatenate(([0], breaks, [len(order)])))
    run = np.repeat(lengths, lengths)
    best = (False, 0.0, 0.0)
    shifts, first = np.unique(shift, return_index=True)
    for middle in shifts[np.argsort(-np.maximum.reduceat(run, first), kind="stable")]:
        low, high = np.searchsorted(shift, (middle - size // 2, middle + size // 2 + 1))
        if high - low < LEAST_SHARE * size:
            continue
        near = low + np.lexsort((np.abs(shift[low:high] - middle), -run[low:high], place[low:high]))
        near = near[np.concatenate(([True], np.diff(place[near]) != 0))]
        share = len(near) / size
        if share < LEAST_SHARE:
            continue
        pairs = {pair for i in order[near] for pair in zip(*slots[i])}
        same = len({theirs for theirs, _ in pairs}) / len(pairs) if pairs else 1.0
        best = max(best, (same >= LEAST_SHARE, share, same))
        if best == (True, 1.0, 1.0):
            break
    return best[1:]


def _best_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = batch.column(3)
        bounds, fields = hits.offsets.to_numpy(), hits.values
        at, item_at = (fields.field(name).to_numpy() for name in ("at", "item_at"))
        theirs, ours = ((c.offsets.to_numpy(), c.values.to_numpy()) for c in map(fields.field, ("item_values", "values")))
        found = np.zeros((len(batch), 2))
        for i, size in enumerate(batch.column(2).to_pylist()):
            low, high = bounds[i:i + 2]
            slots = [tuple(v[b[k]:b[k + 1]].tolist() for b, v in (theirs, ours)) for k in range(low, high)]
            found[i] = best_occurrence(at[low:high], item_at[low:high], slots, size)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                         names=["doc_id", "item_id", "share", "same_slots"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of document and benchmark item that it holds: ``doc_id``, ``item_id``, ``share``, ``same_slots``.

    One occurrence in the document has ``share`` of the item's windows, and ``same_slots`` of its placeholder
    values have one counterpart there; the best occurrence is given.  Items and texts with fewer than five words, null texts and null ids match nothing.  Repeated
    rows with one id count as one document.
    """
    items = pinned(_windows(benchmark.select(F.col(item).alias("item_id"), F.col(item_text)), "item_id"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    held = items.select(F.pmod("key", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct()
    at = held.toPandas()["bit"].to_numpy()
    np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
    chosen = documents.sparkSession.sparkContext.broadcast(bits)
    # Texts that share an id are searched each for itself.
    texts = documents.where(F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key")).alias("place"), F.col(text))
    found = _windows(texts, "place", chosen).select("place", "at", "key", "values")
    theirs = items.where("item_id is not null").select(
        "item_id", F.col("at").alias("item_at"), "key", F.col("values").alias("item_values"), F.col("n").alias("size"))
    pairs = found.join(theirs, "key").groupBy("place", "item_id").agg(
        F.first("size").alias("size"), F.collect_set(F.struct("at", "item_at", "item_values", "values")).alias("hits")).where(
        F.size("hits") >= LEAST_SHARE * F.col("size")).select(F.col("place.id").alias("doc_id"), "item_id", "size", "hits")
    kinds = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))
    best = map_batches(pairs, _best_occurrences, f"{kinds}, share double, same_slots double").where(
        (F.col("share") >= LEAST_SHARE) & (F.col("same_slots") >= LEAST_SHARE))
    return best.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "same_slots")).alias("best")).select(
        "doc_id", "item_id", "best.share", "best.same_slots")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged."""
    leaks = broadcast_if_small(find_leaks(documents, benchmark, key, text).select(
        F.col("doc_id").alias(free_name(documents, "leak_id"))).distinct())
    return documents.join(leaks, documents[key] == leaks[leaks.columns[0]], "left_anti")
