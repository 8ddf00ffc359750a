"""Masked pseudo-likelihood: how well a small network predicts each word of a document from both sides.

Every distinct word of the corpus is counted.  For a hidden word the network sees two words on either side
and tells how much likelier each word is there than anywhere in the corpus; this factor times the word's share
of the corpus is its probability.  The network learns the factor by telling the word that stands in a place
from words that stand elsewhere (noise-contrastive estimation), so it never has to go through all words.
The price is that the probabilities of all words add up to one only roughly.

A word's vector is the sum of two rows of a table, both chosen by its key.  So words have vectors of
their own, while the network is equally small for any number of words.  Every task trains on all words of
its documents from common weights, and the weights are averaged by words after each round.  A document's score
is the sum of the logarithms of its words' probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.words import WordTable, text_slices

TABLE_ROWS = 1 << 15
SIDES = (-2, -1, 1, 2)
REACH = max(SIDES)
HIDDEN = 16
BATCH_WORDS = 8192
# A batch is made of stretches from all over a slice, so that words from elsewhere come from many texts.
STRETCH = 512
# Words from elsewhere that each word is told from.
OTHERS = 4
RATE = 0.2
# A table row that few words of a batch use moves by less than its mean slope.
STEADY = 10
ROUNDS = 2
# Distinct words that a task gathers before it hands on their counts.
COUNTED_WORDS = 1 << 20
# Shapes of the weights: vectors of seen words, their way into the hidden layer, vectors of predicted words.
_SHAPES = ((TABLE_ROWS, HIDDEN), (len(SIDES) * HIDDEN, HIDDEN), (TABLE_ROWS, HIDDEN))
_CUTS = np.cumsum([int(np.prod(s)) for s in _SHAPES])
# Parts in which tasks hand over their weights, so that averaging is shared out as well.
PARTS = 256


def unpack(flat: np.ndarray) -> list[np.ndarray]:
    return [part.reshape(shape) for part, shape in zip(np.split(flat, _CUTS[:-1]), _SHAPES)]


def first_weights(seed: int = 5) -> np.ndarray:
    flat = np.zeros(_CUTS[-1], np.float32)
    flat[:_CUTS[1]] = np.random.default_rng(seed).normal(0, 0.35, _CUTS[1])
    return flat


def table_rows(keys: np.ndarray) -> np.ndarray:
    """Both table rows of every word."""
    return np.stack([keys % np.uint64(TABLE_ROWS), (keys >> np.uint64(32)) % np.uint64(TABLE_ROWS)]).astype(np.int64)


def _vectors(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return table[rows[0]] + table[rows[1]]


def _neighbours(row: np.ndarray) -> Iterator[tuple[slice, slice, slice, np.ndarray]]:
    """Per side: its columns, the words that may have a neighbour there, those neighbours, and whether they share a text."""
    for i, side in enumerate(SIDES):
        if len(row) > abs(side):
            here, there = (slice(None, -side), slice(side, None)) if side > 0 else (slice(-side, None), slice(None, side))
            yield slice(i * HIDDEN, (i + 1) * HIDDEN), here, there, (row[here] == row[there])[:, None]


def forward(weights: list[np.ndarray], rows: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each word's neighbours show, the hidden layer, and the vector of the word itself.

    The product of the last two is the logarithm of how much likelier the word is here than anywhere.
    """
    seen, inward, predicted = weights
    vectors, around = _vectors(seen, rows), np.zeros((len(row), len(SIDES) * HIDDEN), np.float32)
    for columns, here, there, same in _neighbours(row):
        around[here, columns] = vectors[there] * same
    return around, np.tanh(around @ inward), _vectors(predicted, rows)


def _likelier(hidden: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", hidden, vectors)


def _move(table: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Step both rows of every word against its slope."""
    total, at = np.zeros(table.size, np.float32), np.arange(HIDDEN)
    for part in rows:
        np.add.at(total, (part[:, None] * HIDDEN + at).ravel(), slopes.ravel())
    uses = np.bincount(rows.ravel(), minlength=len(table))
    table -= total.reshape(table.shape) * (RATE / (uses + STEADY)).astype(np.float32)[:, None]


def train(flat: np.ndarray, keys: np.ndarray, row: np.ndarray, random: np.random.Generator) -> None:
    """One pass of gradient steps over the words, in place."""
    seen, inward, predicted = weights = unpack(flat)
    stretch = np.arange(len(keys)) // STRETCH
    batches = -(-len(keys) // BATCH_WORDS)
    for batch in range(batches):
        chosen = np.flatnonzero(stretch % batches == batch)
        # Words of different stretches are no neighbours.
        rows, text = table_rows(keys[chosen]), row[chosen] * len(keys) + stretch[chosen]
        around, hidden, vectors = forward(weights, rows, text)
        error = -1 / (1 + np.exp(_likelier(hidden, vectors) - np.log(np.float32(OTHERS))))
        back, slopes = error[:, None] * vectors, error[:, None] * hidden
        for shift in random.integers(0, len(text), OTHERS):
            others = np.roll(vectors, shift, axis=0)
            error = 1 / (1 + np.exp(np.log(np.float32(OTHERS)) - _likelier(hidden, others)))
            back += error[:, None] * others
            slopes += np.roll(error[:, None] * hidden, -shift, axis=0)
        back *= 1 - hidden * hidden
        outward, shown = back @ inward.T, np.zeros_like(hidden)
        for columns, here, there, same in _neighbours(text):
            shown[there] += outward[here, columns] * same
        inward -= around.T @ back * np.float32(RATE / (len(text) + STEADY))
        _move(seen, rows, shown)
        _move(predicted, rows, slopes)


def word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and counts of all words that occur at least twice in the only column of ``texts``.

    Every other word occurs once, so no count is lost, and what is gathered is the smaller part of the words.
    """

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in held]))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                held.append(np.unique(WordTable(part, fold=True).key, return_counts=True))
                size += len(held[-1][0])
                if size > COUNTED_WORDS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    found = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order]


def _mean_weights(group: pa.Table) -> pa.Table:
    """One part of the weights, averaged over all tasks by their words."""
    words = group["words"].to_numpy()
    weights = group["weights"].combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    return pa.table({"part": group["part"][:1], "weights": [np.average(weights, 0, words).astype(np.float32)],
                     "words": [words.sum()]})


def fit(texts: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, int]:
    """Network weights after ``rounds`` passes of all tasks over all texts, and the number of words."""
    flat, total = first_weights(), 0
    for _ in range(rounds):
        start = texts.sparkSession.sparkContext.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch], start: Broadcast = start) -> Iterator[pa.RecordBatch]:
            own, seen, random = start.value.copy(), 0, np.random.default_rng(5)
            for batch in batches:
                for _, part in text_slices(batch.column(0)):
                    words = WordTable(part, fold=True)
                    train(own, words.key, words.row, random)
                    seen += len(words.row)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(PARTS)), pa.array(np.array_split(own, PARTS)), pa.array(np.full(PARTS, seen))],
                    names=["part", "weights", "words"])

        kind = "part long, weights array<float>, words long"
        means = texts.mapInArrow(run, kind).groupBy("part").applyInArrow(_mean_weights, kind).toArrow().sort_by("part")
        if len(means):
            flat, total = means["weights"].combine_chunks().flatten().to_numpy(), means["words"][0].as_py()
    return flat, total


def log_shares(keys: np.ndarray, known: np.ndarray, often: np.ndarray, total: int) -> np.ndarray:
    """Logarithm of each word's share of the corpus; a word that is not ``known`` occurs once."""
    distinct, place = np.unique(keys, return_inverse=True)
    n = np.ones(len(distinct))
    if len(known):
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        n = np.where(known[at] == distinct, often[at], 1)
    return np.log(n / max(total, 1))[place]


def score_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    Null and empty texts have no words, the sum 0 and no mean.  Repeated rows are trained on and scored each.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    context = documents.sparkSession.sparkContext
    counts = context.broadcast(word_counts(source.select("text")))
    network = context.broadcast(fit(source.select("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (flat, total), (known, often) = network.value, counts.value
        weights = unpack(flat)
        for batch in batches:
            numbers, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, part in text_slices(batch.column(1)):
                words = WordTable(part, fold=True)
                logs = log_shares(words.key, known, often, total)
                for at in range(0, len(logs), BATCH_WORDS):
                    # Neighbours beyond the batch are seen, too.
                    first, last = max(at - REACH, 0), at + BATCH_WORDS
                    _, hidden, vectors = forward(weights, table_rows(words.key[first:last + REACH]), words.row[first:last + REACH])
                    logs[at:last] += _likelier(hidden, vectors)[at - first:last - first]
                numbers.append(np.diff(words.bounds))
                sums.append(np.bincount(words.row, np.minimum(logs, 0), len(part)))
            n, total_logs = np.concatenate(numbers), np.concatenate(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(total_logs), pa.array(total_logs / np.maximum(n, 1), mask=n == 0)],
                names=["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"doc_id {kind}, n_words long, log_likelihood double, mean_log_likelihood double")
