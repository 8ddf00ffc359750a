"""Host-level quality rules: judge documents by themselves and by the record of their host.

A document is weak on its own when it is too short, repeats its words or lines, or is strewn with
symbols.  Weak documents are then counted per host, each host's rate is shrunk towards the corpus with
a beta prior fitted to the rates of all hosts, and every document of a host whose shrunk rate is too
high is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import broadcast_if_small, free_name, map_batches, pinned
from kpiscope.llm.words import WordTable, text_slices

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Symbols per hundred words, and the percentage of lines that repeat an earlier one.
MAX_SYMBOL_PERCENT = 10
MAX_LINE_PERCENT = 30
# A host is rejected when more than this share of its documents is expected to be weak.
MAX_HOST_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANK = " \t\n\v\f\r"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(keys: np.ndarray) -> int:
    """Words that lie in a window whose key occurs at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(keys) + REPEAT_WINDOW - 1, bool)
    hit = np.isin(keys, twice)
    for k in range(REPEAT_WINDOW):
        covered[k:k + len(keys)] |= hit
    return int(covered.sum())


def _lines(text: str) -> tuple[int, int]:
    """Lines that are not blank, and how many of them repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines), len(lines) - len(set(lines))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of an Arrow column, and its ``n_lines``; null counts as empty."""
    parts: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in (*MEASURES, "n_lines")}
    for _, texts in text_slices(column):
        words = WordTable(texts)
        first, keys = words.windows(REPEAT_WINDOW)
        at = np.searchsorted(first, words.bounds)
        parts["n_words"].append(np.diff(words.bounds))
        parts["word_chars"].append(_per_row(words.inside & ((words.data & 0xC0) != 0x80), words.offsets))
        parts["n_symbols"].append(_per_row(_SYMBOL[words.data], words.offsets))
        lines = np.array([_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
        parts["n_lines"].append(lines[:, 0])
        parts["n_dup_lines"].append(lines[:, 1])
        parts["n_repeat_words"].append(
            np.array([_repeated_words(keys[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64))
    return {name: np.concatenate(found).astype(np.int64) for name, found in parts.items()}


def fails(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Documents that are too short or repeat their words."""
    n = measures["n_words"]
    return (n < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def is_weak(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Documents that fail, or have too many symbols or repeated lines."""
    return (fails(measures) | (100 * measures["n_symbols"] > MAX_SYMBOL_PERCENT * measures["n_words"])
            | (100 * measures["n_dup_lines"] > MAX_LINE_PERCENT * measures["n_lines"]))


def _measured(documents: DataFrame, ids: list[str], text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(ids))), *(pa.array(found[m]) for m in MEASURES),
                 pa.array(fails(found)), pa.array(is_weak(found))], names=[*ids, *MEASURES, "base_failed", "weak"])

    schema = documents.select(*ids).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return map_batches(documents.select(*ids, text), run, schema.add("base_failed", "boolean").add("weak", "boolean"))


def host_verdicts(judged: DataFrame, host: str, weak: str = "weak",
                  max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: ``host``, ``host_docs``, ``host_rate`` (shrunk) and ``host_rejected``.

    The beta prior has the corpus's rate as mean, and the variance between hosts that is left after taking off what
    chance alone gives hosts of their sizes.  If none is left, it is as strong as the whole corpus, so all hosts get
    about the common rate.
    A null host is a host of its own.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), F.sum(F.col(weak).cast("long")).alias("host_weak"))
    rate = F.col("host_weak") / F.col("host_docs")
    spread = hosts.agg((F.sum("host_weak") / F.sum("host_docs")).alias("mean"), F.var_samp(rate).alias("variance"),
                       F.avg(1 / F.col("host_docs")).alias("chance"), F.sum("host_docs").alias("docs")).first()
    mean, docs = spread["mean"] or 0.0, float(spread["docs"] or 1)
    between = (spread["variance"] or 0.0) - mean * (1 - mean) * (spread["chance"] or 0.0)
    strength = min(docs, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else docs
    shrunk = (F.col("host_weak") + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))
    return hosts.select("host", "host_docs", shrunk.alias("host_rate"), (shrunk > max_rate).alias("host_rejected"))


def judge_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per row of ``documents``: key, host, measures, ``base_failed``, host figures and ``kept``.

    ``base_failed`` covers length and repeated words; ``kept`` also needs few symbols and repeated lines, and
    a good host.  Null and empty texts have no words and fail.  Repeated rows are judged, and counted, each for
    itself.  Only the three named columns are read.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    judged = pinned(_measured(source, ["doc_id", "host"], "text"))
    hosts = host_verdicts(judged, "host").withColumnRenamed("host", "of_host")
    joined = judged.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left").drop("of_host")
    return joined.withColumn("kept", ~F.col("weak") & ~F.col("host_rejected")).drop("weak")


def keep_good_documents(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns unchanged."""
    source = documents.select(F.col(host).alias("host"), F.col(text).alias("text"))
    judged = pinned(_measured(source, ["host"], "text").select("host", "weak"))
    bad = broadcast_if_small(host_verdicts(judged, "host").where("host_rejected").select(
        F.col("host").alias(free_name(documents, "bad_host"))))
    at = documents.columns.index(text)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~is_weak(measure(batch.column(at)))))

    good = map_batches(documents, passing, documents.schema)
    return good.join(bad, good[host].eqNullSafe(bad[bad.columns[0]]), "left_anti")
