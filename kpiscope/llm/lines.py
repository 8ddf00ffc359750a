"""Line deduplication: remove passages of lines that occurred before, anywhere in the corpus.

Every line starts a window of three lines.  One or two lines that hold more than ``LONG_WORDS`` words are a
window as well, so long passages on few lines count too.  Windows are compared by hash over the whole
corpus; the first occurrence stays, and the lines covered by later ones go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _hashes(*lines: str) -> tuple[Column, Column]:
    keys = [f"{line}.key" for line in lines]
    return F.xxhash64(*keys).alias("key"), F.hash(*keys).alias("check")


def _windows(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``first`` and ``last`` line, and two hashes of every complete window."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(
            i.alias("line"), F.xxhash64(line).alias("key"), F.regexp_count(line, F.lit(WORD)).alias("words"))),
        lambda x: x["words"] > 0).alias("a"))
    ahead = lines.select("doc_id", "text_key", F.arrays_zip(
        "a", F.slice("a", 2, F.size("a")).alias("b"), F.slice("a", 3, F.size("a")).alias("c")).alias("three"))
    runs = ahead.select("doc_id", "text_key", F.inline_outer("three").alias("a", "b", "c"))
    words = F.col("a.words"), F.col("a.words") + F.col("b.words")
    ends = F.array(F.when(words[0] > LONG_WORDS, F.struct(F.col("a.line").alias("last"), *_hashes("a"))),
                   F.when(words[1] > LONG_WORDS, F.struct(F.col("b.line").alias("last"), *_hashes("a", "b"))),
                   F.when(F.col("c").isNotNull(), F.struct(F.col("c.line").alias("last"), *_hashes("a", "b", "c"))))
    return runs.select("doc_id", "text_key", F.col("a.line").alias("first"), F.inline(F.array_compact(ends)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per text with later occurrences ``doc_id``, ``text_key``, ``n_lines`` and ``covered`` (a flag per line).

    The first occurrence is the one with the smallest id, then text hash, then line.
    """
    windows = _windows(documents)
    place = F.struct("doc_id", "text_key", "first")
    firsts = windows.groupBy("key", "check").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where(
        "kept != other").select("key", "check", "kept")
    later = windows.join(firsts, ["key", "check"]).where(~place.eqNullSafe(F.col("kept")))
    lines = later.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))).alias("at"))
    steps = lines.select("doc_id", "text_key", F.size("at").alias("n_lines"), F.arrays_zip(
        "at", F.concat(F.array(F.lit(-1)), F.slice("at", 1, F.size("at") - 1)).alias("before")).alias("steps"))
    flags = F.flatten(F.transform("steps", lambda x: F.concat(
        F.array_repeat(F.lit(False), x["at"] - x["before"] - 1), F.array(F.lit(True)))))
    return steps.select("doc_id", "text_key", "n_lines", flags.alias("covered"))


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with later occurrences cut out of ``text``; rows and other columns stay as they are.

    A text of which nothing is new becomes empty.  Null stays null, and lines without a word stay unless
    they lie inside a removed window.  Repeated rows with one id and text count as one document.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = repeated_lines(source.where(F.col("text").isNotNull())).select(
        F.struct("doc_id", "text_key").alias("place"), "covered")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    at = F.struct(F.col(f"row.`{key}`").alias("doc_id"), F.xxhash64(f"row.`{text}`").alias("text_key"))
    joined = rows.join(found, at.eqNullSafe(F.col("place")), "left")
    kept = F.filter(F.split(f"row.`{text}`", "\n"),
                    lambda line, i: ~F.coalesce(F.get("covered", i), F.lit(False)))
    new_text = F.when(F.col("covered").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(new_text.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in documents.columns))
