"""Token ids and counts of whole texts, through a table of frequent words and a cache per worker.

For tokenizers that lower-case, drop white space and never join text across it, the ids of a text are
those of its words, one after another.  Words that are frequent in the corpus are encoded once: their
lengths form a compact table that every task gets.  All other words are encoded once
per worker and kept in a cache of bounded size, so rare words are never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words kept per worker; a full cache is emptied.
CACHE_WORDS = 500_000
TOKEN_LIMIT = 2048
# Words in the table of frequent ones, their greatest length, and the least share of a task's words that makes one a candidate.
FREQUENT_WORDS = 50_000
LONGEST_FREQUENT = 64
LEAST_FREQUENT = 1e-5
_PLAIN = re.compile(r"([A-Za-z]+)([.,]*)")
# Python's split() cuts at these separators, which tokenizers take as text.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE = re.compile(r"[ \t\n\r]+")


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer, from ``path`` or ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class Words(dict):
    """``value`` of the ids of a word, found when first asked for; values of joined words add up.

    ``known`` stays when the cache is emptied.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], bytes | int], known: dict | None = None):
        super().__init__(known or {})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.value, self.known = value, known or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.encode(" Word,\n two. ") != [i for w in ("word", ",", "two", ".") for i in self.encode(w)]:
            raise ValueError("the tokenizer must drop white space, lower-case, and split words from marks")

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str):
        plain = _PLAIN.fullmatch(word)
        if plain and plain[1].lower() != word:
            value = self[plain[1].lower()]
            value = value + self[plain[2]] if plain[2] else value
        elif plain:
            value = self.value([t.id for t in self.tokenizer.model.tokenize(word)])
        else:
            value = self.value(self.encode(word))
        if len(self) >= CACHE_WORDS:
            self.clear()
            self.update(self.known)
        self[word] = value
        return value

    def of(self, text: str) -> Iterator:
        """The values of the words of a text in order."""
        return map(self.__getitem__, _WHITE.split(text) if any(c in text for c in _SEPARATORS) else text.split())


def frequent_words(texts: DataFrame) -> list[str]:
    """The words that occur most often in the only column of ``texts``, counted over whole texts.

    A task names only those that make up at least ``LEAST_FREQUENT`` of its words, so the counts that are shuffled stay
    few.  Words that grow rare while it counts are forgotten in between.  The table only saves work, so token counts are exact
    whichever words it holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").split()
                counts.update(words)
                seen += len(words)
                if len(counts) > CACHE_WORDS:
                    counts = Counter({w: n for w, n in counts.items() if n >= LEAST_FREQUENT * seen})
        common = {w: n for w, n in counts.items() if n >= LEAST_FREQUENT * seen and len(w) <= LONGEST_FREQUENT}
        yield pa.RecordBatch.from_arrays([pa.array(common.keys(), pa.string()), pa.array(common.values(), pa.int64())], names=["word", "n"])

    top = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [r["word"] for r in top.collect()]


def frequent_lengths(definition: str, words: list[str]) -> dict[str, int]:
    """Token counts of the given words."""
    lengths = Words(definition, len)
    return {w: lengths[w] for w in words}


@lru_cache(maxsize=2)
def id_cache(definition: str) -> Words:
    """Packed ids by word: one cache per worker process and tokenizer."""
    return Words(definition, packed)


_length_caches: dict[str, Words] = {}


def _length_cache(definition: str, frequent: dict[str, int]) -> Words:
    if definition not in _length_caches:
        _length_caches.clear()
        _length_caches[definition] = Words(definition, len, frequent)
    return _length_caches[definition]


def count_tokens(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Null and empty texts have no bytes and no tokens; repeated rows are returned each.
    """
    definition = read_tokenizer(tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(definition, frequent_words(documents.select(text)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _length_cache(*shared.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            counts = pa.array([sum(lengths.of(t.as_py())) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), counts, pc.greater(counts, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
