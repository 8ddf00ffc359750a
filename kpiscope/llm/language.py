"""Language identification by sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Document frequencies of hashed n-grams are counted over all labelled texts.  The classifier is fitted on a sample of
bounded size per language with follow-the-regularised-leader steps, whose elastic-net penalty leaves most
weights at zero.  A held-back part of the sample then sets the temperature of the probabilities.  Every task
gets the few weights that remain and predicts whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import pinned

# Characters per n-gram, and hashed n-grams told apart.
GRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Labelled texts per language that the classifier is fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
# One text of the sample in this many sets the temperature instead of the weights.
CALIBRATION_SHARE = 5
EPOCHS = 2
# Step size and its offset, and the two penalties of the elastic net.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
# Characters of a long text that are looked at together.
PIECE_CHARS = 1 << 18
UNKNOWN = "und"

_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SPACE = ord(" ")


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the n-grams of a text, lower-cased and with each run of other characters than letters as one space.

    Pieces of a long text come one after another and share their edges, so no n-gram is lost.
    """
    edge = np.full(1, _SPACE, np.uint32)
    for at in range(0, len(text), PIECE_CHARS):
        chars = np.frombuffer(text[at:at + PIECE_CHARS].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.where((chars < 128) & ((chars < 97) | (chars > 122)), np.uint32(_SPACE), chars)
        joined = np.concatenate((edge, chars))
        joined = joined[np.concatenate(([True], (joined[1:] != _SPACE) | (joined[:-1] != _SPACE)))]
        fresh, found = len(edge), []
        for size in GRAM_SIZES:
            count = len(joined) - size + 1
            first = max(0, fresh - size + 1)
            if count <= first:
                continue
            key = np.full(count - first, size, np.uint32)
            for k in range(size):
                key = (key ^ joined[first + k:count + k]) * _STEPS[k]
                key ^= key >> np.uint32(15)
            found.append(key >> np.uint32(32 - BUCKET_BITS))
        if found:
            yield np.concatenate(found)
        edge = joined[-(max(GRAM_SIZES) - 1):]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and how often each occurs."""
    buckets, counts = np.zeros(0, np.int64), np.zeros(0)
    for part in gram_buckets(text):
        part.sort()
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        found, times = part[first].astype(np.int64), np.diff(first, append=len(part)).astype(float)
        if len(buckets):
            found, place = np.unique(np.concatenate((buckets, found)), return_inverse=True)
            times = np.bincount(place, np.concatenate((counts, times)))
        buckets, counts = found, times
    return buckets, counts


def weighted(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length."""
    values = counts * idf[buckets]
    length = np.sqrt((values ** 2).sum())
    return values / length if length else values


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int) -> np.ndarray:
    """Weights (buckets and a constant by language) after FTRL-proximal steps over the rows in order."""
    z, n = np.zeros((2, BUCKETS + 1, languages))

    def current(at: np.ndarray) -> np.ndarray:
        far = np.abs(z[at]) - np.where(at[:, None] == BUCKETS, 0.0, L1)
        return np.where(far > 0, -np.sign(z[at]) * far / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for buckets, values, language in rows:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            weights = current(at)
            error = softmax(x @ weights)
            error[language] -= 1.0
            slope = x[:, None] * error
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * weights
            n[at] = grown
    return current(np.arange(BUCKETS + 1))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely; 1 without labels."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20.0, 121)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[rows, labels] + 1e-300).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    """A fitted classifier: languages, IDF, weights with a constant as last row, and the temperature."""
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        buckets, counts = gram_counts(text)
        scores = weighted(buckets, counts, self.idf) @ self.weights[buckets] + self.weights[BUCKETS]
        chance = softmax(scores / self.temperature)
        best = int(np.argmax(chance))
        return self.languages[best], float(chance[best])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold each bucket; tasks add up their own texts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[gram_counts(text.as_py())[0]] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["bucket", "texts"])

    counts = texts.mapInArrow(run, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    found = np.zeros(BUCKETS)
    found[counts["bucket"].to_numpy(np.int64)] = counts["texts"]
    return found


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a classifier on the rows that have a text and a language.

    Frequencies cover all of them.  The weights are fitted in one task on about ``per_language`` whole texts per language,
    drawn by a hash of the text; a language with fewer gives all.  Without any such row the model knows no language.
    """
    spark = documents.sparkSession
    labelled = documents.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS + 1, 0)), 1.0)
    idf = np.log((1 + sum(sizes.values())) / (1 + _document_frequencies(labelled.select("text")))) + 1
    shared = spark.sparkContext.broadcast((languages, idf))
    draw = F.xxhash64(F.lit(13), "text")
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, per_language / sizes[lang])))])
    sample = labelled.where(F.pmod(draw, F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf = shared.value
        for batch in batches:
            for said, lang, drawn in zip(*(batch.column(i) for i in range(3))):
                buckets, counts = gram_counts(said.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([drawn.as_py()]), pa.array([languages.index(lang.as_py())]),
                     pa.array([buckets.astype("<i4").tobytes()]), pa.array([weighted(buckets, counts, idf).astype("<f4").tobytes()])],
                    names=["draw", "lang", "buckets", "tfidf"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        rows = [(np.frombuffer(b, "<i4").astype(np.int64), np.frombuffer(v, "<f4").astype(float), lang) for _, lang, b, v in rows]
        held = rows[::CALIBRATION_SHARE] if len(rows) >= 10 * CALIBRATION_SHARE else []
        used = [row for i, row in enumerate(rows) if i % CALIBRATION_SHARE] if held else rows
        weights = fit_weights(used, len(shared.value[0]))
        scores = np.array([v @ weights[b] + weights[BUCKETS] for b, v, _ in held])
        temperature = fit_temperature(scores, np.array([lang for _, _, lang in held], np.int64))
        bucket, lang = np.nonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(bucket, -1)), pa.array(np.append(lang, -1)), pa.array(np.append(weights[bucket, lang], temperature))],
            names=["bucket", "lang", "weight"])

    drawn = sample.select("text", "lang", draw.alias("draw")).mapInArrow(
        features, "draw long, lang long, buckets binary, tfidf binary")
    found = pinned(drawn).coalesce(1).mapInArrow(train, "bucket long, lang long, weight double").toPandas()
    rows = found[found["bucket"] >= 0]
    weights = np.zeros((BUCKETS + 1, len(languages)))
    weights[rows["bucket"], rows["lang"]] = rows["weight"]
    return LanguageModel(languages, idf, weights, float(found.loc[found["bucket"] < 0, "weight"].iloc[0]))


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """``documents`` without its text, with the predicted language and its calibrated probability.

    Only the text decides, and all of it.  A text that is null or has no letter gets ``und`` and 0.  Repeated rows are
    predicted each; existing columns of the two new names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in documents.columns if c.lower() not in {text.lower(), language.lower(), score.lower()}]
    source = documents.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text}`"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(said.as_py()) for said in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*others, language, score])

    return source.mapInArrow(run, source.drop(text).schema.add(language, "string").add(score, "double"))


def is_held_out(key: Column) -> Column:
    """A quarter of the rows, by their key alone, that a fit leaves out to be judged on."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(4)) == 2
