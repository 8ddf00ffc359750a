"""Language prediction on held-out texts that the test makes up from the letters of invented languages."""

from __future__ import annotations

import random

import numpy as np

from kpiscope.llm import language

SYLLABLES = {"aa": "ba be bi bo bu da de".split(), "bb": "sko ska tre tri vla vle".split(), "cc": "ße ßa üb öl äh ba".split(),
             "dd": "шо ща ба бе ди".split()}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


def _rows(seed, n, start=0):
    rng = random.Random(seed)
    # One language holds most rows, and one is rare.
    return [(start + i, _text(rng, lang, rng.randrange(3, 40)), lang)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), [20, 5, 5, 1], k=n))]


def test_held_out_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    train = _rows(1, 600) + [(None, None, "aa"), (1, None, None), (2, "Bebi.", None), (3, "", "bb")]
    model = language.fit_languages(spark.createDataFrame(train, schema), per_language=150)
    assert model.languages == sorted(SYLLABLES)
    test = _rows(2, 400, 1000)
    odd = [(1, None, "aa"), (2, "", "aa"), (3, " 12 !? \n", "aa"), (4, "ba" * 400_000, "x"), (4, "ba" * 400_000, "x")]
    got = language.predict_languages(spark.createDataFrame(test + odd, schema), model).collect()
    assert len(got) == len(test) + len(odd)
    right = {i: lang for i, _, lang in test}
    known = [r for r in got if r["doc_id"] in right]
    assert np.mean([r["lang_pred"] == right[r["doc_id"]] for r in known]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    # Calibrated: the mean probability is close to the share that is right.
    assert abs(np.mean([r["score"] for r in known]) - np.mean([r["lang_pred"] == right[r["doc_id"]] for r in known])) < 0.05
    assert sorted((r["doc_id"], r["lang_pred"]) for r in got if r["doc_id"] < 1000) == [
        (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]


def test_without_labels_every_text_is_unknown(spark):
    rows = spark.createDataFrame([(1, "Bebi.", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.predict_languages(rows, language.fit_languages(rows)).select(
        "doc_id", "lang_pred", "score").collect()] == [(1, "und", 0.0)]


def test_pieces_of_a_long_text_share_their_edges(monkeypatch):
    text = "Ab cd-ef  " * 30
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "PIECE_CHARS", 7)
    pieces = language.gram_counts(text)
    assert all((a == b).all() for a, b in zip(whole, pieces))
