"""The tree of path templates against a plain recursion, and the table of frequent words; all rows are made up."""

from __future__ import annotations

import math
import random

import pytest
from tokenizers import Tokenizer

from kpiscope.llm import tokens, urls

RULES = (("allow", "a.org/x/good/"), ("block", "a.org/x/bad/"), ("block", "a.org/z/"), ("allow", "b.org/p/q/r/s/ok/"),
         ("block", "b.org/p/q/r/s/no/"))


def _purities(paths: list[tuple[tuple, str | None]], level: int = 0, above: float = 0.5) -> dict[tuple, float]:
    """Purity by shape of the pages of one branch."""
    groups: dict[str, list] = {}
    for shape, verdict in paths:
        groups.setdefault(shape[level] if level < len(shape) else "", []).append((shape, verdict))
    counts = {s: (len(g), sum(v is not None for _, v in g), sum(v == "allow" for _, v in g)) for s, g in groups.items()}
    pages, labelled, good = (sum(c[i] for c in counts.values()) for i in range(3))
    judged, common = sum(c[1] > 0 for c in counts.values()), good / labelled if labelled else 0
    templates: dict[str, list] = {}
    for segment, (_, n, ok) in counts.items():
        name = segment
        if segment and len(counts) > urls.FREE_VALUES and len(counts) > urls.FREE_SHARE * pages:
            name = "*"
        elif segment and judged > 1 and n and abs(ok / n - common) <= urls.MERGE_ERRORS * math.sqrt(common * (1 - common) / n):
            name = "**"
        templates.setdefault(name, []).extend(groups[segment])
    found = {}
    for name, group in templates.items():
        n, ok = sum(v is not None for _, v in group), sum(v == "allow" for _, v in group)
        purity = (ok + urls.PRIOR_PAGES * above) / (n + urls.PRIOR_PAGES)
        mixed = name and 0 < n < len(group)
        found |= _purities(group, level + 1, purity) if mixed else {shape: purity for shape, _ in group}
    return found


def test_pages_without_a_rule_are_judged_by_the_deepest_labelled_branch(spark):
    rng = random.Random(3)
    paths = [f"a.org/x/{rng.choice(['good', 'bad', 'bad', 'bad', 'new'])}/{rng.choice('uvw')}/{i}" for i in range(300)]
    paths += [f"a.org/z/{rng.choice('uvw')}" for _ in range(20)] + [f"a.org/y/page-{chr(97 + i % 26)}{'k' * (i // 26)}" for i in range(90)]
    paths += [f"b.org/p/q/r/s/{rng.choice(['ok', 'no', 'no', 'no', 'no', 'else'])}/t/{'/'.join('deep' * (i % 3))}" for i in range(200)]
    paths += ["a.org", "a.org/x", "b.org/p/q/r", "c.org/" + "/".join("v" * 300)]
    pages = spark.createDataFrame([(i, f"https://{p}") for i, p in enumerate(paths)], "page_id long, url string")
    got = urls.judge_pages(pages, rules=RULES).collect()
    assert len(got) == len(paths)
    hosts: dict[str, list] = {}
    for r in got:
        shape = tuple("*" if any(c.isdigit() for c in s) else s for s in r.path.split("/") if s)
        hosts.setdefault(r.host, []).append((r, (shape, r.verdict if r.rule else None)))
    for rows in hosts.values():
        purity = _purities([path for _, path in rows])
        for r, (shape, _) in rows:
            assert r.purity == pytest.approx(purity[shape])
            assert r.rule or r.verdict == ("block" if r.purity < urls.LEAST_PURITY else "allow")
    decided = {r.verdict for r in got if not r.rule and r.path.startswith(("/x/new", "/p/q/r/s/else"))}
    assert decided == {"block"} and all(r.verdict == "allow" for r in got if r.path.startswith(("/y/", "/v/")))


def test_frequent_words_come_from_the_corpus_and_change_no_count(spark):
    rows = [("common words common " * 50,), ("Rare common",), (None,), ("",), ("x" * 5000,)]
    texts = spark.createDataFrame(rows, "text string").coalesce(1)
    assert tokens.frequent_words(texts)[:2] == ["common", "words"]
    encoder = Tokenizer.from_str(tokens.read_tokenizer())
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    want = {i: len(encoder.encode(t or "", add_special_tokens=False).ids) for i, (t,) in enumerate(rows)}
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(documents).collect()} == want
