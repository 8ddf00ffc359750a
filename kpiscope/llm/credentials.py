"""Secret scan with a trigram index: find which documents can match a rule before running its regex.

For every rule a Boolean query over trigrams is derived from the regex: what each match must contain.
The documents of a batch are indexed by the trigrams of these queries, the postings are intersected
and united as the query says, and only the remaining candidates are verified with the regex itself.
A rule without mandatory trigrams, such as a run of hexadecimal digits, scans every document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.words import text_bytes, text_slices

# A set of literal alternatives larger than this is not tracked further.
MAX_LITERALS = 64
ANY = ("and", ())


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    flags: int = re.ASCII
    regex: re.Pattern = field(init=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "regex", re.compile(self.pattern, self.flags))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.regex.finditer(text) if len(m[self.group]) >= self.least]


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12, flags=re.ASCII | re.IGNORECASE),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Published formats of credentials that name their issuer.
FURTHER_RULES = (
    Rule("private_key", "-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("repository_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _both(a: tuple, b: tuple) -> tuple:
    parts = {p for q in (a, b) for p in (q[1] if q[0] == "and" else (q,))}
    return ("and", tuple(sorted(parts, key=repr)))


def _of_literals(literals: set[str]) -> tuple:
    """Any of the literals with all its trigrams; no condition if one is too short."""
    if any(len(s) < 3 for s in literals):
        return ANY
    options = {("and", tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)}))) for s in literals}
    return options.pop() if len(options) == 1 else ("or", tuple(sorted(options)))


def _alternatives(literals: set[str] | None, query: tuple) -> tuple:
    return query if literals is None else _both(query, _of_literals(literals))


def _walk(nodes) -> tuple[set[str] | None, tuple]:
    """What a regex must contain: the exact strings it matches if they are few, and a query beside them."""
    run, query = {""}, ANY
    for kind, value in nodes:
        exact, inner = None, ANY
        if kind is op.LITERAL:
            exact = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            exact, inner = _walk(value[3])
        elif kind is op.BRANCH:
            parts = [_walk(branch) for branch in value[1]]
            if all(e is not None and q == ANY for e, q in parts):
                exact = set().union(*(e for e, _ in parts))
            else:
                options = {_alternatives(*p) for p in parts}
                inner = ANY if ANY in options else ("or", tuple(sorted(options, key=repr)))
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            exact = {chr(v).lower() for _, v in value}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, body = value
            once, inside = _walk(body)
            if (least, most) == (0, 1) and once is not None and inside == ANY:
                exact = once | {""}
            elif least:
                inner = _alternatives(once, inside)
        if exact is not None and len(run) * len(exact) <= MAX_LITERALS:
            run, query = {a + b for a in run for b in exact}, _both(query, inner)
        else:
            # What follows is not adjacent to the literals so far.
            query, run = _both(_both(query, _of_literals(run)), _alternatives(exact, inner)), {""}
    return run, query


def trigram_query(pattern: str) -> tuple:
    """``("and" | "or", parts)`` over lower-case trigrams that each match contains; ``ANY`` if there are none."""
    return _alternatives(*_walk(_parser.parse(pattern)))


def _trigrams(query: tuple | str) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _candidates(query: tuple | str, postings: dict[str, np.ndarray], size: int) -> np.ndarray:
    if isinstance(query, str):
        return postings[query]
    parts = [_candidates(p, postings, size) for p in query[1]]
    if query[0] == "or":
        return reduce(np.logical_or, parts)
    return reduce(np.logical_and, parts, np.ones(size, bool))


_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32


def _postings(texts: pa.Array, wanted: list[str], numbers: np.ndarray) -> dict[str, np.ndarray]:
    """For each wanted trigram, which texts of a slice have it.  ``numbers`` maps trigram codes to 1, 2, ..."""
    data, offsets = text_bytes(texts)
    has = np.zeros((len(wanted) + 1, len(texts)), bool)
    if len(data) > 2:
        low = _LOWER[data]
        found = numbers[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[row + 1]
        has[found[at[inside]], row[inside]] = True
    return dict(zip(wanted, has[1:]))


def find_spans(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text the spans (start, rule number, end) in order; null counts as empty."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted(set().union(*map(_trigrams, queries)))
    numbers = np.zeros(1 << 24, np.uint16)
    for i, t in enumerate(wanted):
        numbers[int.from_bytes(t.encode())] = i + 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for first, part in text_slices(texts):
        postings = _postings(part, wanted, numbers)
        strings = part.to_pylist()
        for number, (rule, query) in enumerate(zip(rules, queries)):
            for i in np.flatnonzero(_candidates(query, postings, len(part))):
                found[first + i].extend((start, number, end) for start, end in rule.spans(strings[i]))
    return [sorted(spans) for spans in found]


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 further: tuple[Rule, ...] = FURTHER_RULES) -> DataFrame:
    """One row per row of ``documents``: counts and spans of likely secrets in its whole text.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start, then rule;
    ``base_sha256`` is the digest of that list for the three base rules alone.  Null and empty texts
    have no spans.  Repeated rows are returned each.
    """
    rules = (*BASE_RULES, *further)
    base = len(BASE_RULES)

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{rules[number].kind}:{start}:{end}" for start, number, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(batch.column(1), rules)
            counts = [pa.array([sum(n == k for _, n, _ in spans) for spans in found], pa.int64()) for k in range(base)]
            digests = [hashlib.sha256(listed([s for s in spans if s[1] < base]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(map(listed, found), pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
