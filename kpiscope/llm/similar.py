"""Exact Jaccard self-join of documents on word n-grams, with adaptive multi-match prefixes.

Two documents link when their sets of n-grams have a Jaccard similarity of at least
``percent`` / 100.  Then all but ``slack`` of a document's n-grams are in both sets, so in any common
order of n-grams the first ``slack + m`` of each document share at least m.  That gives two filters,
neither of which loses a link:

1. In the order of the n-grams' hashes, documents whose prefix has fewer than m n-grams in common
   with *any* other prefix cannot have a partner.  Only counts are shuffled, never pairs.
2. The remaining sets are put in the order of how many sets hold an n-gram, rarest first.
   A document with more than ``slack`` n-grams of its own drops out.  Every other one lengthens
   its prefix as long as that lowers its estimated cost, and asks for m shared n-grams instead of one.

Sets that are equal are one node from the start.  Within large groups, nodes are first compared with
one leader per n-gram; pairs are then listed only between nodes that are still in different
components, and only where their first common n-gram comes early enough in both sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.components import components
from kpiscope.llm.tables import broadcast_if_small, free_name, map_batches, pinned
from kpiscope.llm.words import WordTable, text_slices

# First filter: of this many n-grams one more must be shared.
GRAMS_PER_MATCH = 12
# Longest extension of a prefix, and the cost of one verification in postings read.
MAX_MATCHES = 16
VERIFY_COST = 50.0


def _slack(n: int, percent: int) -> int:
    """Most n-grams of a set of n that a linked set may lack."""
    return n - -(-n * percent // 100)


def _sets(batch_texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, texts in text_slices(batch_texts):
        yield from WordTable(texts, fold=True).shingle_sets(words)


def _digest(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``digest`` (of its set), ``matches``, ``prefix``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, matches, prefixes = [], [], [], []
            for grams in _sets(batch.column(1), words):
                n = len(grams)
                want = min(1 + n // GRAMS_PER_MATCH, max(1, n))
                sizes.append(n)
                digests.append(_digest(grams))
                matches.append(want)
                prefixes.append(grams[:_slack(n, percent) + want].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(matches, pa.int32()), _lists(prefixes)],
                names=["doc_id", "n_shingles", "digest", "matches", "prefix"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(
        documents, run, f"doc_id {key}, n_shingles long, digest binary, matches int, prefix array<long>")


def _with_possible_partner(signed: DataFrame, prefixed: DataFrame) -> DataFrame:
    """First filter: one ``doc_id`` of each set that shares enough of its hash-ordered prefix.

    ``prefixed`` has the prefixes, which are cheaper to compute twice from the texts than to store.
    """
    postings = prefixed.where("n_shingles > 0").select("doc_id", F.explode("prefix").alias("gram"))
    shared = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    hits = postings.join(shared, "gram").groupBy(F.col("doc_id").alias("hit")).agg(F.count(F.lit(1)).alias("n"))
    return signed.select("doc_id", "digest", "matches").join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit")) & (F.col("n") >= F.col("matches")), "left_semi").groupBy(
        "digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def _full_sets(documents: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``node`` (a number), ``digest``, ``n`` and ``grams`` of the chosen documents.

    Repeated rows give several nodes with one set, which link like any others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(0), words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 _lists(sets)], names=["digest", "n", "grams"])

    ids = broadcast_if_small(chosen.select(F.col("doc_id").alias("wanted")))
    texts = documents.join(ids, documents["doc_id"].eqNullSafe(ids["wanted"]), "left_semi").select("text")
    return map_batches(texts, run, "digest binary, n long, grams array<long>").select(
        F.monotonically_increasing_id().alias("node"), "*")


def _prefix_length(held_by: np.ndarray, base: int, most: int) -> tuple[int, int]:
    """Matches m asked for and prefix length ``base + m`` with the least estimated cost.

    ``held_by`` counts the sets that hold each n-gram, in prefix order.  A prefix costs its
    postings; the sets met in them are at most the postings over m, and each costs a verification.
    """
    m = np.arange(1, max(1, min(most, MAX_MATCHES, len(held_by) - base)) + 1)
    postings = np.cumsum(held_by - 1)[np.minimum(base + m, len(held_by)) - 1]
    best = int(np.argmin(postings + VERIFY_COST * postings / m))
    return int(m[best]), base + int(m[best])


def _rare_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Second filter: ``node``, ``n``, ``own`` (n-grams held by no other set), ``matches``, ``length``, ``shared``.

    ``shared`` lists the other n-grams, rarest first; the first ``length`` of them belong to the prefix.
    """
    postings = sets.select("node", F.explode("grams").alias("gram"))
    held = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    ordered = postings.join(held, "gram").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("held_by", "gram"))).alias("shared")).join(
        sets.select("node", "n"), "node").select("node", "n", "shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owns, wanted, lengths, lists = [], [], [], [], []
            shared, sizes = batch.column(2), batch.column(1).to_pylist()
            flat, at = shared.flatten(), shared.offsets.to_numpy()
            at = at - at[0]
            held_by, grams = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            for i, n in enumerate(sizes):
                lo, hi = at[i], at[i + 1]
                own = n - int(hi - lo)
                base = _slack(n, percent) - own
                if base < 0:
                    continue
                matches, length = _prefix_length(held_by[lo:hi], base, n - _slack(n, percent))
                rows.append(i)
                owns.append(own)
                wanted.append(matches)
                lengths.append(length)
                lists.append(grams[lo:hi])
            kept = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(kept), batch.column(1).take(kept), pa.array(owns, pa.int64()),
                 pa.array(wanted, pa.int32()), pa.array(lengths, pa.int32()), _lists(lists)],
                names=["node", "n", "own", "matches", "length", "shared"])

    return map_batches(ordered, run, "node long, n long, own long, matches int, length int, shared array<long>")


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough.  Only n-grams that several sets hold can be common."""
    left, right = (nodes.select(*(F.col(old).alias(f"{old}_{c}") for old in ("n", "shared")), F.col("node").alias(c))
                   for c in "ab")
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _prefix() -> Column:
    return F.slice("shared", F.lit(1), F.col("length"))


def _can_link(before: str, other_before: str, percent: int) -> Column:
    """Whether two sets could be similar enough if they shared all n-grams but those counted as ``before``."""
    most = F.least(F.col("n") - F.col(before), F.col("other_n") - F.col(other_before))
    return 100 * most >= percent * (F.col("n") + F.col("other_n") - most)


def _apart_but_close(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes in different components whose prefixes share as many n-grams as asked for.

    A pair is listed at the first n-gram that both have.  None of those before it is common, so it
    must come early enough in both sets; this passes over nearly all pairs within a large group.
    """
    postings = placed.select("node", "n", "root", "own", F.posexplode(_prefix()).alias("at", "gram")).select(
        "gram", "node", "n", "root", (F.col("own") + F.col("at")).alias("place")).where(
        100 * (F.col("n") - F.col("place")) >= percent * F.col("n"))
    mixed = postings.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low != high").select("gram")
    apart = postings.join(mixed, "gram")
    other = apart.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "place", "root")))
    pairs = apart.join(other, "gram").where(
        (F.col("node") < F.col("other_node")) & (F.col("root") != F.col("other_root"))
        & _can_link("place", "other_place", percent)).select(
        F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    left, right = (placed.select(F.col("node").alias(c), _prefix().alias(f"prefix_{c}"),
                                 F.col("matches").alias(f"matches_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(
        F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("matches_a", "matches_b")).select("a", "b")


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Enough links between nodes to connect all that are connected."""
    postings = nodes.select("node", "n", "own", F.explode(_prefix()).alias("gram"))
    leaders = postings.groupBy("gram").agg(
        F.min(F.struct(F.col("own") / F.col("n"), "node", "n", "own")).alias("leader"),
        F.count(F.lit(1)).alias("c")).where("c > 1").select(
        "gram", F.col("leader.node").alias("b"), F.col("leader.n").alias("other_n"), F.col("leader.own").alias("other_own"))
    stars = postings.join(leaders, "gram").where(
        (F.col("node") != F.col("b")) & _can_link("own", "other_own", percent)).select(
        F.col("node").alias("a"), "b").distinct()
    first = pinned(_verified(stars, nodes, percent))
    roots = broadcast_if_small(components(first))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return first.union(_verified(_apart_but_close(placed, percent), nodes, percent))


def similarity_classes(documents: DataFrame, words: int = 4, percent: int = 85, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, itself included.  Words are compared with
    A-Z lower-cased.  A text with fewer than ``words`` words is one n-gram; null, empty and blank
    texts have none and stay alone.  Repeated rows are returned each, in one component.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    prefixed = _signatures(source, words, percent)
    signed = pinned(prefixed.drop("prefix"))
    sets = pinned(_full_sets(source, _with_possible_partner(signed, prefixed), words))
    nodes = pinned(_rare_first_prefixes(sets, percent))
    roots = components(_links(nodes, percent)).join(sets.select("node", "digest"), "node").groupBy(
        "digest").agg(F.min("root").alias("root"))
    group = F.coalesce(F.col("root").cast("string").cast("binary"), F.col("digest"))
    placed = signed.select("doc_id", "n_shingles", "digest").join(roots, "digest", "left").withColumn("root", group)
    least = placed.groupBy("root").agg(F.min("doc_id").alias("least_id"))
    alone = F.col("n_shingles") == 0
    return placed.join(least, "root").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The rows of ``documents`` without near copies: of each component the row with the smallest id stays.

    Of repeated rows with that id one stays, and of different texts that share an id each is judged for itself.
    Rows with a null id or without words all stay.
    """
    place = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_key")))
    classes = similarity_classes(documents.select(place.alias("place"), F.col(text).alias("text")), words, percent,
                                 "place", "text")
    copy_id, copy_key, later = (free_name(documents, name) for name in ("copy_id", "copy_key", "later"))
    marked = broadcast_if_small(classes.where("doc_id is not null and n_shingles > 0").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias(later), F.count(F.lit(1)).alias("c")).where(
        F.col(later) | (F.col("c") > 1)).select(
        F.col("doc_id.id").alias(copy_id), F.col("doc_id.text_key").alias(copy_key), later))
    same = (documents[key] == F.col(copy_id)) & (F.xxhash64(documents[text]) == F.col(copy_key))
    single = documents.join(marked, same, "left_anti")
    repeated = marked.where(~F.col(later))
    if repeated.isEmpty():
        return single
    return single.union(documents.join(repeated, same, "left_semi").dropDuplicates([key, text]))
