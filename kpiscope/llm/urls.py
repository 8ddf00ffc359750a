"""URL filter: listed rules first, then a tree of path templates judged by the pages that rules labelled.

Per host, paths become templates: segments that vary freely turn into wildcards, and sibling branches whose
shares of good pages do not differ beyond chance are merged.  Pages that a rule decides are the labelled
ones.  Each branch's share of them is smoothed towards that of the branch above it, so a page without a rule is
judged by the deepest branch that has labelled pages.  It is blocked when that share is low.  Sections of a host do not
speak for each other: where a first segment has no labelled pages, it counts as evenly mixed and is allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import broadcast_if_small, pinned

# (verdict, host and path): a rule holds for its host and all subdomains, and for paths that start with its path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# A level is free text when it has more values than this, and more than this share of its pages.
FREE_VALUES = 50
FREE_SHARE = 0.2
# Siblings merge when their good shares lie within this many standard errors of the common share.
MERGE_ERRORS = 2.0
# Smoothing adds this many pages mixed like the branch above; templates below the least share of good pages are rejected.
PRIOR_PAGES = 10.0
LEAST_PURITY = 0.4


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...], part: int) -> Column:
    """Entry ``part`` (0: verdict, 1: the rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule[1].partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{rest}"))
        found = F.when(fits, F.lit(rule[part])).otherwise(found)
    return found


def _named(branches: DataFrame) -> DataFrame:
    """The ``segment``s below each ``node`` with the ``name`` of their template, and ``all_`` counts of that template.

    A free segment becomes ``*``; siblings with similar shares of good pages become ``**``.
    """
    sums = [F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "good")]
    total = branches.groupBy("node").agg(F.count(F.lit(1)).alias("values"), F.count_if(F.col("labelled") > 0).alias("judged"), *sums)
    free = (F.col("values") > FREE_VALUES) & (F.col("values") > FREE_SHARE * F.col("all_pages"))
    common = F.try_divide("all_good", "all_labelled")
    off = F.abs(F.try_divide("good", "labelled") - common)
    similar = (F.col("judged") > 1) & (off <= MERGE_ERRORS * F.sqrt(F.try_divide(common * (1 - common), F.col("labelled"))))
    name = F.when(F.col("segment") == "", "").when(free, "*").when(similar, "**").otherwise(F.col("segment"))
    named = pinned(branches.join(broadcast_if_small(total), "node").select("node", "segment", name.alias("name"), "pages", "labelled", "good"))
    templates = named.groupBy("node", "name").agg(*sums)
    return named.select("node", "segment", "name").join(pinned(templates), ["node", "name"])


def template_verdicts(judged: DataFrame) -> DataFrame:
    """``host``, ``shape``, ``template``, ``purity``: one row per host and shape of path.

    ``judged`` has ``host``, ``shape`` (segments, numbers already ``*``) and ``verdict`` (null if no rule fits).  The tree
    grows level by level, to any depth, and only below branches that hold pages of both kinds, labelled and not: elsewhere
    deeper levels could change no verdict.
    """
    good = (F.col("verdict") == "allow").cast("long")
    paths = pinned(judged.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("verdict").alias("labelled"), F.coalesce(F.sum(good), F.lit(0)).alias("good"),
    ).select("*", F.xxhash64("host").alias("node"), F.lit("").alias("template"), F.lit(0.5).alias("purity")))
    settled, level = [], 0
    while level == 0 or not paths.isEmpty():
        paths = paths.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        branches = pinned(paths.groupBy("node", "segment").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "good")]))
        deeper = F.when(F.col("name") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), "name"))
        purity = (F.col("all_good") + PRIOR_PAGES * F.col("purity")) / (F.col("all_labelled") + PRIOR_PAGES)
        mixed = (F.col("name") != "") & (F.col("all_labelled") > 0) & (F.col("all_labelled") < F.col("all_pages"))
        paths = pinned(paths.join(broadcast_if_small(_named(branches)), ["node", "segment"]).select(
            "host", "shape", "pages", "labelled", "good", F.xxhash64("node", "name").alias("node"), deeper.alias("template"),
            purity.alias("purity"), mixed.alias("mixed")))
        settled.append(paths.where(~F.col("mixed")).select("host", "shape", "template", "purity"))
        paths, level = paths.where("mixed").drop("mixed"), level + 1
    return reduce(DataFrame.unionByName, settled)


def judge_pages(pages: DataFrame, key: str = "page_id", url: str = "url",
                rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    A null url, or one without ``://``, has an empty host and path, which form a host of their own.
    Repeated rows are judged, and counted, each.  Long urls are judged by their whole path.
    """
    split = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(F.regexp_like(s, F.lit("[0-9]")), F.lit("*")).otherwise(s))
    found = split.select(
        "*", shape.alias("shape"), matching_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, 0).alias("ruled"))
    learned = template_verdicts(found.select("host", "shape", F.col("ruled").alias("verdict")))
    by_template = F.when(F.col("purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow"))
    return found.join(learned, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_template).alias("verdict"), "template", "purity")
