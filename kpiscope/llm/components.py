"""Connected components of a table of links, by spreading the smallest node and jumping along it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.llm.tables import pinned


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node in ``links``.

    Each round a node takes the smallest root among its neighbours, then the root of that root, so
    long chains close in a logarithmic number of rounds.  Rounds are written to the shared
    checkpoint folder; only the number of changed rows comes to the driver.
    """
    edges = pinned(links.select(F.col(a).alias("node"), F.col(b).alias("other")).union(
        links.select(F.col(b), F.col(a))).distinct())
    labels = pinned(edges.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("root")))
    while True:
        near = edges.join(labels.select(F.col("node").alias("other"), F.col("root").alias("offer")), "other")
        offers = near.groupBy("node").agg(F.min("offer").alias("offer"))
        taken = labels.join(offers, "node").select("node", F.col("root").alias("old"), F.least("root", "offer").alias("via"))
        roots = labels.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = pinned(taken.join(roots, "via").select("node", F.least("via", "far").alias("root"), "old"))
        labels = moved.select("node", "root")
        if moved.where(F.col("root") != F.col("old")).isEmpty():
            return labels
