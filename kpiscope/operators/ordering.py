"""Ordered prefix: exact ranks, running sums and quantiles over a whole table.

A window with no partition key sends every row to one task, and a window
partitioned by a low-cardinality group (a binary label, four stages) gives
only a handful.  Instead:

1. Spark's range partitioning puts the rows into buckets in key order.  The last
   sort key is usually a unique id, so even a value shared by a third of all rows
   is split across buckets.  The bucketed rows are written once, because a second
   evaluation could sample other boundaries;
2. number rows inside ``(group, bucket)`` with an ordinary window;
3. total rows and summed columns per ``(group, bucket)`` - a table of at most
   ``groups + buckets`` rows - and add the totals of earlier buckets.

Results are exact for any bucket count, which is what the tests check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.session import settled

# Target rows per bucket, and the most buckets one ranking uses.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1024


@dataclass(frozen=True)
class SortKey:
    name: str
    descending: bool = False
    nulls_last: bool = True

    def order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(name: str, nulls_last: bool = True) -> SortKey:
    return SortKey(name, False, nulls_last)


def desc(name: str, nulls_last: bool = True) -> SortKey:
    return SortKey(name, True, nulls_last)


def choose_buckets(n: int, shuffle_partitions: int | None = None) -> int:
    want = math.ceil(n / ROWS_PER_BUCKET) if n > 0 else 1
    if shuffle_partitions:
        want = max(want, min(shuffle_partitions, math.ceil(n / 50_000)))
    return max(1, min(MAX_BUCKETS, want))


def ordered_rank(df: DataFrame, keys: list[SortKey], partition_by: list[str] | tuple = (),
                 rank_col: str = "rank", running: dict[str, str] | None = None,
                 buckets: int | None = None, n: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` (row number in key order within ``partition_by``).

    ``running`` maps output names to columns whose inclusive running sum in the
    same order is added.  Rows equal in every key are numbered in an arbitrary
    but consistent order; pass a unique id as the last key for a total order.
    """
    running = running or {}
    partition_by = list(partition_by)
    if buckets is None:
        n = df.count() if n is None else n
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        buckets = choose_buckets(n, parts)
    if buckets > 1:
        order = [F.col(p).asc_nulls_first() for p in partition_by] + [k.order() for k in keys]
        bucketed = settled(df.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id()))
    else:
        bucketed = df.withColumn("_bucket", F.lit(0))
    w = Window.partitionBy(*partition_by, "_bucket").orderBy(*[k.order() for k in keys])
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed.withColumn("_rn", F.row_number().over(w))
    for out, src in running.items():
        numbered = numbered.withColumn(out, F.sum(F.col(src)).over(w_run))
    if buckets <= 1:
        return numbered.withColumnRenamed("_rn", rank_col).drop("_bucket")

    totals = bucketed.groupBy(*partition_by, "_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(F.col(src)).alias(f"_s_{out}") for out, src in running.items()])
    earlier = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(p).alias(f"_o_{p}") for p in partition_by], F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{out}").over(earlier), F.lit(0)).alias(f"_off_{out}") for out in running])
    cond = [numbered["_bucket"] == offsets["_o_bucket"]] + [
        numbered[p].eqNullSafe(offsets[f"_o_{p}"]) for p in partition_by]
    joined = numbered.join(offsets, cond, "inner")
    out_cols = {rank_col: F.col("_rn") + F.col("_off")}
    for out in running:
        out_cols[out] = F.col(out) + F.col(f"_off_{out}")
    joined = joined.withColumns(out_cols)
    drop = ["_rn", "_off", "_bucket", "_o_bucket"] + [f"_o_{p}" for p in partition_by] + [f"_off_{o}" for o in running]
    return joined.drop(*drop)


def top_count(n: int, frac: float, min_count: int = 0) -> int:
    """k = max(floor(n x frac), min_count), at most n, in exact integer arithmetic."""
    share = Fraction(str(frac))
    k = (n * share.numerator) // share.denominator
    return min(n, max(k, min_count))


def flag_top_fraction(df: DataFrame, score: str, entity: str, frac: float = 0.1, min_count: int = 1,
                      flag_col: str = "flagged", buckets: int | None = None) -> DataFrame:
    """Flag exactly k = max(floor(n x frac), min_count) rows with the highest score.

    Ties at the cut go to the smaller entity key; NULL scores rank last.
    """
    n = df.count()
    k = top_count(n, frac, min_count)
    ranked = ordered_rank(df, [desc(score), asc(entity)], rank_col="_flag_rank", buckets=buckets, n=n)
    return ranked.withColumn(flag_col, (F.col("_flag_rank") <= F.lit(k)).cast("int")).drop("_flag_rank")


def exact_quantiles(df: DataFrame, value: str, quantiles: list[float], partition_by: list[str] | tuple = (),
                    prefix: str = "q", buckets: int | None = None) -> DataFrame:
    """Linear-interpolated quantiles at position q x (n - 1) over non-null values.

    One row per group with columns ``{prefix}0``, ``{prefix}1``... in the order
    of ``quantiles`` and ``n``.  Equal values are counted first, so each is ranked
    once however often it occurs.  Only the order statistics that are needed
    leave the ranking step, so no group is ever gathered in one task.
    """
    partition_by = list(partition_by)
    vals = df.select(*partition_by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    tied = vals.groupBy(*partition_by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = ordered_rank(tied, [asc("_v")], partition_by, rank_col="_r", running={"_last": "_c"}, buckets=buckets)
    counts = vals.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("n"))
    joined = ranked.join(counts, partition_by, "inner") if partition_by else ranked.crossJoin(F.broadcast(counts))
    aggs = []
    keep = F.lit(False)
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        lo = F.floor(pos) + 1
        hi = F.ceil(pos) + 1
        at_lo, at_hi = ((at > F.col("_last") - F.col("_c")) & (at <= F.col("_last")) for at in (lo, hi))
        keep = keep | at_lo | at_hi
        aggs.append(F.max(F.when(at_lo, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(at_hi, F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_fr{i}"))
    picked = joined.where(keep).groupBy(*partition_by, "n").agg(*aggs)
    out = picked.select(*partition_by, "n", *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"{prefix}{i}")
        for i in range(len(quantiles))])
    return out


def exact_median(df: DataFrame, value: str, partition_by: list[str] | tuple = (),
                 buckets: int | None = None) -> DataFrame:
    """Median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, value, [0.5], partition_by, buckets=buckets).withColumnRenamed("q0", "median")


def top_k(df: DataFrame, score: str, entity: str, k: int = 5, position_col: str = "position") -> DataFrame:
    """The k rows with the highest score, ties to the smaller key, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition, so it never sorts the table.
    """
    top = df.orderBy(F.col(score).desc_nulls_last(), F.col(entity).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc_nulls_last(), F.col(entity).asc())
    return top.withColumn(position_col, F.row_number().over(w).cast("int"))
