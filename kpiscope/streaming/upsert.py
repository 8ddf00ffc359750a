"""Keep the month-partitioned panel current as submission batches arrive.

A batch is merged without a table format that supports MERGE:

1. companies that the register lacks are found among the batch's distinct ids; their submissions and those with a
   null key go to the quarantine, partitioned by batch;
2. only the months the batch touches are read back from the table (partition pruning) and reduced, together with the
   batch, to the current row per (startup_id, month), in slices of a bounded number of rows;
3. every month has two sides, of which one is current.  The merged months replace the other side, so they are written
   once, and a stop in between leaves the current rows whole;
4. a manifest records the batch as committed with its months, which makes their new sides the current ones.

Submissions are first landed once, partitioned by batch, so every merge
reads only its own batch (partition pruning) rather than the whole input.

A company may be registered after its first submissions.  Every run therefore
ends by merging the quarantined rows whose company is known by now.

Every step is idempotent - a later (reported_at, submission_id) always wins -
so replaying a batch changes nothing, and a run stopped anywhere resumes
from the manifest: committed batches are skipped, others merged again.
"""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kpiscope.functions import nan_to_null
from kpiscope.operators import warehouse as wh
from kpiscope.session import settled
from kpiscope.sources import MONTHLY_METRICS_SCHEMA, read_partitioned

# Manifest id of the submissions that left the quarantine.
RELEASED = -1
MANIFEST_SCHEMA = "batch_id long, mark string, state string, months array<string>"
PANEL_SCHEMA = T.StructType([MONTHLY_METRICS_SCHEMA[c] for c in wh.PANEL_COLUMNS])
# Rows that one task merges, and unknown companies that are sent to every task instead of being shuffled.
MERGED_ROWS = 500_000
BROADCAST_IDS = 1_000_000


def table_root_for(base: str, source: str) -> str:
    """A stable folder per input source, so state from another input is never resumed."""
    return f"{base.rstrip('/')}/{hashlib.sha1(source.encode()).hexdigest()[:16]}"


def _read_or_none(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def _merges(spark: SparkSession, root: str) -> list[Row]:
    """The merges recorded as committed, each with the months it wrote."""
    manifest = _read_or_none(spark, f"{root}/_manifest", MANIFEST_SCHEMA)
    return [] if manifest is None else manifest.where("state = 'committed' AND months IS NOT NULL").collect()


def manifest_states(spark: SparkSession, root: str) -> dict[tuple[int, str], str]:
    """The recorded state per batch id and mark of its content."""
    return {(r["batch_id"], r["mark"]): r["state"] for r in _merges(spark, root)}


def _record(spark: SparkSession, root: str, batch_id: int, mark: str, months: list[str]) -> None:
    spark.createDataFrame([(batch_id, mark, "committed", months)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_manifest")


def _current_rows(spark: SparkSession, root: str, merges: list[Row]) -> DataFrame:
    """The panel after ``merges``: of every month the side written last."""
    written = Counter(month for merge in merges for month in merge["months"])
    sides = [[month for month, times in written.items() if times % 2 == side] for side in (0, 1)]
    if not written:
        return spark.createDataFrame([], PANEL_SCHEMA)
    # An empty month is stored as a null partition.
    month = F.coalesce("month", F.lit(""))
    stored = spark.read.schema(T.StructType([*PANEL_SCHEMA, T.StructField("side", T.IntegerType())])).parquet(f"{root}/panel_sides")
    return stored.where((F.col("side") == 0) & month.isin(sides[0]) | (F.col("side") == 1) & month.isin(sides[1])).withColumn(
        "month", month).select(*wh.PANEL_COLUMNS)


def _unknown_ids(batch: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Companies of a batch that are not registered.  They are few as a rule, so no raw row is shuffled to find theirs.

    Both lists of ids are grouped together: Spark would move a join ahead of the grouping, to the raw rows.
    """
    ids = batch.select("startup_id", F.lit(False).alias("known")).unionByName(
        known_ids.select("startup_id", F.lit(True).alias("known"))).where(F.col("startup_id").isNotNull())
    unknown = settled(ids.groupBy("startup_id").agg(F.bool_or("known").alias("known")).where("NOT known").select("startup_id"))
    return unknown.hint("broadcast" if unknown.count() <= BROADCAST_IDS else "shuffle_hash")


def _merged(rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """The current row per (startup_id, month) of ``rows``, whose months have the given numbers of rows.

    A task takes one month or a slice of its companies, so its memory does not grow with the table, and it writes one file.
    """
    places, tasks = [], 0
    for month, size in sorted(sizes.items()):
        slices = -(-size // MERGED_ROWS)
        places.append((month, tasks, slices))
        tasks += slices
    place = rows.sparkSession.createDataFrame(places, "month string, first int, slices int")
    placed = rows.join(F.broadcast(place), "month").select(
        *wh.PANEL_COLUMNS, (F.col("first") + F.pmod(F.hash("startup_id"), "slices")).alias("task"),
        F.xxhash64("startup_id").alias("code"))
    # Grouping sorts by the first column: numbers compare faster than ids that begin alike.
    latest = placed.repartitionById(tasks, F.col("task")).groupBy("code", "task", "startup_id", "month").agg(
        F.max_by(F.struct(*wh.PANEL_VALUE_COLUMNS), F.struct("reported_at", "submission_id")).alias("_r"))
    doubles = [f.name for f in PANEL_SCHEMA if isinstance(f.dataType, T.DoubleType)]
    return latest.select("startup_id", "month", "_r.*").withColumns({c: nan_to_null(c) for c in doubles})


def merge_batch(spark: SparkSession, root: str, batch_id: int, batch: DataFrame, known_ids: DataFrame, mark: str = "") -> None:
    """Merge one batch of raw submissions into the panel under ``root``; safe to repeat.

    ``mark`` tells contents of one batch apart: a batch that has changed is merged again.
    """
    merges = _merges(spark, root)
    if any((m["batch_id"], m["mark"]) == (batch_id, mark) for m in merges):
        return
    unknown = _unknown_ids(batch, known_ids)
    (wh.set_aside(batch, batch.where(F.col("month").isNotNull()).join(unknown, "startup_id", "left_semi"))
     .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/quarantine"))
    valid = batch.where(F.col("startup_id").isNotNull() & F.col("month").isNotNull()).join(unknown, "startup_id", "left_anti")
    stored = _current_rows(spark, root, merges)
    sizes = {r["month"]: r["n"] for r in valid.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    if sizes:
        stored = stored.where(F.col("month").isin(list(sizes)))
        for r in stored.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect():
            sizes[r["month"]] += r["n"]
        written = Counter(month for merge in merges for month in merge["months"])
        # The first merge of a month writes side 1, the second side 0, and so on.
        side = F.col("month").isin([m for m in sizes if written[m] % 2 == 0]).cast("int")
        (_merged(stored.unionByName(valid.select(*wh.PANEL_COLUMNS)), sizes).withColumn("side", side)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("side", "month")
         .parquet(f"{root}/panel_sides"))
    _record(spark, root, batch_id, mark, list(sizes))


def merge_registered(spark: SparkSession, root: str, known_ids: DataFrame) -> list[str]:
    """Merge quarantined submissions of companies registered since; returns the months they belong to.

    The quarantine itself only grows, so a stop in between loses nothing; :func:`read_quarantine` leaves merged rows out.
    """
    held = _read_or_none(spark, f"{root}/quarantine")
    if held is None:
        return []
    ready = settled(held.where("reason = 'unknown company'").join(known_ids.select("startup_id"), "startup_id", "left_semi")
                    .drop("reason", "batch_id").dropDuplicates(["submission_id"]))
    mark = ready.agg(_content()).first()[0]
    months = [r["month"] for r in ready.select("month").distinct().collect()]
    if not months or manifest_states(spark, root).get((RELEASED, mark)) == "committed":
        return []
    merge_batch(spark, root, RELEASED, ready, known_ids, mark=mark)
    return months


def read_quarantine(spark: SparkSession, root: str, known_ids: DataFrame) -> DataFrame:
    """Submissions that are still kept out of the panel, with the reason."""
    held = spark.read.parquet(f"{root}/quarantine").drop("batch_id").dropDuplicates(["submission_id"])
    unknown = held.where("reason = 'unknown company'").join(known_ids.select("startup_id"), "startup_id", "left_anti")
    return held.where("reason != 'unknown company'").unionByName(unknown)


def _content() -> F.Column:
    """A mark that tells different sets of submissions apart."""
    return F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(F.xxhash64("submission_id", "reported_at")))


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    return _current_rows(spark, root, _merges(spark, root))


def reported_batches(metrics: DataFrame, first_cut: str = "2024-07-01") -> DataFrame:
    """Batch id per submission: 0 before ``first_cut`` (UTC), then one per calendar quarter."""
    ts = F.col("reported_at")
    quarter = F.year(ts) * 4 + F.quarter(ts) - 1
    return metrics.withColumn(
        "batch_id", F.when(ts < F.lit(first_cut).cast("timestamp"), F.lit(0)).otherwise(quarter).cast("long"))


def upsert_in_batches(spark: SparkSession, root: str, metrics: DataFrame, known_ids: DataFrame,
                      first_cut: str = "2024-07-01") -> DataFrame:
    """Merge the submissions batch by batch, in order, resuming from the manifest."""
    landing = land_batches(spark, root, metrics, first_cut)
    marks = sorted((int(r["batch_id"]), r["mark"]) for r in landing.groupBy("batch_id").agg(_content().alias("mark")).collect())
    known = known_ids.select("startup_id").where(F.col("startup_id").isNotNull()).distinct().persist()
    for batch_id, mark in marks:
        merge_batch(spark, root, batch_id, landing.where(F.col("batch_id") == batch_id).drop("batch_id"),
                    known, mark)
    merge_registered(spark, root, known)
    known.unpersist()
    return read_panel(spark, root)


def land_batches(spark: SparkSession, root: str, metrics: DataFrame, first_cut: str = "2024-07-01") -> DataFrame:
    """Tag submissions with their batch and write them once, partitioned by batch.

    Each merge then reads only its own batch's partition instead of scanning
    every submission again.  Every run lands the submissions anew, so that late
    ones are seen.
    """
    landing = f"{root}/_landing"
    reported_batches(metrics, first_cut).write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("batch_id").parquet(landing)
    return read_partitioned(spark, landing, ("batch_id",)).withColumn("batch_id", F.col("batch_id").cast("long"))
