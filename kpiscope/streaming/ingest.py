"""Structured Streaming ingestion of KPI submissions into the current panel.

Submissions are read from a folder (or file) of Parquet with an explicit
schema.  New ones are first landed in slices of their report time, earliest
first, and a second stream reads the slices in that order.  Each micro-batch is merged into the panel table with the idempotent
upsert, keyed by the micro-batch id, so Spark's checkpointed offsets plus the
manifest give exactly-once results across restarts.  Nothing is dropped as
late: there is no watermark, revisions months after their month still win
on (reported_at, submission_id).

The cash-cliff variant recomputes only the months a micro-batch touched from
the merged panel and swaps those month partitions of the cliff table, so a
revision that moves a company between bands is reflected immediately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.operators.portfolio import cash_cliff
from kpiscope.sources import MONTHLY_METRICS_SCHEMA, read_partitioned
from kpiscope.streaming.upsert import merge_batch, merge_registered, read_panel


def _stream(spark: SparkSession, source_dir: str, name_glob: str | None, files_per_trigger: int,
            nested: bool = False) -> DataFrame:
    reader = spark.readStream.schema(MONTHLY_METRICS_SCHEMA).options(
        maxFilesPerTrigger=files_per_trigger, recursiveFileLookup=nested)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source_dir)


def land_in_order(spark: SparkSession, source_dir: str, landing: str, checkpoint: str, name_glob: str | None = None,
                  files_per_trigger: int = 256) -> None:
    """Copy new submissions to ``landing``, one quarter of ``reported_at`` after another.

    File streams take the oldest files first, so they read the slices in this order.  A repeated micro-batch writes
    the same slices again.
    """
    quarter = F.year("reported_at") * 4 + F.quarter("reported_at")

    def land(batch: DataFrame, batch_id: int) -> None:
        for number in sorted(r[0] for r in batch.select(quarter).distinct().collect()):
            batch.where(quarter == number).write.mode("overwrite").parquet(f"{landing}/{batch_id:08d}-{number}")

    (_stream(spark, source_dir, name_glob, files_per_trigger).writeStream.foreachBatch(land)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def ingest_submissions(spark: SparkSession, source_dir: str, known_ids: DataFrame, root: str, checkpoint: str,
                       name_glob: str | None = None, files_per_trigger: int = 256,
                       with_cash_cliff: bool = False) -> DataFrame:
    """Run the stream over the landing folder until it is drained; returns the panel table.

    ``name_glob`` restricts the stream to matching file names in the folder.
    ``files_per_trigger`` bounds each micro-batch; larger batches mean fewer
    rewrites of the touched month partitions (the merged panel is the same
    for any batch size).
    """
    ids = known_ids.select("startup_id").where(F.col("startup_id").isNotNull()).distinct()

    def refresh_cash_cliff(months: list[str]) -> None:
        if with_cash_cliff and months:
            touched = read_panel(spark, root).where(F.col("month").isin(months))
            (cash_cliff(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month").parquet(f"{root}/cash_cliff"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, root, int(batch_id), batch, ids)
        if with_cash_cliff:
            refresh_cash_cliff([r["month"] for r in batch.where(F.col("month").isNotNull())
                                .select("month").distinct().collect()])

    land_in_order(spark, source_dir, f"{root}/ordered", f"{checkpoint}/landing", name_glob)
    query = (_stream(spark, f"{root}/ordered", None, files_per_trigger, nested=True).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{checkpoint}/merging_sides").trigger(availableNow=True).start())
    query.awaitTermination()
    refresh_cash_cliff(merge_registered(spark, root, ids))
    return read_panel(spark, root)


def read_cash_cliff(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, f"{root}/cash_cliff").select("month", "danger", "critical", "reporting")
