"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "kpiscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and Arrow transfer on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set does it fall back to a folder under the session's
    warehouse directory, which is the cluster's shared table location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the checkpoint folder, for steps that read them several times.

    Unlike a cached table they belong to this run alone, so a later run sees changed inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder a job writes its tables to: ``spark.kpiscope.output.dir`` or the warehouse."""
    root = spark.conf.get("spark.kpiscope.output.dir", None) or (_warehouse_dir(spark) + "/kpiscope")
    return f"{root.rstrip('/')}/{job}"
