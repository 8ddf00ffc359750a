"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiscope.session import checkpoint_dir

BROADCAST_ROWS = 1_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``BATCH_BYTES``, however long the texts in them are.

    Spark cuts batches by rows alone unless told otherwise, and holds each in the executor and again in its Python
    worker.  The limit is a setting of the session, which keeps its own if it names one.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def pinned(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read from there.

    Later steps then see the same rows in the same partitions, also after lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` as a compressed table in the shared checkpoint folder.

    Every scan of it has the same partitions with the same rows in the same order, whatever columns it reads.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """``keys``, written once, and marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    For tables of a few plain columns.  Larger ones are left to an ordinary shuffled join.
    """
    keys = pinned(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
