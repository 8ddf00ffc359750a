"""Batches that tasks hand to Python are bounded in bytes, not only in rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from kpiscope.llm import quality
from kpiscope.llm.tables import BATCH_BYTES, BATCH_LIMIT, map_batches


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])


def test_long_texts_come_in_small_batches(spark):
    text = F.repeat(F.lit("word "), 100_000)
    documents = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"))
    spark.conf.unset(BATCH_LIMIT)
    try:
        quality.judge_documents(documents)
        found = documents.mapInArrow(_sizes, "n long, size long").collect()
        assert sum(r["n"] for r in found) == 60
        assert max(r["size"] for r in found) < BATCH_BYTES + 1_000_000
        # A limit that the session names itself stays.
        spark.conf.set(BATCH_LIMIT, str(2 * BATCH_BYTES))
        found = map_batches(documents, _sizes, "n long, size long").collect()
        assert BATCH_BYTES + 1_000_000 < max(r["size"] for r in found) < 2 * BATCH_BYTES + 1_000_000
    finally:
        spark.conf.unset(BATCH_LIMIT)
