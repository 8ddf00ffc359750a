"""Whether a failure model learned on one set of companies holds on another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiscope.functions import safe_ratio
from kpiscope.operators import evaluation as ev
from kpiscope.operators import modeling as mdl
from kpiscope.operators.ordering import asc, desc, ordered_rank
from kpiscope.plans.concurrency import run_concurrently
from kpiscope.session import settled


def model_transfer(sets: dict[str, DataFrame], features: list[str], label: str = "is_failed", entity: str = "company") -> DataFrame:
    """One row per pair of sets: how a model fitted on all of ``trained_on`` ranks the rows of ``tested_on``.

    Every set has ``entity``, ``label`` and ``features``; gaps count as 0.  A model keeps the scaler of its own set.
    ``precision`` and ``lift`` judge the tenth of rows with the highest probabilities.
    """
    rows = {name: settled(table.select(entity, label, *features)) for name, table in sets.items()}
    spark = next(iter(rows.values())).sparkSession
    models = dict(zip(rows, run_concurrently(
        [lambda t=table: mdl.fit_scorer(t, features, label) for table in rows.values()], spark=spark)))
    pair = ["trained_on", "tested_on"]
    scored = settled(reduce(DataFrame.unionByName, (
        table.select(F.lit(trained).alias(pair[0]), F.lit(tested).alias(pair[1]), entity, label, model.probability().alias("p"))
        for trained, model in models.items() for tested, table in rows.items())))
    sizes = settled(scored.groupBy(*pair).agg(F.count(F.lit(1)).alias("test_rows"), F.avg(label).alias("base_rate")))
    ranked = ordered_rank(scored, [desc("p"), asc(entity)], pair, rank_col="place")
    top = ranked.join(F.broadcast(sizes), pair).where(F.col("place") <= F.floor(F.col("test_rows") / 10)).groupBy(*pair).agg(
        F.avg(label).alias("precision"))
    auc = ev.roc_auc(scored, label, "p", by=tuple(pair)).select(*pair, "auc")
    return sizes.join(auc, pair).join(top, pair, "left").select(
        *pair, "test_rows", "base_rate", "auc", "precision", safe_ratio("precision", "base_rate").alias("lift"))
