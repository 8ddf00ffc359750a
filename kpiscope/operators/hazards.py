"""Proportional hazards: what shortens a company's life, with everything else held equal."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.operators import modeling as mdl
from kpiscope.session import settled

MAX_STEPS = 50
TOLERANCE = 1e-9


def _likelihood(rows: DataFrame, features: list[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Partial log-likelihood at ``weights`` with its slope and its negated curvature; one pass over ``rows``.

    Failures at equal times share one full risk set.
    """
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    score = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, features)), F.lit(0.0))
    hazard, failed = F.exp(F.col("_score")), F.col("event") == 1
    times = rows.withColumn("_score", score).groupBy("duration_years").agg(
        F.count_if(failed).alias("d"), F.sum(F.when(failed, F.col("_score"))).alias("own"), F.sum(hazard).alias("s"),
        *[F.sum(F.when(failed, F.col(c))).alias(f"own{i}") for i, c in enumerate(features)],
        *[F.sum(hazard * F.col(c)).alias(f"s{i}") for i, c in enumerate(features)],
        *[F.sum(hazard * F.col(features[i]) * F.col(features[j])).alias(f"s{i}_{j}") for i, j in pairs])
    # Durations are whole days below a cap, so their number does not grow with the rows.
    later = Window.orderBy(F.col("duration_years").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = times.select("d", "own", *[f"own{i}" for i in range(k)], *[
        F.sum(c).over(later).alias(c) for c in ("s", *(f"s{i}" for i in range(k)), *(f"s{i}_{j}" for i, j in pairs))]).where("d > 0")

    def mean(name: str) -> F.Column:
        return F.col(name) / F.col("s")

    found = at_risk.agg(F.sum(F.col("own") - F.col("d") * F.log("s")),
                        *[F.sum(F.col(f"own{i}") - F.col("d") * mean(f"s{i}")) for i in range(k)],
                        *[F.sum(F.col("d") * (mean(f"s{i}_{j}") - mean(f"s{i}") * mean(f"s{j}"))) for i, j in pairs]).first()
    curvature = np.zeros((k, k))
    for (i, j), value in zip(pairs, found[1 + k:]):
        curvature[i, j] = curvature[j, i] = value
    return found[0], np.array(found[1:1 + k]), curvature


def hazard_ratios(rows: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: coefficient, hazard ratio per standard deviation, standard error and 95% range.

    ``rows`` has ``duration_years``, ``event`` (1: failed then, 0: still alive) and the features without gaps.  The fit
    is Newton's method on the partial likelihood.  A constant feature, or any feature where nothing failed, has
    the coefficient 0 and no standard error.
    """
    spark = rows.sparkSession
    rows = settled(mdl.standardize(rows.select("duration_years", "event", *[F.col(c).cast("double") for c in features]), features))
    spread = rows.agg(F.count_if(F.col("event") == 1), *[F.max(F.abs(c)) for c in features]).first()
    used = [c for c, most in zip(features, spread[1:]) if spread[0] and most]
    weights, errors = np.zeros(len(used)), np.zeros(len(used))
    if used:
        value, slope, curvature = _likelihood(rows, used, weights)
        for _ in range(MAX_STEPS):
            step = np.linalg.solve(curvature, slope)
            if np.abs(step).max() < TOLERANCE:
                break
            tried = _likelihood(rows, used, weights + step)
            while not tried[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > TOLERANCE:
                step /= 2
                tried = _likelihood(rows, used, weights + step)
            weights, (value, slope, curvature) = weights + step, tried
        errors = np.sqrt(np.diag(np.linalg.inv(curvature)))
    fitted = {c: (float(b), math.exp(b), float(e), math.exp(b - 1.96 * e), math.exp(b + 1.96 * e))
              for c, b, e in zip(used, weights, errors)}
    return spark.createDataFrame([(c, *fitted.get(c, (0.0, 1.0, None, None, None))) for c in features],
                                 "feature string, coefficient double, hazard_ratio double, std_error double, "
                                 "ratio_low double, ratio_high double")
