"""Model preparation and logistic regression on MLlib.

Scaling statistics and class counts are single aggregate rows; the split is a
hash-ordered ranking within each class; the fit is MLlib's distributed
L-BFGS (one tree-aggregate per iteration), set up so that it minimizes

    C * sum_i w_i * logloss_i + 0.5 * |beta|^2      (intercept unpenalized)

which in MLlib's normalized form is regParam = 1 / (C * sum_i w_i) with
MLlib's own feature scaling switched off.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiscope.operators.ordering import asc, ordered_rank

# Relative spread below which a column counts as constant when standardizing.
CONSTANT_TOLERANCE = 1e-12
ROWS_PER_FIT_TASK = 500_000


def scaler_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row of means and population standard deviations: a fitted scaler."""
    return df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])


def standardize(df: DataFrame, cols: list[str], prefix: str = "", stats: DataFrame | None = None) -> DataFrame:
    """z-scores with the population standard deviation; a constant column gives 0.

    Means and deviations come from one aggregate row that is broadcast back;
    pass ``stats`` from :func:`scaler_stats` to apply a scaler fitted elsewhere.
    """
    stats = scaler_stats(df, cols) if stats is None else stats
    joined = df.crossJoin(F.broadcast(stats))
    out = {}
    for c in cols:
        m, s = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        constant = s.isNull() | (s <= F.lit(CONSTANT_TOLERANCE) * F.greatest(F.abs(m), F.lit(1.0)))
        out[f"{prefix}{c}"] = F.when(constant, F.lit(0.0)).otherwise((F.col(c) - m) / s)
    return joined.withColumns(out).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class value (a handful of rows reach the driver)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x class count) per class value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("companies"))
    totals = df.agg(F.count(F.lit(1)).alias("_n"))
    k = 2
    return (counts.crossJoin(F.broadcast(totals))
            .select(F.col(label).cast("int").alias(label), F.col("companies").cast("bigint"),
                    (F.col("_n") / (F.lit(k) * F.col("companies"))).alias("weight")))


def with_balanced_weights(df: DataFrame, label: str, counts: dict[int, int], out: str = "weight") -> DataFrame:
    n = sum(counts.values())
    expr = F.lit(None).cast("double")
    for cls, cnt in counts.items():
        expr = F.when(F.col(label) == cls, F.lit(n / (2.0 * cnt))).otherwise(expr)
    return df.withColumn(out, expr)


def test_quotas(counts: dict[int, int], test_share: float = 0.3) -> dict[int, int]:
    """Per-class test counts: ceil(share x n) in total, floor or ceil per class."""
    share = Fraction(str(test_share))
    n = sum(counts.values())
    total = -((-n * share.numerator) // share.denominator)
    exact = {c: Fraction(cnt) * share for c, cnt in counts.items()}
    quota = {c: int(v.numerator // v.denominator) for c, v in exact.items()}
    rest = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:max(rest, 0)]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, entity: str, label: str, test_share: float = 0.3, seed: int = 42,
                     out: str = "is_test", buckets: int | None = None) -> DataFrame:
    """Mark a class-stratified test set that depends only on the entity key and seed.

    Rows are ordered within their class by a seeded hash of the key, and the
    first quota of each class is the test set.
    """
    counts = class_counts(df, label)
    quota = test_quotas(counts, test_share)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(entity)))
    ranked = ordered_rank(keyed, [asc("_h"), asc(entity)], [label], rank_col="_cr", buckets=buckets)
    limit = F.lit(0)
    for cls, q in quota.items():
        limit = F.when(F.col(label) == cls, F.lit(q)).otherwise(limit)
    return ranked.withColumn(out, F.col("_cr") <= limit).drop("_h", "_cr")


def sized_for_fit(df: DataFrame, rows: int, rows_per_task: int = ROWS_PER_FIT_TASK) -> DataFrame:
    """Coalesce a training frame to about ``rows / rows_per_task`` partitions (never more than it has).

    Iterative learners run one or more jobs per iteration over the cached
    training set; many near-empty partitions make each iteration pay task
    overhead for nothing, while big inputs keep one task per slice of rows.
    """
    want = max(1, -(-rows // rows_per_task))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


@dataclass
class LogisticFit:
    model: LogisticRegressionModel
    features: list[str]

    def coefficients(self) -> list[tuple[str, float]]:
        return list(zip(self.features, [float(v) for v in self.model.coefficients.toArray()]))

    def predict(self, df: DataFrame, out: str = "p") -> DataFrame:
        """Probability of class 1 and the class at p > 0.5."""
        assembled = VectorAssembler(inputCols=self.features, outputCol="_features").transform(df)
        scored = self.model.transform(assembled)
        p = vector_to_array(F.col("probability"))[1]
        return scored.withColumn(out, p).drop("_features", "rawPrediction", "probability", "prediction")


def logistic_fit(train: DataFrame, features: list[str], label: str, c: float = 1.0, weighted: bool = True,
                 max_iter: int = 1000, tol: float = 1e-12) -> LogisticFit:
    """L2 logistic regression with balanced class weights and a free intercept."""
    counts = class_counts(train, label)
    weighted_df = with_balanced_weights(train, label, counts) if weighted else train.withColumn("weight", F.lit(1.0))
    weight_sum = float(sum(counts.values()))
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        weighted_df.select(*features, F.col(label).cast("double").alias("_label"), "weight"))
    assembled = sized_for_fit(assembled, int(weight_sum)).persist()
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="weight",
                            regParam=1.0 / (c * weight_sum), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(assembled)
    assembled.unpersist()
    return LogisticFit(model, list(features))


@dataclass(frozen=True)
class FittedScorer:
    """A scaler and a logistic model in one: weights for features as they come, with gaps counting as 0."""
    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self) -> F.Column:
        return linear_probability(self.features, F.lit(self.intercept), [F.lit(w) for w in self.weights])


def linear_probability(features: list[str] | tuple[str, ...], intercept: F.Column, weights: list[F.Column]) -> F.Column:
    """Logistic function of a weighted sum of features; a missing feature counts as 0."""
    total = intercept
    for feature, weight in zip(features, weights):
        total = total + weight * F.coalesce(F.col(feature).cast("double"), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_scorer(train: DataFrame, features: list[str], label: str) -> FittedScorer:
    """Fit scaler, class weights and logistic regression on ``train`` alone, for use on any other rows."""
    filled = train.select(F.col(label), *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    stats = scaler_stats(filled, features).first()
    fixed = train.sparkSession.createDataFrame([tuple(stats)], ", ".join(f"`{c}` double" for c in stats.__fields__))
    fit = logistic_fit(standardize(filled, features, stats=fixed), features, label)
    weights, intercept = [], float(fit.model.intercept)
    for feature, coefficient in fit.coefficients():
        mean, spread = stats[f"_m_{feature}"], stats[f"_s_{feature}"]
        constant = spread is None or spread <= CONSTANT_TOLERANCE * max(abs(mean), 1.0)
        weights.append(0.0 if constant else coefficient / spread)
        intercept -= weights[-1] * mean
    return FittedScorer(tuple(features), tuple(weights), intercept)


def coefficient_table(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """Coefficients, most protective (lowest) first, numbered from 1 (one row per feature)."""
    rows = sorted(fit.coefficients(), key=lambda kv: (kv[1], kv[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(rows)],
                                 "position int, feature string, coefficient double")


# Reference SQL (DuckDB) bodies over a ``labelled`` CTE of (id, label, features).
CLASS_WEIGHTS_SQL = """
SELECT is_at_risk, count(*) AS companies, (SELECT count(*) FROM labelled) / (2.0 * count(*)) AS weight
FROM labelled GROUP BY is_at_risk
"""


def standardize_sql(features: list[str]) -> str:
    """Population z-scores with gaps set to 0; a constant column gives 0."""
    filled = ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in features)
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in features)
    zs = ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} <= 1e-12 * greatest(abs(m_{c}), 1.0) THEN 0.0 "
                   f"ELSE ({c} - m_{c}) / s_{c} END AS z_{c}" for c in features)
    return (f"WITH f AS (SELECT startup_id, {filled} FROM labelled), st AS (SELECT {stats} FROM f)\n"
            f"SELECT startup_id, {zs} FROM f, st")
