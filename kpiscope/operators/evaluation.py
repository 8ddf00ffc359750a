"""Model evaluation as aggregations: reports, ROC, calibration and flag economics.

Everything is computed from per-score or per-class counts, so a table of any
size reduces to a few rows before anything is ordered; the ROC and the
intervention curve use the ordered prefix for their running counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiscope.operators.ordering import asc, desc, exact_quantiles, ordered_rank
from kpiscope.operators.warehouse import sql_with


def _ratio0(num, den) -> F.Column:
    """Ratio with a zero denominator giving 0 (report convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(df: DataFrame, label: str = "y", pred: str = "pred") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    c = df.agg(
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 0)).alias("tn"))
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    base = c.select(
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tp + tn).alias("correct"), (tp + fp + fn + tn).alias("n"))

    def f1(p: str, r: str) -> F.Column:
        return _ratio0(2 * F.col(p) * F.col(r), F.col(p) + F.col(r))

    base = base.withColumns({"f1_1": f1("p1", "r1"), "f1_0": f1("p0", "r0")})
    n = F.col("n")

    def wavg(a: str, b: str) -> F.Column:
        return _ratio0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)

    def row(name: str, p, r, f, support) -> F.Column:
        return F.struct(F.lit(name).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", none, none, _ratio0(F.col("correct"), n), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2, n),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), n),
    )
    out = base.select(F.inline(rows))
    return out.select("row_label", "precision", "recall", "f1", F.col("support").cast("bigint"))


def score_counts(df: DataFrame, label: str, score: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Positives and negatives per distinct score (of each group)."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"))


def roc_auc(df: DataFrame, label: str = "y", score: str = "p", buckets: int | None = None,
            by: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ordered correctly, ties half; one row per group of ``by``."""
    counts = score_counts(df, label, score, by)
    ranked = ordered_rank(counts, [asc("score")], by, rank_col="_r", running={"_neg_le": "neg"}, buckets=buckets)
    part = ranked.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_neg_le") - F.col("neg"))
              + F.col("pos").cast("double") * F.col("neg") * F.lit(0.5)).alias("_pairs"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"))
    pn = F.col("positives").cast("double") * F.col("negatives")
    auc = F.when(pn == 0, F.lit(None).cast("double")).otherwise(F.col("_pairs") / pn.cast("double"))
    return part.select(*by, auc.alias("auc"), "positives", "negatives")


def roc_curve(df: DataFrame, label: str = "y", score: str = "p", drop_intermediate: bool = True,
              buckets: int | None = None) -> DataFrame:
    """ROC points per distinct threshold, collinear interior points dropped, from (0, 0).

    Neighbouring points are found by joining on the point index, so the
    curve never needs a single-task window over all thresholds.
    """
    counts = score_counts(df, label, score)
    ranked = ordered_rank(counts, [desc("score")], rank_col="idx",
                          running={"tps": "pos", "fps": "neg"}, buckets=buckets)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K"))
    pts = ranked.select("idx", "score", "tps", "fps").crossJoin(F.broadcast(totals))
    if drop_intermediate:
        prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("tps").alias("tp_prev"),
                          F.col("fps").alias("fp_prev"))
        nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("tps").alias("tp_next"),
                         F.col("fps").alias("fp_next"))
        pts = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
        interior = F.col("tp_prev").isNotNull() & F.col("tp_next").isNotNull()
        same_step = ((F.col("tps") - F.col("tp_prev") == F.col("tp_next") - F.col("tps"))
                     & (F.col("fps") - F.col("fp_prev") == F.col("fp_next") - F.col("fps")))
        pts = pts.where(~(interior & same_step))

    def rate(a: str, b: str) -> F.Column:
        return F.when(F.col(b) == 0, F.lit(None).cast("double")).otherwise(F.col(a) / F.col(b).cast("double"))

    kept = pts.select(F.col("score").alias("threshold"), rate("fps", "N").alias("fpr"),
                      rate("tps", "P").alias("tpr"), F.col("idx"))
    start = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                          F.lit(0.0).alias("tpr"), F.lit(0).cast("long").alias("idx"))
    curve = start.unionByName(kept)
    renum = ordered_rank(curve, [asc("idx")], rank_col="point", buckets=buckets)
    return renum.select((F.col("point") - 1).cast("int").alias("point"), "threshold", "fpr", "tpr")


def brier_score(df: DataFrame, label: str = "y", p: str = "p") -> DataFrame:
    """Mean squared gap between predicted probability and outcome."""
    return df.agg(F.avg(F.pow(F.col(p) - F.col(label), 2)).alias("brier"),
                  F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def calibration_curve(df: DataFrame, label: str = "y", p: str = "p", bins: int = 10) -> DataFrame:
    """Observed rate against mean prediction in uniform, right-closed bins; empty bins omitted."""
    edges = [i / bins for i in range(1, bins)]
    b = sum((F.col(p) > F.lit(e)).cast("int") for e in edges)
    return (df.withColumn("bin", b.cast("int")).groupBy("bin")
            .agg(F.avg(p).alias("mean_predicted"), F.avg(F.col(label).cast("double")).alias("observed_rate"),
                 F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def flag_quality(df: DataFrame, label: str = "is_at_risk", flag: str = "flagged") -> DataFrame:
    """Flags raised, precision, recall, base rate and lift over random."""
    s = df.agg(F.count_if(F.col(flag) == 1).alias("flags"),
               F.count_if((F.col(flag) == 1) & (F.col(label) == 1)).alias("hits"),
               F.count_if(F.col(label) == 1).alias("positives"),
               F.count(F.lit(1)).alias("n"))

    def div(a: F.Column, b: F.Column) -> F.Column:
        return F.when(b == 0, F.lit(None).cast("double")).otherwise(a.cast("double") / b)

    out = s.select(F.col("flags").cast("bigint"), div(F.col("hits"), F.col("flags")).alias("precision"),
                   div(F.col("hits"), F.col("positives")).alias("recall"),
                   div(F.col("positives"), F.col("n")).alias("base_rate"))
    return out.withColumn("lift", div(F.col("precision"), F.col("base_rate")))


def flag_audit(df: DataFrame, entity: str = "startup_id", label: str = "is_at_risk",
               flag: str = "flagged") -> DataFrame:
    """Correct flag, false positive, miss or clear, per entity."""
    f, y = F.col(flag) == 1, F.col(label) == 1
    outcome = (F.when(f & y, "correct").when(f, "false_positive").when(y, "missed").otherwise("clear"))
    return df.select(entity, F.col(flag).cast("int").alias(flag), F.col(label).cast("int").alias(label),
                     outcome.alias("outcome"))


def score_separation(df: DataFrame, label: str = "is_at_risk", score: str = "risk_score",
                     buckets: int | None = None) -> DataFrame:
    """Score distribution per true class: n, mean, sample std, min, quartiles, max."""
    stats = df.groupBy(label).agg(F.count(F.col(score)).cast("bigint").alias("n"), F.avg(score).alias("mean"),
                                  F.stddev_samp(score).alias("std"), F.min(score).alias("min_value"),
                                  F.max(score).alias("max_value"))
    qs = exact_quantiles(df, score, [0.25, 0.5, 0.75], [label], buckets=buckets).select(
        label, F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return (stats.join(qs, label, "left")
            .select(F.col(label).cast("int").alias(label), "n", "mean", "std", "min_value", "p25", "p50", "p75",
                    "max_value"))


def intervention_curve(df: DataFrame, entity: str, label: str = "y", p: str = "p", cost: float = 5.0,
                       save_rate: float = 0.3, value: float = 50.0, steps: int = 25, step_pct: int = 2,
                       buckets: int | None = None) -> DataFrame:
    """Net value of intervening on the top 2%, 4%, ... of entities by predicted risk.

    For share j the first floor(n x j / 50) ranked rows are flagged.  Each row
    records the first share that reaches its rank, so the failures per share
    are a running count over ``steps`` rows instead of a scan per share.
    """
    n = df.count()
    per = 100 // step_pct  # shares are j / per of the rows
    ranked = ordered_rank(df.select(entity, label, p), [desc(p), asc(entity)], rank_col="_r", buckets=buckets,
                          n=n)
    first_step = F.expr(f"(_r * {per} + {n - 1}) div {max(n, 1)}")
    hits = (ranked.where(F.col(label) == 1).select(first_step.alias("j"))
            .where(F.col("j") <= steps).groupBy("j").agg(F.count(F.lit(1)).alias("_hits")))
    grid = df.sparkSession.range(1, steps + 1).withColumnRenamed("id", "j")
    w = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (grid.join(F.broadcast(hits), "j", "left")
             .withColumn("failures", F.coalesce(F.sum("_hits").over(w), F.lit(0)).cast("bigint"))
             .withColumn("flagged", F.expr(f"(j * {n}) div {per}").cast("bigint")))
    net = F.col("failures") * F.lit(save_rate * value) - F.lit(cost) * F.col("flagged")
    return curve.select((F.col("j") * step_pct).cast("int").alias("flag_pct"), "flagged", "failures",
                        net.cast("double").alias("net_value"),
                        F.when(F.col("flagged") == 0, F.lit(None).cast("double"))
                        .otherwise(net / F.col("flagged")).alias("net_per_flag"))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the highest net value, the smallest share among equals."""
    return curve.orderBy(F.col("net_value").desc(), F.col("flag_pct").asc()).limit(1)


# Reference SQL (DuckDB) bodies for the evaluation queries on fixed-formula
# US predictions; they run after the ``preds`` CTE of ``US_PREDICTIONS_SQL``.
US_PREDICTIONS_SQL = """
SELECT company_id, CAST(status = 'closed' AS INTEGER) AS y,
  round(1.0 / (1.0 + funding_total_usd / 2000000.0) * 1000) / 1000 AS p
FROM us_outcomes WHERE funding_total_usd IS NOT NULL
"""

CLASSIFICATION_REPORT_SQL = """
WITH c AS (SELECT CAST(count(*) FILTER (WHERE y = 1 AND p > 0.5) AS DOUBLE) AS tp,
                  CAST(count(*) FILTER (WHERE y = 0 AND p > 0.5) AS DOUBLE) AS fp,
                  CAST(count(*) FILTER (WHERE y = 1 AND p <= 0.5) AS DOUBLE) AS fn,
                  CAST(count(*) FILTER (WHERE y = 0 AND p <= 0.5) AS DOUBLE) AS tn FROM preds),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0, tp + fp + fn + tn AS n FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM m)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
  (f0 * (tn + fp) + f1 * (tp + fn)) / n, CAST(n AS BIGINT) FROM f
"""

ROC_AUC_SQL = """
SELECT CASE WHEN P = 0 OR N = 0 THEN NULL ELSE pairs / (P * N) END AS auc, CAST(P AS BIGINT) AS positives,
  CAST(N AS BIGINT) AS negatives
FROM (SELECT (SELECT count(*) FROM preds WHERE y = 1) AS P, (SELECT count(*) FROM preds WHERE y = 0) AS N,
       (SELECT coalesce(sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END), 0)
        FROM preds a JOIN preds b ON a.y = 1 AND b.y = 0) AS pairs)
"""

ROC_CURVE_SQL = """
WITH cnt AS (SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM preds GROUP BY p),
cum AS (SELECT p AS threshold, sum(pos) OVER w AS tps, sum(neg) OVER w AS fps,
          row_number() OVER (ORDER BY p DESC) AS idx
        FROM cnt WINDOW w AS (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
nb AS (SELECT *, lag(tps) OVER (ORDER BY idx) AS tp_prev, lead(tps) OVER (ORDER BY idx) AS tp_next,
              lag(fps) OVER (ORDER BY idx) AS fp_prev, lead(fps) OVER (ORDER BY idx) AS fp_next FROM cum),
kept AS (SELECT * FROM nb WHERE NOT (tp_prev IS NOT NULL AND tp_next IS NOT NULL
                                     AND tps - tp_prev = tp_next - tps AND fps - fp_prev = fp_next - fps)),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM cnt)
SELECT CAST(row_number() OVER (ORDER BY idx) - 1 AS INTEGER) AS point, threshold, fpr, tpr
FROM (SELECT 0 AS idx, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
      UNION ALL SELECT idx, threshold, fps / N, tps / P FROM kept, tot)
"""

BRIER_SCORE_SQL = "SELECT avg((p - y) * (p - y)) AS brier, count(*) AS n_rows FROM preds"

CALIBRATION_CURVE_SQL = """
SELECT bin, avg(p) AS mean_predicted, avg(y) AS observed_rate, count(*) AS n_rows
FROM (SELECT p, y, CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT
        + (p > 0.4)::INT + (p > 0.5)::INT + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT
        AS INTEGER) AS bin FROM preds)
GROUP BY bin
"""

INTERVENTION_ECONOMICS_SQL = """
WITH r AS (SELECT y, row_number() OVER (ORDER BY p DESC, company_id) AS rk, count(*) OVER () AS n FROM preds),
g AS (SELECT CAST(range AS INTEGER) AS j FROM range(1, 26)),
k AS (SELECT j, (j * (SELECT count(*) FROM preds)) // 50 AS flagged FROM g)
SELECT CAST(2 * k.j AS INTEGER) AS flag_pct, CAST(k.flagged AS BIGINT) AS flagged,
  CAST((SELECT count(*) FROM r WHERE r.y = 1 AND r.rk <= k.flagged) AS BIGINT) AS failures,
  CAST((SELECT count(*) FROM r WHERE r.y = 1 AND r.rk <= k.flagged) * 0.3 * 50 - 5 * k.flagged AS DOUBLE)
    AS net_value,
  CASE WHEN k.flagged = 0 THEN NULL ELSE
    ((SELECT count(*) FROM r WHERE r.y = 1 AND r.rk <= k.flagged) * 0.3 * 50 - 5 * k.flagged) / k.flagged END
    AS net_per_flag
FROM k
"""

BEST_THRESHOLD_SQL = f"""
SELECT * FROM ({INTERVENTION_ECONOMICS_SQL}) ORDER BY net_value DESC, flag_pct ASC LIMIT 1
"""


def us_predictions_sql(body: str) -> str:
    """A complete reference query over the fixed-formula US predictions."""
    return sql_with(("preds", US_PREDICTIONS_SQL), body=body)
