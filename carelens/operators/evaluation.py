"""Model evaluation as jobs over scored tables.

Binary metrics are one conditional aggregate. The ROC curve needs running totals
over scores in descending order; instead of one unpartitioned window, scores are
cut into ranges at sampled quantiles, totalled per range, and the ranges'
offsets are added to per-range running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(scored: DataFrame) -> DataFrame:
    """accuracy, hard-label auc ((TPR + TNR) / 2), precision, recall, f1; zero denominators give 0."""
    y, p = F.col("label"), F.col("prediction")
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ((recall + _ratio(tn, tn + fp)) / 2).alias("auc"),
        precision.alias("precision"), recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"))


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str], descending: bool = True,
                   buckets: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before each row in the order of ``order_col``
    (a unique numeric key), computed range by range in parallel."""
    spark = df.sparkSession
    key = -F.col(order_col) if descending else F.col(order_col)
    keyed = df.withColumn("__k", key.cast("double"))
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({b for b in keyed.approxQuantile("__k", probs, 0.001) if b is not None}) if probs else []
    arr = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    keyed = keyed.withColumn("__b", F.size(F.filter(arr, lambda b: b <= F.col("__k"))))
    totals = {r["__b"]: r for r in keyed.groupBy("__b").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()}
    offsets = {c: [] for c in sum_cols}
    run = {c: 0.0 for c in sum_cols}
    for b in range(len(bounds) + 1):
        for c in sum_cols:
            offsets[c].append(run[c])
            run[c] += float(totals[b][c] or 0) if b in totals else 0.0
    w = Window.partitionBy("__b").orderBy("__k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed
    for c in sum_cols:
        off = F.array(*[F.lit(v) for v in offsets[c]])
        out = out.withColumn(f"cum_{c}", F.sum(c).over(w) + F.element_at(off, F.col("__b") + 1))
    return out.drop("__k", "__b")


def _score_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.col("probability").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).cast("double").alias("pos"),
        F.count_if(F.col("label") != 1).cast("double").alias("neg"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """One point per distinct score t: tpr = P(score >= t | positive), fpr likewise; no points dropped."""
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    p, n = totals["p"], totals["n"]
    if not p or not n:
        return scored.sparkSession.createDataFrame([], "threshold double, fpr double, tpr double")
    cum = running_totals(_score_counts(scored), "threshold", ["pos", "neg"], descending=True)
    return cum.select(F.col("threshold").cast("double"), (F.col("cum_neg") / F.lit(float(n))).alias("fpr"),
                      (F.col("cum_pos") / F.lit(float(p))).alias("tpr"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve: share of (positive, negative) pairs ranked correctly, ties half."""
    spark = scored.sparkSession
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("n")).first()
    p, n = totals["p"], totals["n"]
    if not p or not n:
        return spark.createDataFrame([(None,)], "auc double")
    cum = running_totals(_score_counts(scored), "threshold", ["neg"], descending=False)
    wins = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
    return cum.agg((wins / F.lit(float(p) * float(n))).alias("auc"))


def confusion_matrix(scored: DataFrame, classes: int = 5) -> DataFrame:
    """Counts over the full classes x classes grid, share = n / rows of that true label (0 if none)."""
    spark = scored.sparkSession
    grid = spark.range(classes * classes).select((F.col("id") / classes).cast("int").alias("label"),
                                                 (F.col("id") % classes).cast("int").alias("prediction"))
    counts = scored.groupBy(F.col("label").cast("int").alias("label"),
                            F.col("prediction").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    cells = grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    per_label = Window.partitionBy("label")
    total = F.sum("n").over(per_label)
    return cells.select("label", "prediction", "n", _ratio(F.col("n").cast("double"), total).alias("share"))


def loss_and_accuracy(scored: DataFrame, eps: float = 0.0) -> DataFrame:
    """Mean cross-entropy of the true class and arg-max accuracy in percent, every row weighted equally.

    ``eps`` > 0 floors the true-class probability so a confident miss costs -log(eps)
    instead of an infinite loss.
    """
    probs, y = F.col("probabilities"), F.col("label")
    arg = F.array_position(probs, F.array_max(probs)) - 1
    p_true = F.element_at(probs, y + 1)
    if eps > 0:
        p_true = F.greatest(p_true, F.lit(eps))
    return scored.agg(F.avg(-F.log(p_true)).alias("loss"),
                      (F.avg((arg == y).cast("double")) * 100).alias("accuracy"))


def contiguous_folds(numbered: DataFrame, n: int, k: int = 5, pos_col: str = "pos") -> DataFrame:
    """Fold of each row from its 0-based position: k contiguous folds, the first n mod k one larger."""
    q, r = divmod(n, k)
    pos = F.col(pos_col)
    big = r * (q + 1)
    fold = F.when(pos < big, (pos / F.lit(q + 1)).cast("int")).otherwise(
        F.lit(r) + ((pos - big) / F.lit(max(q, 1))).cast("int"))
    return numbered.withColumn("fold", fold.cast("int"))


# Reference SQL (DuckDB) for a scored table named ``scored`` (label, prediction[, probability]).
CLASSIFICATION_METRICS_TEMPLATE = """
WITH c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
                  count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn,
                  count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn FROM scored),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS re,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS sp FROM c)
SELECT CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       (re + sp) / 2 AS auc, pr AS precision, re AS recall,
       CASE WHEN pr + re = 0 THEN 0.0 ELSE 2 * pr * re / (pr + re) END AS f1 FROM r"""

ROC_CURVE_TEMPLATE = """
WITH t AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM scored),
s AS (SELECT probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY probability),
c AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS cp, sum(neg) OVER (ORDER BY threshold DESC) AS cn
      FROM s)
SELECT threshold::DOUBLE AS threshold, (cn / t.n)::DOUBLE AS fpr, (cp / t.p)::DOUBLE AS tpr
FROM c, t WHERE t.p > 0 AND t.n > 0"""

ROC_AUC_TEMPLATE = """
WITH t AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM scored),
s AS (SELECT probability, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM scored GROUP BY probability),
c AS (SELECT *, sum(neg) OVER (ORDER BY probability) - neg AS below FROM s)
SELECT CASE WHEN t.p = 0 OR t.n = 0 THEN NULL
            ELSE (SELECT sum(pos * (below + 0.5 * neg)) FROM c) / (t.p * t.n) END::DOUBLE AS auc FROM t"""
