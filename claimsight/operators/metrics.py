"""Model evaluation from a table of predictions.

Every operator takes rows of (label, prediction, probability) plus grouping
columns such as model and split, so the same code evaluates logged
predictions, cross-validation folds and freshly scored test data.  Counts
come from one grouped aggregate; curve points come from per-threshold counts
with range-partitioned running sums (no single-task window per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsight.functions.ranking import grouped_running_totals, join_null_safe

GROUP = ("model_name", "split")

# Models in their preferred order; ties in model selection go to the earlier one.
MODEL_ORDER = ["logistic_regression", "random_forest", "xgboost", "gradient_boosting"]


def _div0(a: Column, b: Column) -> Column:
    """a / b, with 0/0 (or any zero divisor) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))


def confusion_counts(preds: DataFrame, group_cols: Sequence[str] = GROUP, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp and n per group in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return preds.groupBy(*group_cols).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Four cells per group, each with its count and % of its true class (NULL if the class is absent)."""
    c = confusion_counts(preds, group_cols)
    cells = [(0, 0, "tn", "fp"), (0, 1, "fp", "tn"), (1, 0, "fn", "tp"), (1, 1, "tp", "fn")]
    arr = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("count"),
                             F.try_divide(F.lit(100.0) * F.col(k), (F.col(k) + F.col(o)).cast("double"))
                             .alias("pct_of_actual")) for a, p, k, o in cells])
    return c.select(*group_cols, F.inline(arr))


def _with_class_metrics(c: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(k) for k in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    return c.select("*", p0.alias("precision_class_0"), r0.alias("recall_class_0"),
                    p1.alias("precision_class_1"), r1.alias("recall_class_1"),
                    (tn + fp).alias("support_0"), (tp + fn).alias("support_1"),
                    _div0(tp + tn, F.col("n")).alias("accuracy")).select(
        "*", _f1(F.col("precision_class_0"), F.col("recall_class_0")).alias("f1_class_0"),
        _f1(F.col("precision_class_1"), F.col("recall_class_1")).alias("f1_class_1"))


def _weighted(metric: str) -> Column:
    s0, s1 = F.col("support_0"), F.col("support_1")
    return _div0(s0 * F.col(f"{metric}_class_0") + s1 * F.col(f"{metric}_class_1"), s0 + s1)


def classification_metrics(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Accuracy, per-class and support-weighted precision, recall and F1 per group."""
    m = _with_class_metrics(confusion_counts(preds, group_cols))
    return m.select(*group_cols, "accuracy", "precision_class_0", "recall_class_0", "f1_class_0",
                    "precision_class_1", "recall_class_1", "f1_class_1",
                    _weighted("precision").alias("precision_weighted"), _weighted("recall").alias("recall_weighted"),
                    _weighted("f1").alias("f1_weighted"))


def classification_report(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' per group."""
    m = _with_class_metrics(confusion_counts(preds, group_cols))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    c = F.col
    arr = F.array(
        row("0", c("precision_class_0"), c("recall_class_0"), c("f1_class_0"), c("support_0")),
        row("1", c("precision_class_1"), c("recall_class_1"), c("f1_class_1"), c("support_1")),
        row("accuracy", F.lit(None), F.lit(None), c("accuracy"), c("n")),
        row("macro avg", (c("precision_class_0") + c("precision_class_1")) / 2,
            (c("recall_class_0") + c("recall_class_1")) / 2, (c("f1_class_0") + c("f1_class_1")) / 2, c("n")),
        row("weighted avg", _weighted("precision"), _weighted("recall"), _weighted("f1"), c("n")),
    )
    return m.select(*group_cols, F.inline(arr))


def threshold_counts(preds: DataFrame, group_cols: Sequence[str] = GROUP, with_next: bool = False) -> DataFrame:
    """Per group and distinct probability: positives, negatives, running totals and class totals.

    Rows with a NULL probability are left out.  ``cum_pos``/``cum_neg`` count
    rows with probability >= the threshold.
    """
    pts = (preds.where(F.col("probability").isNotNull())
           .groupBy(*group_cols, "probability")
           .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    totals = pts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = grouped_running_totals(pts, group_cols, "probability", ["pos", "neg"], with_next=with_next)
    return join_null_safe(cum, totals, list(group_cols))


def roc_auc(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC AUC per group, ties counted half: sum over thresholds of neg * (pos above + pos here / 2)."""
    t = threshold_counts(preds, group_cols)
    auc = t.groupBy(*group_cols, "P", "N").agg(
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_s"))
    return (auc.where((F.col("P") > 0) & (F.col("N") > 0))
            .select(*group_cols, (F.col("P") * F.col("N")).cast("long").alias("pairs"),
                    (F.col("_s") / (F.col("P") * F.col("N"))).alias("roc_auc")))


def approx_roc_auc(preds: DataFrame, group_cols: Sequence[str] = GROUP, bins: int = 1024) -> DataFrame:
    """ROC AUC from a histogram of probabilities (ties within a bin counted half).

    The bins are cut at approximate quantiles of each group, so they hold about equal numbers of
    rows however crowded the probabilities are, and each cut is a bin of its own, so a common
    value shares none.  The error is at most half the share of (positive, negative) pairs that
    share a bin, about 1 / ``bins``.  ``bins`` is a power of two.
    """
    scored = preds.where(F.col("probability").isNotNull())
    cuts = scored.groupBy(*group_cols).agg(F.percentile_approx(
        "probability", [i / bins for i in range(1, bins)], 20 * bins).alias("_cuts"))
    steps = F.array(*[F.lit(bins >> i) for i in range(1, bins.bit_length())])
    # Binary search: how many cuts lie below the probability.
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get("_cuts", at + step - 1) < F.col("probability"), step).otherwise(0))
    placed = join_null_safe(scored, F.broadcast(cuts), list(group_cols)).withColumn("_below", below)
    on_cut = F.coalesce(F.get("_cuts", F.col("_below")) == F.col("probability"), F.lit(False))
    h = placed.groupBy(*group_cols, (2 * F.col("_below") + F.when(on_cut, 1).otherwise(0)).alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    # At most 2 x bins rows of a group reach this window.
    above = Window.partitionBy(*group_cols).orderBy(F.desc("bin"))
    auc = h.withColumn("cum_pos", F.sum("pos").over(above)).groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_s"))
    return (auc.where((F.col("P") > 0) & (F.col("N") > 0))
            .select(*group_cols, (F.col("_s") / (F.col("P") * F.col("N"))).alias("approx_roc_auc")))


def roc_curve(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """ROC points per group, highest threshold first, from (0, 0); collinear interior points dropped.

    A point is kept when it is the first or last threshold or when the step to
    the next point differs from the step from the previous one in either count
    (equivalently: its counts differ from the next threshold's counts).
    """
    t = threshold_counts(preds, group_cols, with_next=True).where((F.col("P") > 0) & (F.col("N") > 0))
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    keep = (first | ~F.col("has_next") | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    kept = t.where(keep).withColumn("one", F.lit(1))
    numbered = grouped_running_totals(kept, group_cols, "probability", ["one"])
    points = numbered.select(*group_cols, F.col("cum_one").cast("int").alias("point_index"),
                             F.col("probability").alias("threshold"),
                             (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = (t.select(*group_cols).distinct()
              .select(*group_cols, F.lit(0).alias("point_index"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(points)


def precision_recall_curve(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Precision and recall at every distinct threshold, plus the end point (recall 0, precision 1)."""
    t = threshold_counts(preds, group_cols).where(F.col("P") > 0)
    pts = t.select(*group_cols, F.col("probability").alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                   (F.col("cum_pos") / F.col("P")).alias("recall"))
    end = (t.select(*group_cols).distinct()
           .select(*group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                   F.lit(0.0).alias("recall")))
    return pts.unionByName(end)


def average_precision(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Step-wise area under the precision-recall curve: sum of (recall gain) x precision, no interpolation."""
    t = threshold_counts(preds, group_cols).where(F.col("P") > 0)
    return t.groupBy(*group_cols).agg(
        F.sum((F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))))
        .alias("average_precision"))


def prediction_error(preds: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """Mean squared error and R squared of the hard 0/1 predictions."""
    e = (F.col("label") - F.col("prediction")).cast("double")
    g = preds.groupBy(*group_cols).agg(F.avg(e * e).alias("mse"), F.sum(e * e).alias("_sse"),
                                       F.var_pop(F.col("label").cast("double")).alias("_var"),
                                       F.count(F.lit(1)).alias("_n"))
    sst = F.col("_var") * F.col("_n")
    return g.select(*group_cols, "mse", F.when(sst != 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def _model_rank() -> Column:
    name = F.col("model_name")
    idx = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), name)
    return F.when(idx > 0, idx).otherwise(F.lit(len(MODEL_ORDER) + 1))


def model_comparison(preds: DataFrame, split: str = "test") -> DataFrame:
    """Five test metrics per model and which model is best by weighted F1."""
    rows = preds.where(F.col("split") == split)
    m = classification_metrics(rows, ["model_name"])
    auc = roc_auc(rows, ["model_name"])
    out = m.join(auc, "model_name", "left").select(
        "model_name", "accuracy", F.col("precision_weighted").alias("precision"),
        F.col("recall_weighted").alias("recall"), F.col("f1_weighted").alias("f1"),
        F.coalesce(F.col("roc_auc"), F.lit(0.0)).alias("roc_auc"))
    return _pick_best(out, "f1")


def _pick_best(df: DataFrame, score: str) -> DataFrame:
    """Flag the row with the highest ``score``; ties to the earlier model in MODEL_ORDER, then by name."""
    ranked = df.select("*", _model_rank().alias("_r"))
    best = ranked.agg(F.min(F.struct((-F.col(score)).alias("neg"), F.col("_r"), F.col("model_name"))).alias("_b"))
    return ranked.crossJoin(F.broadcast(best)).select(
        *df.columns, (F.col("model_name") == F.col("_b.model_name")).alias("is_best"))


def select_best_model(preds: DataFrame, split: str = "validation") -> DataFrame:
    """Accuracy and weighted F1 per model on validation rows, flagging the best by weighted F1."""
    m = classification_metrics(preds.where(F.col("split") == split), ["model_name"])
    return _pick_best(m.select("model_name", "accuracy", "f1_weighted"), "f1_weighted")


def model_recommendations(preds: DataFrame, split: str = "test") -> DataFrame:
    """A readiness verdict from the best weighted F1, and warnings for low fraud recall or precision."""
    rows = preds.where(F.col("split") == split)
    comp = model_comparison(preds, split)
    best_f1 = comp.agg(F.max("f1").alias("b"))
    readiness = best_f1.select(
        F.lit(None).cast("string").alias("model_name"), F.lit("readiness").alias("kind"),
        F.when(F.col("b") > 0.8, "Model performance is good and ready for deployment.")
        .when(F.col("b") > 0.7, "Model performance is acceptable but could benefit from further tuning.")
        .otherwise("Model performance needs improvement before deployment.").alias("message"))
    m = classification_metrics(rows, ["model_name"])
    low_recall = m.where(F.col("recall_class_1") < 0.7).select(
        "model_name", F.lit("low_recall").alias("kind"),
        F.format_string("%s: Low fraud recall (%.3f). Consider adjusting decision threshold or addressing class "
                        "imbalance.", F.col("model_name"), F.col("recall_class_1")).alias("message"))
    low_precision = m.where(F.col("precision_class_1") < 0.7).select(
        "model_name", F.lit("low_precision").alias("kind"),
        F.format_string("%s: Low fraud precision (%.3f). Model may generate too many false positives.",
                        F.col("model_name"), F.col("precision_class_1")).alias("message"))
    return readiness.unionByName(low_recall).unionByName(low_precision)


def fold_metrics(preds: DataFrame, group_cols: Sequence[str] = ("model_name", "fold")) -> DataFrame:
    """Long-form per-fold scores: accuracy, class-1 precision, recall, F1 and ROC AUC."""
    m = classification_metrics(preds, group_cols)
    auc = roc_auc(preds, group_cols)
    arr = F.array(*[F.struct(F.lit(k).alias("metric"), F.col(c).alias("value")) for k, c in [
        ("accuracy", "accuracy"), ("precision", "precision_class_1"), ("recall", "recall_class_1"),
        ("f1", "f1_class_1")]])
    basic = m.select(*group_cols, F.inline(arr))
    aucs = auc.select(*group_cols, F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    return basic.unionByName(aucs)


def summarize_folds(per_fold: DataFrame, group_cols: Sequence[str] = ("model_name", "metric")) -> DataFrame:
    """Fold count, mean and population std per group, with a 'mean ± std' display text."""
    g = per_fold.groupBy(*group_cols).agg(F.count("value").cast("int").alias("folds"), F.avg("value").alias("mean"),
                                          F.stddev_pop("value").alias("std"))
    return g.select("*", F.format_string("%.3f ± %.3f", F.col("mean"), F.col("std")).alias("display"))


def cv_summary(preds: DataFrame) -> DataFrame:
    """Cross-validation scores per model and metric over the 'cv' rows' folds."""
    per_fold = fold_metrics(preds.where(F.col("split") == "cv"), ["model_name", "fold"])
    return summarize_folds(per_fold)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``model_predictions``.
# ---------------------------------------------------------------------------

_COUNTS_SQL = """
SELECT model_name, split,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, COUNT(*) AS n
FROM model_predictions GROUP BY model_name, split
"""


def _d0(a: str, b: str) -> str:
    return f"COALESCE(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0), 0.0)"


def _f1_sql(p: str, r: str) -> str:
    return f"COALESCE(2.0 * {p} * {r} / NULLIF({p} + {r}, 0), 0.0)"


_CLASS_SQL = f"""
SELECT *, {_f1_sql('p0', 'r0')} AS f0, {_f1_sql('p1', 'r1')} AS f1 FROM (
  SELECT *, {_d0('tn', 'tn + fn')} AS p0, {_d0('tn', 'tn + fp')} AS r0, {_d0('tp', 'tp + fp')} AS p1,
         {_d0('tp', 'tp + fn')} AS r1, tn + fp AS s0, tp + fn AS s1, {_d0('tp + tn', 'n')} AS acc
  FROM ({_COUNTS_SQL}) c) m
"""


def _w(x: str) -> str:
    return _d0(f"s0 * {x}0 + s1 * {x}1", "s0 + s1")


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, split, a AS actual, p AS predicted, cnt AS count,
       100.0 * cnt / NULLIF(CAST(cls AS DOUBLE), 0) AS pct_of_actual
FROM (SELECT model_name, split, 0 AS a, 0 AS p, tn AS cnt, tn + fp AS cls FROM ({_COUNTS_SQL}) c
      UNION ALL SELECT model_name, split, 0, 1, fp, tn + fp FROM ({_COUNTS_SQL}) c
      UNION ALL SELECT model_name, split, 1, 0, fn, tp + fn FROM ({_COUNTS_SQL}) c
      UNION ALL SELECT model_name, split, 1, 1, tp, tp + fn FROM ({_COUNTS_SQL}) c) t
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT model_name, split, acc AS accuracy, p0 AS precision_class_0, r0 AS recall_class_0, f0 AS f1_class_0,
       p1 AS precision_class_1, r1 AS recall_class_1, f1 AS f1_class_1, {_w('p')} AS precision_weighted,
       {_w('r')} AS recall_weighted, {_w('f')} AS f1_weighted
FROM ({_CLASS_SQL}) m
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH m AS ({_CLASS_SQL})
SELECT model_name, split, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m
UNION ALL SELECT model_name, split, '1', p1, r1, f1, s1 FROM m
UNION ALL SELECT model_name, split, 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT model_name, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT model_name, split, 'weighted avg', {_w('p')}, {_w('r')}, {_w('f')}, n FROM m
"""

_POINTS_SQL = """
WITH pts AS (
  SELECT model_name, split, probability, COUNT(*) FILTER (WHERE label = 1) AS pos,
         COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM model_predictions WHERE probability IS NOT NULL GROUP BY model_name, split, probability)
SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg,
       SUM(pos) OVER (PARTITION BY model_name, split) AS P, SUM(neg) OVER (PARTITION BY model_name, split) AS N,
       LEAD(pos) OVER (PARTITION BY model_name, split ORDER BY probability DESC) AS next_pos,
       LEAD(neg) OVER (PARTITION BY model_name, split ORDER BY probability DESC) AS next_neg,
       ROW_NUMBER() OVER (PARTITION BY model_name, split ORDER BY probability DESC) AS rn
FROM pts
WINDOW w AS (PARTITION BY model_name, split ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROC_AUC_SQL = f"""
SELECT model_name, split, CAST(P * N AS BIGINT) AS pairs,
       SUM(CAST(neg AS DOUBLE) * (cum_pos - pos / 2.0)) / (P * N) AS roc_auc
FROM ({_POINTS_SQL}) t WHERE P > 0 AND N > 0 GROUP BY model_name, split, P, N
"""

ROC_CURVE_SQL = f"""
WITH t AS (SELECT * FROM ({_POINTS_SQL}) x WHERE P > 0 AND N > 0),
k AS (SELECT * FROM t WHERE rn = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg)
SELECT model_name, split, 0 AS point_index, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM t GROUP BY model_name, split
UNION ALL
SELECT model_name, split, CAST(ROW_NUMBER() OVER (PARTITION BY model_name, split ORDER BY probability DESC) AS INTEGER),
       probability, cum_neg / CAST(N AS DOUBLE), cum_pos / CAST(P AS DOUBLE)
FROM k
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH t AS (SELECT * FROM ({_POINTS_SQL}) x WHERE P > 0)
SELECT model_name, split, probability AS threshold, cum_pos / CAST(cum_pos + cum_neg AS DOUBLE) AS precision,
       cum_pos / CAST(P AS DOUBLE) AS recall FROM t
UNION ALL
SELECT model_name, split, NULL, 1.0, 0.0 FROM t GROUP BY model_name, split
"""

AVERAGE_PRECISION_SQL = f"""
SELECT model_name, split,
       SUM((pos / CAST(P AS DOUBLE)) * (cum_pos / CAST(cum_pos + cum_neg AS DOUBLE))) AS average_precision
FROM ({_POINTS_SQL}) t WHERE P > 0 GROUP BY model_name, split
"""

PREDICTION_ERROR_SQL = """
SELECT model_name, split, AVG(CAST((label - prediction) * (label - prediction) AS DOUBLE)) AS mse,
       CASE WHEN var_pop(CAST(label AS DOUBLE)) * COUNT(*) <> 0 THEN
         1.0 - SUM(CAST((label - prediction) * (label - prediction) AS DOUBLE)) / (var_pop(CAST(label AS DOUBLE)) * COUNT(*))
       END AS r2
FROM model_predictions GROUP BY model_name, split
"""

_RANK_SQL = ("CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2 WHEN 'xgboost' THEN 3 "
             "WHEN 'gradient_boosting' THEN 4 ELSE 5 END")

MODEL_COMPARISON_SQL = f"""
WITH m AS (SELECT model_name, accuracy, precision_weighted AS precision, recall_weighted AS recall, f1_weighted AS f1
           FROM ({CLASSIFICATION_METRICS_SQL}) c WHERE split = 'test'),
a AS (SELECT model_name, roc_auc FROM ({ROC_AUC_SQL}) r WHERE split = 'test'),
j AS (SELECT m.*, COALESCE(a.roc_auc, 0.0) AS roc_auc,
             ROW_NUMBER() OVER (ORDER BY m.f1 DESC, {_RANK_SQL.replace('model_name', 'm.model_name')}, m.model_name) AS rk
      FROM m LEFT JOIN a ON m.model_name = a.model_name)
SELECT model_name, accuracy, precision, recall, f1, roc_auc, rk = 1 AS is_best FROM j
"""

SELECT_BEST_MODEL_SQL = f"""
SELECT model_name, accuracy, f1_weighted,
       ROW_NUMBER() OVER (ORDER BY f1_weighted DESC, {_RANK_SQL}, model_name) = 1 AS is_best
FROM ({CLASSIFICATION_METRICS_SQL}) c WHERE split = 'validation'
"""

MODEL_RECOMMENDATIONS_SQL = f"""
WITH c AS ({CLASSIFICATION_METRICS_SQL}), t AS (SELECT * FROM c WHERE split = 'test')
SELECT NULL AS model_name, 'readiness' AS kind,
       CASE WHEN MAX(f1_weighted) > 0.8 THEN 'Model performance is good and ready for deployment.'
            WHEN MAX(f1_weighted) > 0.7 THEN 'Model performance is acceptable but could benefit from further tuning.'
            ELSE 'Model performance needs improvement before deployment.' END AS message FROM t
UNION ALL
SELECT model_name, 'low_recall', printf('%s: Low fraud recall (%.3f). Consider adjusting decision threshold or '
       || 'addressing class imbalance.', model_name, recall_class_1) FROM t WHERE recall_class_1 < 0.7
UNION ALL
SELECT model_name, 'low_precision', printf('%s: Low fraud precision (%.3f). Model may generate too many false '
       || 'positives.', model_name, precision_class_1) FROM t WHERE precision_class_1 < 0.7
"""


def _cv_sql() -> str:
    counts = _COUNTS_SQL.replace("model_name, split", "model_name, fold").replace(
        "FROM model_predictions", "FROM model_predictions WHERE split = 'cv'")
    cls = _CLASS_SQL.replace(_COUNTS_SQL, counts)
    pts = _POINTS_SQL.replace("model_name, split", "model_name, fold").replace(
        "WHERE probability IS NOT NULL", "WHERE probability IS NOT NULL AND split = 'cv'")
    auc = (f"SELECT model_name, fold, 'roc_auc' AS metric, SUM(CAST(neg AS DOUBLE) * (cum_pos - pos / 2.0)) / (P * N) "
           f"AS value FROM ({pts}) t WHERE P > 0 AND N > 0 GROUP BY model_name, fold, P, N")
    per = (f"SELECT model_name, fold, 'accuracy' AS metric, acc AS value FROM ({cls}) m "
           f"UNION ALL SELECT model_name, fold, 'precision', p1 FROM ({cls}) m "
           f"UNION ALL SELECT model_name, fold, 'recall', r1 FROM ({cls}) m "
           f"UNION ALL SELECT model_name, fold, 'f1', f1 FROM ({cls}) m UNION ALL {auc}")
    return (f"SELECT model_name, metric, CAST(COUNT(value) AS INTEGER) AS folds, AVG(value) AS mean, "
            f"stddev_pop(value) AS std, printf('%.3f ± %.3f', AVG(value), stddev_pop(value)) AS display "
            f"FROM ({per}) p GROUP BY model_name, metric")


CV_SUMMARY_SQL = _cv_sql()
