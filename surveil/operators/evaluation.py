"""Evaluation of binary predictions: confusion cells, metrics, reports, ROC
and AUC, leaderboards and goal checks.

Predictions are long rows (group keys..., model, y, score, pred).  Confusion
cells are conditional counts in one grouped aggregate; ROC and AUC work on
the counts per distinct score, so their windows see one row per distinct
score of a group, never one row per prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveil.operators.running import running_totals

CELLS = ["tp", "fp", "tn", "fn"]


def ratio_score(x: str | Column, half: float = 2.0) -> Column:
    """A score in [0, 1) from a non-negative count: x / (x + half), which is
    above 0.5 exactly when x exceeds ``half``.  Used for simple persistence
    scorers of last month's cases or of their moving mean."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("double") / (c.cast("double") + F.lit(float(half)))


def persistence_predictions(features: DataFrame, scorers: dict[str, str], half: float = 2.0,
                            label: str = "exceso", keys: Sequence[str] = ("cod_mpio", "ano", "mes")) -> DataFrame:
    """Long predictions of persistence scorers: one row per key and scorer."""
    parts = [F.struct(F.lit(name).alias("model"), ratio_score(src, half).alias("score"))
             for name, src in scorers.items()]
    out = features.select(*keys, F.col(label).alias("y"), F.explode(F.array(*parts)).alias("p"))
    return out.select(*keys, "p.model", "y", "p.score",
                      (F.col("p.score") > 0.5).cast("int").alias("pred"))


def confusion(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """TP, FP, TN, FN per group; all four present, zeros included."""
    y, p = F.col("y"), F.col("pred")
    return preds.groupBy(*group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def _div0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_metrics(cells: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy from confusion cells; a zero
    denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in CELLS)
    return cells.withColumns({
        "precision": _div0(tp, tp + fp),
        "recall": _div0(tp, tp + fn),
        "f1": _div0(2 * tp, 2 * tp + fp + fn),
        "accuracy": _div0(tp + tn, tp + fp + tn + fn),
    })


def pooled_metrics(cells: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Sum confusion cells over units first, then take the ratios."""
    summed = cells.groupBy(*by).agg(*[F.sum(c).cast("long").alias(c) for c in CELLS])
    return with_metrics(summed)


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and
    weighted averages, from one row of confusion cells (summed if several)."""
    total = cells.agg(*[F.sum(c).cast("long").alias(c) for c in CELLS])
    tp, fp, tn, fn = (F.col(c) for c in CELLS)

    def cls(label: str, tpc, fpc, fnc, support) -> Column:
        prec = _div0(tpc, tpc + fpc)
        rec = _div0(tpc, tpc + fnc)
        f1 = _div0(2 * tpc, 2 * tpc + fpc + fnc)
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("long").alias("support"))

    rows = total.select(F.array(
        cls("1", tp, fp, fn, tp + fn),
        cls("0", tn, fn, fp, tn + fp),
    ).alias("classes"), (tp + fp + tn + fn).alias("n"), _div0(tp + tn, tp + fp + tn + fn).alias("acc"))
    per = rows.select(F.explode("classes").alias("c"), "n", "acc")
    classes = per.select("c.*")
    n = F.sum("support")
    macro = classes.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                        F.sum("support").cast("long").alias("support"))
    weighted = classes.agg(F.lit("weighted avg").alias("label"),
                           _div0(F.sum(F.col("precision") * F.col("support")), n).alias("precision"),
                           _div0(F.sum(F.col("recall") * F.col("support")), n).alias("recall"),
                           _div0(F.sum(F.col("f1") * F.col("support")), n).alias("f1"),
                           F.sum("support").cast("long").alias("support"))
    acc = rows.select(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                      F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                      F.col("n").cast("long").alias("support"))
    return classes.unionByName(macro).unionByName(weighted).unionByName(acc)


def score_counts(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positives and negatives per group and distinct non-null score."""
    return (preds.filter(F.col("score").isNotNull() & F.col("y").isNotNull())
            .groupBy(*group, "score").agg(F.count_if(F.col("y") == 1).alias("pos"),
                                          F.count_if(F.col("y") == 0).alias("neg")))


def roc_curve(preds: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """False and true positive rates at every distinct score t (rows with
    score ≥ t predicted positive), plus the origin with a null threshold.
    Collinear points are kept.  Rates are null when a class is absent."""
    g = list(group)
    counts = score_counts(preds, g)
    # rows with a score of at least t: all rows, less those up to t, plus those at t
    cum = running_totals(counts, "score", ["pos", "neg"], g)
    cn = F.col("all_neg") - F.col("upto_neg") + F.col("neg")
    cp = F.col("all_pos") - F.col("upto_pos") + F.col("pos")
    pts = cum.select(*g, F.col("score").alias("threshold"),
                     F.try_divide(cn.cast("double"), F.col("all_neg")).alias("fpr"),
                     F.try_divide(cp.cast("double"), F.col("all_pos")).alias("tpr"),
                     F.col("all_pos").alias("P"), F.col("all_neg").alias("N"))
    origin = (pts.groupBy(*g).agg(F.max("P").alias("P"), F.max("N").alias("N"))
              .select(*g, F.lit(None).cast("double").alias("threshold"),
                      F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                      F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"), "P", "N"))
    out = pts.unionByName(origin)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return out.select(*g, "threshold", F.when(both, F.col("fpr")).alias("fpr"),
                      F.when(both, F.col("tpr")).alias("tpr"))


def roc_auc(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative)
    pairs where the positive scores higher, ties counting half; null when a
    class is absent.  Computed from counts per distinct score."""
    g = list(group)
    counts = score_counts(preds, g)
    below = (Window.partitionBy(*g).orderBy("score")
             .rowsBetween(Window.unboundedPreceding, -1))
    c = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = c.groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(*g, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                 F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"))


def leaderboard(metrics: DataFrame, auc: DataFrame, unit: str = "cod_mpio") -> DataFrame:
    """Metrics and AUC side by side, with the best model per unit by F1 and
    by AUC (ties: model name; null AUC last)."""
    j = metrics.join(auc, [unit, "model"], "left")
    wf = Window.partitionBy(unit).orderBy(F.col("f1").desc_nulls_last(), F.col("model").asc())
    wa = Window.partitionBy(unit).orderBy(F.col("auc").desc_nulls_last(), F.col("model").asc())
    return j.select(unit, "model", "f1", "auc", (F.row_number().over(wf) == 1).alias("best_f1"),
                    (F.row_number().over(wa) == 1).alias("best_auc"))


def goal_check(metrics: DataFrame, precision: float = 0.43, recall: float = 0.60,
               unit: str = "cod_mpio") -> DataFrame:
    """Flags units whose precision and recall are strictly above the targets,
    and counts them per model."""
    meets = (F.col("precision") > precision) & (F.col("recall") > recall)
    w = Window.partitionBy("model")
    return metrics.select(unit, "model", meets.alias("meets")).withColumn(
        "n_meeting", F.count_if(F.col("meets")).over(w))
