"""Feature, split and evaluation jobs on the labelled focus panel.

The stand-in scorers here are persistence rules: last month's cases (model
'lag1') or their three-month mean (model 'mm3') mapped to a score by
x / (x + 2).  They need no fitting and give every evaluation report a
baseline to compare trained models against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.operators import evaluation as E
from surveil.operators import features as FT
from surveil.operators.labels import label_rules
from surveil.plans import common
from surveil.plans.panels import focus_panel, seasonal_excess_label

SCORERS = {"lag1": "casos_total_lag1", "mm3": "casos_total_mm3"}
RULES = [(p, f) for p in (75, 90) for f in (0, 1, 2, 3)]


def feature_matrix(spark: SparkSession, base: str, cutoff: int = 2020,
                   units: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Complete rows of the 28-feature focus set with label and split."""
    return FT.feature_matrix(focus_panel(spark, base, units), FT.FOCUS_FEATURES, cutoff=cutoff,
                             extra=extra)


def _features(spark: SparkSession, base: str) -> DataFrame:
    # The three-month case mean feeds the 'mm3' scorer only.
    return feature_matrix(spark, base, extra=["casos_total_mm3"])


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows and label prevalence per unit and split."""
    fm = feature_matrix(spark, base)
    return fm.groupBy("cod_mpio", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("exceso") == 1).alias("n_positive")).withColumn(
        "prevalence", F.col("n_positive") / F.col("n"))


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Class counts, negative-to-positive ratio and prevalence per year and overall."""
    lab = seasonal_excess_label(spark, base).filter(F.col("exceso").isNotNull())
    per = lab.groupBy("ano").agg(F.count_if(F.col("exceso") == 0).alias("n_neg"),
                                 F.count_if(F.col("exceso") == 1).alias("n_pos"))
    total = per.agg(F.lit(None).cast("int").alias("ano"), F.sum("n_neg").cast("long").alias("n_neg"),
                    F.sum("n_pos").cast("long").alias("n_pos"))
    out = per.unionByName(total)
    return out.select("ano", "n_neg", "n_pos",
                      F.try_divide(F.col("n_neg").cast("double"), F.col("n_pos")).alias("ratio"),
                      F.try_divide(F.col("n_pos").cast("double"), F.col("n_neg") + F.col("n_pos")).alias("prevalence"))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-unit z-scores from the training rows' mean and population sd."""
    fm = feature_matrix(spark, base)
    return FT.standardize_long(fm, FT.FOCUS_FEATURES).select("cod_mpio", "ano", "mes", "feature", "z")


def time_series_folds(spark: SparkSession, base: str, n_splits: int = 5) -> DataFrame:
    """Expanding time-ordered validation folds over each unit's training rows."""
    train = _features(spark, base).filter(F.col("split") == "train").select("cod_mpio", "ano", "mes")
    return FT.time_series_folds(train, n_splits).select("cod_mpio", "fold", "ano", "mes", "role")


def split_by_fraction(spark: SparkSession, base: str, fraction: float = 0.8) -> DataFrame:
    """Time split where the first share of months train and the rest test."""
    panel = seasonal_excess_label(spark, base).select("cod_mpio", "ano", "mes")
    return FT.split_by_fraction(panel, fraction).select("cod_mpio", "ano", "mes", "split")


def persistence_baseline(spark: SparkSession, base: str, cutoff: float = 2.0) -> DataFrame:
    """Predict an outbreak when last month's cases exceeded ``cutoff``;
    confusion cells and metrics per unit on test rows."""
    test = _features(spark, base).filter(F.col("split") == "test")
    preds = test.select("cod_mpio", F.col("exceso").alias("y"),
                        (F.col("casos_total_lag1") > cutoff).cast("int").alias("pred"))
    return E.with_metrics(E.confusion(preds, ["cod_mpio"])).select(
        "cod_mpio", *E.CELLS, "precision", "recall", "f1", "accuracy")


def baseline_predictions(spark: SparkSession, base: str) -> DataFrame:
    test = _features(spark, base).filter(F.col("split") == "test")
    return E.persistence_predictions(test, SCORERS)


def confusion_by_unit_model(spark: SparkSession, base: str) -> DataFrame:
    """TP, FP, TN and FN per unit and scorer on test rows."""
    return E.confusion(baseline_predictions(spark, base), ["cod_mpio", "model"]).select(
        "cod_mpio", "model", *[F.col(c).cast("long") for c in E.CELLS])


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and accuracy per unit and scorer."""
    cells = confusion_by_unit_model(spark, base)
    return E.with_metrics(cells).select("cod_mpio", "model", "precision", "recall", "f1", "accuracy")


def classification_report(spark: SparkSession, base: str, model: str = "lag1") -> DataFrame:
    """Per-class report of one scorer over all units."""
    cells = confusion_by_unit_model(spark, base).filter(F.col("model") == model)
    return E.classification_report(cells)


def roc_curve(spark: SparkSession, base: str, model: str = "mm3") -> DataFrame:
    """ROC points of one scorer over all test rows."""
    preds = baseline_predictions(spark, base).filter(F.col("model") == model)
    return E.roc_curve(preds)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """AUC per unit and scorer."""
    return E.roc_auc(baseline_predictions(spark, base), ["cod_mpio", "model"])


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """F1 and AUC side by side with the best scorer per unit."""
    preds = baseline_predictions(spark, base)
    metrics = E.with_metrics(E.confusion(preds, ["cod_mpio", "model"]))
    return E.leaderboard(metrics, E.roc_auc(preds, ["cod_mpio", "model"]))


def goal_check(spark: SparkSession, base: str, precision: float = 0.43, recall: float = 0.60) -> DataFrame:
    """Units whose precision and recall beat the targets, counted per scorer."""
    return E.goal_check(binary_metrics(spark, base), precision, recall)


def pooled_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics from confusion cells summed over units."""
    return E.pooled_metrics(confusion_by_unit_model(spark, base)).select(
        "model", *E.CELLS, "precision", "recall", "f1", "accuracy")


def labelled_rules(spark: SparkSession, base: str, rules: Sequence[tuple[int, int]] = tuple(RULES),
                   cutoff: int = 2020) -> DataFrame:
    """The case panel relabelled under each rule, with last month's cases and
    a train/test split; rows without a label dropped."""
    panel = common.case_panel(spark, base)
    w = Window.partitionBy("cod_mpio").orderBy("ano", "mes")
    panel = panel.withColumn("casos_total_lag1", F.lag("casos_total", 1).over(w))
    ruled = label_rules(panel, rules).filter(F.col("exceso").isNotNull())
    return FT.temporal_split(ruled, cutoff)


def _degenerate(ruled: DataFrame) -> DataFrame:
    keys = ["percentile", "floor", "cod_mpio"]
    tr, te = F.col("split") == "train", F.col("split") == "test"
    agg = ruled.groupBy(*keys).agg(
        F.count_if(tr).alias("n_train"), F.count_if(te).alias("n_test"),
        F.avg(F.when(tr, F.col("exceso"))).alias("prev_train"),
        F.avg(F.when(te, F.col("exceso"))).alias("prev_test"),
        F.count_distinct(F.when(tr, F.col("exceso"))).alias("k_train"),
        F.count_distinct(F.when(te, F.col("exceso"))).alias("k_test"))
    degenerate = ((F.col("n_train") < 10) | (F.col("n_test") < 5) | (F.col("k_train") < 2)
                  | (F.col("k_test") < 2))
    return agg.withColumn("degenerado", degenerate)


def degenerate_splits(spark: SparkSession, base: str) -> DataFrame:
    """Label rules and units whose splits cannot support an evaluation."""
    d = _degenerate(labelled_rules(spark, base))
    return d.select(F.col("percentile").alias("percentil"), F.col("floor").alias("piso"), "cod_mpio",
                    F.col("n_train").cast("long"), F.col("n_test").cast("long"), "prev_train", "prev_test",
                    "degenerado")


def sensitivity_summary(spark: SparkSession, base: str, cutoff: float = 2.0) -> DataFrame:
    """Persistence-baseline F1 under each label rule: by floor at p75, p90 at
    floor 2, and each unit's F1 range at p75, over non-degenerate rules."""
    ruled = labelled_rules(spark, base)
    test = ruled.filter(F.col("split") == "test").select(
        "percentile", "floor", "cod_mpio", F.col("exceso").alias("y"),
        F.coalesce((F.col("casos_total_lag1") > cutoff).cast("int"), F.lit(0)).alias("pred"))
    f1 = E.with_metrics(E.confusion(test, ["percentile", "floor", "cod_mpio"])).select(
        "percentile", "floor", "cod_mpio", "f1")
    ok = _degenerate(ruled).filter(~F.col("degenerado")).select("percentile", "floor", "cod_mpio")
    rows = f1.join(ok, ["percentile", "floor", "cod_mpio"], "inner")

    def pick(p, fl):
        return F.max(F.when((F.col("percentile") == p) & (F.col("floor") == fl), F.col("f1")))

    p75 = F.col("percentile") == 75
    return rows.groupBy("cod_mpio").agg(
        pick(75, 0).alias("f1_p75_f0"), pick(75, 1).alias("f1_p75_f1"), pick(75, 2).alias("f1_p75_f2"),
        pick(75, 3).alias("f1_p75_f3"), pick(90, 2).alias("f1_p90_f2"),
        (F.max(F.when(p75, F.col("f1"))) - F.min(F.when(p75, F.col("f1")))).alias("f1_range_p75"))
