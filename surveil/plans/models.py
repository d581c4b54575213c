"""Model jobs: per-unit and pooled classifiers of the outbreak label, their
predictions, importances, explanations, the model bundle and the label
sensitivity sweep.

Every job starts from the labelled focus panel's feature matrix, written to
the shared checkpoint folder once per job so the fits never recompute the
panel.  Fitted per-unit models (logistic, tuned boosting and its settings)
are stored as tables under the shared folder, one store per set of training
rows, and reloaded by later jobs instead of being refitted: tuning is the most
expensive step, and predictions, importances, explanations and the sweep
all use the same models.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.models import per_unit as PU
from surveil.models import pooled as PO
from surveil.models.pooled import side_by_side
from surveil.operators import evaluation as E
from surveil.operators import features as FT
from surveil.operators.labels import label_rules
from surveil.operators.reshape import pivot_measures
from surveil.plans.evaluation import RULES, feature_matrix
from surveil.plans.panels import focus_panel
from surveil.session import checkpointed, run_path, work_path
from surveil.sources.sinks import write_table

log = logging.getLogger(__name__)

FEATURES = list(FT.FOCUS_FEATURES)
KEY = ["cod_mpio", "ano", "mes"]
# Bumped whenever fitting changes, so stores of older fits are not reused.
MODEL_STORE_VERSION = "4"


def model_store(rows: DataFrame, features: Sequence[str] = tuple(FEATURES)) -> str:
    """The store, under the shared folder, of models fitted on exactly the
    training rows of ``rows``: a new unit, row or label gives another store."""
    row = F.xxhash64(*KEY, "exceso", *features)
    seen = train_rows(rows).agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    tag = hashlib.sha1(repr(tuple(seen)).encode()).hexdigest()[:16]
    return work_path(rows.sparkSession, "models", f"v{MODEL_STORE_VERSION}", tag)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return None
        raise


def model_rows(spark: SparkSession, base: str, cutoff: int = 2020) -> DataFrame:
    """Complete feature rows with label, split, unit name and case count,
    materialised in the shared checkpoint folder."""
    return checkpointed(feature_matrix(spark, base, cutoff=cutoff, extra=["municipio", "casos_total"]))


def test_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "test")


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


# ---------------------------------------------------------------- per-unit models

def logistic_models(spark: SparkSession, base: str, rows: DataFrame | None = None,
                    store: str | None = None) -> DataFrame:
    """Per-unit logistic models, fitted once and stored."""
    rows = rows if rows is not None else model_rows(spark, base)
    path = f"{store or model_store(rows)}/logistic"
    found = _stored(spark, path)
    if found is not None:
        return found
    return write_table(PU.fit_logistic_per_unit(train_rows(rows), FEATURES), path)


def tuned_settings(spark: SparkSession, base: str, rows: DataFrame | None = None,
                   store: str | None = None, n_splits: int = 5) -> DataFrame:
    """Per unit, the boosting setting with the best mean F1 over expanding
    time-ordered folds of its training rows; tuned once and stored."""
    rows = rows if rows is not None else model_rows(spark, base)
    path = f"{store or model_store(rows)}/settings"
    found = _stored(spark, path)
    if found is not None:
        return found
    train = train_rows(rows)
    folds = FT.time_series_folds(train, n_splits)
    # units too small to validate keep all their rows and take the first setting
    tested = F.max(F.col("role") == "valid").over(Window.partitionBy("cod_mpio"))
    folds = folds.withColumn("_tested", tested).filter("_tested").drop("_tested")
    ratio = train.groupBy("cod_mpio").agg(
        (F.count_if(F.col("exceso") == 0) / F.greatest(F.count_if(F.col("exceso") == 1), F.lit(1)))
        .cast("double").alias("pos_weight"))
    scores = PU.fold_scores(folds.join(ratio, "cod_mpio"), FEATURES)
    best = train.select("cod_mpio").distinct().join(PU.best_settings(scores), "cod_mpio", "left")
    first = dict(zip(("n_rounds", "max_depth", "eta"), PU.BOOSTING_GRID[0], strict=True))
    return write_table(best.fillna(first), path)


def boosting_models(spark: SparkSession, base: str, rows: DataFrame | None = None,
                    store: str | None = None) -> DataFrame:
    """Per-unit boosted trees refitted with the tuned settings; stored."""
    rows = rows if rows is not None else model_rows(spark, base)
    root = store or model_store(rows)
    path = f"{root}/boosting"
    found = _stored(spark, path)
    if found is not None:
        return found
    settings = tuned_settings(spark, base, rows, root)
    return write_table(PU.fit_boosting_per_unit(train_rows(rows), settings, FEATURES), path)


def per_unit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's class-balanced logistic model scored on its test rows."""
    rows = model_rows(spark, base)
    scored = PU.score_logistic(test_rows(rows), logistic_models(spark, base, rows), FEATURES)
    return scored.select(*KEY, "proba_logistic", "pred_logistic")


def per_unit_boosting_grid(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's tuned boosted trees scored on its test rows, with the
    chosen settings and their mean fold F1."""
    rows = model_rows(spark, base)
    models = boosting_models(spark, base, rows)
    settings = tuned_settings(spark, base, rows)
    scored = PU.score_boosting(test_rows(rows), models, FEATURES)
    return scored.join(settings, "cod_mpio").select(*KEY, "proba_boosting", "pred_boosting", "n_rounds",
                                                     "max_depth", "eta", "mean_f1")


def score_models(spark: SparkSession, base: str, cutoff: float = 2.0) -> DataFrame:
    """Write the prediction table of the test unit-months: truth, the persistence
    baseline (last month's cases above ``cutoff``), and each per-unit
    model's class and probability."""
    rows = model_rows(spark, base)
    test = test_rows(rows)
    lg = PU.score_logistic(test, logistic_models(spark, base, rows), FEATURES).select(
        *KEY, "proba_logistic", "pred_logistic")
    bt = PU.score_boosting(test, boosting_models(spark, base, rows), FEATURES)
    truth = test.select(*KEY, "municipio", "casos_total", "exceso",
                        (F.col("casos_total_lag1") > cutoff).cast("int").alias("pred_baseline"))
    table = truth.join(lg, KEY, "left").join(bt, KEY, "left").select(
        "cod_mpio", "municipio", "ano", "mes", "casos_total", "exceso", "pred_baseline",
        "pred_logistic", "proba_logistic", "pred_boosting", "proba_boosting")
    return write_table(table, run_path(spark, "predictions"))


# ---------------------------------------------------------------- pooled models

def _pipeline(spark: SparkSession, path: str, fit) -> PipelineModel:
    try:
        return PipelineModel.load(path)
    except Exception as exc:  # not stored yet
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc) and "Input path" not in str(exc):
            raise
    model = fit()
    model.write().overwrite().save(path)
    return model


FITTERS = {"logistic": PO.fit_pooled_logistic, "forest": PO.fit_pooled_forest, "boosting": PO.fit_pooled_boosting}


def pooled_model(rows: DataFrame, kind: str, features: Sequence[str] = tuple(FEATURES)) -> PipelineModel:
    """A pooled model ('logistic', 'forest' or 'boosting') fitted on the
    training rows of all units; saved once and reloaded by later jobs."""
    return _pipeline(rows.sparkSession, f"{model_store(rows, features)}/pooled_{kind}",
                     lambda: FITTERS[kind](train_rows(rows), features))


def score_pooled(rows: DataFrame, kind: str, features: Sequence[str] = tuple(FEATURES), proba: str = "proba",
                 pred: str = "pred") -> DataFrame:
    """The test rows scored by a pooled model.  If the training rows hold one
    class, that class is predicted; without training rows, class 0."""
    classes = [r.exceso for r in train_rows(rows).select("exceso").distinct().collect()]
    if len(classes) < 2:
        only = int(classes[0]) if classes else 0
        return test_rows(rows).select(*KEY, F.lit(float(only)).alias(proba), F.lit(only).alias(pred))
    return PO.score(pooled_model(rows, kind, features), test_rows(rows), proba=proba, pred=pred)


def pooled_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Class-balanced logistic regression over all units pooled, scored on
    the test rows."""
    return score_pooled(model_rows(spark, base), "logistic")


def pooled_forest(spark: SparkSession, base: str) -> DataFrame:
    """Class-balanced random forest of 200 trees over all units, scored on
    the test rows."""
    return score_pooled(model_rows(spark, base), "forest")


def pooled_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees (200 rounds, depth 6, rate 0.1, positives weighted)
    over all units, scored on the test rows."""
    return score_pooled(model_rows(spark, base), "boosting")


def pooled_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion cells, ratios and AUC of the three pooled models on the test
    rows, per unit and for all units together (null unit)."""
    rows = model_rows(spark, base)
    truth = test_rows(rows).select(*KEY, F.col("exceso").alias("y"))
    scored = side_by_side(*[lambda kind=kind: score_pooled(rows, kind, proba="score").withColumn("model", F.lit(kind)) for kind in FITTERS])
    long = checkpointed(truth.join(scored[0].unionByName(scored[1]).unionByName(scored[2]), KEY))
    parts = []
    for preds in (long, long.withColumn("cod_mpio", F.lit(None).cast("string"))):
        cells = E.with_metrics(E.confusion(preds, ["cod_mpio", "model"])).alias("c")
        auc = E.roc_auc(preds, ["cod_mpio", "model"]).alias("a")
        same = F.col("c.cod_mpio").eqNullSafe(F.col("a.cod_mpio")) & (F.col("c.model") == F.col("a.model"))
        parts.append(cells.join(auc, same, "left").select("c.*", "a.auc"))
    n_positive = F.col("tp") + F.col("fn")
    return parts[0].unionByName(parts[1]).select(
        "cod_mpio", "model", (n_positive + F.col("fp") + F.col("tn")).alias("n_test"), n_positive.alias("n_positive"),
        *E.CELLS, "precision", "recall", "f1", "accuracy", "auc")


# ---------------------------------------------------------------- alerts

def unit_alert_levels(spark: SparkSession, base: str, risk: float = 0.3, alert: float = 0.6) -> DataFrame:
    """Each test month's alert level from its unit's boosted trees, with the
    unit's number of months at that level.

    A companion table holds the count of every unit and level, zeros included.
    """
    rows = model_rows(spark, base)
    p = F.col("proba_boosting")
    level = F.when(p < risk, "Normal").when(p <= alert, "Riesgo").otherwise("Alerta")
    scored = PU.score_boosting(test_rows(rows), boosting_models(spark, base, rows), FEATURES)
    same = Window.partitionBy("cod_mpio", "nivel")
    levels = scored.select(*KEY, "proba_boosting", level.alias("nivel")).withColumn("n_nivel", F.count(F.lit(1)).over(same))
    root = run_path(spark, "alert_levels")
    stored = write_table(levels, f"{root}/months")
    counts = stored.groupBy("cod_mpio").agg(*[F.count_if(F.col("nivel") == n).alias(n) for n in ("Normal", "Riesgo", "Alerta")])
    write_table(counts.unpivot("cod_mpio", ["Normal", "Riesgo", "Alerta"], "nivel", "n"), f"{root}/counts")
    return stored


def tune_alert_cutoff(spark: SparkSession, base: str, n_splits: int = 5) -> DataFrame:
    """Per unit, the logistic cut-off with the best F1 on validation months,
    and the test precision and recall at it and at 0.5."""
    rows = model_rows(spark, base)
    cutoffs = PU.tune_cutoff(FT.time_series_folds(train_rows(rows), n_splits), FEATURES)
    scored = PU.score_logistic(test_rows(rows), logistic_models(spark, base, rows), FEATURES).join(cutoffs, "cod_mpio")

    def cells(above: float | str) -> DataFrame:
        limit = F.col(above) if isinstance(above, str) else F.lit(above)
        pred = (F.col("proba_logistic") > limit).cast("int")
        found = scored.select("cod_mpio", F.col("exceso").alias("y"), pred.alias("pred"))
        return E.with_metrics(E.confusion(found, ["cod_mpio"]))

    usual = cells(0.5).select("cod_mpio", F.col("precision").alias("precision_default"), F.col("recall").alias("recall_default"))
    return cutoffs.join(cells("cutoff"), "cod_mpio").join(usual, "cod_mpio").select(
        "cod_mpio", "cutoff", "f1_valid", "f1_valid_default", "precision", "recall", "precision_default", "recall_default")


# ---------------------------------------------------------------- importances, explanations

def feature_importance(spark: SparkSession, base: str, top_pooled: int = 15, top_unit: int = 10) -> DataFrame:
    """Normalised importances: the top features of the pooled forest and
    boosting models, and each unit's top features by mean split gain."""
    rows = model_rows(spark, base)
    # Each fit is a long row of small Spark jobs, so they run side by side.
    boosted, *models = side_by_side(lambda: boosting_models(spark, base, rows), lambda: pooled_model(rows, "forest"),
                                    lambda: pooled_model(rows, "boosting"))
    per_unit = PU.gain_importance(boosted, top_unit).select(
        F.lit("boosting").alias("model"), "cod_mpio", "rank", "feature", "importance")
    pooled = []
    for kind, model in zip(("forest", "boosting"), models, strict=True):
        ranked = sorted(PO.importances(model, FEATURES),
                        key=lambda t: (-t[1], t[0]))[:top_pooled]
        pooled += [(f"pooled_{kind}", None, i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    pooled_df = spark.createDataFrame(pooled, "model string, cod_mpio string, rank int, feature string, "
                                              "importance double")
    return pooled_df.unionByName(per_unit)


def explain_predictions(spark: SparkSession, base: str, top: int = 12) -> DataFrame:
    """Per test row and feature, the boosted model's additive contribution
    in log-odds, with each feature's mean absolute contribution in its unit
    and its rank; ``top_feature`` marks the unit's ``top`` features."""
    rows = model_rows(spark, base)
    contrib = PU.explain_boosting(test_rows(rows), boosting_models(spark, base, rows), FEATURES)
    contrib = checkpointed(contrib)
    mean_abs = contrib.groupBy("cod_mpio", "feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.partitionBy("cod_mpio").orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))
    ranked = mean_abs.withColumn("feature_rank", F.row_number().over(w))
    return contrib.join(ranked, ["cod_mpio", "feature"]).withColumn(
        "top_feature", F.col("feature_rank") <= top).select(
        "cod_mpio", "ano", "mes", "feature", "value", "contribution", "base_value",
        "mean_abs_contribution", "feature_rank", "top_feature")


# ---------------------------------------------------------------- bundle

def model_bundle(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Save one record per unit with its name, logistic model (scaler, feature
    order, coefficients) and boosted trees (settings and nodes), reload it,
    and fail if a unit with rows lacks either model."""
    rows = model_rows(spark, base)
    lg = logistic_models(spark, base, rows)
    bt = boosting_models(spark, base, rows)
    names = rows.groupBy("cod_mpio").agg(F.max("municipio").alias("municipio"))
    bundle = names.join(
        lg.select("cod_mpio", F.struct("features", "mean", "sd", "coef", "intercept", "constant_class")
                  .alias("logistic")), "cod_mpio", "left").join(
        bt.select("cod_mpio", F.struct("features", "n_rounds", "max_depth", "eta", "pos_weight",
                                       "constant_class", "nodes").alias("boosting")), "cod_mpio", "left")
    target = path or run_path(spark, "model_bundle")
    stored = write_table(bundle, target)
    missing = stored.filter(F.col("logistic").isNull() | F.col("boosting").isNull()).select("cod_mpio")
    lacking = missing.count()
    if lacking:
        some = [r.cod_mpio for r in missing.limit(20).collect()]
        raise ValueError(f"{lacking} units without a complete model bundle, such as {some}")
    return stored


def model_bundle_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored bundle reloaded, one row per unit, with a check that the
    reloaded models score the test rows exactly as the fitted ones."""
    rows = model_rows(spark, base)
    bundle = model_bundle(spark, base)
    lg_back = bundle.select("cod_mpio", "logistic.*")
    bt_back = bundle.select("cod_mpio", "boosting.*")
    test = test_rows(rows)
    before = PU.score_logistic(test, logistic_models(spark, base, rows), FEATURES).select(
        *KEY, F.col("proba_logistic").alias("p0")).join(
        PU.score_boosting(test, boosting_models(spark, base, rows), FEATURES).select(
            *KEY, F.col("proba_boosting").alias("b0")), KEY)
    after = PU.score_logistic(test, lg_back, FEATURES).select(*KEY, F.col("proba_logistic").alias("p1")).join(
        PU.score_boosting(test, bt_back, FEATURES).select(*KEY, F.col("proba_boosting").alias("b1")), KEY)
    same = before.join(after, KEY).groupBy("cod_mpio").agg(
        F.max(F.greatest(F.abs(F.col("p0") - F.col("p1")), F.abs(F.col("b0") - F.col("b1")))).alias("max_diff"))
    return bundle.join(same, "cod_mpio", "left").select(
        "cod_mpio", "municipio", F.size("logistic.coef").alias("n_features"),
        F.col("boosting.n_rounds").alias("n_rounds"), F.col("boosting.max_depth").alias("max_depth"),
        F.col("boosting.eta").alias("eta"), F.size("boosting.nodes").alias("n_nodes"),
        (F.coalesce(F.col("max_diff"), F.lit(0.0)) == 0).alias("reloads_same"))


# ---------------------------------------------------------------- sensitivity sweep

def label_sensitivity_sweep(spark: SparkSession, base: str,
                            rules: Sequence[tuple[int, int]] = tuple(RULES), cutoff: int = 2020) -> DataFrame:
    """Relabel the panel under each (percentile, floor) rule, refit every
    unit's boosted trees with its stored settings and evaluate on the test
    years; degenerate rule-unit splits are flagged and keep null metrics."""
    panel = checkpointed(focus_panel(spark, base))
    settings = tuned_settings(spark, base)
    ruled = label_rules(panel.drop("umbral_exceso", "exceso"), rules)
    ruled = FT.add_month_encoding(ruled).dropna(subset=FEATURES + ["exceso"])
    ruled = FT.temporal_split(ruled, cutoff).join(settings.select("cod_mpio", "n_rounds", "max_depth", "eta"),
                                                  "cod_mpio")
    return PU.sweep_fit(ruled, FEATURES, ["percentile", "floor", "cod_mpio"])


def model_predictions(preds: DataFrame) -> DataFrame:
    """The prediction table as one row per unit-month and model: truth ``y``,
    ``score`` and class ``pred``."""
    entries = F.array(
        F.struct(F.lit("baseline").alias("model"), F.col("pred_baseline").cast("double").alias("score"),
                 F.col("pred_baseline").alias("pred")),
        F.struct(F.lit("logistic").alias("model"), F.col("proba_logistic").alias("score"),
                 F.col("pred_logistic").alias("pred")),
        F.struct(F.lit("boosting").alias("model"), F.col("proba_boosting").alias("score"),
                 F.col("pred_boosting").alias("pred")))
    long = preds.select("cod_mpio", F.col("exceso").alias("y"), F.explode(entries).alias("p"))
    return long.select("cod_mpio", "p.model", "y", "p.score", "p.pred")


def trained_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion cells, precision, recall, F1, accuracy and AUC per unit for
    the persistence baseline and the per-unit logistic and boosting models,
    on the test months of the prediction table."""
    long = checkpointed(model_predictions(score_models(spark, base)))
    metrics = E.with_metrics(E.confusion(long, ["cod_mpio", "model"]))
    auc = E.roc_auc(long, ["cod_mpio", "model"])
    return metrics.join(auc, ["cod_mpio", "model"], "left").select(
        "cod_mpio", "model", *[F.col(c).cast("long") for c in E.CELLS], "precision", "recall", "f1",
        "accuracy", "auc")


def model_comparison_table(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 of the baseline and the per-unit models side
    by side, to three decimals.  A unit without training rows has no models,
    and nulls for them."""
    long = model_predictions(score_models(spark, base)).filter(F.col("cod_mpio").isNotNull() & F.col("pred").isNotNull())
    measures, kinds = ("precision", "recall", "f1"), ("baseline", "logistic", "boosting")
    metrics = E.with_metrics(E.confusion(long, ["cod_mpio", "model"]))
    wide = pivot_measures(metrics, "cod_mpio", "model", measures, kinds, digits=3)
    return wide.select("cod_mpio", *[F.col(f"{k}_{m}").alias(f"{m}_{k}") for m in measures for k in kinds])
