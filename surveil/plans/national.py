"""Outbreak models over all units of the country, trained on chosen outbreak
years and tested on a later one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.functions.measures import rate_per
from surveil.models.pooled import side_by_side
from surveil.operators import evaluation as E
from surveil.operators import labels as L
from surveil.operators import panel as P
from surveil.operators.features import KEY
from surveil.plans import common
from surveil.plans.models import score_pooled
from surveil.plans.panels import panel_with_climate
from surveil.session import checkpointed, run_path
from surveil.sources import tables
from surveil.sources.population import population_from_wide
from surveil.sources.sinks import write_table

TRAIN_YEARS = (2010, 2016, 2019, 2022)
TEST_YEARS = (2024,)
# Years whose population is taken from another year.
POPULATION_YEARS = {2022: 2020, 2024: 2020}
SERIES = ["temperatura_c", "precipitacion_mm", "ndvi", "dewpoint_c", "casos_total", "tasa_incidencia"]
FEATURES = [f"{c}{s}" for c in SERIES for s in ("", "_lag1", "_lag2", "_lag3", "_mm3")
            if s or c in P.CLIMATE_MEASURES] + ["prop_grave", "prop_hospitalizado", "prop_femenino", "poblacion"]


def national_feature_matrix(spark: SparkSession, base: str, train_years: Sequence[int] = TRAIN_YEARS,
                            test_years: Sequence[int] = TEST_YEARS,
                            population_years: Mapping[int, int] = POPULATION_YEARS) -> DataFrame:
    """Complete rows of the 32 national features, with the outbreak label
    (cases above the unit's mean plus two deviations) and the split."""
    cases = common.deduped_cases(spark, base, [*common.PANEL_CASE_COLUMNS, "sex"])
    women = F.count_if(F.col("sex") == "F").alias("n_femenino")
    panel = P.dense_panel(P.monthly_case_counts(cases, extra=[women]), extra=["n_femenino"])
    panel = L.sigma_label(panel, "casos_total", 2.0, "umbral_casos", "exceso")
    years = [*train_years, *test_years]
    panel = panel_with_climate(spark, base, panel.filter(F.col("ano").isin(years)))
    people = population_from_wide(tables.read_population_wide(spark, base)).groupBy("cod_mpio", "ano").agg(
        F.max("poblacion").alias("poblacion"))
    panel = P.attach_proxy_population(panel, people, {y: population_years.get(y, y) for y in years})
    panel = panel.withColumns({
        "tasa_incidencia": rate_per("casos_total", "poblacion"),
        **{name: F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("casos_total")), F.lit(0.0))
           for name, c in (("prop_grave", "casos_grave"), ("prop_hospitalizado", "hospitalizaciones"),
                           ("prop_femenino", "n_femenino"))}})
    panel = P.lag_features(panel, SERIES, within_year=True).dropna(subset=FEATURES)
    split = F.when(F.col("ano").isin(list(train_years)), "train").otherwise("test")
    return panel.select(*KEY, split.alias("split"), "exceso", *FEATURES)


def national_outbreak_models(spark: SparkSession, base: str) -> DataFrame:
    """Fit the three pooled models on the training years of all units, and
    write the scores of the test year and each model's metrics."""
    rows = checkpointed(national_feature_matrix(spark, base))
    out = rows.filter("split = 'test'").select(*KEY, "exceso")
    # Each fit is a long row of small Spark jobs, so they run side by side.
    for scored in side_by_side(*[lambda kind=kind: score_pooled(rows, kind, FEATURES, f"proba_{kind}", f"pred_{kind}")
                                 for kind in ("logistic", "forest", "boosting")]):
        out = out.join(scored, KEY)
    root = run_path(spark, "national_outbreak_models")
    scores = write_table(out, f"{root}/scores")
    write_table(model_metrics(scores), f"{root}/metrics")
    return scores


def model_metrics(scores: DataFrame, kinds: Sequence[str] = ("logistic", "forest", "boosting")) -> DataFrame:
    """Confusion cells, precision, recall, F1, accuracy and AUC per model."""
    long = scores.select(F.col("exceso").alias("y"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("model"), F.col(f"proba_{k}").alias("score"), F.col(f"pred_{k}").alias("pred"))
        for k in kinds])).alias("p")).select("y", "p.*")
    return E.with_metrics(E.confusion(long, ["model"])).join(E.roc_auc(long, ["model"]), "model", "left")
