"""Jobs on trained models: laws that hold whatever the models learned."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from surveil.operators.features import FOCUS_FEATURES
from surveil.plans import models as M
from surveil.plans import sqlparts as S
from surveil.plans.evaluation import feature_matrix


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.001")


def test_prediction_table_and_what_is_read_off_it(spark, small):
    table = M.score_models(spark, small).toPandas()
    matrix = feature_matrix(spark, small, extra=["casos_total"]).filter("split = 'test'").toPandas()
    assert len(table) == len(matrix) and not table.duplicated(["cod_mpio", "ano", "mes"]).any()
    for kind in ("logistic", "boosting"):
        known = table[table[f"proba_{kind}"].notna()]
        assert known[f"proba_{kind}"].between(0, 1).all()
        assert ((known[f"proba_{kind}"] > 0.5) == (known[f"pred_{kind}"] == 1)).all()

    levels = M.unit_alert_levels(spark, small).toPandas()
    assert len(levels) == table["proba_boosting"].notna().sum()
    assert all(n == ("Normal" if p < 0.3 else "Riesgo" if p <= 0.6 else "Alerta")
               for p, n in zip(levels["proba_boosting"], levels["nivel"], strict=True))
    counts = Counter(zip(levels["cod_mpio"], levels["nivel"], strict=True))
    assert all(counts[u, n] == k for u, n, k in zip(levels["cod_mpio"], levels["nivel"], levels["n_nivel"], strict=True))

    side = M.model_comparison_table(spark, small).toPandas().set_index("cod_mpio")
    assert set(side.index) == set(table["cod_mpio"])
    for unit, rows in table.groupby("cod_mpio"):
        for kind in ("baseline", "logistic", "boosting"):
            pred, y = rows[f"pred_{kind}"], rows["exceso"]
            if pred.isna().all():
                assert math.isnan(side.loc[unit, f"f1_{kind}"])
                continue
            tp, said, true = int(((pred == 1) & (y == 1)).sum()), int((pred == 1).sum()), int((y == 1).sum())
            for name, top, bottom in (("precision", tp, said), ("recall", tp, true), ("f1", 2 * tp, said + true)):
                assert abs(side.loc[unit, f"{name}_{kind}"] - (top / bottom if bottom else 0)) <= 0.0005 + 1e-12


def test_importances_and_pooled_metrics(spark, small):
    found = M.feature_importance(spark, small).toPandas()
    assert found["feature"].isin(FOCUS_FEATURES).all() and found["importance"].between(0, 1).all()
    for (model, _), rows in found.groupby(["model", found["cod_mpio"].fillna("")]):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and len(rows) <= (15 if model.startswith("pooled") else 10)
        assert rows["importance"].is_monotonic_decreasing and rows["importance"].sum() <= 1 + 1e-9
    assert {"pooled_forest", "pooled_boosting"} <= set(found["model"])

    metrics = M.pooled_model_metrics(spark, small).toPandas()
    whole, units = metrics[metrics["cod_mpio"].isna()], metrics[metrics["cod_mpio"].notna()]
    assert sorted(whole["model"]) == ["boosting", "forest", "logistic"]
    for cell in ("tp", "fp", "tn", "fn", "n_test", "n_positive"):
        assert dict(zip(whole["model"], whole[cell], strict=True)) == units.groupby("model")[cell].sum().to_dict()
    assert (metrics["tp"] + metrics["fp"] + metrics["tn"] + metrics["fn"] == metrics["n_test"]).all()


def test_training_rows_end_before_the_test_years(spark, small):
    rows = M.model_rows(spark, small)
    assert rows.filter(F.col("split") == "train").agg(F.max("ano")).first()[0] < 2020
