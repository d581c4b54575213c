"""The national feature rows against the jobs that compute the same columns
for all years, and the choice of alert cut-offs."""

import os

import numpy as np
import pytest

from conftest import data_root
from surveil.plans import national, panels, population


def test_features_agree_with_the_jobs_for_all_years(spark):
    base = os.path.join(data_root(), "sf0.001")
    key = ["cod_mpio", "ano", "mes"]
    rows = national.national_feature_matrix(spark, base).toPandas()
    assert len(national.FEATURES) == 32 and not rows[national.FEATURES].isna().any().any()
    assert set(rows.ano) <= {2010, 2016, 2019, 2022, 2024} and rows.mes.min() == 4
    assert set(rows[rows.split == "test"].ano) == {2024} and not rows.duplicated(key).any()

    labels = panels.sigma_outbreak_label(spark, base).toPandas()
    lags = panels.within_year_lag_features(spark, base).toPandas()
    both = rows.merge(labels, on=key).merge(lags, on=key, suffixes=("", "_all"))
    assert len(both) == len(rows) and (both.exceso == both.brote_casos).all()
    for c in ("casos_total_lag1", "casos_total_mm3", "ndvi_lag3", "temperatura_c_mm3"):
        np.testing.assert_allclose(both[c], both[f"{c}_all"])

    people = population.load_population_wide(spark, base).toPandas().groupby(["cod_mpio", "ano"]).poblacion.max()
    for r in rows[rows.ano.isin([2019, 2022, 2024])].itertuples():
        assert r.poblacion == people[r.cod_mpio, 2019 if r.ano == 2019 else 2020]
