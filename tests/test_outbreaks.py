"""Outbreak episodes, estimates of recent months and the refreshed panel, on
small rows made up for the tests and on the tables with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from surveil.plans import panels
from surveil.session import run_path
from surveil.sources import panel_store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refreshed_panel_equals_a_full_rebuild(spark, odd):
    store = run_path(spark, "refresh")
    refreshed = panels.labelled_panel_refresh(spark, odd, 2022, store)
    assert _rows(refreshed) == _rows(panels.seasonal_excess_label(spark, odd))


def test_late_form_moves_its_case_and_repeats_change_nothing(spark):
    columns = ("consecutive string, cod_eve int, src_year int, src_row long, notice_id long, unit_code string, "
               "case_year int, case_month int")
    first = spark.createDataFrame([("a", 210, 2020, 5, 1, "05001", 2020, 3), ("b", 210, 2020, 6, 2, "05002", 2020, 3)], columns)
    late = spark.createDataFrame([("a", 210, 2020, 1, 3, "05002", 2020, 4), ("b", 220, 2020, 1, 4, "05003", 2020, 1)], columns)
    store = run_path(spark, "late")
    assert panel_store.merge_forms(spark, store, first, "one")
    assert panel_store.merge_forms(spark, store, late, "two")
    assert not panel_store.merge_forms(spark, store, late, "two")
    panel = panel_store.current_panel(spark, store)
    cases = panel.filter(F.col("casos_total") > 0).select("cod_mpio", "ano", "mes", "casos_total")
    assert _rows(cases) == [("05002", 2020, 3, 1), ("05002", 2020, 4, 1)]
    assert panel.select("cod_mpio").distinct().count() == 1  # the unit left without cases is gone
