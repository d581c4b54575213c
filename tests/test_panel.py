from pyspark.sql import functions as F

from conftest import assert_same
from surveil.plans import panels, sqlparts


def test_clean_cases_match_duckdb_sql(spark, base, duck):
    from surveil.plans.common import clean_cases
    cols = ["notice_id", "consecutive", "cod_eve", "src_year", "src_row", "unit_code", "region_name",
            "unit_name", "case_date", "case_year", "case_month", "notified_at", "age_years", "sex", "severe"]
    expected = duck(sqlparts.CLEAN_CASES, base)
    assert_same(clean_cases(spark, base), expected, ["notice_id"], cols)


def test_seasonal_label_matches_duckdb_sql(spark, base, duck):
    got = panels.seasonal_excess_label(spark, base)
    sql = f"SELECT cod_mpio, ano, mes, casos_total, umbral_exceso, exceso FROM ({sqlparts.excess_label(sqlparts.CASE_PANEL)})"
    assert_same(got, duck(sql, base), ["cod_mpio", "ano", "mes"])


def test_seasonal_label_odd_rows(spark, odd, duck):
    got = panels.seasonal_excess_label(spark, odd)
    sql = f"SELECT cod_mpio, ano, mes, casos_total, umbral_exceso, exceso FROM ({sqlparts.excess_label(sqlparts.CASE_PANEL)})"
    assert_same(got, duck(sql, odd), ["cod_mpio", "ano", "mes"])


def test_excess_label_hand_case(spark):
    from surveil.operators.labels import excess_label
    rows = [("u", 2000 + i, 1, c) for i, c in enumerate([0, 0, 2, 8, 4, 4])]
    df = spark.createDataFrame(rows, "cod_mpio string, ano int, mes int, casos_total long")
    out = excess_label(df, percentile=75, floor=0).orderBy("ano").collect()
    assert [r.umbral_exceso for r in out] == [None, None, 0.0, 1.0, 3.5, 4.0]
    out2 = excess_label(df, percentile=75, floor=2).orderBy("ano").collect()
    assert [r.umbral_exceso for r in out2] == [None, None, 2.0, 2.0, 3.5, 4.0]
    assert [r.exceso for r in out2] == [None, None, 0, 1, 1, 0]


def test_dense_panel_conserves_cases(spark, base):
    panel = panels.dense_unit_month_panel(spark, base)
    units = panel.select("cod_mpio").distinct().count()
    assert panel.count() == units * 18 * 12
    counts = panels.monthly_case_counts(spark, base).filter(F.col("ano").between(2007, 2024))
    assert panel.agg(F.sum("casos_total")).first()[0] == counts.agg(F.sum("casos_total")).first()[0]
