"""Yearly files with drifting columns, code labels, column comparison and
whole-number histograms, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from surveil.functions.dates import days_between
from surveil.operators.cases import column_report, label_codes
from surveil.operators.descriptive import box_stats, integer_histogram
from surveil.session import run_path
from surveil.sources.tables import load_case_years, read_csv_table


def test_chosen_years_cohort_and_columns(spark):
    root = run_path(spark, "yearly")
    files = {"Datos_2010_210.xls": [("a", 1, "x")], "Datos_2011_210.xlsx": [("b", 2, "x")], "Datos_2010_220.xls": [("c", 3, "x")]}
    for name, rows in files.items():
        case_id = "CONSECUTIVE2" if "2010" in name else "consecutive"
        spark.createDataFrame(rows, f"{case_id} string, semana int, `Partición` string").write.parquet(f"{root}/{name}")
    paths = [f"{root}/{n}" for n in files]
    chosen = load_case_years(spark, paths, 210, [2011, 2010, 1999], ["semana", "consecutive", "con_fin"])
    assert chosen.columns == ["semana", "consecutive", "con_fin"]
    assert sorted(map(tuple, chosen.collect())) == [(1, "a", None), (2, "b", None)]
    everything = load_case_years(spark, paths)
    assert everything.count() == 3 and "Partición" not in everything.columns
    with pytest.raises(ValueError):
        load_case_years(spark, paths, 210, [1999])


def test_unlisted_codes_have_no_label(spark):
    rows = spark.createDataFrame([(1, "M", 5, 9, 2, "S"), (7, None, None, 9, 2, "s")],
                                 "area int, sex string, tip_cas int, pac_hos int, con_fin int, tip_ss string")
    out = [tuple(r)[6:] for r in label_codes(rows).collect()]
    assert out == [("Cabecera municipal", "Masculino", "Conf. nexo epidemiol.", None, "Muerto", "Subsidiado"),
                   (None, None, None, None, "Muerto", None)]


def test_column_report_compares_names_exactly(spark):
    a, b = spark.createDataFrame([], "x int, Y int"), spark.createDataFrame([], "x int, y int")
    assert sorted(map(tuple, column_report(a, b).collect())) == [
        ("Y", True, False, False), ("x", True, True, True), ("y", False, True, False)]


def test_whole_number_histogram(spark):
    def bins(values, n):
        return [tuple(r) for r in integer_histogram(spark.createDataFrame([(v,) for v in values], "d int"), "d", n)
                .orderBy("bin").collect()]

    assert bins([0, 1, 2, 3, 3, None], 3) == [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 3)]
    assert [r[3] for r in bins(range(31), 30)] == [1] * 29 + [2]
    assert bins([4, 4], 30) == [(1, 4.0, 4.0, 2)]
    assert bins([None], 30) == []


def test_box_statistics_count_repeated_values(spark):
    rows = spark.createDataFrame([("a", float(v)) for v in (1, 1, 1, 2, 2, 3, 50, 50)] + [("a", float("nan"))], "k string, x double")
    assert tuple(box_stats(rows, "x", ["k"]).first()) == ("a", 1.0, 2.0, 14.75, 1.0, 3.0, 2)


def test_optional_csv_table(spark):
    path = run_path(spark, "csv")
    assert read_csv_table(spark, path, "a int, b string", optional=True) is None
    spark.createDataFrame([(1, "x")], "a int, b string").write.option("header", True).csv(path)
    assert [tuple(r) for r in read_csv_table(spark, path, "a int, b string").collect()] == [(1, "x")]
    with pytest.raises(AnalysisException):
        read_csv_table(spark, f"{path}-absent", "a int")


def test_whole_days_round_down_to_the_microsecond(spark):
    start = dt.datetime(2020, 1, 2)
    rows = [(start, start + dt.timedelta(days=d, microseconds=us)) for d, us in ((0, -1), (1, -1), (1, 0), (-1, 0), (-1, -1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(days_between("b", "a")).collect()] == [-1, 0, 1, -1, -2]
