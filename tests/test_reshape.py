"""Reshaping, projection and lookup operators on rows built here."""

import pytest
from pyspark.sql import functions as F

from surveil.operators import reshape as R
from surveil.operators.panel import attach_proxy_population


def test_unpivot_then_pivot_round_trip(spark):
    wide = spark.createDataFrame([("05001", 10, None), ("05002", None, 7)],
                                 "cod_mpio string, pob_2019 long, pob_2020 long")
    long = R.unpivot_years(wide, ["cod_mpio"], "pob_", "poblacion")
    rows = {(r.cod_mpio, r.ano): r.poblacion for r in long.collect()}
    assert rows == {("05001", 2019): 10, ("05001", 2020): None, ("05002", 2019): None, ("05002", 2020): 7}
    back = R.pivot_years(long, ["cod_mpio"], [2019, 2020], "poblacion")
    assert sorted(back.collect()) == sorted(wide.collect())


def test_pivot_totals_and_measures(spark):
    df = spark.createDataFrame([("a", 2020, 1, 0.5), ("a", 2020, 2, 1.5), ("b", 2021, 4, 2.0)],
                               "u string, ano int, n long, m double")
    tot = {r.u: (r["2020"], r["2021"]) for r in R.pivot_totals(df, "u", "ano", "n", [2020, 2021]).collect()}
    assert tot == {"a": (3, 0), "b": (0, 4)}
    mea = {r.u: r["2020_m"] for r in R.pivot_measures(df, "u", "ano", ["n", "m"], [2020, 2021], 3).collect()}
    assert mea == {"a": 1.0, "b": None}


def test_standardize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Cod Eve` int, `x.y` int")
    assert R.standardize_columns(df).columns == ["cod_eve", "x_y"]
    with pytest.raises(ValueError):
        R.standardize_columns(spark.createDataFrame([(1, 2)], "`A B` int, `a_b` int"))


def test_project_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, pob_1 int, z int")
    assert R.project_columns(df, keep=["a"], prefixes=["pob_"], rename={"a": "b"}).columns == ["b", "pob_1"]
    assert R.project_columns(df, drop=["z", "missing"]).columns == ["a", "pob_1"]


def test_proxy_population_uses_fixed_map(spark):
    rows = spark.createDataFrame([("u", 2010), ("u", 2016), ("u", 2013)], "cod_mpio string, ano int")
    pop = spark.createDataFrame([("u", 2010, 100), ("u", 2018, 300), ("u", 2020, 500)],
                                "cod_mpio string, ano int, poblacion long")
    out = {r.ano: r.poblacion for r in attach_proxy_population(rows, pop, {2010: 2010, 2016: 2018}).collect()}
    assert out == {2010: 100, 2016: 300, 2013: None}
    out = {r.ano: r.poblacion for r in attach_proxy_population(rows, pop, {2010: 2010}, 2020).collect()}
    assert out == {2010: 100, 2016: 500, 2013: 500}


def test_yearly_files_stack_into_one_schema(spark):
    import os
    import tempfile

    from surveil.operators.cases import stack_yearly_files
    from surveil.sources.tables import read_yearly_files
    root = tempfile.mkdtemp(prefix="yearly-")
    a = spark.createDataFrame([("c1", 5), ("c2", 6)], "CONSECUTIVE2 string, semana int")
    b = spark.createDataFrame([("c3", 7, "x")], "consecutive string, semana int, Particion string")
    paths = []
    for name, df in (("Datos_2008_210.parquet", a), ("Datos_2023_220.parquet", b)):
        tmp = os.path.join(root, name + ".d")
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        os.replace(os.path.join(tmp, part), os.path.join(root, name))
        paths.append(os.path.join(root, name))
    out = stack_yearly_files(read_yearly_files(spark, paths))
    rows = sorted((r.consecutive, r.src_year, r.cod_eve, r.src_row) for r in out.collect())
    assert rows == [("c1", 2008, 210, 0), ("c2", 2008, 210, 1), ("c3", 2023, 220, 0)]
    assert "Particion" not in out.columns and "CONSECUTIVE2" not in out.columns
