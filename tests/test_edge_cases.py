"""Small hand-made inputs at the edges of what the jobs accept."""

from pyspark.sql import functions as F

from surveil.operators.descriptive import crosstab_long, histogram
from surveil.operators.features import time_series_folds
from surveil.plans import cases, models, quality


def test_crosstab_keeps_values_seen_beside_nulls_and_with_dots(spark):
    df = spark.createDataFrame([("a", "D.C."), ("a", "D.C."), (None, "x"), ("b", None)], "r string, c string")
    assert {tuple(r) for r in crosstab_long(df, "r", "c").collect()} == {("a", "D.C.", 2), ("a", "x", 0), ("b", "D.C.", 0), ("b", "x", 0)}


def test_histogram_without_values_has_empty_bins(spark):
    rows = histogram(spark.createDataFrame([(None,)], "x double"), "x", bins=3).collect()
    assert [(r.bin, r.lower, r.n) for r in rows] == [(1, None, 0), (2, None, 0), (3, None, 0)]


def test_small_units_keep_their_training_rows(spark):
    train = spark.createDataFrame([("a", 2010, m) for m in range(1, 6)], "cod_mpio string, ano int, mes int")
    folds = time_series_folds(train)
    assert folds.groupBy("fold").count().collect() == [(i, 5) for i in range(5)] or folds.count() == 25
    assert folds.select("role").distinct().collect() == [("train",)]


def test_keys_of_several_columns_stay_apart(spark, tmp_path):
    rows = [(None, 1)] * 2 + [(None, 2)] * 3 + [(None, None)] * 2
    spark.createDataFrame(rows, "a string, b int").write.parquet(f"{tmp_path}/notices.parquet")
    found = quality.duplicate_key_report(spark, str(tmp_path), ["a", "b"]).collect()
    assert {tuple(r) for r in found} >= {("\\N|1", 2), ("\\N|2", 3)}


def test_models_follow_their_training_rows(spark):
    columns = ", ".join(f"{f} double" for f in models.FEATURES)
    rows = [("05001", 2010, m, "train", m % 2, *[float(m)] * len(models.FEATURES)) for m in range(1, 9)]
    schema = f"cod_mpio string, ano int, mes int, split string, exceso int, {columns}"
    one = spark.createDataFrame(rows, schema)
    store = models.model_store(one)
    assert models.model_store(one.orderBy(F.desc("mes"))) == store
    assert models.model_store(one.withColumn("exceso", F.lit(1))) != store
    assert models.model_store(one.union(one.withColumn("cod_mpio", F.lit("05002")))) != store


def test_two_inputs_can_be_cleaned_in_one_session(spark, base, odd):
    first = cases.clean_case_records(spark, base)
    before = first.count()
    cases.clean_case_records(spark, odd).count()
    assert first.count() == before
