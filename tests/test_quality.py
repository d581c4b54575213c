"""Column summaries and running totals against pandas, on small rows made up
for the tests."""

import numpy as np
import pandas as pd
import pytest

from surveil.operators.quality import describe_columns
from surveil.operators.running import running_totals


@pytest.fixture
def many_ranges(spark):
    """Keep small shuffles in several partitions, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_running_totals_over_several_ranges(spark, many_ranges):
    rows = pd.DataFrame({"g": ["a"] * 60 + ["b"], "x": [*range(60), 7], "n": [*range(1, 61), 5]}).sample(frac=1, random_state=1)
    out = running_totals(spark.createDataFrame(rows), "x", ["n"], ["g"]).toPandas().sort_values(["g", "x"])
    assert (out.upto_n == out.groupby("g").n.cumsum()).all()
    assert (out.all_n == out.groupby("g").n.transform("sum")).all()


def test_describe_agrees_with_pandas(spark, many_ranges):
    rng = np.random.default_rng(3)
    ids, ages = rng.permutation(501), rng.integers(0, 9, 501).astype(float)
    ages[::7] = np.nan
    names = rng.choice(["x", "y", "z"], 501)
    df = spark.createDataFrame(pd.DataFrame({"id": ids, "age": ages, "name": names})).selectExpr("*", "cast(null as int) empty")
    out = {r.column: r for r in describe_columns(df).collect()}
    for column, values in (("id", ids), ("age", ages[~np.isnan(ages)])):
        r = out[column]
        assert [r["count"], r.min, r.max] == [len(values), values.min(), values.max()]
        assert [r.p25, r.p50, r.p75] == pytest.approx(np.percentile(values, [25, 50, 75]))
        assert [r["mean"], r.sd] == pytest.approx([values.mean(), values.std(ddof=1)])
    assert out["empty"]["count"] == 0 and out["empty"].p50 is None
    counts = pd.Series(names).value_counts()
    assert (out["name"].n_distinct, out["name"].mode_freq) == (3, counts.max())
