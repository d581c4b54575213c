"""Descriptive epidemiology operators over case rows.

Every operator is a grouped aggregate (partial aggregation before the
shuffle) followed by work on the much smaller aggregate.  Global constants a
statistic needs (a total, a minimum and maximum) are scalar subqueries, which
Spark evaluates once and inlines; no global window or cross join is used on
case-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveil.functions.measures import clip, coerce_numeric


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def frequency_table(df: DataFrame, column: str | Column, denominator: str = "non_null") -> DataFrame:
    """Count and share of rows per non-null value.

    ``denominator='non_null'`` divides by rows holding any value,
    ``'all'`` by all rows.
    """
    counts = df.groupBy(_c(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    if denominator != "all":
        counts = counts.filter(F.col("value").isNotNull())
    # The total is a query of its own over the counts, which are computed once.
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total).filter(F.col("value").isNotNull())


def crosstab_long(df: DataFrame, row: str | Column, col: str | Column) -> DataFrame:
    """Zero-filled two-way counts in long form: one row per (row value,
    column value) for every pair of non-null values seen in the columns.

    The table is counted once.  Each row value then looks up its counts for
    all column values, of which there may be any number.
    """
    pairs = df.select(_c(row).cast("string").alias("row_value"), _c(col).cast("string").alias("col_value"))
    counts = pairs.groupBy("row_value", "col_value").agg(F.count(F.lit(1)).alias("n"))
    domain = counts.agg(F.collect_set("col_value")).scalar()
    cells = F.collect_list(F.when(F.col("col_value").isNotNull(), F.struct("col_value", "n")))
    rows = counts.filter(F.col("row_value").isNotNull()).groupBy("row_value").agg(F.map_from_entries(cells).alias("cells"))
    long = rows.select("row_value", F.explode(domain).alias("col_value"), "cells")
    return long.select("row_value", "col_value", F.coalesce(F.col("cells")[F.col("col_value")], F.lit(0)).cast("long").alias("n"))


def row_percent(df: DataFrame, row: str, column: str | Column) -> DataFrame:
    """Per (row, value) with rows: count and percentage of the row's rows
    with a non-null value."""
    counts = (df.select(F.col(row), _c(column).cast("string").alias("value"))
              .filter(F.col("value").isNotNull() & F.col(row).isNotNull())
              .groupBy(row, "value").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(row)
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / F.sum("n").over(w))


def histogram(df: DataFrame, column: str | Column, bins: int = 50,
              lower: float | None = None, upper: float | None = None) -> DataFrame:
    """Equal-width histogram between the observed minimum and maximum.

    Values are clipped to [lower, upper] when given; nulls are dropped.
    Bins are left-closed except the last, which includes the maximum.
    When min = max every value falls in bin 1.  Without any value the bins
    have no edges and count 0.  One row per bin 1..bins with
    edges, count and density = count / (N × width).
    """
    vals = df.select(clip(coerce_numeric(column), lower, upper).alias("x")).filter(F.col("x").isNotNull())
    # one pass for the three numbers the bin edges need
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi, n = F.lit(stats["lo"]).cast("double"), F.lit(stats["hi"]).cast("double"), stats["n"]
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(width > 0, F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))
                 ).otherwise(F.lit(1))
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").fillna(0, subset=["n"])
    return out.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.col("n").cast("long").alias("n"),
        F.try_divide(F.col("n").cast("double"), n * width).alias("density"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the quartiles)
    and outlier counts per group.

    Rows are counted per group and distinct value first.  Only these counts
    are brought together by group, so a group of any number of rows costs as
    much as its distinct values.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x"))
    counts = vals.groupBy(*by, "x").agg(F.count(F.lit(1)).alias("n"))
    quartiles = F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    q = counts.withColumn("q", quartiles.over(Window.partitionBy(*by))).select(
        *by, "x", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("x").between(F.col("q1") - reach, F.col("q3") + reach)
    return q.groupBy(*by).agg(
        *[F.any_value(c).alias(c) for c in ("q1", "median", "q3")],
        F.min(F.when(inside, F.col("x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("x"))).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).cast("long").alias("n_outliers"))


def integer_histogram(df: DataFrame, column: str | Column, bins: int = 30) -> DataFrame:
    """Equal-width histogram of a whole number between its smallest and
    largest value, with exact bin edges.

    A value on an edge belongs to the bin above it, the largest to the last
    bin.  Empty bins stay with 0.  If all values are equal, one bin holds them;
    without values there are no rows.  The rows are counted per value once,
    and the bins are filled from those counts.
    """
    counts = df.groupBy(_c(column).cast("long").alias("x")).agg(F.count(F.lit(1)).alias("n")).filter("x IS NOT NULL")
    one = counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.collect_list(F.struct("x", "n")).alias("values"))
    span = F.col("hi") - F.col("lo")
    last = F.when(span == 0, 1).otherwise(bins)
    grid = one.withColumns({"span": span, "last": last}).withColumn(
        "bin", F.explode(F.when(F.col("lo").isNotNull(), F.sequence(F.lit(1), F.col("last")))))

    def bin_of(v: Column) -> Column:
        return F.when(F.col("span") == 0, 1).otherwise(
            F.least(F.floor((v["x"] - F.col("lo")) * bins / F.col("span")) + 1, F.lit(bins)))

    inside = F.filter("values", lambda v: bin_of(v) == F.col("bin"))
    step = F.col("span") / F.col("last")
    return grid.select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == F.col("last"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * step)
        .cast("double").alias("upper"),
        F.aggregate(inside, F.lit(0).cast("long"), lambda acc, v: acc + v["n"]).alias("n"))


def top_k(counts: DataFrame, key: str, value: str = "n", k: int = 15) -> DataFrame:
    """The k rows with the largest ``value`` (ties: key ascending), ranked.

    ``counts`` is an aggregate (one row per key); the ordering runs as a
    top-k (``TakeOrderedAndProject``) so only k rows reach one task.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w))


def top_k_per_group(counts: DataFrame, group: Sequence[str], key: str, value: str = "n",
                    k: int = 10) -> DataFrame:
    """Top k keys within each group (ties: key ascending), ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def peak_per_group(counts: DataFrame, group: Sequence[str], key: str, value: str = "n") -> DataFrame:
    """Row with the largest ``value`` per group, ties to the smaller key.

    A single aggregate with a struct minimum, so no sort of the group.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k")))
    return counts.groupBy(*group).agg(best.alias("b")).select(
        *group, F.col("b.k").alias(key), (-F.col("b.neg")).alias(value))


def banded_counts(df: DataFrame, value: str, edges: Sequence[float], labels: Sequence[str],
                  count_cols: dict[str, Column]) -> DataFrame:
    """Conditional counts per ordered band, with empty bands kept.

    Bands come from a small table built from ``edges``/``labels`` and are
    left-joined to the counts, so every band appears once with zeros.
    """
    from surveil.functions.measures import band
    spark = df.sparkSession
    bands = spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(labels)], "band string, ordinal int")
    b = df.select(band(value, list(edges), list(labels)).alias("band"), *count_cols.values())
    counted = b.filter(F.col("band").isNotNull()).groupBy("band").agg(
        *[F.sum(F.col(name).cast("long")).alias(name) for name in count_cols])
    out = bands.join(counted, "band", "left").fillna(0, subset=list(count_cols))
    return out.select("band", "ordinal", *[F.col(c).cast("long").alias(c) for c in count_cols])
