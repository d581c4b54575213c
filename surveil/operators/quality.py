"""Data-quality reports: nulls, repeated keys, domains, join coverage and
column summaries.

Each report is one or two aggregates over the input; wide reports compute
every column in a single pass and reshape the one-row result with
``unpivot``, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, TimestampNTZType, TimestampType

from surveil.operators.running import running_totals


def _is_missing(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def null_profile(df: DataFrame, min_pct: float = 0.0) -> DataFrame:
    """Null count and percentage of every column (NaN counts as null in
    floating columns); keeps columns whose percentage is above ``min_pct``."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(_is_missing(df, c)).alias(f"n_{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("n_null")) for i, c in enumerate(cols)]))
    out = one.select(F.col("__n").alias("n_rows"), stack.alias("s")).select(
        "s.column", "n_rows", F.col("s.n_null").cast("long").alias("n_null"))
    out = out.withColumn("pct", F.try_divide(F.col("n_null") * F.lit(100.0), F.col("n_rows")))
    return out.filter(F.col("pct") > F.lit(min_pct)).select("column", "n_rows", "n_null", "pct")


def null_profile_by_group(df: DataFrame, group: str, min_share: float = 0.01) -> DataFrame:
    """Null percentage per group value for columns whose overall null share
    exceeds ``min_share``.  One grouped pass; the overall share is derived
    from the per-group counts."""
    cols = [c for c in df.columns if c != group]
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(_is_missing(df, c)).alias(f"n_{i}") for i, c in enumerate(cols)]
    per = df.groupBy(group).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("n_null")) for i, c in enumerate(cols)]))
    long = per.select(group, F.col("__n").alias("n"), stack.alias("s")).select(
        group, "n", "s.column", "s.n_null")
    from pyspark.sql import Window
    w = Window.partitionBy("column")
    share = F.sum("n_null").over(w) / F.sum("n").over(w)
    long = long.withColumn("_share", share).filter(F.col("_share") > F.lit(min_share))
    return long.select("column", group, (F.col("n_null") * F.lit(100.0) / F.col("n")).alias("pct"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row, with their row count.

    All-null keys form one group.  The sum of ``n`` is the number of rows
    involved in repeats.
    """
    return df.groupBy(*keys).count().filter(F.col("count") > 1).withColumnRenamed("count", "n")


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct raw values (as text, null kept) and their counts per column,
    from one grouped pass over a stacked projection."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("s")).select("s.column", "s.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def join_coverage(df: DataFrame, key: str, probe: str) -> DataFrame:
    """Per key: rows, rows where ``probe`` is non-null after a left join."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.count(probe).alias("n_matched"))


def quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact, linearly interpolated quartiles of numeric columns, one row per
    column with a value.

    Values are counted per column, and running totals of the counts tell which
    values stand at the quartiles' positions.  No task holds all the values of
    a column, however many there are.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    counts = running_totals(values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), "value", ["n"], ["column"])

    def value_at(position: Column) -> Column:
        holds = (position < F.col("upto_n")) & (position >= F.col("upto_n") - F.col("n"))
        return F.max(F.when(holds, F.col("value")))

    found, out = [], []
    for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        place = (F.col("all_n") - 1) * share
        found += [value_at(F.floor(place)).alias(f"{name}_low"), value_at(F.ceil(place)).alias(f"{name}_high"),
                  F.max(place - F.floor(place)).alias(f"{name}_part")]
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        out.append((low + (high - low) * F.col(f"{name}_part")).alias(name))
    return counts.groupBy("column").agg(*found).select("column", *out)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summary of numeric and text/timestamp columns, one row per column.

    Numeric: non-null count, mean, sample sd, min, exact linear-interpolated
    quartiles, max.  Text and timestamps: count, distinct, mode (ties:
    smallest) and its frequency.  NaN counts as missing.
    """
    cols = list(columns) if columns is not None else df.columns
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, NumericType)]
    text = [c for c in cols if isinstance(df.schema[c].dataType, (StringType, TimestampType, TimestampNTZType))]
    parts = []
    if numeric:
        clean = df.select(*[F.when(~_is_missing(df, c), F.col(c).cast("double")).alias(c) for c in numeric])
        aggs = []
        for i, c in enumerate(numeric):
            aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                     F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        one = clean.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"c{i}").cast("long").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"), F.col(f"lo{i}").alias("min"),
                     F.col(f"hi{i}").alias("max"),
                     F.lit(None).cast("long").alias("n_distinct"), F.lit(None).cast("string").alias("mode"),
                     F.lit(None).cast("long").alias("mode_freq"))
            for i, c in enumerate(numeric)]))
        summary = one.select(rows.alias("r")).select("r.*").join(quartiles(clean, numeric), "column", "left")
        parts.append(summary.select("column", "count", "mean", "sd", "min", "p25", "p50", "p75", "max", "n_distinct",
                                    "mode", "mode_freq"))
    if text:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in text
        ])).alias("s")).select("s.column", "s.value").filter(F.col("value").isNotNull())
        freq = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("f"))
        best = F.min(F.struct((-F.col("f")).alias("neg"), F.col("value").alias("v")))
        summary = freq.groupBy("column").agg(
            F.sum("f").cast("long").alias("count"), F.count(F.lit(1)).alias("n_distinct"), best.alias("b"))
        names = df.sparkSession.createDataFrame([(c,) for c in text], "column string")
        summary = names.join(summary, "column", "left")
        parts.append(summary.select(
            "column", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(x) for x in ("mean", "sd", "min", "p25", "p50", "p75", "max")],
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
            F.col("b.v").alias("mode"), (-F.col("b.neg")).cast("long").alias("mode_freq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
