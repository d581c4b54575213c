"""Reshaping and projection operators: wide year columns to rows and back,
measure pivots, column selection and name standardising.

Pivots always receive their values, so Spark never runs an extra job to
discover them, and the output schema is known before any data is read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_years(wide: DataFrame, ids: Sequence[str], prefix: str, value: str = "value",
                  year: str = "ano") -> DataFrame:
    """Columns ``<prefix><year>`` to one row per id and year; missing values
    are kept."""
    cols = [c for c in wide.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    if not cols:
        raise ValueError(f"no columns start with {prefix!r}")
    long = wide.select(*ids, *cols).unpivot(list(ids), cols, "_col", value)
    return long.select(*ids, F.substring(F.col("_col"), len(prefix) + 1, 8).cast("int").alias(year), value)


def pivot_years(long: DataFrame, ids: Sequence[str], years: Sequence[int], value: str = "value",
                order: str | None = None, year: str = "ano", prefix: str = "pob_") -> DataFrame:
    """One column per year holding the first non-missing value (by ``order``
    when a key repeats, else any)."""
    src = long.filter(F.col(value).isNotNull())
    agg = F.min_by(value, order) if order else F.first(value, ignorenulls=True)
    wide = src.groupBy(*ids).pivot(year, [int(y) for y in years]).agg(agg)
    return wide.select(*ids, *[F.col(str(int(y))).alias(f"{prefix}{int(y)}") for y in years])


def pivot_totals(df: DataFrame, row: str, col: str, value: str, values: Sequence) -> DataFrame:
    """``row`` × ``col`` matrix of summed ``value``; empty cells are 0."""
    wide = df.groupBy(row).pivot(col, list(values)).agg(F.sum(value))
    return wide.fillna(0, subset=[str(v) for v in values])


def pivot_measures(df: DataFrame, row: str, col: str, measures: Sequence[str], values: Sequence,
                   digits: int | None = None) -> DataFrame:
    """Spread one or more measures by ``col``: the mean of each measure per
    row and column value, optionally rounded half-even."""
    aggs = []
    for m in measures:
        a = F.avg(m)
        aggs.append((F.bround(a, digits) if digits is not None else a).alias(m))
    return df.groupBy(row).pivot(col, list(values)).agg(*aggs)


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, prefixes: Sequence[str] = (),
                    rename: dict[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep listed columns and those with a listed prefix (all when neither
    is given), rename, and drop columns if present."""
    cols = df.columns
    if keep is None and not prefixes:
        chosen = cols
    else:
        wanted = set(keep or ())
        chosen = [c for c in cols if c in wanted or any(c.startswith(p) for p in prefixes)]
    chosen = [c for c in chosen if c not in set(drop)]
    names = rename or {}
    return df.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in chosen])


def standard_name(name: str) -> str:
    """Trimmed, lower case, spaces and dots as underscores."""
    return re.sub(r"[ .]", "_", name.strip().lower())


def standard_names(names: Sequence[str]) -> list[str]:
    """The standard name of every column; two columns that would get the same
    name raise instead of silently merging."""
    seen: dict[str, str] = {}
    for old in names:
        new = standard_name(old)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return list(seen)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard name."""
    return df.select(*[F.col(f"`{o}`").alias(n) for o, n in zip(df.columns, standard_names(df.columns), strict=True)])
