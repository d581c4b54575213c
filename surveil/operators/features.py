"""Model inputs: the feature set, time-ordered splits, per-unit scaling and
expanding validation folds.

Everything is keyed by (unit, year, month); nothing relies on row order.
Per-unit statistics are grouped aggregates joined back on the unit, and
positions within a unit come from a window partitioned by unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveil.functions.measures import cyclical_encode
from surveil.operators.panel import CLIMATE_MEASURES, UNIT

KEY = [UNIT, "ano", "mes"]

# The 28 features of the per-unit models: climate, its lags and moving means,
# case and incidence lags, and the month as a point on the circle.
FOCUS_FEATURES = (
    CLIMATE_MEASURES
    + [f"{m}_lag{k}" for m in CLIMATE_MEASURES for k in (1, 2, 3)]
    + [f"{m}_mm3" for m in CLIMATE_MEASURES]
    + [f"casos_total_lag{k}" for k in (1, 2, 3)]
    + [f"incidencia_x100k_lag{k}" for k in (1, 2, 3)]
    + ["mes_sin", "mes_cos"]
)


def add_month_encoding(panel: DataFrame, month: str = "mes") -> DataFrame:
    sin, cos = cyclical_encode(month)
    return panel.withColumns({"mes_sin": sin, "mes_cos": cos})


def temporal_split(df: DataFrame, cutoff: int = 2020, year: str = "ano") -> DataFrame:
    """``split`` = 'train' before the cut-off year, 'test' from it.  Never random."""
    return df.withColumn("split", F.when(F.col(year) < cutoff, "train").otherwise("test"))


def feature_matrix(panel: DataFrame, features: Sequence[str] = tuple(FOCUS_FEATURES),
                   label: str = "exceso", cutoff: int = 2020, extra: Sequence[str] = ()) -> DataFrame:
    """Complete rows of a feature set with label and split.

    ``extra`` columns ride along unchecked (they may be null), for scorers
    that read panel columns outside the feature set.
    """
    feats = list(features)
    df = add_month_encoding(panel) if ("mes_sin" in feats and "mes_sin" not in panel.columns) else panel
    complete = df.dropna(subset=feats + [label])
    out = temporal_split(complete, cutoff)
    return out.select(*KEY, label, "split", *feats, *extra)


def split_by_fraction(panel: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction · m)`` of the m distinct months train, the
    rest test; all units share the cut.

    The distinct months are few (one per calendar month), so numbering them
    in one window is cheap; the cut is joined back on (year, month).
    """
    periods = panel.select("ano", "mes").distinct()
    w = Window.orderBy("ano", "mes")
    numbered = periods.withColumns({"_pos": F.row_number().over(w), "_m": F.count(F.lit(1)).over(
        Window.partitionBy(F.lit(1)))})
    cut = numbered.select("ano", "mes", F.when(F.col("_pos") <= F.floor(F.col("_m") * F.lit(fraction)),
                                               "train").otherwise("test").alias("split"))
    return panel.join(cut, ["ano", "mes"])


def to_long(df: DataFrame, features: Sequence[str], keys: Sequence[str] = tuple(KEY),
            extra: Sequence[str] = ()) -> DataFrame:
    """One row per key and feature with the value as a double."""
    cols = [F.col(f).cast("double").alias(f) for f in features]
    wide = df.select(*keys, *extra, *cols)
    return wide.unpivot(list(keys) + list(extra), list(features), "feature", "x")


def standardize_long(df: DataFrame, features: Sequence[str], by: Sequence[str] = (UNIT,),
                     split_col: str = "split") -> DataFrame:
    """z-scores from the training rows' mean and population sd, per group.

    A constant feature (sd 0) gets scale 1.  Test rows never enter the
    statistics.  Returns (key..., feature, x, mean, sd, z).
    """
    long = to_long(df, features, extra=[split_col])
    stats = (long.filter(F.col(split_col) == "train").groupBy(*by, "feature")
             .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd0")))
    stats = stats.withColumn("sd", F.when((F.col("sd0") == 0) | F.col("sd0").isNull(), F.lit(1.0))
                             .otherwise(F.col("sd0"))).drop("sd0")
    out = long.join(stats, list(by) + ["feature"], "left")
    return out.withColumn("z", (F.col("x") - F.col("mean")) / F.col("sd"))


def time_series_folds(train: DataFrame, n_splits: int = 5, unit: str = UNIT) -> DataFrame:
    """Expanding folds over each unit's training rows in time order.

    With n rows at positions 0..n-1 and t = n div (n_splits + 1), fold i
    validates on positions [n - (n_splits - i)·t, n - (n_splits - 1 - i)·t)
    and trains on every earlier position.  A unit with too few rows to
    validate on (t = 0) has all of them as training rows of every fold.
    """
    w = Window.partitionBy(unit).orderBy("ano", "mes")
    pos = train.withColumns({"_pos": F.row_number().over(w) - 1,
                             "_n": F.count(F.lit(1)).over(Window.partitionBy(unit))})
    pos = pos.withColumn("_t", F.floor(F.col("_n") / F.lit(n_splits + 1)))
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")
    end = start + F.col("_t")
    role = (F.when(F.col("_pos") < start, "train")
            .when((F.col("_pos") >= start) & (F.col("_pos") < end), "valid"))
    out = folds.withColumn("role", role).filter(F.col("role").isNotNull())
    return out.drop("_pos", "_n", "_t")
