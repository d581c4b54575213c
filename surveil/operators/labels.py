"""Outbreak labels on the dense panel.

The seasonal label compares a unit-month with the same calendar month of
strictly earlier years.  The window is partitioned by (unit, month), so each
partition holds one value per year; the percentile is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveil.operators.panel import UNIT


def seasonal_threshold(value: str = "casos_total", percentile: float = 75.0,
                       min_years: int = 2, unit: str = UNIT) -> Column:
    """Linearly interpolated percentile of the same unit and calendar month
    over strictly earlier years; null with fewer than ``min_years`` of them."""
    w = (Window.partitionBy(unit, "mes").orderBy("ano")
         .rangeBetween(Window.unboundedPreceding, -1))
    pct = F.percentile(F.col(value).cast("double"), F.lit(percentile / 100.0)).over(w)
    n = F.count(F.col(value)).over(w)
    return F.when(n >= min_years, pct)


def excess_label(panel: DataFrame, value: str = "casos_total", percentile: float = 75.0,
                 floor: float = 2.0, threshold_col: str = "umbral_exceso",
                 label_col: str = "exceso", unit: str = UNIT) -> DataFrame:
    """Threshold = max(seasonal percentile, floor); label = value strictly
    above it.  Both stay null where the percentile is null (a plain
    ``greatest`` would turn a missing threshold into the floor)."""
    raw = seasonal_threshold(value, percentile, unit=unit)
    out = panel.withColumn("_pct", raw)
    thr = F.when(F.col("_pct").isNotNull(), F.greatest(F.col("_pct"), F.lit(float(floor))))
    out = out.withColumn(threshold_col, thr).drop("_pct")
    lab = F.when(F.col(threshold_col).isNotNull(),
                 (F.col(value) > F.col(threshold_col)).cast("int"))
    return out.withColumn(label_col, lab)


def label_rules(panel: DataFrame, rules: Sequence[tuple[float, float]], value: str = "casos_total",
                unit: str = UNIT) -> DataFrame:
    """Labels under several (percentile, floor) rules in one pass.

    Returns the panel rows once per rule with ``percentile``, ``floor``,
    ``umbral_exceso`` and ``exceso``.  The percentiles are computed in one
    window evaluation (one per distinct percentile), and the rules are then
    exploded, so the panel is scanned and sorted once.
    """
    pcts = sorted({float(p) for p, _ in rules})
    w = (Window.partitionBy(unit, "mes").orderBy("ano")
         .rangeBetween(Window.unboundedPreceding, -1))
    n = F.count(F.col(value)).over(w)
    cols = {f"_p{i}": F.when(n >= 2, F.percentile(F.col(value).cast("double"),
                                                   F.lit(p / 100.0)).over(w))
            for i, p in enumerate(pcts)}
    wide = panel.withColumns(cols)
    rule_structs = []
    for p, fl in rules:
        i = pcts.index(float(p))
        rule_structs.append(F.struct(F.lit(int(p)).alias("percentile"), F.lit(int(fl)).alias("floor"),
                                     F.col(f"_p{i}").alias("_pct"), F.lit(float(fl)).alias("_floor")))
    exploded = wide.withColumn("_rule", F.explode(F.array(*rule_structs))).drop(*cols.keys())
    thr = F.when(F.col("_rule._pct").isNotNull(), F.greatest(F.col("_rule._pct"), F.col("_rule._floor")))
    out = exploded.withColumns({
        "percentile": F.col("_rule.percentile"),
        "floor": F.col("_rule.floor"),
        "umbral_exceso": thr,
    })
    out = out.withColumn("exceso", F.when(F.col("umbral_exceso").isNotNull(),
                                          (F.col(value) > F.col("umbral_exceso")).cast("int")))
    return out.drop("_rule")


def sigma_label(panel: DataFrame, value: str, k: float = 2.0, threshold_col: str | None = None,
                label_col: str | None = None, unit: str = UNIT) -> DataFrame:
    """Label values above the unit's mean + k sample sd over all its rows.

    The sd of a single value (or of none) is taken as 0.  A null value gets
    label 0.
    """
    w = Window.partitionBy(unit)
    mean = F.avg(value).over(w)
    sd = F.coalesce(F.stddev_samp(value).over(w), F.lit(0.0))
    thr = threshold_col or f"umbral_{value}"
    lab = label_col or f"brote_{value}"
    out = panel.withColumns({f"media_{value}": mean, f"sd_{value}": sd})
    out = out.withColumn(thr, F.col(f"media_{value}") + F.lit(k) * F.col(f"sd_{value}"))
    return out.withColumn(lab, F.when(F.col(value) > F.col(thr), 1).otherwise(0))
