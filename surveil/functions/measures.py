"""Numeric column expressions: ages, rates, bounds and encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveil.functions.text import _col

# Divisor that turns an age recorded in unit 1..5 (years, months, days,
# hours, minutes) into years.
AGE_UNIT_DIVISORS = {1: 1.0, 2: 12.0, 3: 365.0, 4: 8760.0, 5: 525600.0}

# Age bands of the outcome tables: left-closed edges and their labels.
OUTCOME_BAND_EDGES = [0, 5, 15, 30, 45, 60, 120]
OUTCOME_BAND_LABELS = ["0-4", "5-14", "15-29", "30-44", "45-59", "60+"]


def pyramid_bands() -> tuple[list[float], list[str]]:
    """Seventeen pyramid bands: five-year bands 0-4 .. 75-79, then 80+ up to 120."""
    edges = list(range(0, 85, 5)) + [120]
    labels = [f"{lo}-{lo + 4}" for lo in range(0, 80, 5)] + ["80+"]
    return edges, labels


def nan_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def coerce_numeric(c: str | Column) -> Column:
    """Text or number to double; unreadable values and NaN become null."""
    return nan_to_null(F.col(c).try_cast("double") if isinstance(c, str) else c.try_cast("double"))


def age_in_years(age: str | Column, unit: str | Column) -> Column:
    """Age in years from a value and its unit code; null for unknown units,
    missing, NaN or negative ages."""
    a = coerce_numeric(age)
    u = _col(unit)
    out = None
    for code, div in AGE_UNIT_DIVISORS.items():
        out = (F.when(u == code, a / F.lit(div)) if out is None
               else out.when(u == code, a / F.lit(div)))
    return F.when(a >= 0, out)


def band(value: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Left-closed bins ``[edges[i], edges[i+1])`` labelled ``labels[i]``;
    values outside ``[edges[0], edges[-1])`` give null."""
    v = _col(value)
    out = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (v >= lo) & (v < hi)
        out = F.when(cond, F.lit(lab)) if out is None else out.when(cond, F.lit(lab))
    return out


def age_band(age_years: str | Column) -> Column:
    return band(age_years, OUTCOME_BAND_EDGES, OUTCOME_BAND_LABELS)


def rate_per(cases: str | Column, population: str | Column, scale: float = 100000.0) -> Column:
    """Cases per ``scale`` people; null when population is null or 0."""
    pop = _col(population)
    return F.when(pop > 0, _col(cases).cast("double") / pop * F.lit(scale))


def clip(c: str | Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Bound a value; null stays null (``greatest`` alone would skip it)."""
    v = _col(c)
    out = v
    if lower is not None:
        out = F.greatest(out, F.lit(lower))
    if upper is not None:
        out = F.least(out, F.lit(upper))
    return F.when(v.isNotNull(), out)


def cyclical_encode(month: str | Column, period: int = 12) -> tuple[Column, Column]:
    """Sine and cosine of 2π·month/period."""
    ang = _col(month).cast("double") * F.lit(2.0 * math.pi / period)
    return F.sin(ang), F.cos(ang)
