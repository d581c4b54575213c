"""The unit × month panel: counts, densification, covariates and lags.

The panel has one row per unit and calendar month, so its size is bounded by
(number of units) × (number of months), however many case forms there are.
All heavy work happens before it: one aggregation of the deduplicated cases
by (unit, year, month), with map-side partial aggregation.

Windows over the panel are partitioned by unit (and month for the seasonal
threshold), so each window task holds at most one unit's few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveil.functions.measures import rate_per
from surveil.functions.text import normalize_text, replace_aliases

STUDY_YEARS = list(range(2007, 2025))
UNIT = "cod_mpio"
COUNT_COLUMNS = ["casos_total", "casos_regular", "casos_grave", "hospitalizaciones", "fallecidos"]
CLIMATE_MEASURES = ["temperatura_c", "precipitacion_mm", "ndvi", "dewpoint_c"]


def monthly_case_counts(cases: DataFrame, unit: str = "unit_code", year: str = "case_year",
                        month: str = "case_month", extra: Sequence[Column] = ()) -> DataFrame:
    """Per unit-month with at least one form: cases with a non-null id, and
    regular, severe, admitted (``pac_hos`` = 1) and fatal (``con_fin`` = 2)
    counts.  Missing values count as 0.  ``extra`` adds further aggregates."""
    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (
        cases.groupBy(F.col(unit).alias(UNIT), F.col(year).alias("ano"), F.col(month).alias("mes"))
        .agg(
            F.count("consecutive").alias("casos_total"),
            flag(F.col("cod_eve") == 210).alias("casos_regular"),
            flag(F.col("cod_eve") == 220).alias("casos_grave"),
            flag(F.col("pac_hos") == 1).alias("hospitalizaciones"),
            flag(F.col("con_fin") == 2).alias("fallecidos"),
            *extra,
        )
    )


def calendar_spine(units: DataFrame, years: Sequence[int] | None = None,
                   unit: str = UNIT) -> DataFrame:
    """Every unit × listed year × month 1..12.

    Built by exploding a literal calendar on each unit row (a generator, not
    a join), so it needs no shuffle and no broadcast.  Years may have gaps.
    """
    yrs = list(years) if years is not None else STUDY_YEARS
    return (
        units.select(unit)
        .withColumn("ano", F.explode(F.array(*[F.lit(int(y)) for y in yrs])))
        .withColumn("mes", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )


def panel_units(counts: DataFrame, years: Sequence[int] | None = None,
                units: Sequence[str] | None = None) -> DataFrame:
    """The given units, else every unit with a case in the given years."""
    spark = counts.sparkSession
    if units is not None:
        return spark.createDataFrame([(u,) for u in units], f"{UNIT} string")
    yrs = list(years) if years is not None else STUDY_YEARS
    return counts.filter(F.col("ano").isin(yrs) & F.col(UNIT).isNotNull()).select(UNIT).distinct()


def dense_panel(counts: DataFrame, years: Sequence[int] | None = None,
                units: Sequence[str] | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Monthly counts expanded to a dense unit × month grid, 0 where a unit
    had no cases.  ``extra`` names further counts to keep."""
    measures = [*COUNT_COLUMNS, *extra]
    yrs = list(years) if years is not None else STUDY_YEARS
    spine = calendar_spine(panel_units(counts, yrs, units), yrs)
    inner = counts.filter(F.col("ano").isin(yrs))
    panel = spine.join(inner, [UNIT, "ano", "mes"], "left")
    return panel.fillna(0, subset=measures).select(UNIT, "ano", "mes", *measures)


def most_frequent(df: DataFrame, key: str, value: str | Column, alias: str) -> DataFrame:
    """For each ``key``, its most frequent non-null ``value`` (ties: smallest)."""
    v = F.col(value) if isinstance(value, str) else value
    counted = (df.select(F.col(key), v.alias(alias)).filter(F.col(alias).isNotNull())
               .groupBy(key, alias).count())
    # negative count first so the struct minimum is the most frequent value,
    # smallest value among ties
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(alias).alias("v")))
    return counted.groupBy(key).agg(best.alias("b")).select(key, F.col("b.v").alias(alias))


def name_counts(cases: DataFrame, unit: str = "unit_code", region: str = "region_name",
                name: str = "unit_name") -> DataFrame:
    """Rows per (unit, region name, unit name): one aggregate from which
    both a unit's region key and its name are taken, so the case forms are
    read once for both."""
    return cases.groupBy(F.col(unit).alias("_unit"), F.col(region).alias("_region"),
                         F.col(name).alias("_name")).agg(F.count(F.lit(1)).alias("_n"))


def _most_frequent_counted(counts: DataFrame, value: str, alias: str) -> DataFrame:
    per = (counts.filter(F.col(value).isNotNull()).groupBy("_unit", value)
           .agg(F.sum("_n").alias("count")))
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v")))
    return per.groupBy("_unit").agg(best.alias("b")).select(F.col("_unit").alias(UNIT), F.col("b.v").alias(alias))


def unit_region_names(cases: DataFrame, aliases: dict[str, str] | None = None,
                      unit: str = "unit_code", region: str = "region_name") -> DataFrame:
    """Each unit's region key for the climate join: its most frequent
    normalised region name of notification (ties: smallest), then the alias
    map."""
    names = _most_frequent_counted(name_counts(cases, unit, region), "_region", "dpto_clima")
    return names.select(UNIT, replace_aliases("dpto_clima", aliases).alias("dpto_clima"))


def unit_names(cases: DataFrame, unit: str = "unit_code", name: str = "unit_name") -> DataFrame:
    """Each unit's most frequent normalised unit name of notification
    (ties: smallest)."""
    return _most_frequent_counted(name_counts(cases, unit, name=name), "_name", "municipio")


def climate_by_region(climate: DataFrame) -> DataFrame:
    """Climate keyed by normalised region name, year and month, one row per
    key (repeated copies collapse)."""
    return (
        climate.dropDuplicates()
        .groupBy(normalize_text("departamento").alias("dpto_clima"), F.col("ano"), F.col("mes"))
        .agg(*[F.avg(m).alias(m) for m in CLIMATE_MEASURES])
    )


def attach_climate(panel: DataFrame, region_names: DataFrame, climate: DataFrame) -> DataFrame:
    """Left join of region climate on (region name, year, month).

    Every panel row stays exactly once; measures are null when unmatched.
    The climate side is bounded by regions × months; Catalyst and adaptive
    execution broadcast it when its measured size is under the threshold.
    """
    keyed = panel.join(region_names, UNIT, "left")
    return keyed.join(climate_by_region(climate), ["dpto_clima", "ano", "mes"], "left")


def attach_population(panel: DataFrame, population: DataFrame, cases: str = "casos_total",
                      pop_col: str = "poblacion", rate_col: str = "incidencia_x100k") -> DataFrame:
    """Left join of unit-year population, then incidence per 100,000."""
    pop = population.select(F.col(UNIT), F.col("ano"), F.col("poblacion").alias(pop_col))
    out = panel.join(pop, [UNIT, "ano"], "left")
    return out.withColumn(rate_col, rate_per(cases, pop_col))


def lag_features(panel: DataFrame, columns: Sequence[str], lags: Sequence[int] = (1, 2, 3),
                 window: int = 3, within_year: bool = False) -> DataFrame:
    """Lags and a trailing moving mean per unit, ordered by (year, month).

    ``X_lagk`` is the value k rows earlier; ``X_mm3`` the mean of the
    non-null values among the current and previous ``window - 1`` rows.
    With ``within_year`` the series restarts each January.  Offsets count
    rows, so the panel must be dense.
    """
    keys = [UNIT, "ano"] if within_year else [UNIT]
    w = Window.partitionBy(*keys).orderBy("ano", "mes")
    frame = w.rowsBetween(-(window - 1), 0)
    new: dict[str, Column] = {}
    for c in columns:
        for k in lags:
            new[f"{c}_lag{k}"] = F.lag(c, k).over(w)
        new[f"{c}_mm{window}"] = F.avg(c).over(frame)
    return panel.withColumns(new)


def attach_proxy_population(df: DataFrame, population: DataFrame, year_map: dict[int, int],
                            default_year: int | None = None, key: str = UNIT, year: str = "ano") -> DataFrame:
    """Population of a stand-in year for each row: ``year_map`` names the
    population year to use for a data year; unlisted years use
    ``default_year`` (or get no population when it is None).  A fixed map,
    joined on (key, stand-in year)."""
    pairs = []
    for k, v in year_map.items():
        pairs.extend([F.lit(int(k)), F.lit(int(v))])
    mapped = F.try_element_at(F.create_map(*pairs), F.col(year)) if pairs else F.lit(None).cast("int")
    if default_year is not None:
        mapped = F.coalesce(mapped, F.lit(int(default_year)))
    pop = population.select(F.col(key), F.col("ano").alias("_pop_year"), "poblacion")
    return df.withColumn("_pop_year", mapped.cast("int")).join(pop, [key, "_pop_year"], "left")


def covariate_means(climate: DataFrame, measures: Sequence[str] = tuple(CLIMATE_MEASURES)) -> DataFrame:
    """Unweighted mean over regions of each measure per year and month,
    skipping missing values; repeated copies of a region-month count once."""
    return climate.dropDuplicates().groupBy("ano", "mes").agg(*[F.avg(m).alias(m) for m in measures])
