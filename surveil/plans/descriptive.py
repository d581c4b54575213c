"""Descriptive epidemiology jobs over the cleaned case table: curves, shares,
outcomes, age structure, regional rankings and incidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.functions.dates import days_between, days_between_exact
from surveil.functions.measures import age_band, pyramid_bands, rate_per
from surveil.operators import descriptive as D
from surveil.operators.cases import REGULAR, SEVERE
from surveil.operators.panel import STUDY_YEARS
from surveil.plans import common
from surveil.session import checkpointed

OCCURRENCE_REGION = "occurrence_region"


def _cases(spark: SparkSession, base: str) -> DataFrame:
    return common.clean_cases(spark, base)


def frequency_table(spark: SparkSession, base: str, column: str = "ano", cohort: int | None = None,
                    denominator: str = "non_null") -> DataFrame:
    """Count and share of cases per value of a column of the case table."""
    df = _cases(spark, base)
    if cohort is not None:
        df = df.filter(F.col("cod_eve") == cohort)
    return D.frequency_table(df, column, denominator).select("value", "n", "share")


def epidemic_curve(cases: DataFrame) -> DataFrame:
    return (cases.filter(F.col("ano").isNotNull() & F.col("semana").isNotNull())
            .groupBy("cod_eve", "ano", "semana").agg(F.count(F.lit(1)).alias("n")))


def epidemic_curve_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Cases per cohort, reported year and reported week (empty weeks absent)."""
    return epidemic_curve(_cases(spark, base))


def seasonal_weekly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Cases per week over all years divided by the cohort's number of years."""
    curve = epidemic_curve(_cases(spark, base))
    weekly = curve.groupBy("cod_eve", "semana").agg(F.sum("n").alias("total"), F.collect_set("ano").alias("years"))
    every = F.array_distinct(F.flatten(F.collect_list("years").over(Window.partitionBy("cod_eve"))))
    return weekly.select("cod_eve", "semana", (F.col("total") / F.size(every)).alias("mean_cases"))


def weekly_share_of_year(spark: SparkSession, base: str) -> DataFrame:
    """Each week's percentage of its year's cases, per cohort."""
    curve = epidemic_curve(_cases(spark, base))
    w = Window.partitionBy("cod_eve", "ano")
    return curve.select("cod_eve", "ano", "semana", (F.col("n") * F.lit(100.0) / F.sum("n").over(w)).alias("pct"))


def peak_week_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The week with most cases in each year and cohort (ties: smaller week)."""
    curve = epidemic_curve(_cases(spark, base))
    return D.peak_per_group(curve, ["cod_eve", "ano"], "semana").select("cod_eve", "ano", "semana", "n")


def outcome_rates(spark: SparkSession, base: str, by: str = "ano") -> DataFrame:
    """Cases, deaths, case fatality % and admission % by year or age band.

    Unknown or missing outcomes stay in the denominator.
    """
    df = _cases(spark, base)
    grp = age_band("age_years") if by == "age_band" else F.col(by).cast("string")
    g = df.select(grp.alias("grp"), "con_fin", "pac_hos").filter(F.col("grp").isNotNull())
    agg = g.groupBy("grp").agg(F.count(F.lit(1)).alias("cases"),
                               F.count_if(F.col("con_fin") == 2).alias("deaths"),
                               F.count_if(F.col("pac_hos") == 1).alias("admitted"))
    return agg.select("grp", "cases", "deaths",
                      (F.col("deaths") * F.lit(100.0) / F.col("cases")).alias("fatality_pct"),
                      (F.col("admitted") * F.lit(100.0) / F.col("cases")).alias("admitted_pct"))


def age_sex_pyramid(spark: SparkSession, base: str) -> DataFrame:
    """Counts by sex in 17 age bands, empty bands kept."""
    edges, labels = pyramid_bands()
    df = _cases(spark, base).filter(F.col("sex").isNotNull())
    return D.banded_counts(df, "age_years", edges, labels, {
        "male": (F.col("sex") == "M").cast("int").alias("male"),
        "female": (F.col("sex") == "F").cast("int").alias("female"),
    })


def age_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of age in years, clipped to 0-100."""
    return D.histogram(_cases(spark, base), "age_years", bins, 0.0, 100.0)


def age_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outliers of age per cohort and reported year."""
    return D.box_stats(_cases(spark, base), "age_years", ["cod_eve", "ano"])


def crosstab_counts(spark: SparkSession, base: str, row: str = "ano", col: str = "sex") -> DataFrame:
    """Zero-filled two-way counts, such as reported year by sex."""
    return D.crosstab_long(_cases(spark, base), row, col)


def crosstab_row_percent(spark: SparkSession, base: str, column: str = "tip_cas") -> DataFrame:
    """Row percentages per reported year for one coded column."""
    return D.row_percent(_cases(spark, base), "ano", column).select("ano", "value", "n", "pct")


def region_counts(cases: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return (cases.filter(F.col(OCCURRENCE_REGION).isNotNull())
            .groupBy(F.col(OCCURRENCE_REGION).alias("region"), *extra).agg(F.count(F.lit(1)).alias("n")))


def top_regions(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The k regions of occurrence with most cases."""
    return D.top_k(region_counts(_cases(spark, base)), "region", "n", k).select("rank", "region", "n")


def top_regions_per_year(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k regions with most cases within each reported year."""
    counts = region_counts(_cases(spark, base), ["ano"])
    return D.top_k_per_group(counts, ["ano"], "region", "n", k).select("ano", "rank", "region", "n")


def top_region_year_matrix(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Region × year counts for the top k regions, zeros included."""
    counts = checkpointed(_cases(spark, base).groupBy(F.col(OCCURRENCE_REGION).alias("region"), "ano").agg(
        F.count(F.lit(1)).alias("n")))
    totals = counts.filter(F.col("region").isNotNull()).groupBy("region").agg(F.sum("n").alias("n"))
    years = counts.select("ano").filter(F.col("ano").isNotNull()).distinct()
    grid = _grid(D.top_k(totals, "region", "n", k).select("rank", "region"), years)
    out = grid.join(counts, ["region", "ano"], "left").fillna(0, subset=["n"])
    return out.select("rank", "region", "ano", F.col("n").cast("long").alias("n"))


def _grid(keys: DataFrame, years: DataFrame) -> DataFrame:
    """Every key row × every year, by exploding the (small, bounded) list of
    years onto each key row."""
    yrs = years.agg(F.sort_array(F.collect_set("ano")).alias("years"))
    return keys.withColumn("ano", F.explode(yrs.select("years").scalar()))


def occurrence_population(spark: SparkSession, base: str) -> DataFrame:
    """Population summed by upper-cased region name and year."""
    pop = common.population(spark, base)
    return (pop.groupBy(F.upper(F.col("departamento")).alias("region"), "ano")
            .agg(F.sum("poblacion").cast("long").alias("population")))


def regional_incidence_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Cases per 100,000 by region of occurrence and reported year."""
    counts = region_counts(_cases(spark, base), ["ano"]).withColumnRenamed("n", "cases")
    out = counts.join(occurrence_population(spark, base), ["region", "ano"], "left")
    return out.select("region", "ano", "cases", "population", rate_per("cases", "population").alias("rate"))


def top_regions_by_mean_rate(spark: SparkSession, base: str, trend_k: int = 5) -> DataFrame:
    """Regions ranked by the plain mean of their yearly rates; the leaders'
    yearly series."""
    rates = regional_incidence_by_year(spark, base).filter(F.col("rate").isNotNull())
    means = rates.groupBy("region").agg(F.avg("rate").alias("mean_rate"))
    top = D.top_k(means, "region", "mean_rate", trend_k)
    return top.join(rates, "region").select("rank", "region", "mean_rate", "ano", "rate")


def national_incidence_by_year(spark: SparkSession, base: str,
                               years: Sequence[int] | None = None) -> DataFrame:
    """Regular, severe and total cases and rates for every study year."""
    yrs = list(years) if years is not None else STUDY_YEARS
    spark_years = spark.createDataFrame([(y,) for y in yrs], "ano int")
    counts = _cases(spark, base).groupBy("ano").agg(
        F.count_if(F.col("cod_eve") == REGULAR).alias("regular"),
        F.count_if(F.col("cod_eve") == SEVERE).alias("severe"),
        F.count(F.lit(1)).alias("total"))
    pop = common.population(spark, base, yrs).groupBy("ano").agg(
        F.sum("poblacion").cast("long").alias("population"))
    out = spark_years.join(counts, "ano", "left").fillna(0, subset=["regular", "severe", "total"])
    out = out.join(pop, "ano", "left")
    return out.select("ano", *[F.col(c).cast("long").alias(c) for c in ("regular", "severe", "total")],
                      "population", *[rate_per(c, "population").alias(f"rate_{c}")
                                      for c in ("regular", "severe", "total")])


def _cohort_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cases by region, year and cohort, counted once and stored: all cohort
    comparisons start from these few rows."""
    return checkpointed(_cases(spark, base).groupBy(F.col(OCCURRENCE_REGION).alias("region"), "ano", "cod_eve").agg(
        F.count(F.lit(1)).alias("n")))


def _common_years(cells: DataFrame) -> DataFrame:
    """Years with cases of both cohorts."""
    both = F.bool_or(F.col("cod_eve") == REGULAR) & F.bool_or(F.col("cod_eve") == SEVERE)
    return cells.groupBy("ano").agg(both.alias("both")).filter("both").select("ano")


def _leading_regions(cells: DataFrame, cohort: int, k: int) -> DataFrame:
    counts = cells.filter((F.col("cod_eve") == cohort) & F.col("region").isNotNull()).groupBy("region").agg(F.sum("n").alias("n"))
    return D.top_k(counts, "region", "n", k).select("region")


def severity_share(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Severe share of cases by year, and by region × year for the regular
    cohort's k leading regions."""
    cells = _cohort_cells(spark, base)
    years = _common_years(cells)
    counts = [F.sum(F.when(F.col("cod_eve") == SEVERE, F.col("n")).otherwise(0)).alias("severe"), F.sum("n").alias("total")]
    by_year = cells.join(years, "ano", "left_semi").groupBy("ano").agg(*counts)
    by_year = by_year.select(F.lit(None).cast("string").alias("region"), "ano", "severe", "total",
                             F.bround(F.col("severe") * F.lit(100.0) / F.col("total"), 2).alias("share"))
    grid = _grid(_leading_regions(cells, REGULAR, k), years)
    by_region = grid.join(cells.groupBy("region", "ano").agg(*counts), ["region", "ano"], "left").fillna(0, subset=["severe", "total"])
    by_region = by_region.select("region", "ano", "severe", "total",
                                 F.coalesce(F.try_divide(F.col("severe") * F.lit(100.0), F.col("total")),
                                            F.lit(0.0)).alias("share"))
    out = by_year.unionByName(by_region)
    return out.select("region", "ano", F.col("severe").cast("long"), F.col("total").cast("long"), "share")


def cohort_alignment(spark: SparkSession, base: str, dimension: str = "ano") -> DataFrame:
    """Regular and severe counts side by side per dimension value, gaps as 0."""
    cases = _cases(spark, base)
    if dimension == "age_band":
        dim = age_band("age_years")
    elif dimension in ("region", OCCURRENCE_REGION):
        dim = F.col(OCCURRENCE_REGION)
    else:
        dim = F.col(dimension).cast("string")
    d = cases.select(dim.alias("value"), "cod_eve").filter(F.col("value").isNotNull())
    return d.filter(F.col("cod_eve").isin(REGULAR, SEVERE)).groupBy("value").agg(
        F.count_if(F.col("cod_eve") == REGULAR).alias("regular"), F.count_if(F.col("cod_eve") == SEVERE).alias("severe"))


def cohort_key_sets(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Years present in both cohorts, and regions in either cohort's top k."""
    cells = _cohort_cells(spark, base)
    years = _common_years(cells).select(F.lit("common_year").alias("kind"),
                                        F.col("ano").cast("string").alias("value"))
    tops = [_leading_regions(cells, cohort, k) for cohort in (REGULAR, SEVERE)]
    regions = tops[0].union(tops[1]).distinct().select(F.lit("top_region").alias("kind"),
                                                       F.col("region").alias("value"))
    return years.unionByName(regions)


def _admission_delays(spark: SparkSession, base: str, low: int, high: int) -> DataFrame:
    """Whole days from onset to admission of severe cases, within [low, high]."""
    cases = _cases(spark, base).filter((F.col("cod_eve") == SEVERE) & F.col("onset_at").isNotNull()
                                       & F.col("admitted_at").isNotNull())
    return cases.select(days_between("admitted_at", "onset_at").alias("d")).filter(F.col("d").between(low, high))


def admission_delay_histogram(spark: SparkSession, base: str, bins: int = 30, low: int = 0,
                              high: int = 30) -> DataFrame:
    """Severe cases per bin of days from onset to admission."""
    return D.integer_histogram(_admission_delays(spark, base, low, high), "d", bins)


def monthly_case_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal spread: quartiles, whiskers and outliers of each unit's cases
    per calendar month over all study years, months without cases included."""
    box = D.box_stats(common.case_panel(spark, base), "casos_total", ["cod_mpio", "mes"])
    return box.withColumns({c: F.col(c).cast("long") for c in ("whisker_low", "whisker_high")})


def onset_to_admission_delay(spark: SparkSession, base: str, low: int = 0, high: int = 30) -> DataFrame:
    """Whole days from onset to admission among severe cases: n, median,
    mean, min and max over delays in [low, high]."""
    d = _admission_delays(spark, base, low, high)
    return d.agg(F.count(F.lit(1)).alias("n"), F.median("d").alias("median"), F.avg("d").alias("mean"),
                 F.min("d").alias("min"), F.max("d").alias("max"))


def late_notice_report(spark: SparkSession, base: str, late_days: int = 60) -> DataFrame:
    """Per reported year: forms, forms received more than ``late_days`` after
    notification, and the largest lateness in whole days."""
    df = _cases(spark, base).filter(F.col("notified_at").isNotNull())
    late = days_between("received_at", "notified_at")
    return (df.select("ano", late.alias("lateness")).groupBy("ano").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("lateness") > late_days).alias("n_late"),
        F.max("lateness").alias("max_lateness")))


def approx_distinct_cases(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct case ids per occurrence region and reported year.

    Uses mergeable HLL sketches: each task builds a small sketch per group and
    only sketches are shuffled, so the cost does not grow with the number of
    distinct ids.  The sketch counts small groups exactly.
    """
    df = _cases(spark, base).filter(F.col(OCCURRENCE_REGION).isNotNull() & F.col("consecutive").isNotNull())
    return (df.groupBy(F.col(OCCURRENCE_REGION).alias("region"), "ano")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("consecutive", lg_k)).alias("n_cases")))


def approx_delay_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of reporting delay in days
    per reported year, from mergeable quantile summaries."""
    df = _cases(spark, base).filter(F.col("notified_at").isNotNull())
    delay = days_between_exact("received_at", "notified_at")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("ano").agg(q.alias("q")).select(
        "ano", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def region_cases_climate_join(spark: SparkSession, base: str) -> DataFrame:
    """Regular cases per occurrence region, reported year and notification
    month, paired with that region-month's climate where both exist."""
    from surveil.sources import tables
    cases = _cases(spark, base).filter((F.col("cod_eve") == REGULAR) & F.col(OCCURRENCE_REGION).isNotNull())
    counts = cases.groupBy(F.col(OCCURRENCE_REGION).alias("region"), F.col("ano"),
                           F.month("notified_at").alias("mes")).agg(F.count(F.lit(1)).alias("cases"))
    climate = tables.read_climate(spark, base).dropDuplicates().withColumn("region", F.upper("departamento"))
    measures = ["temperatura_c", "precipitacion_mm", "ndvi", "dewpoint_c"]
    return counts.join(climate, ["region", "ano", "mes"], "inner").select(
        "region", "ano", "mes", "cases", *measures)


def climate_case_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of regional monthly regular cases and four measures."""
    from surveil.operators.correlation import pearson_matrix
    rows = region_cases_climate_join(spark, base)
    return pearson_matrix(rows, ["cases", "temperatura_c", "precipitacion_mm", "ndvi", "dewpoint_c"])


def national_climate_case_series(spark: SparkSession, base: str) -> DataFrame:
    """National monthly climate means beside monthly regular and severe counts."""
    from surveil.operators.panel import CLIMATE_MEASURES, covariate_means
    from surveil.sources import tables
    means = covariate_means(tables.read_climate(spark, base))
    cases = _cases(spark, base).groupBy("ano", F.month("notified_at").alias("mes")).agg(
        F.count_if(F.col("cod_eve") == REGULAR).alias("regular"),
        F.count_if(F.col("cod_eve") == SEVERE).alias("severe"))
    out = means.join(cases, ["ano", "mes"], "left").fillna(0, subset=["regular", "severe"])
    return out.select("ano", "mes", *CLIMATE_MEASURES, F.col("regular").cast("long"), F.col("severe").cast("long"))


def canonical_unit_names(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent (region code, region name, unit name) per unit code."""
    cases = _cases(spark, base).filter(F.col("unit_code").isNotNull())
    counts = cases.groupBy("unit_code", "region_code", "region_name", "unit_name").agg(
        F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), "region_name", "unit_name", "region_code"))
    out = counts.groupBy("unit_code").agg(best.alias("b"))
    return out.select(F.col("unit_code").alias("cod_mpio"), F.col("b.region_code").alias("cod_dpto"),
                      F.col("b.region_name").alias("departamento"), F.col("b.unit_name").alias("municipio"),
                      (-F.col("b.neg")).alias("n"))

