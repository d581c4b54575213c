"""Panel jobs: monthly counts, the dense unit × month panel, covariates,
lags, outbreak labels and the two published panels."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.functions.text import replace_aliases
from surveil.operators import labels as L
from surveil.operators.cases import clean_case_records, dedupe_cases, typed_cases
from surveil.operators.panel import most_frequent
from surveil.operators import panel as P
from surveil.operators.quality import duplicate_keys, join_coverage
from surveil.plans import common
from surveil.session import run_path
from surveil.sources.sinks import write_table
from surveil.sources import panel_store, tables
from surveil.sources.population import population_from_wide

log = logging.getLogger(__name__)

LAG_SOURCES = P.CLIMATE_MEASURES + ["casos_total", "incidencia_x100k"]
FOCUS_LAG_COLUMNS = [f"{c}_{s}" for c in LAG_SOURCES for s in ("lag1", "lag2", "lag3", "mm3")]
FOCUS_COLUMNS = (["cod_mpio", "ano", "mes", "municipio"] + P.COUNT_COLUMNS + ["dpto_clima"]
                 + P.CLIMATE_MEASURES + ["poblacion", "incidencia_x100k", "umbral_exceso", "exceso"]
                 + FOCUS_LAG_COLUMNS)


def monthly_case_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cases per unit and month with regular, severe, admitted and fatal totals."""
    return common.case_counts(spark, base)


def dense_unit_month_panel(spark: SparkSession, base: str, units: Sequence[str] | None = None,
                           years: Sequence[int] | None = None) -> DataFrame:
    """Every unit × year × month with the five counts, 0 where a unit had no cases."""
    return common.case_panel(spark, base, units, years)


def seasonal_excess_label(spark: SparkSession, base: str, percentile: float = 75.0, floor: float = 2.0,
                          units: Sequence[str] | None = None) -> DataFrame:
    """Unit-months whose cases exceed that calendar month's percentile over
    strictly earlier years, with a floor."""
    panel = common.case_panel(spark, base, units)
    labelled = L.excess_label(panel, percentile=percentile, floor=floor)
    return labelled.select("cod_mpio", "ano", "mes", "casos_total", "umbral_exceso", "exceso")


def panel_with_climate(spark: SparkSession, base: str, panel: DataFrame | None = None,
                       aliases: dict[str, str] | None = None) -> DataFrame:
    cases = common.clean_cases(spark, base)
    panel = panel if panel is not None else common.case_panel(spark, base)
    return P.attach_climate(panel, P.unit_region_names(cases, aliases), tables.read_climate(spark, base))


def _with_coverage(joined: DataFrame, name: str, key: str, probe: str) -> DataFrame:
    """Store a joined panel, and beside it how many rows of each ``key`` found
    a match; log the share of matched rows and the keys without any."""
    root = run_path(joined.sparkSession, name)
    stored = write_table(joined, f"{root}/panel")
    coverage = write_table(join_coverage(stored, key, probe), f"{root}/coverage")
    share = coverage.agg(F.try_divide(F.sum("n_matched"), F.sum("n_rows"))).first()[0]
    unmatched = [r[key] for r in coverage.filter("n_matched = 0").select(key).orderBy(key).collect()]
    log.info("%s: share of rows matched %s, without a match: %s", name, share, unmatched)
    return stored


def attach_climate_to_panel(spark: SparkSession, base: str,
                            aliases: dict[str, str] | None = None) -> DataFrame:
    """Region climate on each unit-month by normalised region name."""
    out = panel_with_climate(spark, base, aliases=aliases)
    return _with_coverage(out.select("cod_mpio", "ano", "mes", "dpto_clima", *P.CLIMATE_MEASURES),
                          "panel_climate", "dpto_clima", "temperatura_c")


def attach_population_incidence(spark: SparkSession, base: str) -> DataFrame:
    """Unit-year population and incidence per 100,000 on the monthly panel."""
    panel = common.case_panel(spark, base)
    out = P.attach_population(panel, common.population(spark, base))
    return _with_coverage(out.select("cod_mpio", "ano", "mes", "casos_total", "poblacion", "incidencia_x100k"),
                          "panel_population", "cod_mpio", "poblacion")


def _full_panel(spark: SparkSession, base: str, panel: DataFrame,
                aliases: dict[str, str] | None = None) -> DataFrame:
    with_climate = panel_with_climate(spark, base, panel, aliases)
    return P.attach_population(with_climate, common.population(spark, base))


def panel_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Lags 1-3 and a three-month moving mean of climate, cases and incidence,
    running across year ends."""
    full = _full_panel(spark, base, common.case_panel(spark, base))
    out = P.lag_features(full, LAG_SOURCES)
    return out.select("cod_mpio", "ano", "mes", *FOCUS_LAG_COLUMNS)


def within_year_lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Lags and moving means restarted every January (cases and climate)."""
    sources = ["casos_total"] + P.CLIMATE_MEASURES
    full = panel_with_climate(spark, base)
    out = P.lag_features(full, sources, within_year=True)
    cols = [f"{c}_{s}" for c in sources for s in ("lag1", "lag2", "lag3", "mm3")]
    return out.select("cod_mpio", "ano", "mes", *cols)


def focus_panel(spark: SparkSession, base: str, units: Sequence[str] | None = None,
                years: Sequence[int] | None = None, percentile: float = 75.0, floor: float = 2.0,
                aliases: dict[str, str] | None = None) -> DataFrame:
    """The 42-column labelled panel, lazily (see ``build_focus_panel``)."""
    counts = common.filtered_counts(spark, base, units, years)
    panel = P.dense_panel(counts, years, units)
    cases = common.clean_cases(spark, base)
    if units is not None:
        cases = cases.filter(F.col("unit_code").isin(list(units)))
    named = panel.join(P.unit_names(cases), "cod_mpio", "left")
    full = _full_panel(spark, base, named, aliases)
    labelled = L.excess_label(full, percentile=percentile, floor=floor)
    lagged = P.lag_features(labelled, LAG_SOURCES)
    return lagged.select(*FOCUS_COLUMNS)


def build_focus_panel(spark: SparkSession, base: str, units: Sequence[str] | None = None,
                      years: Sequence[int] | None = None, path: str | None = None,
                      percentile: float = 75.0, floor: float = 2.0) -> DataFrame:
    """Build the labelled monthly panel, write it (replacing an earlier one),
    check that its key is unique and that its case total reconciles with the
    deduplicated cases, and return the written table."""
    target = path or run_path(spark, "focus_panel")
    written = write_table(focus_panel(spark, base, units, years, percentile, floor), target)
    dups = duplicate_keys(written, ["cod_mpio", "ano", "mes"]).count()
    if dups:
        raise ValueError(f"panel key repeats on {dups} keys")
    check_panel_total(spark, base, written, units, years)
    return written


def check_panel_total(spark: SparkSession, base: str, panel: DataFrame,
                      units: Sequence[str] | None = None, years: Sequence[int] | None = None) -> dict:
    """Compare the panel's case total with the deduplicated case count.

    The panel counts every deduplicated case id that has a unit; cases
    without a unit code cannot enter a unit's row and are reported apart, as
    is a surviving null-id row (it counts in the flags but not in the total).
    """
    yrs = list(years) if years is not None else P.STUDY_YEARS
    cases = common.clean_cases(spark, base).filter(F.col("case_year").isin(yrs))
    if units is not None:
        cases = cases.filter(F.col("unit_code").isin(list(units)))
    d = dedupe_cases(cases, ["consecutive", "unit_code"]).agg(
        F.count("*").alias("rows"), F.count("consecutive").alias("ids"),
        F.count_if(F.col("consecutive").isNotNull() & F.col("unit_code").isNull()).alias("no_unit")).first()
    total = panel.agg(F.sum("casos_total")).first()[0] or 0
    result = {"deduplicated_rows": d["rows"], "deduplicated_ids": d["ids"],
              "ids_without_unit": d["no_unit"], "panel_total": total}
    log.info("panel reconciliation: %s", result)
    if total != d["ids"] - d["no_unit"]:
        raise ValueError(f"panel total {total} does not match {d['ids'] - d['no_unit']} deduplicated case ids "
                         f"with a unit")
    return result


def relabel_panel(panel: DataFrame, percentile: float = 75.0, floor: float = 2.0) -> DataFrame:
    """Recompute the outbreak label of a stored panel from its case counts.

    Old label columns are replaced; every other column is unchanged, so
    running it twice gives the same result.
    """
    cols = panel.columns
    base = panel.drop("umbral_exceso", "exceso")
    out = L.excess_label(base, percentile=percentile, floor=floor)
    return out.select(*cols)


def relabel_stored_panel(spark: SparkSession, source: str | DataFrame, target: str,
                         percentile: float = 75.0, floor: float = 2.0) -> DataFrame:
    """Read a stored panel, relabel it and write the result to ``target``,
    a different place, leaving the input intact."""
    panel = spark.read.parquet(source) if isinstance(source, str) else source
    if isinstance(source, str) and source.rstrip("/") == target.rstrip("/"):
        raise ValueError("relabelled panel must be written to a new path")
    return write_table(relabel_panel(panel, percentile, floor), target)


def national_panel(spark: SparkSession, base: str, years: Sequence[int] | None = None,
                   aliases: dict[str, str] | None = None, k: float = 2.0) -> DataFrame:
    """The older 55-column panel of every observed unit.

    Deduplicates before the date and unit filters and dates cases by onset
    only; adds demographics, population from the wide sheet, sigma labels for
    counts and rates, and lags restarted each January.
    """
    yrs = list(years) if years is not None else P.STUDY_YEARS
    cases = common.clean_cases(spark, base)
    payload = ["consecutive", "cod_eve", "unit_code", "onset_at", "pac_hos", "con_fin", "age_years", "sex"]
    # this generation deduplicates every form before any date or unit filter
    dd = dedupe_cases(typed_cases(tables.read_notices(spark, base)), payload)
    dd = dd.filter(F.col("onset_at").isNotNull() & F.col("unit_code").isNotNull()).withColumns(
        {"ano": F.year("onset_at"), "mes": F.month("onset_at")}).filter(F.col("ano").isin(yrs))

    def flag(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    monthly = dd.groupBy(F.col("unit_code").alias("cod_mpio"), "ano", "mes").agg(
        F.count("consecutive").alias("casos_total"),
        flag(F.col("cod_eve") == 210).alias("casos_regular"),
        flag(F.col("cod_eve") == 220).alias("casos_grave"),
        flag(F.col("pac_hos") == 1).alias("hospitalizaciones"),
        flag(F.col("con_fin") == 2).alias("fallecidos"),
        F.avg("age_years").alias("edad_media"),
        flag(F.col("sex") == "F").alias("n_femenino"),
        flag(F.col("sex") == "M").alias("n_masculino"),
    )
    units = monthly.select("cod_mpio").distinct()
    spine = P.calendar_spine(units, yrs)
    panel = spine.join(monthly, ["cod_mpio", "ano", "mes"], "left").fillna(
        0, subset=P.COUNT_COLUMNS + ["n_femenino", "n_masculino"])
    total = F.col("casos_total")
    panel = panel.withColumns({
        "prop_grave": F.coalesce(F.try_divide(F.col("casos_grave").cast("double"), total), F.lit(0.0)),
        "prop_hosp": F.coalesce(F.try_divide(F.col("hospitalizaciones").cast("double"), total), F.lit(0.0)),
        "prop_femenino": F.coalesce(F.try_divide(F.col("n_femenino").cast("double"), total), F.lit(0.0)),
    })
    names = (most_frequent(cases, "unit_code", F.struct("region_code", "region_name", "unit_name"), "triple")
             .select(F.col("unit_code").alias("cod_mpio"), F.col("triple.region_code").alias("cod_dpto"),
                     F.col("triple.region_name").alias("departamento"),
                     F.col("triple.unit_name").alias("municipio")))
    panel = panel.join(names, "cod_mpio", "left")
    region_keys = names.select("cod_mpio", F.col("departamento").alias("_dep"))
    region_keys = region_keys.select("cod_mpio", replace_aliases("_dep", aliases).alias("dpto_clima"))
    panel = P.attach_climate(panel, region_keys, tables.read_climate(spark, base)).drop("dpto_clima")
    pop = population_from_wide(tables.read_population_wide(spark, base), yrs)
    panel = P.attach_population(panel, pop.select("cod_mpio", "ano", "poblacion"),
                                rate_col="tasa_incidencia")
    panel = L.sigma_label(panel, "casos_total", k, "umbral_casos", "brote_casos")
    panel = L.sigma_label(panel, "tasa_incidencia", k, "umbral_tasa", "brote_tasa")
    sources = ["casos_total", "tasa_incidencia"] + P.CLIMATE_MEASURES
    panel = P.lag_features(panel, sources, within_year=True)
    lead = ["cod_dpto", "cod_mpio", "departamento", "municipio", "ano", "mes"]
    rest = [c for c in panel.columns if c not in lead]
    return panel.select(*lead, *rest)


def build_national_panel(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Build and write the national panel; return the written table."""
    target = path or run_path(spark, "national_panel")
    written = write_table(national_panel(spark, base), target)
    dups = duplicate_keys(written, ["cod_mpio", "ano", "mes"]).count()
    if dups:
        raise ValueError(f"panel key repeats on {dups} keys")
    return written


def compare_label_rules(spark: SparkSession, base: str,
                        rules: Sequence[tuple[float, float]] = ((75, 0), (75, 2), (90, 0))) -> DataFrame:
    """Label prevalence under several rules, per unit and over all units."""
    panel = common.case_panel(spark, base)
    ruled = L.label_rules(panel, rules)
    agg = (ruled.groupBy("percentile", "floor", "cod_mpio")
           .agg(F.count("exceso").alias("n_labelled"),
                F.count_if(F.col("exceso") == 1).alias("n_positive")))
    total = (agg.groupBy("percentile", "floor")
             .agg(F.sum("n_labelled").alias("n_labelled"), F.sum("n_positive").alias("n_positive"))
             .select("percentile", "floor", F.lit(None).cast("string").alias("cod_mpio"),
                     "n_labelled", "n_positive"))
    out = agg.unionByName(total)
    return out.select("percentile", "floor", "cod_mpio",
                      F.col("n_labelled").cast("long").alias("n_labelled"),
                      F.col("n_positive").cast("long").alias("n_positive"),
                      F.try_divide(F.col("n_positive").cast("double"), F.col("n_labelled")).alias("prevalence"))


def sigma_outbreak_label(spark: SparkSession, base: str, k: float = 2.0) -> DataFrame:
    """Unit-months above the unit's mean + k sample sd, for counts and rates."""
    panel = common.case_panel(spark, base)
    pop = population_from_wide(tables.read_population_wide(spark, base))
    panel = P.attach_population(panel, pop.select("cod_mpio", "ano", "poblacion"), rate_col="tasa_incidencia")
    panel = L.sigma_label(panel, "casos_total", k, "umbral_casos", "brote_casos")
    panel = L.sigma_label(panel, "tasa_incidencia", k, "umbral_tasa", "brote_tasa")
    return panel.select("cod_mpio", "ano", "mes", "casos_total", "umbral_casos", "brote_casos",
                        "tasa_incidencia", "umbral_tasa", "brote_tasa")


def select_focus_units(spark: SparkSession, base: str, k: int = 10, by: str = "incidence",
                       years: Sequence[int] | None = None) -> DataFrame:
    """Rank units by cases per 100,000 person-years (or by absolute cases,
    ``by='cases'``) over the study years, to choose the focus units.

    Cases are summed to unit-years before population joins, so each year's
    population counts once.  Units without population have no incidence and
    are left out of an incidence ranking.  The top k comes from a bounded
    top-k sort (per-partition heaps merged), never a full global sort.
    """
    yrs = list(years) if years is not None else P.STUDY_YEARS
    yearly = (common.case_panel(spark, base, years=yrs)
              .groupBy("cod_mpio", "ano").agg(F.sum("casos_total").alias("cases")))
    pop = common.population(spark, base, yrs).select("cod_mpio", "ano", "poblacion")
    per_year = yearly.join(pop, ["cod_mpio", "ano"], "left")
    units = per_year.groupBy("cod_mpio").agg(
        F.sum("cases").cast("long").alias("cases"),
        F.sum("poblacion").alias("person_years"),
        F.count("poblacion").alias("n_pop"))
    units = units.withColumn("incidence", F.when(
        (F.col("n_pop") > 0) & (F.col("person_years") > 0),
        F.col("cases") / F.col("person_years") * F.lit(100000.0)))
    if by == "cases":
        order = [F.col("cases").desc(), F.col("cod_mpio").asc()]
        ranked = units
    else:
        order = [F.col("incidence").desc(), F.col("cod_mpio").asc()]
        ranked = units.filter(F.col("incidence").isNotNull())
    top = ranked.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cod_mpio", "cases", "incidence")


def labelled_panel_refresh(spark: SparkSession, base: str, first_year: int = 2020, store: str | None = None) -> DataFrame:
    """Merge the forms into a stored, labelled panel as they were received:
    those before ``first_year`` at once, then one batch per calendar year.

    Returns the panel after the last batch.  With a ``store`` that already
    holds some batches, only the others are merged.
    """
    store = store or run_path(spark, "labelled_panel")
    notices = tables.read_notices(spark, base)
    year = F.greatest(F.coalesce(F.year("received_at"), F.lit(0)), F.lit(first_year - 1))
    # one value per calendar year
    for row in clean_case_records(notices).select(year.alias("year")).distinct().orderBy("year").collect():
        # chosen before their dates are read, which takes longer than the scan
        batch = clean_case_records(notices.filter(year == row.year))
        panel_store.merge_forms(spark, store, batch, f"received-{row.year}")
    return panel_store.current_panel(spark, store)
