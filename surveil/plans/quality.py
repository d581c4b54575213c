"""Data-quality jobs: null profiles, repeated keys, code domains, column
summaries, join coverage and the reconciliation of cleaning steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.operators import quality as Q
from surveil.operators.cases import CLEAN_COLUMNS, first_forms, typed_cases
from surveil.operators.panel import STUDY_YEARS, dense_panel, monthly_case_counts
from surveil.plans import common
from surveil.session import checkpointed
from surveil.sources import tables

CODED_FIELDS = ["cod_eve", "uni_med", "sexo", "area", "tip_cas", "pac_hos", "con_fin", "tip_ss", "per_etn",
                "estado_final_de_caso", "semana"]


def null_profile(spark: SparkSession, base: str, min_pct: float = 0.0) -> DataFrame:
    """Null count and percentage of every raw column of the case forms."""
    return Q.null_profile(tables.read_notices(spark, base), min_pct)


def null_profile_by_year(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Null percentage per reported year for columns more than ``min_share`` null."""
    return Q.null_profile_by_group(tables.read_notices(spark, base), "ano", min_share)


def duplicate_key_report(spark: SparkSession, base: str, keys: Sequence[str] = ("consecutive",)) -> DataFrame:
    """Key values repeated on more than one form, with their row counts.

    Parts of a key of several columns are joined by ``|``; a null part shows
    as ``\\N``, and a key of nulls alone is null.
    """
    keys = list(keys)
    dups = Q.duplicate_keys(tables.read_notices(spark, base), keys)
    if len(keys) == 1:
        key_value = F.col(keys[0]).cast("string")
    else:
        parts = [F.coalesce(F.col(k).cast("string"), F.lit("\\N")) for k in keys]
        key_value = F.when(F.coalesce(*[F.col(k).cast("string") for k in keys]).isNotNull(), F.concat_ws("|", *parts))
    return dups.select(key_value.alias("key_value"), F.col("n").cast("long").alias("n"))


def distinct_code_domains(spark: SparkSession, base: str, columns: Sequence[str] = tuple(CODED_FIELDS)) -> DataFrame:
    """Distinct raw values and their counts for coded fields, null included."""
    return Q.distinct_values(tables.read_notices(spark, base), list(columns)).select(
        "column", "value", F.col("n").cast("long").alias("n"))


def describe_case_columns(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of every column of the cleaned case table."""
    return Q.describe_columns(common.clean_cases(spark, base).select(*CLEAN_COLUMNS))


def climate_join_coverage(spark: SparkSession, base: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Per normalised panel region name: panel rows, rows that received
    climate, and whether the name occurs among the climate names at all."""
    from surveil.operators.panel import climate_by_region
    from surveil.plans.panels import panel_with_climate
    joined = panel_with_climate(spark, base, aliases=aliases)
    cov = Q.join_coverage(joined, "dpto_clima", "temperatura_c")
    names = climate_by_region(tables.read_climate(spark, base)).select("dpto_clima").distinct()
    names = names.withColumn("matched_any", F.lit(True))
    out = cov.join(names, "dpto_clima", "left")
    return out.select("dpto_clima", F.col("n_rows").cast("long"), F.col("n_matched").cast("long"),
                      F.coalesce(F.col("matched_any"), F.lit(False)).alias("matched_any"))


def population_join_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: panel rows, rows that received a population, and whether the
    population table knows the unit at all."""
    from surveil.plans.panels import attach_population_incidence
    cov = Q.join_coverage(attach_population_incidence(spark, base), "cod_mpio", "poblacion")
    known = common.population(spark, base).select("cod_mpio").distinct().withColumn("known", F.lit(True))
    return cov.join(known, "cod_mpio", "left").select(
        "cod_mpio", "n_rows", "n_matched", F.coalesce("known", F.lit(False)).alias("matched_any"))


def reconcile_case_counts(spark: SparkSession, base: str, units: Sequence[str] | None = None,
                          years: Sequence[int] | None = None) -> DataFrame:
    """Rows left after each cleaning step, and the panel total.

    The forms are read once: each case id gets its number of forms at every
    step and its first form, and the panel is built from those.
    """
    yrs = list(years) if years is not None else STUDY_YEARS
    in_units = F.lit(True) if units is None else F.coalesce(F.col("unit_code").isin(list(units)), F.lit(False))
    dated = in_units & F.col("case_date").isNotNull()
    in_years = dated & F.coalesce(F.col("case_year").isin(yrs), F.lit(False))
    steps = {"read": F.lit(True), "unit_filter": in_units, "dated": dated, "year_filter": in_years}
    per_id = checkpointed(first_forms(typed_cases(tables.read_notices(spark, base)), common.PANEL_CASE_COLUMNS, in_years, [
        F.count_if(kept).alias(step) for step, kept in steps.items()]))
    deduped = per_id.filter(F.col("first").isNotNull()).select("first.*")
    total = dense_panel(monthly_case_counts(deduped), yrs, units).agg(F.coalesce(F.sum("casos_total"), F.lit(0)))
    sums = per_id.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in steps], F.count("first").alias("deduplicated"))
    names = [*steps, "deduplicated", "panel_total"]
    rows = sums.withColumn("panel_total", total.scalar()).select(F.posexplode(F.array(*[
        F.struct(F.lit(n).alias("step"), F.col(n).cast("long").alias("rows")) for n in names])).alias("i", "s"))
    rows = rows.select((F.col("i") + 1).alias("step_no"), "s.step", "s.rows")
    before = F.lag("rows").over(Window.orderBy("step_no"))
    return rows.withColumn("lost", F.coalesce(before - F.col("rows"), F.lit(0)))
