"""Shared building blocks for the jobs: each takes the session and the folder
holding the tables and returns a lazy DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.operators.cases import clean_case_records, dedupe_cases
from surveil.operators.panel import STUDY_YEARS, dense_panel, monthly_case_counts
from surveil.sources import tables
from surveil.sources.population import population_long

# Payload the panel needs from each deduplicated case.
PANEL_CASE_COLUMNS = ["consecutive", "cod_eve", "unit_code", "case_year", "case_month",
                      "pac_hos", "con_fin"]


def clean_cases(spark: SparkSession, base: str) -> DataFrame:
    return clean_case_records(tables.read_notices(spark, base))


def deduped_cases(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    return dedupe_cases(clean_cases(spark, base), columns or PANEL_CASE_COLUMNS)


def case_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts of the deduplicated cases of all units and years."""
    return monthly_case_counts(deduped_cases(spark, base))


def filtered_counts(spark: SparkSession, base: str, units: Sequence[str] | None = None,
                    years: Sequence[int] | None = None) -> DataFrame:
    """Monthly counts where units and years are filtered before deduplication."""
    yrs = list(years) if years is not None else STUDY_YEARS
    cases = clean_cases(spark, base).filter(F.col("case_year").isin(yrs))
    if units is not None:
        cases = cases.filter(F.col("unit_code").isin(list(units)))
    return monthly_case_counts(dedupe_cases(cases, PANEL_CASE_COLUMNS))


def case_panel(spark: SparkSession, base: str, units: Sequence[str] | None = None,
               years: Sequence[int] | None = None) -> DataFrame:
    """Dense panel of the deduplicated cases (deduplicated before filters)."""
    return dense_panel(case_counts(spark, base), years, units)


def population(spark: SparkSession, base: str, years: Sequence[int] | None = None) -> DataFrame:
    return population_long(tables.read_population_series(spark, base), years)
