"""Population jobs: the spliced long table, the wide export, the wide
loader, source breaks and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from surveil.plans import common
from surveil.session import run_path
from surveil.sources import population as POP
from surveil.sources import tables
from surveil.sources.sinks import write_with_notes


def build_population_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Splice the back-cast and projected sheets into the long unit-year
    table, publish it with a source notes table, and return it."""
    target = path or run_path(spark, "population_long")
    data, _ = write_with_notes(common.population(spark, base), POP.source_notes(spark),
                               target, target + "_notes")
    return data


def population_wide_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Publish population as one row per unit with one column per study year,
    with a source notes table beside it."""
    target = path or run_path(spark, "population_wide")
    wide = POP.population_to_wide(common.population(spark, base))
    data, _ = write_with_notes(wide, POP.source_notes(spark), target, target + "_notes")
    return data


def load_population_wide(spark: SparkSession, base: str) -> DataFrame:
    """Wide population sheet as long unit-year rows with repaired codes."""
    return POP.population_from_wide(tables.read_population_wide(spark, base))


def population_source_break(spark: SparkSession, base: str,
                            pairs: Sequence[tuple[int, int]] = ((2017, 2018), (2020, 2021))) -> DataFrame:
    """Percentage change across year pairs, exposing breaks between sources."""
    return POP.year_over_year(common.population(spark, base), pairs)


def population_totals(spark: SparkSession, base: str) -> DataFrame:
    """Population summed to region and to nation per year."""
    return POP.population_totals(common.population(spark, base))

