"""Climate jobs: pixel composites, region-month climate, and a resumable
yearly climate store.

The yearly store is partitioned by year.  Each missing year is computed and
committed by its own write (dynamic partition overwrite of that year only),
so a run that stops leaves every year either complete or absent, and a
rerun computes only the years that are still missing.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.operators import climate as C
from surveil.session import work_path
from surveil.sources import tables
from surveil.sources.sinks import append_partition, stored_partition_values

log = logging.getLogger(__name__)

MEASURES = [b[1] for b in C.BANDS]
# Bumped whenever the climate computation changes, so default stores of
# older runs are not reused.
CLIMATE_STORE_VERSION = "1"


def pixel_monthly_composite(spark: SparkSession, base: str) -> DataFrame:
    """One value per band, pixel and calendar month of the raw readings."""
    return C.monthly_composite(tables.read_pixels(spark, base))


def zonal_climate_means(spark: SparkSession, base: str,
                        years: Sequence[int] = tuple(C.CLIMATE_YEARS)) -> DataFrame:
    """Region-month temperature, rain, NDVI and dew point for every zone and
    month, weighted over the zone's pixels."""
    return C.region_climate(tables.read_pixels(spark, base), tables.read_zone_pixels(spark, base), years)


def _default_store(spark: SparkSession, base: str) -> str:
    # one store per input folder, so stores of different inputs never mix
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "climate_store", f"v{CLIMATE_STORE_VERSION}", tag)


def extract_missing_years(spark: SparkSession, readings: DataFrame, zone_pixels: DataFrame,
                          years: Sequence[int], store: str) -> list[int]:
    """Compute and commit every wanted year absent from ``store``; return
    the years computed.

    The stored years come from the store's partition listing.  Each year is
    its own write, so it commits whole.
    """
    wanted = spark.createDataFrame([(int(y),) for y in years], "ano int")
    stored = stored_partition_values(spark, store, "ano")
    # the wanted-years list is a parameter of a few dozen values, not data
    missing = sorted(r.ano for r in wanted.join(stored, "ano", "left_anti").collect())
    for year in missing:
        climate = C.region_climate(readings, zone_pixels, [year])
        append_partition(climate, store, "ano")
        log.info("climate year %d committed to %s", year, store)
    return missing


def merged_store(spark: SparkSession, store: str, years: Sequence[int]) -> DataFrame:
    """The stored climate of the wanted years, all partitions merged."""
    stored = spark.read.parquet(store).filter(F.col("ano").isin([int(y) for y in years]))
    return stored.select("departamento", F.col("ano").cast("int").alias("ano"),
                         F.col("mes").cast("int").alias("mes"), *MEASURES)


def climate_extract_incremental(spark: SparkSession, base: str,
                                years: Sequence[int] = tuple(C.CLIMATE_YEARS),
                                store: str | None = None) -> DataFrame:
    """Extract region climate only for years not yet stored, then return the
    merged store for the wanted years."""
    target = store or _default_store(spark, base)
    extract_missing_years(spark, tables.read_pixels(spark, base), tables.read_zone_pixels(spark, base),
                          years, target)
    return merged_store(spark, target, years)
