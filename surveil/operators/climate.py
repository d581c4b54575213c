"""Region climate from raw satellite pixel readings: monthly composites per
pixel, then weighted zonal means per region (time first, then space).

Pixel readings are the largest climate input and grow with coverage and
resolution.  The composite is one grouped aggregate keyed by (band, pixel,
year, month): repeated copies of a reading collapse inside the same
aggregate (a set of (ts, value) per group, reduced map-side), so the raw
readings are shuffled once.  A pixel-month group holds at most one entry per
image date, bounded by the calendar, never by the data volume.

The zonal step joins composites to zone membership on (band, pixel) and
aggregates weighted sums per (zone, year, month); all four bands are
aggregated in the same pass with conditional sums, so no pivot shuffle is
needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw band name, output measure, scale factor, offset and decimals: the
# stored value times the factor plus the offset, rounded half-even.
BANDS = [
    ("temperature_2m", "temperatura_c", 0.02, -273.15, 2),
    ("precipitation", "precipitacion_mm", 1.0, 0.0, 2),
    ("ndvi", "ndvi", 0.0001, 0.0, 4),
    ("dewpoint_2m", "dewpoint_c", 1.0, -273.15, 2),
]

# Bands whose monthly composite is a total rather than a mean.
SUM_BANDS = ("precipitation",)

CLIMATE_YEARS = list(range(2007, 2025))


def rescale_measure(value: str | Column, factor: float, offset: float, digits: int) -> Column:
    """``value × factor + offset`` rounded half-even to ``digits``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.bround(v * F.lit(float(factor)) + F.lit(float(offset)), digits)


def monthly_composite(readings: DataFrame, sum_bands: Sequence[str] = SUM_BANDS) -> DataFrame:
    """One value per (band, pixel_id, year, month) of the image time.

    Masked values (null or NaN) are skipped and identical repeated readings
    count once.  The value is the sum over the month's images for
    ``sum_bands`` and the mean for other bands; ``n_images`` counts the
    distinct image times used.  Months with no usable image are absent.
    """
    valid = readings.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    grouped = (
        valid.groupBy("band", "pixel_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
        .agg(F.collect_set(F.struct("ts", "value")).alias("_images"))
    )
    total = F.aggregate("_images", F.lit(0.0), lambda acc, x: acc + x["value"])
    n = F.size("_images")
    is_sum = F.col("band").isin(list(sum_bands))
    return grouped.select(
        "band", F.col("pixel_id").cast("long").alias("pixel_id"),
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.when(is_sum, total).otherwise(total / n).alias("value"),
        n.cast("long").alias("n_images"),
    )


def zone_membership(zone_pixels: DataFrame) -> DataFrame:
    """Zone membership with repeated copies collapsed to one row."""
    return zone_pixels.dropDuplicates(["band", "pixel_id", "zone"]).select(
        "band", "pixel_id", "zone", "weight")


def zonal_means(composite: DataFrame, zone_pixels: DataFrame,
                bands: Sequence[tuple] = tuple(BANDS)) -> DataFrame:
    """Weighted mean composite per zone and month, rescaled per band.

    Pixels without a composite in a month drop out of both the weighted sum
    and the weight total.  Returns (departamento, ano, mes, measures...) for
    zone-months with data in at least one band.
    """
    joined = composite.join(zone_membership(zone_pixels), ["band", "pixel_id"])
    aggs = []
    for band, measure, _, _, _ in bands:
        hit = F.col("band") == band
        aggs.append(F.sum(F.when(hit, F.col("weight") * F.col("value"))).alias(f"_s_{measure}"))
        aggs.append(F.sum(F.when(hit, F.col("weight"))).alias(f"_w_{measure}"))
    per_zone = joined.groupBy(F.col("zone").alias("departamento"), F.col("year").alias("ano"),
                              F.col("month").alias("mes")).agg(*aggs)
    cols = [F.col("departamento"), F.col("ano"), F.col("mes")]
    for _, measure, factor, offset, digits in bands:
        mean = F.try_divide(F.col(f"_s_{measure}"), F.col(f"_w_{measure}"))
        cols.append(rescale_measure(mean, factor, offset, digits).alias(measure))
    return per_zone.select(*cols)


def zone_month_spine(zone_pixels: DataFrame, years: Sequence[int] = tuple(CLIMATE_YEARS)) -> DataFrame:
    """Every zone named in the membership table × listed years × 12 months."""
    yrs = [F.lit(int(y)) for y in years]
    return (zone_pixels.select(F.col("zone").alias("departamento")).distinct()
            .withColumn("ano", F.explode(F.array(*yrs)))
            .withColumn("mes", F.explode(F.sequence(F.lit(1), F.lit(12)))))


def region_climate(readings: DataFrame, zone_pixels: DataFrame,
                   years: Sequence[int] = tuple(CLIMATE_YEARS),
                   bands: Sequence[tuple] = tuple(BANDS)) -> DataFrame:
    """Dense region-month climate: every zone and month of ``years``, the
    measures null where no pixel of the zone had data.

    Readings are filtered to the requested years on the image time before
    compositing, which the Parquet scan can use to skip row groups.
    """
    yrs = [int(y) for y in years]
    lo, hi = min(yrs), max(yrs)
    ts_lo = F.make_timestamp_ntz(F.lit(lo), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ts_hi = F.make_timestamp_ntz(F.lit(hi + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    scoped = readings.filter((F.col("ts") >= ts_lo) & (F.col("ts") < ts_hi))
    means = zonal_means(monthly_composite(scoped), zone_pixels, bands)
    means = means.filter(F.col("ano").isin(yrs))
    spine = zone_month_spine(zone_pixels, yrs)
    measures = [b[1] for b in bands]
    return spine.join(means, ["departamento", "ano", "mes"], "left").select(
        "departamento", F.col("ano").cast("int").alias("ano"), F.col("mes").cast("int").alias("mes"),
        *measures)
