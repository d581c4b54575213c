import os
import tempfile

from conftest import assert_same
from surveil.plans import climate, sqlparts

# rounded measures may differ by one unit in the last decimal at exact ties,
# since floating sums of the same values in another order land on either side

KEY = ["departamento", "ano", "mes"]


def assert_same_climate(got, expected):
    assert_same(got, expected, KEY, abs_tol=0.0101)
    assert_same(got, expected, KEY, [*KEY, "ndvi"], abs_tol=0.000101)  # kept to four decimals, not two


def test_composite_matches_duckdb_sql(spark, base, duck):
    got = climate.pixel_monthly_composite(spark, base)
    assert_same(got, duck(sqlparts.PIXEL_MONTHLY_COMPOSITE, base), ["band", "pixel_id", "year", "month"])


def test_zonal_means_match_duckdb_sql(spark, base, duck):
    got = climate.zonal_climate_means(spark, base)
    assert_same_climate(got, duck(sqlparts.ZONAL_CLIMATE_MEANS, base))


def test_zonal_means_odd_rows(spark, odd, duck):
    got = climate.zonal_climate_means(spark, odd)
    assert_same_climate(got, duck(sqlparts.ZONAL_CLIMATE_MEANS, odd))


def test_incremental_store_resumes(spark, base, duck):
    store = os.path.join(tempfile.mkdtemp(prefix="climate-store-"), "store")
    first = climate.climate_extract_incremental(spark, base, years=[2009, 2012], store=store)
    assert sorted(r.ano for r in first.select("ano").distinct().collect()) == [2009, 2012]
    # a rerun with more years computes only the missing ones
    computed = climate.extract_missing_years(
        spark, spark.read.parquet(os.path.join(base, "pixel_readings.parquet")),
        spark.read.parquet(os.path.join(base, "zone_pixels.parquet")), list(range(2007, 2025)), store)
    assert 2009 not in computed and 2012 not in computed and len(computed) == 16
    merged = climate.merged_store(spark, store, list(range(2007, 2025)))
    assert_same_climate(merged, duck(sqlparts.ZONAL_CLIMATE_MEANS, base))
