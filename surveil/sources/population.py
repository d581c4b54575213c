"""Population tables: the spliced long table, the wide sheet, and exports.

Population tables are small (units × years), but nothing here assumes it:
every step is a projection, a filter, a grouped aggregate or a pivot with
explicit values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.functions.text import pad_code, trim_all

STUDY_YEARS = list(range(2007, 2025))

# Where each stacked source of the long population sheet comes from.
SOURCE_NOTES = [
    ("backcast", "NuevaMpal", 2005, 2017,
     "municipal back-cast series by area, header on row 11"),
    ("projection", "PobMunicipalxÁrea", 2018, 2042,
     "municipal projections by area, header on row 7"),
]


def population_long(series: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Splice the back-cast and projected series into one unit-year table.

    Keeps rows whose trimmed, case-folded area is ``total`` and whose unit
    and region codes are present; pads codes; one row per (unit, year) in
    ``years``, the one with the smallest ``row_no`` when a key repeats.
    """
    yrs = list(years) if years is not None else STUDY_YEARS
    area = F.lower(trim_all("area_geografica"))
    rows = (
        series.filter((area == "total") & F.col("mpio").isNotNull() & F.col("dp").isNotNull()
                      & F.col("ano").isin(yrs))
        .select(
            F.col("row_no"),
            pad_code("dp", 2).alias("cod_dpto"),
            trim_all("dpnom").alias("departamento"),
            pad_code("mpio", 5).alias("cod_mpio"),
            trim_all("dpmp").alias("municipio"),
            F.col("ano").cast("int").alias("ano"),
            F.col("poblacion").cast("long").alias("poblacion"),
        )
    )
    first = F.min(F.struct("row_no", "cod_dpto", "departamento", "municipio", "poblacion"))
    return (rows.groupBy("cod_mpio", "ano").agg(first.alias("r"))
            .select("r.cod_dpto", "r.departamento", "cod_mpio", "r.municipio", "ano", "r.poblacion"))


def source_notes(spark) -> DataFrame:
    """Companion table naming each source sheet and its year range."""
    return spark.createDataFrame(
        SOURCE_NOTES, "source string, sheet string, first_year int, last_year int, note string")


def population_from_wide(wide: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Wide sheet (one ``pob_<year>`` column per year) to long unit-year rows.

    Drops rows without region or unit code, repairs codes, keeps null values.
    """
    yrs = list(years) if years is not None else STUDY_YEARS
    cols = [c for c in wide.columns if c.startswith("pob_") and c[4:].isdigit() and int(c[4:]) in yrs]
    base = wide.filter(F.col("dp").isNotNull() & F.col("cod_mpio").isNotNull()).select(
        pad_code("dp", 2).alias("cod_dpto"), pad_code("cod_mpio", 5).alias("cod_mpio"),
        F.col("nom_mpio").alias("municipio"), *[F.col(c).cast("long").alias(c) for c in cols])
    long = base.unpivot(["cod_dpto", "cod_mpio", "municipio"], cols, "year_col", "poblacion")
    return long.select(
        "cod_dpto", "cod_mpio", "municipio",
        F.regexp_extract("year_col", r"(\d{4})", 1).cast("int").alias("ano"),
        F.col("poblacion").cast("long").alias("poblacion"))


def population_to_wide(long: DataFrame, years: Sequence[int] | None = None,
                       order_col: str | None = None) -> DataFrame:
    """One row per unit code with one ``pob_<year>`` column per year.

    Keyed on the code, so a respelled name never splits a unit.  Names come
    from the unit's latest year.  With several rows per unit-year the first
    non-null value by ``order_col`` wins.
    """
    yrs = list(years) if years is not None else STUDY_YEARS
    src = long.filter(F.col("poblacion").isNotNull())
    if order_col is None:
        src = src.withColumn("_ord", F.lit(0))
        order_col = "_ord"
    pivoted = (src.groupBy("cod_mpio").pivot("ano", yrs)
               .agg(F.min_by("poblacion", order_col)))
    names = (long.groupBy("cod_mpio")
             .agg(F.max_by(F.struct("cod_dpto", "departamento", "municipio"), "ano").alias("n"))
             .select("cod_mpio", F.col("n.cod_dpto").alias("dp"), F.col("n.departamento").alias("dpnom"),
                     F.col("n.municipio").alias("nom_mpio")))
    out = names.join(pivoted, "cod_mpio", "left")
    return out.select("dp", "dpnom", "cod_mpio", "nom_mpio",
                      *[F.col(str(y)).cast("long").alias(f"pob_{y}") for y in yrs])


def year_over_year(long: DataFrame, pairs: Sequence[tuple[int, int]] = ((2017, 2018), (2020, 2021)),
                   digits: int = 2) -> DataFrame:
    """Percentage change of each unit's population across year pairs.

    One row per unit and pair where both years exist; null when the earlier
    value is null or 0, or the later one is null.  Rounded half to even.
    """
    spark = long.sparkSession
    pair_df = spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "year_from int, year_to int")
    a = long.select("cod_mpio", F.col("ano").alias("year_from"), F.col("poblacion").alias("p_from"))
    b = long.select("cod_mpio", F.col("ano").alias("year_to"), F.col("poblacion").alias("p_to"))
    joined = a.join(pair_df, "year_from").join(b, ["cod_mpio", "year_to"])
    pct = F.when((F.col("p_from") != 0) & F.col("p_to").isNotNull(),
                 F.bround((F.col("p_to") - F.col("p_from")) / F.col("p_from") * F.lit(100.0), digits))
    return joined.select("cod_mpio", "year_from", "year_to", pct.alias("pct_change"))


def population_totals(long: DataFrame) -> DataFrame:
    """Population summed to region and to nation per year, in one grouping-sets pass."""
    agg = (long.groupBy("cod_dpto", "ano").agg(F.sum("poblacion").alias("population")))
    region = agg.select(F.lit("region").alias("level"), "cod_dpto", "ano", "population")
    nation = (agg.groupBy("ano").agg(F.sum("population").alias("population"))
              .select(F.lit("nation").alias("level"), F.lit(None).cast("string").alias("cod_dpto"),
                      "ano", "population"))
    return region.unionByName(nation).withColumn("population", F.col("population").cast("long"))
