"""Readers for the landed Parquet tables.

Every reader takes the folder that holds the tables; nothing here names a
fixed location.  Column pruning and filter pushdown into the Parquet scan are
left to Catalyst, so readers never select or collect eagerly.
"""

from __future__ import annotations

import csv
import logging
import os
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveil.operators.cases import stack_yearly_files
from surveil.operators.reshape import standard_names
from surveil.sources.csv_records import read_records

log = logging.getLogger(__name__)

#: Column that holds the raw text of a line that could not be read.
BROKEN = "broken_line"
NOTICES = "notices"
POPULATION_SERIES = "population_series"
POPULATION_WIDE = "population_wide"
CLIMATE_MONTHLY = "climate_monthly"
PIXEL_READINGS = "pixel_readings"
ZONE_PIXELS = "zone_pixels"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_notices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, NOTICES)


def read_population_series(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, POPULATION_SERIES)


def read_population_wide(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, POPULATION_WIDE)


def read_climate(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CLIMATE_MONTHLY)


def read_pixels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PIXEL_READINGS)


def read_zone_pixels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ZONE_PIXELS)


def read_yearly_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> list[DataFrame]:
    """One frame per yearly case file, each tagged with its file name in
    ``source_file`` and the row position inside it in ``src_row``, unless the
    file brings its own positions.

    Files are read separately because their columns drift from year to
    year; stack them with ``stack_yearly_files``.
    """
    frames = []
    for p in paths:
        df = spark.read.format(fmt).load(p)
        if "src_row" not in df.columns:
            df = df.withColumn("src_row", F.col("_metadata.row_index") if fmt == "parquet"
                               else F.monotonically_increasing_id())
        frames.append(df.withColumn("source_file", F.lit(file_name(p))))
    return frames


def file_name(path: str) -> str:
    """The name of a landed file, also where it is the partition folder
    ``source_file=<name>`` of a table."""
    return path.rstrip("/").rsplit("/", 1)[-1].removeprefix("source_file=")


def load_case_years(spark: SparkSession, paths: Sequence[str], cohort: int | None = None,
                    years: Sequence[int] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Stack the yearly case files of a cohort and of some years (default:
    all), with only the chosen columns.

    Files are named ``..._<year>_<cohort>.<ext>``; the others are never opened.
    A column under an older name is found, and one that a file lacks is null.
    A year without a file is skipped.
    """
    chosen = []
    for p in paths:
        found = re.search(r"(\d{4})_(\d{3})", file_name(p))
        if found and (years is None or int(found[1]) in years) and (cohort is None or int(found[2]) == cohort):
            chosen.append(p)
    if not chosen:
        raise ValueError(f"no case file of cohort {cohort} and years {years}")
    stacked = stack_yearly_files(read_yearly_files(spark, chosen))
    if columns is None:
        return stacked
    return stacked.select(*[F.col(c) if c in stacked.columns else F.lit(None).cast("string").alias(c) for c in columns])


def read_csv_table(spark: SparkSession, path: str, schema: str, optional: bool = False) -> DataFrame | None:
    """A headed CSV file with a declared schema; an absent optional source
    gives None instead of an error."""
    try:
        return spark.read.schema(schema).option("header", True).csv(path)
    except AnalysisException as missing:
        if optional and missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, tuple[str, tuple[str, ...]]]:
    """For each CSV file what ends its lines, and its standard column names in
    their order.

    Lines end in a line feed, perhaps after a carriage return, or in a carriage
    return alone.  The header is the first line that is not blank; a file
    without one is left out, and so is an absent file, with a warning.  Two
    columns that get the same name raise.  One job reads the start of all files.
    """
    header = F.regexp_extract("value", r"[^\r]*[^\x00-\x20][^\r]*", 0)
    end = F.when(F.contains(F.rtrim("value", F.lit("\r")), F.lit("\r")), "\r").otherwise("\n")
    starts = []
    for path in dict.fromkeys(paths):
        try:
            lines = spark.read.text(path, lineSep="\n")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("skipped %s: no such file", path)
            continue
        # Reading stops at the first line found.
        starts.append(lines.select(F.lit(path).alias("path"), end.alias("end"), header.alias("header")).filter("header != ''").coalesce(1).limit(1))
    found = reduce(DataFrame.union, starts).collect() if starts else []
    return {r.path: (r.end, tuple(standard_names(next(csv.reader([r.header]))))) for r in found}


def read_csv_files(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Stack CSV files whose columns are named untidily and ordered freely.

    Columns are matched by standard name; one that a file lacks is null, and
    one that ``schema`` lacks is left out.  Quoted texts may hold commas,
    quotes and line breaks.  Empty fields are null.  A line with too few or too
    many fields, or with a value of another type, gives a row that only has its
    raw text in ``broken_line``.  ``file`` names each row's file.  Absent files
    are skipped with a warning.  Files with one header are read together, and
    many tasks share a large file.
    """
    wanted = T._parse_datatype_string(schema)
    kinds: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    headers = csv_headers(spark, paths)
    for path in paths:
        if path in headers:
            kinds.setdefault(headers[path], []).append(path)
    types = {f.name: f.dataType for f in wanted}
    out = spark.createDataFrame([], T.StructType([*wanted, T.StructField("file", T.StringType()), T.StructField(BROKEN, T.StringType())]))
    for (end, names), files in kinds.items():
        # All fields are read, so each broken line is noticed.
        fields = [f"c{i} {types.get(n, T.StringType()).simpleString()}" for i, n in enumerate(names)]
        read = F.from_csv("value", ", ".join([*fields, f"{BROKEN} string"]), {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN})
        rows = read_records(spark, files, end).select("file", F.inline(F.array(read)))
        at = {n: F.col(f"c{i}") for i, n in enumerate(names)}
        columns = [F.when(F.col(BROKEN).isNull(), F.nullif(at[f.name], F.lit("")) if isinstance(f.dataType, T.StringType) else at[f.name]).alias(f.name)
                   if f.name in at else F.lit(None).cast(f.dataType).alias(f.name) for f in wanted]
        # Only the last two parts of a path are searched: the search runs for every row.
        name = F.regexp_extract(F.substring_index("file", "/", -2), r"(?:source_file=)?([^/]*)(?:/part-[^/]*)?$", 1)
        out = out.union(rows.select(*columns, F.url_decode(name).alias("file"), BROKEN))
    return out
