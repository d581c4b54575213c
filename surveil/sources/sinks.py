"""Sinks: overwriting tables, year-partitioned incremental stores, CSV copies.

A written table is read back and returned, which both proves the write and
cuts the lineage: later stages start from the stored files instead of
recomputing the whole upstream plan after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                csv_copy: str | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table.

    With ``csv_copy`` a headed CSV copy is written from the stored Parquet
    (not by recomputing ``df``).
    """
    spark = df.sparkSession
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    stored = spark.read.parquet(path)
    if csv_copy:
        stored.write.mode("overwrite").option("header", True).csv(csv_copy)
    return stored


def write_with_notes(df: DataFrame, notes: DataFrame, path: str, notes_path: str) -> tuple[DataFrame, DataFrame]:
    """Publish a table together with a companion notes table."""
    return write_table(df, path), write_table(notes, notes_path)


def stored_partition_values(spark, path: str, column: str) -> DataFrame:
    """Distinct values of a partition column already present at ``path``
    (an empty frame when nothing is stored yet).

    Reads only the partition directory listing: the filter-free projection of
    a partition column is answered from file metadata.
    """
    try:
        return spark.read.parquet(path).select(column).distinct()
    except Exception as exc:  # an absent store has no partitions yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{column} int")
        raise


def append_partition(df: DataFrame, path: str, column: str) -> None:
    """Write the partitions present in ``df`` under ``path``, replacing only
    those partitions (dynamic partition overwrite).  Each partition directory
    is committed by the job's output committer, so a stopped run leaves a
    partition either complete or absent."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
