"""A stored table of monthly case counts that new batches of forms are merged
into: existing unit-months are updated, new ones inserted.

Parquet files cannot be updated in place, so the store keeps versions:
``<store>/versions/v=<n>`` holds the whole table after the n-th merge, and
the ledger ``<store>/ledger`` lists each merged batch id with the version it
produced.  Writing the ledger row is the commit: a merge that stops before it
leaves an unreferenced version that is never read, and the batch is merged
again on the next run.  A batch id already in the ledger is skipped, so
merging the same batch twice changes nothing.

The table is keyed by (unit, year, month), so its size is bounded by units ×
months however many forms arrive; each merge aggregates only the new batch
and joins it to the current version (one shuffle on the key).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["cod_mpio", "ano", "mes"]
MEASURES = ["casos_total", "casos_grave"]
LEDGER_SCHEMA = "batch_id string, version long, merged_at timestamp"


def batch_counts(cases: DataFrame) -> DataFrame:
    """Monthly counts of a batch of typed cases, without deduplication:
    forms with a case id, and severe forms among them."""
    return cases.groupBy(F.col("unit_code").alias("cod_mpio"), F.col("case_year").alias("ano"),
                         F.col("case_month").alias("mes")).agg(
        F.count("consecutive").cast("long").alias("casos_total"),
        F.sum(F.when(F.col("cod_eve") == 220, 1).otherwise(0)).cast("long").alias("casos_grave"))


def _ledger_path(store: str) -> str:
    return os.path.join(store, "ledger")


def _version_path(store: str, version: int) -> str:
    return os.path.join(store, "versions", f"v={version}")


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """Merged batches with the version each produced (empty for a new store)."""
    try:
        return spark.read.parquet(_ledger_path(store))
    except Exception as exc:  # a store with no merges yet has no ledger
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def current_version(spark: SparkSession, store: str) -> int | None:
    row = ledger(spark, store).agg(F.max("version").alias("v")).first()
    return None if row is None or row.v is None else int(row.v)


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """The store's table as of its last committed merge."""
    version = current_version(spark, store)
    if version is None:
        return spark.createDataFrame([], "cod_mpio string, ano int, mes int, casos_total long, casos_grave long")
    return spark.read.parquet(_version_path(store, version))


def merge_batch(spark: SparkSession, store: str, counts: DataFrame, batch_id: str) -> bool:
    """Merge one batch of monthly counts into the store.

    Counts of a unit-month already stored are added to it; new unit-months
    are inserted.  Returns False when ``batch_id`` was merged before.
    """
    done = ledger(spark, store)
    if done.filter(F.col("batch_id") == batch_id).limit(1).count():
        return False
    version = current_version(spark, store)
    nxt = 0 if version is None else version + 1
    stored = current_counts(spark, store).alias("s")
    new = counts.alias("n")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"n.{k}")) for k in KEY]
    merged = stored.join(new, on, "full_outer").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"n.{k}")).alias(k) for k in KEY],
        *[(F.coalesce(F.col(f"s.{m}"), F.lit(0)) + F.coalesce(F.col(f"n.{m}"), F.lit(0))).cast("long").alias(m)
          for m in MEASURES])
    merged.write.mode("overwrite").parquet(_version_path(store, nxt))
    commit(spark, store, batch_id, nxt)
    return True


def commit(spark: SparkSession, store: str, batch_id: str, version: int) -> None:
    """Record a merged batch, which makes its version the current one."""
    entry = spark.createDataFrame([(batch_id, version)], "batch_id string, version long").withColumn(
        "merged_at", F.current_timestamp())
    entry.write.mode("append").parquet(_ledger_path(store))
