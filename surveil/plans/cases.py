"""Case landing jobs: the typed case table with its quarantine, and one
record per case id."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.functions.text import pad_code
from surveil.operators.cases import CLEAN_COLUMNS, clean_case_records as clean, dedupe_cases as dedupe
from surveil.operators.cases import CODE_LABELS, REGULAR, SEVERE, label_codes, quarantined_forms
from surveil.session import run_path
from surveil.sources import tables
from surveil.sources.sinks import write_table

log = logging.getLogger(__name__)

DEDUPED_COLUMNS = ["notice_id", "consecutive", "cod_eve", "unit_code", "case_year", "case_month"]


def land_cases(spark: SparkSession, base: str, path: str | None = None,
               quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Write the typed case table and the quarantine of forms without any
    readable date; return both stored tables and the quarantined count."""
    notices = tables.read_notices(spark, base)
    cases = write_table(clean(notices).select(*CLEAN_COLUMNS), path or run_path(spark, "cases"))
    quarantine = write_table(quarantined_forms(notices),
                             quarantine_path or run_path(spark, "cases_quarantine"))
    n_quarantined = quarantine.count()
    log.info("quarantined %d forms without a readable date", n_quarantined)
    return cases, quarantine, n_quarantined


def clean_case_records(spark: SparkSession, base: str, path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """The stored typed case table: one row per form with a readable onset
    or notification date."""
    cases, _, _ = land_cases(spark, base, path, quarantine_path)
    return cases


def dedupe_cases(spark: SparkSession, base: str) -> DataFrame:
    """One case record per case id, the first by cohort, file year, row and
    form id."""
    return dedupe(clean(tables.read_notices(spark, base)), DEDUPED_COLUMNS).select(*DEDUPED_COLUMNS)


def labelled_case_codes(spark: SparkSession, base: str) -> DataFrame:
    """Readable labels of the coded answers of every dated form."""
    return label_codes(clean(tables.read_notices(spark, base))).select("notice_id", *CODE_LABELS)


def case_histories(spark: SparkSession, base: str) -> DataFrame:
    """One row per case id with what all its forms tell, in the order in which
    they were received: number of forms, first and last report, whether the
    case turned severe, its latest status and outcome, and its units.

    One aggregate over the forms; each keeps the latest value only, so a case
    id that repeats without end costs one row a task.
    """
    at = F.struct("received_at", "notice_id")

    def last(value: str, known: Column) -> Column:
        return F.max(F.when(known, F.struct(at.alias("at"), F.col(value).alias("value"))))["value"].alias(value)

    forms = tables.read_notices(spark, base).filter(F.col("consecutive").isNotNull())
    severe, regular = F.col("cod_eve") == SEVERE, F.col("cod_eve") == REGULAR
    return forms.groupBy("consecutive").agg(
        F.count(F.lit(1)).alias("n_forms"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        (F.count_if(severe) > 0).alias("severe"),
        F.coalesce(F.min(F.when(regular, at)) < F.max(F.when(severe, at)), F.lit(False)).alias("turned_severe"),
        last("estado_final_de_caso", F.col("estado_final_de_caso").isNotNull()).alias("estado"),
        last("con_fin", F.col("con_fin").isin(1, 2)),
        F.size(F.collect_set(pad_code("cod_mun_n", 5))).cast("long").alias("n_units"))


def load_csv_forms(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """The case forms of delivered CSV files as one typed, stored table.

    Broken lines are stored beside it with their file and raw text.
    """
    root = run_path(spark, "csv_forms")
    read = write_table(tables.read_csv_files(spark, paths, schema), f"{root}/lines")
    broken = write_table(read.filter(F.col(tables.BROKEN).isNotNull()).select("file", F.col(tables.BROKEN).alias("line")), f"{root}/broken")
    log.info("set %d broken lines aside under %s/broken", broken.count(), root)
    return read.filter(F.col(tables.BROKEN).isNull()).drop(tables.BROKEN, "file")
