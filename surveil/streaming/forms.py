"""Structured Streaming jobs over case notification forms as they arrive.

Forms land as Parquet files in a landing folder, in arrival order.  Every job
reads that folder with the file stream source, processes each micro-batch
with ``foreachBatch`` and writes the batch's output under its own batch-id
partition of the result table (dynamic partition overwrite).  Progress is
kept in the job's checkpoint folder: after a stop, the job resumes at the
first uncommitted batch, and a batch that is replayed overwrites its own
partition instead of adding to it, so every form counts exactly once
whatever the batch sizes and restarts.

Result tables are "merge on read": the per-batch partials are combined by a
grouped aggregate when the table is read, so no job keeps state in the stream
and the order in which files arrive never matters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveil.functions.dates import days_between_exact, week_start
from surveil.operators.cases import CLEAN_COLUMNS, clean_case_records, quarantined_forms, typed_cases

# Columns and types of a landed notification form.
NOTICE_SCHEMA = (
    "notice_id bigint, source_file string, src_row bigint, consecutive string, cod_eve int, "
    "ano int, semana int, edad double, uni_med int, sexo string, cod_dpto_o string, "
    "cod_mun_o string, cod_dpto_r string, cod_mun_r string, cod_dpto_n string, cod_mun_n string, "
    "departamento_ocurrencia string, municipio_ocurrencia string, departamento_residencia string, "
    "municipio_residencia string, departamento_notificacion string, municipio_notificacion string, "
    "ini_sin string, fec_not string, fec_hos string, fec_def string, fecha_nto string, area int, "
    "tip_cas int, pac_hos int, con_fin int, tip_ss string, per_etn string, "
    "estado_final_de_caso string, nom_est_f_caso string, received_at timestamp_ntz"
)

BATCH = "batch_id"
LATE_DAYS = 60.0


def read_form_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of forms, oldest files first."""
    reader = spark.readStream.schema(NOTICE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own batch-id partition,
    replacing that partition if the batch is replayed."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every form landed so far, then stop.  Progress is kept in
    ``checkpoint``, so the next run picks up only forms landed since."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- ingest

def ingest_cases(spark: SparkSession, landing: str, cases_path: str, quarantine_path: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append newly landed forms to the typed case table, and forms without
    any readable date to the quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_case_records(batch).select(*CLEAN_COLUMNS), cases_path, batch_id)
        write_batch(quarantined_forms(batch), quarantine_path, batch_id)

    run_available(read_form_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def ingested_cases(spark: SparkSession, cases_path: str) -> DataFrame:
    """The typed case table written by ``ingest_cases``."""
    return spark.read.parquet(cases_path).drop(BATCH)


# ---------------------------------------------------------------- weekly counts

def notified_forms(forms: DataFrame) -> DataFrame:
    """The forms with a readable notification date and how many days after it
    they were received, with only the columns that the weekly counts need."""
    return typed_cases(forms).filter(F.col("notified_at").isNotNull()).select(
        "notice_id", "cod_eve", "unit_code", "notified_at", "received_at",
        days_between_exact("received_at", "notified_at").alias("lateness_days"))


def weekly_counts(spark: SparkSession, landing: str, counts_path: str, late_path: str, checkpoint: str,
                  late_days: float = LATE_DAYS, max_files_per_trigger: int | None = None) -> None:
    """Count arriving forms per unit of notification and notification week.

    Only forms with a readable notification date count.  A form received more
    than ``late_days`` after notification is set aside in the late table with
    its lateness in days.  Each batch writes its own partial counts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = notified_forms(batch).persist()
        try:
            late = F.col("lateness_days") > F.lit(float(late_days))
            write_batch(typed.filter(late).select("notice_id", "unit_code", "notified_at", "received_at",
                                                  "lateness_days"), late_path, batch_id)
            partial = (typed.filter(~late)
                       .groupBy("unit_code", week_start("notified_at").alias("week_start"))
                       .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cod_eve") == 220).alias("n_severe")))
            write_batch(partial, counts_path, batch_id)
        finally:
            typed.unpersist()

    run_available(read_form_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def weekly_count_table(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current counts per (unit_code, week_start): the batch partials summed."""
    partials = spark.read.parquet(counts_path)
    return partials.groupBy("unit_code", "week_start").agg(
        F.sum("n").cast("long").alias("n"), F.sum("n_severe").cast("long").alias("n_severe"))


# ---------------------------------------------------------------- first received

def first_received(spark: SparkSession, landing: str, path: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep, per case id, the earliest-received form of each batch.

    Forms without a case id are dropped.  Earliest means smallest
    ``received_at``, then smallest ``notice_id``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("received_at", "notice_id", "cod_eve"))
        partial = (batch.filter(F.col("consecutive").isNotNull()).groupBy("consecutive")
                   .agg(first.alias("f")).select("consecutive", "f.notice_id", "f.received_at", "f.cod_eve"))
        write_batch(partial, path, batch_id)

    run_available(read_form_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def first_received_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per case id: its first-received form over all batches."""
    partials = spark.read.parquet(path)
    first = F.min(F.struct("received_at", "notice_id", "cod_eve"))
    return partials.groupBy("consecutive").agg(first.alias("f")).select(
        "consecutive", "f.notice_id", "f.received_at", "f.cod_eve")


# ---------------------------------------------------------------- outbreak alerts

ALERT_KEY = ["cod_mpio", "ano", "mes"]


def outbreak_arrivals(spark: SparkSession, landing: str, path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Count arriving cases per unit, case month and moment of arrival.

    Forms with a readable date and a case id count into their unit of
    notification and case month.  ``alert_table`` reads the alerts off these
    counts after any batch, in whichever order the files came.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = typed_cases(batch).filter(F.col("case_date").isNotNull() & F.col("consecutive").isNotNull())
        write_batch(counted.groupBy(F.col("unit_code").alias("cod_mpio"), F.col("case_year").alias("ano"),
                                    F.col("case_month").alias("mes"), "received_at").agg(F.count(F.lit(1)).alias("n")),
                    path, batch_id)

    run_available(read_form_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def alert_table(spark: SparkSession, path: str, thresholds: DataFrame) -> DataFrame:
    """Unit-months whose arrived cases exceed their threshold, with the moment
    of the case that first did so and the count so far.

    ``thresholds`` holds (cod_mpio, ano, mes, umbral_exceso).  Running counts
    by hour find the hour in which the threshold was passed, and only that
    hour's arrivals are then put in order, so a busy unit-month is never
    brought together as a whole.
    """
    arrivals = spark.read.parquet(path).withColumn("hour", F.date_trunc("hour", "received_at").cast("timestamp_ntz"))
    month = Window.partitionBy(*ALERT_KEY)
    limits = thresholds.filter(F.col("umbral_exceso").isNotNull()).select(*ALERT_KEY, "umbral_exceso")
    hours = arrivals.groupBy(*ALERT_KEY, "hour").agg(F.sum("n").alias("n")).join(limits, ALERT_KEY).withColumns({
        "upto": F.sum("n").over(month.orderBy("hour")), "final_count": F.sum("n").over(month)})
    passed = hours.withColumn("before", F.col("upto") - F.col("n")).filter(
        (F.col("upto") > F.col("umbral_exceso")) & (F.col("before") <= F.col("umbral_exceso"))).drop("n", "upto")
    moments = arrivals.groupBy(*ALERT_KEY, "hour", "received_at").agg(F.sum("n").alias("n")).join(
        passed, [*ALERT_KEY, "hour"])
    running = F.col("before") + F.sum("n").over(month.orderBy("received_at"))
    return moments.withColumn("running", running).filter(F.col("running") > F.col("umbral_exceso")).groupBy(
        *ALERT_KEY, "umbral_exceso", "final_count").agg(F.min("received_at").alias("alert_at")).select(
        *ALERT_KEY, "umbral_exceso", "alert_at", "final_count")
