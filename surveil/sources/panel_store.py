"""A stored, labelled monthly panel that newly received forms are merged into,
so that it always equals a full rebuild.

Each merged batch leaves the first form of each of its case ids in
``<store>/firsts``.  A new batch looks up only its own case ids there: where
one of its forms ranks before the stored one, the case moves to that form's
unit and month.  The moves change the stored counts, which are as small as
units × months, and the labels are computed from the counts.

Counts and panel are kept by version.  The ledger row written last commits a
batch, so a stopped merge leaves nothing that is ever read, and a batch that
is already in the ledger changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.operators.cases import cohort_rank
from surveil.operators.labels import excess_label
from surveil.operators.panel import COUNT_COLUMNS, dense_panel
from surveil.sources.count_store import commit, current_version, ledger
from surveil.sources.sinks import write_table

KEY = ["cod_mpio", "ano", "mes"]
COUNTS_SCHEMA = "cod_mpio string, ano int, mes int, forms long, casos_total long"
PANEL_COLUMNS = [*KEY, "casos_total", "umbral_exceso", "exceso"]


def batch_firsts(cases: DataFrame) -> DataFrame:
    """The first form of each case id, by cohort, file year, row and form id."""
    form = F.struct(cohort_rank().alias("rank"), "src_year", "src_row", "notice_id",
                    F.col("unit_code").alias("cod_mpio"), F.col("case_year").alias("ano"), F.col("case_month").alias("mes"))
    return cases.groupBy("consecutive").agg(F.min(form).alias("form"))


def _moves(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Changes of the monthly counts: one case less where a stored form gives
    way, one more where a new form takes its place."""
    both = new.withColumn("old", F.lit(None).cast(new.schema["form"].dataType))
    if stored is not None:
        ids = new.select(F.col("consecutive").alias("id"))
        known = stored.join(ids, F.col("consecutive").eqNullSafe(F.col("id")), "left_semi")
        both = both.unionByName(known.select("consecutive", "form", F.col("form").alias("old")))
    first = both.groupBy("consecutive").agg(F.min("form").alias("form"), F.min("old").alias("old"))
    changed = first.filter(F.col("old").isNull() | (F.col("form") != F.col("old")))
    steps = F.explode(F.array(F.struct(F.col("form").alias("at"), F.lit(1).alias("step")),
                              F.struct(F.col("old").alias("at"), F.lit(-1).alias("step"))))
    return changed.select("consecutive", steps.alias("s")).filter("s.at IS NOT NULL").select(
        "s.at.cod_mpio", "s.at.ano", "s.at.mes", F.col("s.step").cast("long").alias("forms"),
        F.when(F.col("consecutive").isNotNull(), F.col("s.step")).otherwise(0).cast("long").alias("casos_total"))


def merge_forms(spark: SparkSession, store: str, cases: DataFrame, batch_id: str) -> bool:
    """Merge a batch of typed cases; False if it was merged before."""
    merged = [r.batch_id for r in ledger(spark, store).select("batch_id").collect()]
    if batch_id in merged:
        return False
    version = current_version(spark, store)
    new = write_table(batch_firsts(cases), f"{store}/firsts/{batch_id}")
    stored = spark.read.parquet(*[f"{store}/firsts/{b}" for b in merged]) if merged else None
    counts = (spark.createDataFrame([], COUNTS_SCHEMA) if version is None
              else spark.read.parquet(f"{store}/counts/{version}"))
    following = 0 if version is None else version + 1
    counts = counts.unionByName(_moves(new, stored)).groupBy(*KEY).agg(
        F.sum("forms").alias("forms"), F.sum("casos_total").alias("casos_total")).filter("forms > 0")
    counts = write_table(counts, f"{store}/counts/{following}")
    others = {c: F.lit(0).cast("long") for c in COUNT_COLUMNS if c != "casos_total"}
    write_table(excess_label(dense_panel(counts.withColumns(others))).select(*PANEL_COLUMNS), f"{store}/panel/{following}")
    commit(spark, store, batch_id, following)
    return True


def current_panel(spark: SparkSession, store: str) -> DataFrame:
    """The labelled panel after the last merged batch."""
    return spark.read.parquet(f"{store}/panel/{current_version(spark, store)}")
