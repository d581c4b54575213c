"""From raw documents to packed training batches.

Each stage reads what the one before has kept, and what it writes is read by
the next, so a failed run loses one stage at most.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.llm.jaccard_join import keep_one_of_each
from surveil.llm.jobs import byte_tokens
from surveil.llm.language import keep_known_languages, train_language_model
from surveil.llm.line_dedup import drop_site_boilerplate
from surveil.llm.packing import pack_batches
from surveil.llm.quality import keep_good_texts
from surveil.llm.staging import staged
from surveil.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_texts(docs, read_table(spark, folder, "labels"))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has labels for."""
    return keep_known_languages(docs, train_language_model(docs))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    found = drop_site_boilerplate(docs, F.col("source"))
    length = F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Padded batches of all remaining documents."""
    return pack_batches(docs, byte_tokens(), longest=8192, buckets=32, budget=1 << 18)


STAGES = [
    ("quality", good_texts),
    ("language", known_languages),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each),
    ("packing", batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
