"""The whole corpus pipeline on a small folder of tables."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest test tables, with made-up copies of one document under one
    repeated id and without an id."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    rng = random.Random(2)
    like = docs.where("lang = 'en' and n_chars > 800").sort("doc_id").first()
    words = like["text"].split()
    rng.shuffle(words)
    text = " ".join(words)
    copies = [(i, text, like["lang"], like["source"], len(text)) for i in (10 ** 6, 10 ** 6, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.union(spark.createDataFrame(copies, docs.schema)).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path, text


def test_stages_keep_rows_of_the_documents_and_pack_what_is_left(spark, folder):
    path, text = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, path), "test_stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    assert docs.where(F.col("doc_id").isNull()).count() == 0
    assert docs.where("doc_id = 1000000").count() == docs.where(F.col("text") == text).count() <= 1
    packed = corpus_pipeline.run(spark, path)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = packed.groupBy("padded_to", "batch").agg((F.count(F.lit(1)) * F.first("padded_to")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 1 << 18
