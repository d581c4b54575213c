"""Jobs over a folder of corpus tables, one function for each result.

Models learn from four fifths of the documents, chosen by a checksum of the
id; the rest is marked ``held_out`` and shows how well they do.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveil.llm.exact_dedup import exact_duplicates
from surveil.llm.jaccard_join import jaccard_classes
from surveil.llm.language import identify_language, train_language_model
from surveil.llm.line_dedup import drop_site_boilerplate
from surveil.llm.minhash import minhash_classes
from surveil.llm.packing import pack_batches
from surveil.llm.page_text import extract_text, recurring_blocks, train_labeller
from surveil.llm.pieces import decode_texts, encode_texts
from surveil.llm.quality import score_quality
from surveil.llm.resampling import importance_resample
from surveil.llm.vector_codes import compress_vectors
from surveil.sources.tables import read_table


def byte_tokens() -> Column:
    """Tokens of a text in a byte-level vocabulary: one for each byte, and one
    that ends the document."""
    return F.octet_length("text") + 1


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("bucket", "chain")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many different pages of their source carry."""
    return drop_site_boilerplate(read_table(spark, folder, "documents"), F.col("source"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs, train_language_model(docs.where(~held_out())))
    return found.withColumn("held_out", held_out())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return score_quality(read_table(spark, folder, "documents"), labels).withColumn("held_out", held_out())


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as padded batches of byte tokens."""
    return pack_batches(read_table(spark, folder, "documents"), byte_tokens(), longest=8192, buckets=32, budget=1 << 18)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_classes(read_table(spark, folder, "documents"), words=3, percent=90)


def piece_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they give
    back.  The model is ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names, unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode_texts(encode_texts(read_table(spark, folder, "documents"), model_file), model_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    site = F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1)
    shared = recurring_blocks(pages, site)
    found = extract_text(pages, train_labeller(pages, site=site, recurring=shared), keep=["url"], site=site, recurring=shared)
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def minhash_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles,
    found by MinHash, and which of each stays."""
    return minhash_classes(read_table(spark, folder, "documents"), words=4, percent=80)


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as four-byte codes, with their errors and a digest of the
    codebooks that all codes refer to."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with
    the weight of every document."""
    return importance_resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
