"""Exact duplicates through an extendible-hash index on shared files.

Every distinct text gets an entry in a bucket of the index.  A directory maps
the leading bits of an entry's 64-bit key to its bucket.  It starts with one
bucket; while a bucket is too full, that bucket is split by one more bit, and
the directory doubles when it lacks the bit.  Each bucket is owned by one
task, which walks its entries in key order, chains different texts whose keys
collide, and tells copies apart from collisions by comparing bytes.

Copies are merged before the shuffle: a task sends the bytes of a text once,
however often it meets it, so a text that fills a third of the corpus costs
its owner a few short rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import staged, texts, type_of
from surveil.session import ship_package

BUCKET_BYTES = 64 << 20
_BLANK = b" \t\n\r\x0b\x0c"


def normalised(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    if not text:
        return text
    words = b" ".join(text.split())
    if not words:
        return b" "
    return b" " * (text[0] in _BLANK) + words + b" " * (text[-1] in _BLANK)


def _rows(batch: pa.RecordBatch, key_bits: int) -> Iterator[tuple[bytes, str, int]]:
    """Normalised bytes, SHA-256 and signed key of each text of a batch."""
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        body = normalised(text or b"")
        digest = hashlib.sha256(body).digest()
        key = int.from_bytes(digest[:8], "big") >> (64 - key_bits) << (64 - key_bits)
        yield body, digest.hex(), key - (1 << 63)


def split_buckets(sizes: dict[int, int], depth: int, capacity: int) -> tuple[np.ndarray, int]:
    """Directory for entries whose bytes per ``depth``-bit prefix are given.

    Starts from one bucket and splits overfull ones, doubling the directory
    whenever a bucket as deep as the directory must split.  Returns the bucket
    number of each slot and the directory's depth in bits.
    """
    fine = np.zeros(1 << depth, dtype=np.int64)
    for prefix, size in sizes.items():
        fine[prefix] = size
    total = np.concatenate(([0], np.cumsum(fine)))
    directory, local, bits = np.zeros(1, dtype=np.int32), [0], 0
    pending = [(0, 0)]
    while pending:
        bucket, first = pending.pop()
        own = local[bucket]
        span = 1 << (depth - own)
        if own == depth or total[first + span] - total[first] <= capacity:
            continue
        if own == bits:
            directory, bits = np.repeat(directory, 2), bits + 1
        local[bucket] = own + 1
        local.append(own + 1)
        half = first + span // 2
        width = 1 << (bits - own - 1)
        start = half >> (depth - bits)
        directory[start: start + width] = len(local) - 1
        pending += [(bucket, first), (len(local) - 1, half)]
    return directory, bits


def _directory(keys: DataFrame, capacity: int) -> tuple[np.ndarray, int]:
    """Size the directory from the bytes of all distinct keys."""
    distinct = keys.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    # Keys are uniform, so two bits beyond the mean fill leave no prefix overfull by chance.
    depth = max(0, int(np.ceil(np.log2(max(1, total / capacity)))) + 2)
    prefix = F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63))), 64 - depth)
    rows = distinct.groupBy(prefix.alias("prefix")).agg(F.sum("n_bytes").alias("size")).collect()
    return split_buckets({r["prefix"]: r["size"] for r in rows}, depth, capacity)


def build_index(docs: DataFrame, text_col: str, keys: DataFrame, key_bits: int = 64,
                capacity: int = BUCKET_BYTES) -> DataFrame:
    """The index: one row for each distinct text, with its bucket, key and
    place in the chain of its key.

    ``docs`` holds the texts, ``keys`` their keys as ``exact_duplicates``
    stages them.  The bytes of texts pass through one shuffle.
    """
    directory, bits = _directory(keys, capacity)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[str] = set()
        for batch in batches:
            out: dict[str, tuple[int, int, bytes]] = {}
            for body, digest, key in _rows(batch, key_bits):
                if digest not in sent:
                    sent.add(digest)
                    slot = (key + (1 << 63)) >> (64 - bits) if bits else 0
                    out[digest] = int(directory[slot]), key, body
            yield pa.RecordBatch.from_arrays([
                pa.array([v[0] for v in out.values()], pa.int32()), pa.array([v[1] for v in out.values()], pa.int64()),
                pa.array(list(out), pa.string()), pa.array([v[2] for v in out.values()], pa.binary())],
                ["bucket", "key", "text_sha256", "body"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, chain = None, []
        for batch in batches:
            out: list[tuple[int, int, int, str]] = []
            for bucket, key, digest, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != at:
                    at, chain = key, []
                if any(body == other for other, _ in chain):
                    continue
                if any(digest == other for _, other in chain):
                    raise ValueError(f"two different texts have the SHA-256 {digest}")
                out.append((bucket, key, len(chain), digest))
                chain.append((body, digest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 4,
                                                      (pa.int32(), pa.int64(), pa.int32(), pa.string()), strict=True)],
                ["bucket", "key", "chain", "text_sha256"])

    ship_package(docs.sparkSession)
    inserted = docs.select(F.col(text_col).alias("text")).mapInArrow(
        entries, "bucket int, key long, text_sha256 string, body binary")
    owned = inserted.repartition(F.col("bucket")).sortWithinPartitions("bucket", "key")
    return owned.mapInArrow(own, "bucket int, key long, chain int, text_sha256 string")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key_bits: int = 64, capacity: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    One row for each row of ``docs``: its id, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept``, ``text_sha256`` and the text's
    ``bucket`` and ``chain`` place in the index.  A null text counts as empty.
    Null ids sort last; of rows that repeat one id and text, one is kept.  An
    empty table gives an empty result.  ``key_bits`` below 64 shortens the
    keys, which only lengthens the chains.
    """
    docs = texts(docs, text_col)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, digest, len(body)) for body, digest, key in _rows(batch, key_bits)]
            cols = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(list(c), t) for c, t in zip(cols, (pa.int64(), pa.string(), pa.int64()), strict=True))],
                ["id", "key", "text_sha256", "n_bytes"])

    ship_package(docs.sparkSession)
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        keyed, f"id {type_of(docs, id_col)}, key long, text_sha256 string, n_bytes long")
    keys = staged(keys.withColumn("row", F.monotonically_increasing_id()), "text_keys")
    index = staged(build_index(docs, text_col, keys, key_bits, capacity), "text_index")
    groups = keys.groupBy("key", "text_sha256").agg(
        F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    groups = groups.join(index, ["key", "text_sha256"])
    return keys.join(groups, ["key", "text_sha256"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "bucket", "chain")
