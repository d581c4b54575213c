"""Vectors compressed to one byte a part, by codebooks learned from all of them.

Components become integers, and a vector is cut into equal parts.  Each part is
replaced by the number of the nearest entry of its codebook.  Distances come
from value dictionaries: for every dimension of a block of vectors, the squared
differences of its distinct integers to all entries are tabulated once, so the
distances of a part are rows of these tables, gathered by code and added.
All arithmetic is on integers, so the result does not depend on how the
vectors are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, staged, type_of
from surveil.session import ship_package

SCALE = 1024
#: Vectors whose distances to all entries are held at once.
BLOCK = 2048
#: Components beyond this could overflow the sums of squares.
LARGEST = 1 << 26
#: Copies of each group's total that its rows are spread over.
SPREAD = 64


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, group_col: str) -> DataFrame:
    """``id``, ``vector`` of floor(1024 x) and ``group`` of the rows whose vectors
    are complete and finite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x * SCALE).cast("int"))
    return rows.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), whole.alias("vector"), F.col(group_col).alias("group"))


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``part``, the index of the nearest entry (the lowest of
    equal ones) and its squared distance."""
    span = max(int(part.max()), int(entries.max())) - min(int(part.min()), int(entries.min()))
    kind = np.int32 if span * span * part.shape[1] < 1 << 31 else np.int64
    distance = np.zeros((len(part), len(entries)), dtype=kind)
    for j in range(part.shape[1]):
        values, code = np.unique(part[:, j], return_inverse=True)
        table = np.square((values[:, None] - entries[None, :, j]).astype(kind))
        distance += table[code]
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(part)), nearest].astype(np.int64)


def _blocks(column: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Vectors of an Arrow column as (parts, vectors, width), a block at a time."""
    matrix = column.flatten().to_numpy().astype(np.int64).reshape(len(column), parts, -1)
    for at in range(0, len(matrix), BLOCK):
        yield matrix[at: at + BLOCK].transpose(1, 0, 2)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floored mean of its parts."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), dtype=np.int64), np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            for block in _blocks(batch.column("vector"), parts):
                for p, part in enumerate(block):
                    nearest, _ = nearest_entries(part, books[p])
                    count[p] += np.bincount(nearest, minlength=entries)
                    for j in range(width):
                        total[p, :, j] += np.bincount(nearest, part[:, j], minlength=entries).astype(np.int64)
        used = np.flatnonzero(count)
        sums = total.reshape(-1, width)[used].ravel()
        offsets = pa.array(np.arange(len(used) + 1, dtype=np.int32) * np.int32(width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count.ravel()[used]), pa.ListArray.from_arrays(offsets, pa.array(sums))],
                                         ["entry", "n", "sums"])

    ship_package(vectors.sparkSession)
    sums = vectors.select("vector").mapInArrow(run, "entry long, n long, sums array<long>")
    sums = sums.groupBy("entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(j))) for j in range(width)])
    moved = books.reshape(-1, width).copy()
    for entry, n, *total in sums.collect():  # one row an entry
        moved[entry] = np.array(total, dtype=np.int64) // n
    return moved.reshape(books.shape)


def train_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (parts, entries, width) after some rounds of assigning all
    vectors and moving the entries to their means.

    They start as the parts of the vectors with the smallest ids, of which
    there may be fewer than ``entries``.  An entry without parts stays.
    """
    first = vectors.sort(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``group``, ``code`` (two hex digits a part) and ``error``, the squared
    distance between the vector and what its code stands for."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, errors = [], []
        for block in _blocks(batch.column("vector"), len(books)):
            found = [nearest_entries(part, book) for part, book in zip(block, books, strict=True)]
            digits = np.stack([f[0] for f in found], axis=1).astype(np.uint8).tobytes().hex()
            codes += [digits[i: i + 2 * len(books)] for i in range(0, len(digits), 2 * len(books))]
            errors.append(sum(f[1] for f in found))
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("group"), pa.array(codes), pa.array(np.concatenate(errors))],
                                          ["id", "group", "code", "error"])

    return map_batches(vectors, each, f"id {type_of(vectors, 'id')}, group {type_of(vectors, 'group')}, code string, error long")


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all complete vectors, and the codebooks that decode them.

    The codes hold the id and group columns, ``code``, ``error`` and
    ``group_error``, the error of all vectors of the group; null groups count as
    one.  Vectors that are null or hold null or non-finite components have no
    code.  Repeated rows each get one; null ids sort last.  An empty table gives
    empty codes and codebooks.  All vectors must have one length, a
    multiple of ``parts``, and components below 65,536; others raise.
    """
    vectors = staged(integer_vectors(rows, id_col, vector_col, group_col), "integer_vectors")
    size = F.size("vector")
    least, most, largest = vectors.agg(F.min(size), F.max(size), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if least != most or (most is not None and (most == 0 or most % parts)) or (largest or 0) > LARGEST:
        raise ValueError(f"vectors of {least} to {most} components up to {(largest or 0) / SCALE} cannot be cut into {parts} equal parts")
    books = train_codebooks(vectors, parts, entries, rounds)
    coded = staged(encode_vectors(vectors, books), "vector_codes")
    # A group may hold most vectors, so its total is copied and its rows are spread over the copies.
    totals = staged(coded.groupBy("group").agg(F.sum("error").alias("group_error")), "group_errors")
    totals = totals.select(F.col("group").alias("of"), "group_error", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    same = F.col("group").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("id", "code"), F.lit(SPREAD)) == F.col("copy"))
    return coded.join(totals, same).select(F.col("id").alias(id_col), F.col("group").alias(group_col), "code", "error", "group_error"), books
