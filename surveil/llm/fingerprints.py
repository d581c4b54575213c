"""Fingerprints of documents as homomorphic hashes of their paragraphs.

A fingerprint is a wide vector: the sum, lane by lane modulo a power of two,
of one vector for each paragraph.  So the order of paragraphs is irrelevant,
and a paragraph is inserted or deleted by adding or subtracting its vector.

The first lanes (modulo 2**64) hold a cryptographic hash and decide equality.
The others (modulo 2**32) count short stretches of the paragraph with random
signs.  Where two texts share stretches, these lanes move together, so their
correlation tells how alike the texts are.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, texts, type_of
from surveil.llm.words import text_runs

EXACT_LANES, LIKE_LANES = 8, 128
#: Bytes of a stretch.
STRETCH = 12
_SPREAD = (np.arange(1, 257, dtype=np.uint32) * np.uint32(0x9E3779B1)) ^ np.uint32(0x7F4A7C15)


def _stretches(data: np.ndarray) -> np.ndarray:
    """Hash of the stretch that starts at each byte."""
    k, k2, k4 = (np.uint32(pow(0x01000193, n, 1 << 32)) for n in (1, 2, 4))
    one = _SPREAD[data]
    two = one[:-1] * k + one[1:]
    four = two[:-2] * k2 + two[2:]
    eight = four[:-4] * k4 + four[4:]
    h = eight[:-4] * k4 + four[8:]
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x7FEB352D)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x846CA68B)


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Exact and likeness lanes of every text of a column; null counts as empty."""
    exact = np.zeros((len(column), EXACT_LANES), dtype=np.uint64)
    like = np.zeros((len(column), LIKE_LANES), dtype=np.int64)
    for first, data, offsets in text_runs(column):
        n = len(offsets) - 1
        breaks = np.flatnonzero(data == 10)
        # Paragraphs end at line breaks and at the ends of texts.
        ends = np.sort(np.concatenate((breaks, offsets[1:])), kind="stable")
        row = np.sort(np.concatenate((np.searchsorted(offsets, breaks, side="right") - 1, np.arange(n))), kind="stable")
        starts = np.empty_like(ends)
        starts[1:] = np.where(row[1:] == row[:-1], ends[:-1] + 1, offsets[row[1:]])
        starts[:1] = 0
        raw = data.tobytes()
        digests = b"".join(hashlib.blake2b(raw[a:b]).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
        lanes = np.frombuffer(digests, dtype=np.uint64).reshape(-1, EXACT_LANES)
        np.add.at(exact, first + row, lanes)
        whole = lanes[:, 0] >> np.uint64(32)
        places, signs = [(row * LIKE_LANES + (whole & np.uint64(LIKE_LANES - 1)).astype(np.int64))], [whole >> np.uint64(31)]
        for at in range(0, max(0, len(data) - STRETCH + 1), 1 << 20):
            h = _stretches(data[at: at + (1 << 20) + STRETCH - 1])
            inside = np.ones(len(h), dtype=bool)
            for k in range(STRETCH):
                cut = ends - at - k
                inside[cut[(cut >= 0) & (cut < len(h)) & (ends - k >= starts) & ((k > 0) | (ends < len(data)))]] = False
            # A text may start where another ends, and then has its own stretch there.
            again = starts[ends - starts >= STRETCH] - at
            inside[again[(again >= 0) & (again < len(h))]] = True
            some = np.flatnonzero(inside)
            h = h[some]
            places.append((np.searchsorted(offsets, some + at, side="right") - 1) * LIKE_LANES + (h & np.uint32(LIKE_LANES - 1)))
            signs.append(h >> np.uint32(31))
        for place, sign in zip(places, signs, strict=True):
            found = np.bincount(place, weights=1.0 - 2.0 * sign, minlength=n * LIKE_LANES)
            like[first: first + n] += found.astype(np.int64).reshape(n, LIKE_LANES)
    return exact, like.astype(np.uint32)


def combine(one: str, two: str, sign: int = 1) -> str:
    """Fingerprint after inserting (1) or deleting (-1) the paragraphs of
    ``two`` into or from ``one``."""
    a, b = decoded(one), decoded(two)
    return encoded(*(x + y if sign > 0 else x - y for x, y in zip(a, b, strict=True)))


def encoded(exact: np.ndarray, like: np.ndarray) -> str:
    return base64.b64encode(exact.tobytes() + like.tobytes()).decode()


def decoded(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, np.uint64, EXACT_LANES), np.frombuffer(raw, np.uint32, LIKE_LANES, 8 * EXACT_LANES)


def likeness(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated share of stretches that texts have in common (0 to 1), row by
    row: 1 for equal fingerprints, about 0 for unrelated texts."""
    a, b = (x[1].view(np.int32).astype(np.float64) for x in (one, two))
    most = np.maximum((a * a).sum(axis=-1), (b * b).sum(axis=-1))
    near = np.clip((a * b).sum(axis=-1) / np.maximum(most, 1), 0, 1)
    return np.where((one[0] == two[0]).all(axis=-1), 1.0, near)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every whole text; null counts as empty.

    Texts with the same paragraphs, in any order, have the same fingerprint.
    """
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [encoded(e, k) for e, k in zip(*vectors(batch.column("text")), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], ["id", "fingerprint"])

    rows = texts(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, fingerprint string").withColumnRenamed("id", id_col)
