"""Vector codes against plain nearest-entry search with Python integers."""

import math
import random

import pytest

from surveil.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 3) for i, v, label in rows], SCHEMA)


def made_up_vectors(n, size=8):
    rng = random.Random(8)
    rows = [(i, [rng.choice([rng.gauss(0, 0.2), 0.125, -0.5]) for _ in range(size)], rng.choice([None, 1, 1, 1, 2])) for i in range(n)]
    rows += [(n + i, rows[3][1], 1) for i in range(40)]
    return rows + [(-3, None, 1), (-2, [0.1] * 7 + [None], 1), (-1, [0.1] * 7 + [math.nan], 2), (-4, [math.inf] * 8, None)]


def expected(rows, parts, entries, rounds):
    import numpy as np
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts

    def cut(v):
        return [v[p * width: (p + 1) * width] for p in range(parts)]

    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v)[p], book)[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, book, strict=True)]
    out, total = [], {}
    for i, v, label in kept:
        found = [nearest(part, book) for part, book in zip(cut(v), books, strict=True)]
        error = sum(d for d, _ in found)
        total[label] = total.get(label, 0) + error
        out.append((i, label, "".join(f"{k:02x}" for _, k in found), error))
    return [(*r, total[r[1]]) for r in out], books


@pytest.mark.parametrize("entries", [4, 30])
def test_equals_plain_search(spark, entries):
    rows = made_up_vectors(300)
    codes, books = compress_vectors(frame(spark, rows).repartition(4), entries=entries, rounds=3)
    want, want_books = expected(rows, 4, entries, 3)
    assert sorted(map(tuple, codes.collect())) == want
    assert books.tolist() == want_books


def test_fewer_vectors_than_entries_and_none(spark):
    codes, books = compress_vectors(frame(spark, [(9, [0.5] * 4, None), (9, [0.5] * 4, None), (None, [0.25] * 4, 1)]))
    assert sorted((r["code"], r["error"], r["group_error"]) for r in codes.collect()) == [("00000000", 0, 0), ("00000000", 0, 0), ("02020202", 0, 0)]
    codes, books = compress_vectors(frame(spark, [(1, None, 2)]))
    assert codes.collect() == [] and books.size == 0


def test_vectors_that_cannot_be_cut_are_refused(spark):
    for odd in ([[0.5] * 4, [0.5] * 8], [[0.5] * 6], [[1e6] * 4]):
        with pytest.raises(ValueError, match="cannot be cut"):
            compress_vectors(frame(spark, [(i, v, 1) for i, v in enumerate(odd)]))
