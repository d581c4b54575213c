"""Importance resampling against a plain computation on rows built here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveil.llm import resampling
from surveil.llm.resampling import cutoff_key, hashed_features, importance_resample
from surveil.llm.words import text_runs

SCHEMA = "doc_id long, text string, score long, rank string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features_of(text, longest=1):
    w = words_of(text)
    return [" ".join(w[i: i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def made_up_texts():
    rng = random.Random(3)
    out = [None, "", " ,.;", "É é ß 你好 1a-B_c", "x" * 200 + " " + "é" * 90, "\x00a\x7fb"]
    for _ in range(150):
        out.append(" ".join(rng.choice(["the", "Of", "data", "naïve", "w" + str(rng.randrange(60))]) for _ in range(rng.randrange(1, 60))))
    return out + [out[-1]] * 20


@pytest.mark.parametrize("longest", [1, 3])
@pytest.mark.parametrize("window", [64, 1 << 20])
def test_features_of_whole_texts(monkeypatch, longest, window):
    import pyarrow as pa
    monkeypatch.setattr(resampling, "WINDOW", window)
    texts = made_up_texts()
    for most in (1, 1 << 20):  # one text at a time, then all at once
        found = [[] for _ in texts]
        for first, data, offsets in text_runs(pa.array(texts), most):
            for _, row, crc in hashed_features(data, offsets, longest):
                for r, c in zip(row.tolist(), crc.tolist(), strict=True):
                    found[first + r].append(c)
        assert [sorted(f) for f in found] == [sorted(zlib.crc32(f.encode()) for f in features_of(t, longest)) for t in texts]


def expected(texts, ids, target, buckets, percent, least):
    def count(all_texts):
        return np.bincount([zlib.crc32(f.encode()) % buckets for t in all_texts for f in features_of(t)], minlength=buckets).tolist()

    s, t = count(texts), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t, strict=True)]
    rows = []
    for i, text in zip(ids, texts, strict=True):
        found = features_of(text)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for place, r in enumerate(fit[: len(fit) * percent // 100], 1):
        r[4] = place
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("percent", [10, 75, 100])
def test_draws_the_highest_scores(spark, percent):
    texts = made_up_texts()
    ids = random.Random(1).sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA).repartition(5)
    target = ["the data of data", None, "", "naïve data"]
    found = importance_resample(docs, spark.createDataFrame([(0, t, 1, "") for t in target], SCHEMA), percent=percent, buckets=97)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(texts, ids, target, 97, percent, 20)


def test_repeated_and_null_ids_are_drawn_as_rows(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(5, text, 0, "")] * 6 + [(None, text, 0, "")] * 6, SCHEMA)
    found = importance_resample(docs, docs, percent=50).collect()
    assert len(found) == 12
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5, 6]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b", 0, "")], SCHEMA)
    assert importance_resample(none, some).collect() == []
    assert [r["rank"] for r in importance_resample(some, none).collect()] == [None]


def test_cutoff_is_exact_in_uneven_partitions(spark):
    keys = spark.range(0, 3000, numPartitions=3).select(F.struct((F.col("id") * 7919 % 3001).alias("order"), "id").alias("key"))
    keys = keys.repartition(F.when(F.col("key.id") < 2500, 0).otherwise(F.col("key.id")))
    keys = resampling._placed(keys, "test_keys")
    order = sorted(((i * 7919 % 3001, i) for i in range(3000)))
    for take in (1, 2, 1499, 2999, 3000):
        found = spark.range(1).select(cutoff_key(keys, take).alias("k")).first()["k"]
        assert tuple(found) == order[take - 1]
    assert cutoff_key(keys, 0) is None and cutoff_key(keys, 3001) is None
