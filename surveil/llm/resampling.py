"""Importance resampling of documents toward a target distribution.

Words and word runs are counted in hashed buckets, once for the corpus and once
for a target text collection.  A document's weight is the sum of the log gains
of its features, looked up in one array.  Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement in proportion to
the exponential of their weights.

The cut-off score is found without a global sort.  Every partition is sorted by
itself; the median of its remaining keys counts as often as it has keys, and
the weighted median of these medians discards about half of all keys, and a
quarter at least, in every step.  Only the winners are sorted as a whole.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, staged, texts, type_of
from surveil.llm.words import WINDOW, text_runs
from surveil.session import ship_package

_BYTES = np.arange(256)
_LOWER = (_BYTES + 32 * ((_BYTES >= 65) & (_BYTES <= 90))).astype(np.uint8)
_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Longer words are hashed one at a time.
LONG_WORD = 48
#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
PLACE_BITS = 33


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def _extend(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each text hashed so far, continued over ``data[start:end]``."""
    length, state, at = ends - starts, ~crc, 0
    long = np.flatnonzero(length > LONG_WORD)
    live = np.flatnonzero(length <= LONG_WORD)
    while len(live := live[length[live] > at]):
        now = state[live]
        state[live] = _CRC[(now ^ data[starts[live] + at]) & np.uint32(255)] ^ (now >> np.uint32(8))
        at += 1
    state = ~state
    for i in long.tolist():
        state[i] = zlib.crc32(data[starts[i]: ends[i]], int(crc[i]))
    return state


def _windows(data: np.ndarray, offsets: np.ndarray, carried: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Row, start and end of the words of a run of texts, in windows that cut
    no word.  A window repeats the last ``carried`` words before it, and tells
    how many it repeats."""
    begin, end, repeated = 0, 0, 0
    while True:
        end = len(data) if len(offsets) > 2 else min(len(data), end + WINDOW)
        while end < len(data) and _WORD[data[end]]:
            more = np.flatnonzero(~_WORD[data[end: end + WINDOW]])
            end += int(more[0]) if len(more) else len(data[end: end + WINDOW])
        inside = np.concatenate(([False], _WORD[data[begin:end]], [False]))
        broken = np.zeros(end - begin + 1, dtype=bool)
        broken[offsets[(offsets >= begin) & (offsets <= end)] - begin] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | broken)) + begin
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | broken)) + begin
        yield np.searchsorted(offsets, starts, side="right") - 1, starts, ends, repeated
        if end >= len(data):
            return
        repeated = min(carried, len(starts))
        begin = int(starts[-repeated]) if repeated else end


def hashed_features(data: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in a run, row, CRC-32) of all runs of up to ``longest`` words,
    joined by one space, of a run of texts.

    A word is a maximal run of ASCII letters and digits and of all characters
    beyond ASCII; A-Z count as a-z.
    """
    data = _LOWER[data]
    for row, starts, ends, repeated in _windows(data, offsets, longest - 1):
        crc = np.zeros(len(row), dtype=np.uint32)
        at = np.arange(len(row))
        for n in range(1, longest + 1):
            if n > 1:  # each run extends the one that ends a word earlier
                at = np.arange(n - 1, len(row))
                at = at[row[at] == row[at - n + 1]]
                before = ~crc[at - 1]
                crc_space = ~(_CRC[(before ^ np.uint32(32)) & np.uint32(255)] ^ (before >> np.uint32(8)))
                crc = np.zeros(len(row), dtype=np.uint32)
                crc[at] = _extend(crc_space, data, starts[at], ends[at])
            else:
                crc = _extend(crc, data, starts, ends)
            new = at[at >= repeated]
            yield n, row[new], crc[new]


def feature_counts(docs: DataFrame, text_col: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text")):
                for _, _, crc in hashed_features(data, offsets, longest):
                    total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    rows = texts(docs, text_col).select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        counts[r["bucket"]] = r["n"]
    return counts


def log_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the
    target and in the corpus."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum()) + n, float(target.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def feature_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    longest: int = 1) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of
    all features, of every document."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals = np.zeros((3, batch.num_rows), dtype=np.int64)
        for first, data, offsets in text_runs(batch.column("text")):
            n = len(offsets) - 1
            here = totals[:, first: first + n]
            for words, row, crc in hashed_features(data, offsets, longest):
                found = np.bincount(row, minlength=n)
                here[0] += found * (words == 1)
                here[1] += found
                here[2] += np.bincount(row, gains[crc % np.uint32(len(gains))], minlength=n).astype(np.int64)
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, totals)], ["id", "n_words", "n_features", "weight"])

    rows = texts(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate that depends on the key and seed only."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / F.lit(4294967296.0))))


def _literal(key: object, df: DataFrame) -> Column:
    fields = df.schema["key"].dataType.fields
    return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in fields])


def cutoff_key(keys: DataFrame, take: int) -> Column | None:
    """The ``take``-th smallest ``key`` of a stored table, as a literal; null if
    there are fewer.

    ``keys`` holds distinct structs ``key`` sorted within partitions, and their
    ``place``: partition, then position.  What remains of a partition between
    two bounds is a range of places.  Each step sends one row a partition to
    the driver.
    """
    part = F.shiftright("place", PLACE_BITS)
    sizes = {r["part"]: r["n"] for r in keys.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if take < 1 or take > sum(sizes.values()):
        return None
    low, high = dict.fromkeys(sizes, 0), sizes
    rest = keys
    while True:
        left = {p: high[p] - low[p] for p in sizes if high[p] > low[p]}
        middles = [((p << PLACE_BITS) + low[p] + n // 2,) for p, n in left.items()]
        middles = keys.sparkSession.createDataFrame(middles, "place long")
        medians = rest.join(F.broadcast(middles), "place", "left_semi").sort("key").collect()
        seen, half = 0, sum(left.values()) / 2
        for pivot in medians:
            seen += left[pivot["place"] >> PLACE_BITS]
            if seen >= half:
                break
        bound = _literal(pivot["key"], keys)
        found = rest.where(F.col("key") < bound).groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        below = dict(low)
        for r in found.collect():
            below[r["part"]] += r["n"]
        before = sum(below.values())
        if before == take - 1:
            return bound
        if before >= take:
            high, rest = below, rest.where(F.col("key") < bound)
        else:  # the pivot is also too small
            below[pivot["place"] >> PLACE_BITS] += 1
            low, rest = below, rest.where(F.col("key") > bound)


def _placed(rows: DataFrame, name: str) -> DataFrame:
    return staged(rows.sortWithinPartitions("key").withColumn("place", F.monotonically_increasing_id()), name)


def importance_resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        target_text_col: str = "text", percent: int = 10, least_words: int = 20, buckets: int = 10_000,
                        longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more so
    that they resemble the target texts.

    One row for each row of ``docs``: its id, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1 for the highest score, null if not drawn.  The same
    id always gets the same noise.  Ties go to the smaller id, null ids last,
    and then to the earlier row.  A null text has no features and weighs 0.
    An empty target makes rare features gain; empty documents give no rows.
    """
    gains = log_gains(feature_counts(docs, text_col, buckets, longest), feature_counts(target, target_text_col, buckets, longest))
    rows = feature_weights(docs, gains, id_col, text_col, longest)
    rows = rows.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
    key = F.struct((F.col("n_words") < least_words).alias("short"), (-F.col("score")).alias("order"), F.col("id").isNull().alias("absent"),
                   "id", F.monotonically_increasing_id().alias("row"))
    rows = _placed(rows.select("n_features", "weight", "score", key.alias("key")), "resampling_scores")
    eligible = rows.where("not key.short")
    cutoff = cutoff_key(eligible.select("key", "place"), eligible.count() * percent // 100)
    columns = [F.col("key.id").alias(id_col), "n_features", "weight", "score"]
    if cutoff is None:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    winners = rows.where(F.col("key") <= cutoff).drop("place")
    winners = _placed(winners.repartitionByRange("key"), "resampling_winners").withColumn("part", F.shiftright("place", PLACE_BITS))
    offsets, before = [], 0
    for r in winners.groupBy("part").agg(F.count(F.lit(1)).alias("n")).sort("part").collect():
        offsets.append((r["part"], before + 1 - (r["part"] << PLACE_BITS)))
        before += r["n"]
    offsets = docs.sparkSession.createDataFrame(offsets, "part long, first long")
    ranked = winners.join(F.broadcast(offsets), "part").select(*columns, (F.col("place") + F.col("first")).alias("rank"))
    return ranked.union(rows.where(F.col("key") > cutoff).select(*columns, F.lit(None).cast("long").alias("rank")))
