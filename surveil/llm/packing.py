"""Packing into padded batches with the length buckets that waste least.

Batches of one bucket are padded to its upper bound.  Which bounds waste the
fewest tokens follows from the histogram of all lengths, which has no more
rows than a sequence has tokens: dynamic programming over it finds the best
bounds outright.  Sequences then fill batches of a fixed token budget within
their bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveil.llm.staging import staged

#: Sequences that one task numbers at once.
SHARD_ROWS = 50_000


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` are distinct and ascending.  The last bound is the longest.
    """
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    # Padding all lengths i..j to lengths[j] costs lengths[j] * rows there, less their tokens, which no choice changes.
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        best, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        best[0] = 0
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            choice[j] = total.argmin()
            best[j] = total[choice[j]]
        cost = best
        choices.append(choice)
    bounds, end = [], n
    for choice in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end])
    return bounds[::-1]


def pack_batches(docs: DataFrame, length: Column, id_col: str = "doc_id", longest: int = 2048, buckets: int = 16,
                 budget: int = 65536) -> DataFrame:
    """Cut documents into sequences and deal them into padded batches.

    ``length`` gives a document's tokens.  A document longer than ``longest``
    becomes several sequences.  One row for each sequence: the id, ``part``,
    ``start`` and ``tokens`` (its place in the document), ``padded_to`` (the
    upper bound of its bucket) and ``batch``, the number of its batch within
    the bucket.  A batch has ``budget`` // ``padded_to`` sequences; only the
    last of a bucket may have fewer.  Documents without tokens, or with a
    null length, have no sequence.  Rows that repeat an id are packed each.
    """
    if budget < longest:
        raise ValueError("a batch must hold the longest sequence")
    sized = docs.select(F.col(id_col).alias("id"), length.cast("long").alias("length")).where("length > 0")
    parts = sized.select("id", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / longest))).alias("part"))
    parts = parts.select("id", F.col("part").cast("long").alias("part"), (F.col("part") * longest).cast("long").alias("start"),
                         F.least(F.lit(longest), F.col("length") - F.col("part") * longest).cast("long").alias("tokens"))
    parts = staged(parts, "sequences")
    histogram = parts.groupBy("tokens").count().orderBy("tokens").toPandas()
    bounds = best_bounds(histogram["tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    shards = int(histogram["count"].sum()) // SHARD_ROWS + 1

    bound = F.array_min(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b >= F.col("tokens")))
    placed = parts.withColumn("padded_to", bound).withColumn("shard", F.pmod(F.xxhash64("id", "part"), F.lit(shards)))
    # Rows are numbered within a shard; the rows of the shards before it come on top.
    sizes = placed.groupBy("padded_to", "shard").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("padded_to").orderBy("shard")) - F.col("rows")
    offsets = staged(sizes.select("padded_to", "shard", before.alias("before")), "shard_offsets")
    place = F.row_number().over(Window.partitionBy("padded_to", "shard").orderBy("id", "part")) - 1
    numbered = placed.withColumn("place", place).join(offsets, ["padded_to", "shard"])
    batch = F.floor((F.col("before") + F.col("place")) / F.floor(F.lit(budget) / F.col("padded_to")))
    return numbered.select(F.col("id").alias(id_col), "part", "start", "tokens", "padded_to", batch.alias("batch"))
