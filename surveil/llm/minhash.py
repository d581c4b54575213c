"""Near duplicates by MinHash, confirmed on full sets.

*One permutation.*  A single hash of every shingle both chooses one of ``BINS``
bins and ranks the shingle in it; the least of each bin forms the signature.
An empty bin copies the first filled one in an order of its own (optimal
densification), so small sets collide as often as their similarity says.

*Banded buckets.*  Sets that agree on a whole band of bins meet in a bucket.

*Stars.*  The sets of a bucket are not paired with each other but with one
centre: first the same for all buckets where it appears, so that few pairs are
different ones, then one drawn for each bucket.  Confirmed links form
components, and a bucket that lies in one component is finished.  Only sets
that still share a bucket across components are then compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveil.llm.components import components, joined_components
from surveil.llm.jaccard_join import full_sets, linked_pairs, set_ids
from surveil.llm.staging import map_batches, staged, texts, type_of
from surveil.llm.words import mix, shingle_sets, text_runs

#: Bands of a signature and bins in each.  Of two sets with similarity 0.8, one
#: pair in 300,000 agrees on no band.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Bits that a bin keeps in the short signature, and bins in one of its longs.
BITS, PACKED = 4, 16
#: Longs of the parity bitmap that follows the bins in the short signature.
PARITIES = 16
#: Sets of a bucket that one task compares with as many others.
BUCKET_BLOCK = 2048


def _donors() -> np.ndarray:
    """For each filled bin (row) and each bin it may serve (column): the place of
    the first in the order of the second, times BINS, plus the filled bin."""
    order = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
    place = np.argsort(order, axis=1) + 1
    np.fill_diagonal(place, 0)  # a filled bin serves itself
    return (place.T * BINS + np.arange(BINS)[:, None]).astype(np.uint16)


_DONORS = _donors()


def signatures(row: np.ndarray, g: np.ndarray, n: int) -> np.ndarray:
    """Densified one-permutation signature (n, BINS) of the sets ``(row,
    shingle)``, which are ordered by row, then shingle; zeros for empty sets."""
    out = np.zeros((n, BINS), dtype=np.uint64)
    if not len(row):
        return out
    bins = ((g >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (bins[1:] != bins[:-1]))))
    own, filled = row[least], bins[least]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    donor = np.minimum.reduceat(_DONORS[filled], first, axis=0) % BINS
    at = np.zeros((n, BINS), dtype=np.int64)
    at[own, filled] = least
    some = own[first]
    out[some] = g[np.take_along_axis(at[some], donor.astype(np.int64), axis=1)]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key (n, BANDS) for each band of each signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for j in range(ROWS):
        keys = mix(keys + signature[:, j::ROWS])
    return keys


def _short(signature: np.ndarray) -> np.ndarray:
    """``BITS`` bits of each bin, packed into longs."""
    bits = (signature & np.uint64((1 << BITS) - 1)).reshape(len(signature), -1, PACKED)
    return np.bitwise_or.reduce(bits << (np.arange(PACKED, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def _parities(row: np.ndarray, g: np.ndarray, n: int) -> np.ndarray:
    """For every set, whether an odd number of its shingles falls on each bit.
    Two sets show at most as many different bits as they differ in shingles."""
    out = np.zeros(n * PARITIES, dtype=np.uint64)
    bit, count = np.unique(row * (64 * PARITIES) + (g % np.uint64(64 * PARITIES)).astype(np.int64), return_counts=True)
    bit = bit[count % 2 == 1]
    if len(bit):
        new = np.flatnonzero(np.concatenate(([True], bit[1:] >> 6 != bit[:-1] >> 6)))
        out[bit[new] >> 6] = np.bitwise_or.reduceat(np.uint64(1) << (bit & 63).astype(np.uint64), new)
    return out.reshape(n, PARITIES)


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Size, hash, bucket keys and short signature of every document's set."""
    def rows_of(table: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(table) + 1, dtype=np.int32) * np.int32(table.shape[1])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel().view(np.int64)))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for _, data, offsets in text_runs(batch.column("text")):
            n = len(offsets) - 1
            row, g = shingle_sets(data, offsets, words)
            signature = signatures(row, g, n)
            out.append((pa.array(np.bincount(row, minlength=n).astype(np.int64)), set_ids(row, g, n),
                        rows_of(band_keys(signature)),
                        rows_of(np.concatenate((_short(signature), _parities(row, g, n)), axis=1))))
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.concat_arrays, zip(*out, strict=True))],
                                          ["id", "size", "node", "bands", "signature"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, size long, node long, bands array<long>, signature array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and short signatures of two sets allow a link.

    The parities never rule out a link, and nearly always rule out other pairs
    of up to some thousand shingles.  For larger sets the bins help: those that
    differ must stay within six standard deviations of what a pair at the
    limit shows.
    """
    unlike = (1 - percent / 100) * (1 - 2.0 ** -BITS)
    most = int(BINS * unlike + 6 * (BINS * unlike * (1 - unlike)) ** 0.5)
    differ = F.lit(0)
    for i in range(BINS // PACKED):
        x = F.get(f"{a}.signature", F.lit(i)).bitwiseXOR(F.get(f"{b}.signature", F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    odd = F.lit(0)
    for i in range(BINS // PACKED, BINS // PACKED + PARITIES):
        odd = odd + F.bit_count(F.get(f"{a}.signature", F.lit(i)).bitwiseXOR(F.get(f"{b}.signature", F.lit(i))))
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (small * 100 >= large * percent) & (odd * (100 + percent) <= both * (100 - percent)) & (differ <= most)


def _stars(shared: DataFrame) -> DataFrame:
    """Pair the sets of every unfinished bucket with a centre drawn for it."""
    drawn = F.min_by(F.struct("node", "label"), F.xxhash64("node", "key")).alias("centre")
    centres = shared.groupBy("key").agg(drawn, F.min("label").alias("least"), F.max("label").alias("most"))
    centres = centres.where("least != most").select("key", "centre")
    return shared.join(centres, "key").where("label != centre.label").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))


def _all_across(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a bucket, lie in different components and
    may be linked.  Large buckets are cut into blocks, and each task compares
    two of them."""
    mixed = shared.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("n"))
    mixed = mixed.where("least != most").select("key", F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks"))
    entries = shared.join(mixed, "key").join(nodes.select("node", "size", "signature"), "node")
    entries = staged(entries.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))), "mixed_buckets")
    one = entries.withColumn("other", F.explode(F.sequence("own", F.col("blocks") - 1))).alias("x")
    two = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "own"))).alias("y")
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.own") == F.col("y.other")) & (F.col("x.other") == F.col("y.own"))
    once = (F.col("x.own") != F.col("y.own")) | (F.col("x.node") < F.col("y.node"))
    return one.join(two, meet & once & (F.col("x.label") != F.col("y.label")) & _may_link("x", "y", percent)).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _once(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()


def minhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have Jaccard similarity of
    ``percent`` / 100 or more.

    One row for each row of ``docs``: its id, ``n_shingles``, ``component_id``
    (the smallest id reachable by links) and ``kept``, true for one row of each
    group: that with this id, the first of those that repeat it.  Every link
    is confirmed on full sets.  A text with fewer than ``words`` words has its
    whole sequence as one shingle.  Documents without words, or with a null
    text, are linked with nothing and kept.  Null ids sort last.
    """
    docs = texts(docs, text_col)
    sketches = _sketches(docs, id_col, text_col, words).withColumn("row", F.monotonically_increasing_id())
    sketches = staged(sketches, "minhash_sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("first")
    nodes = sketches.where("node is not null").groupBy("node").agg(
        first, *[F.any_value(c).alias(c) for c in ("size", "bands", "signature")])
    nodes = staged(nodes, "minhash_sets")
    entries = nodes.select("node", F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staged(entries.join(buckets.select("key", "centre"), "key"), "minhash_buckets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those pairs that are linked."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
        wanted = staged(wanted.select(F.col("first.id").alias("wanted_id")).distinct(), "wanted_ids")
        sets = full_sets(docs.join(wanted, docs[id_col].eqNullSafe(wanted["wanted_id"]), "left_semi"), text_col, words)
        return linked_pairs(pairs, staged(sets.dropDuplicates(["node"]), "close_sets"), percent)

    def close(pairs: DataFrame) -> DataFrame:
        small = nodes.select("node", "size", "signature")
        both = pairs.join(small.alias("x"), F.col("a") == F.col("x.node")).join(small.alias("y"), F.col("b") == F.col("y.node"))
        return both.where(_may_link("x", "y", percent)).select("a", "b")

    links = confirmed(staged(close(_once(shared.select(F.col("node").alias("a"), F.col("centre").alias("b")))), "star_pairs"))
    reached = components(links)
    for spread in (_stars, None):
        labels = reached.select(F.col("node").alias("of"), F.col("component"))
        labelled = shared.join(labels, F.col("node") == F.col("of"), "left").select(
            "key", "node", F.coalesce("component", "node").alias("label"))
        pairs = close(_once(spread(labelled))) if spread else _once(_all_across(labelled, nodes, percent))
        found = confirmed(staged(pairs, "close_pairs"))
        reached = joined_components(reached, found)

    answers = nodes.select("node", "first").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = answers.groupBy("component").agg(F.min("first").alias("stays"))
    answers = staged(answers.join(least, "component").select("node", "stays"), "minhash_answers")
    columns = [F.col("id").alias(id_col), F.col("size").alias("n_shingles")]
    some = sketches.where("node is not null").join(answers, "node")
    return some.select(*columns, F.col("stays.id").alias("component_id"), (F.col("row") == F.col("stays.row")).alias("kept")).union(
        sketches.where("node is null").select(*columns, F.col("id").alias("component_id"), F.lit(True).alias("kept")))
