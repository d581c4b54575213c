"""Exact Jaccard self-join of documents on word shingles, and its classes.

Two sets with Jaccard similarity ``t`` or more differ in at most
``d = (1 - t) / (1 + t) * (|A| + |B|)`` shingles.  The join uses that twice.

*Blocks by position.*  A set's shingles, in hash order, are cut at fixed
positions into more than ``d`` blocks.  Two linked sets agree on a whole block
at least, so the inverted index lists sets by (position, content of the block).
A set reads one list per position and skips every other block of the index.

*Answers from similar sets.*  Copies of one set share one entry.  Each set is
first linked with the closest set of its lists only.  Sets that these links
join share their answers: after two such rounds, only pairs that are still in
different components are looked at.  A bitmap of shingle parities travels with
each entry; it never shows more differences than there are, so it rejects
nearly all distant pairs without reading their sets and never a linked one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.components import components, joined_components
from surveil.llm.staging import map_batches, staged, texts, type_of
from surveil.llm.words import mix, shingle_sets, text_runs
from surveil.session import ship_package

#: Sizes of sets fall into classes, each this much wider than the one below.
CLASS_RATIO = 1.4
#: Least bits of the parity bitmap of a set; larger sets have a bit a shingle.
BITS = 512
#: Entries of an index list that one task compares at once.
LIST_BLOCK = 4096


def size_classes(percent: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of set sizes up to ``most``: the least size of each, the most
    shingles in which two linked sets of it differ, and how many of its blocks
    may be empty in a set.

    That last number exceeds the mean of empty blocks by four standard
    deviations, so sets with more are rare.
    """
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    low, top = np.array(bounds[:-1]), np.array(bounds[1:]) - 1
    differ = 2 * top * (100 - percent) // (100 + percent)
    empty = (differ + 1) * np.exp(-low * percent / 100 / (differ + 1))
    return low, differ, np.ceil(empty + 4 * np.sqrt(empty)).astype(np.int64) + 1


def block_keys(row: np.ndarray, g: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of the sets ``(row, shingle)``: (row, key), in order of row.

    A set near the top of its size class is also listed in the class above,
    where its larger partners are.  Blocks without shingles have no key.  Two
    linked sets that agree on such blocks alone have more of them than their
    class allows for; all these rare sets share one list.
    """
    rows, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    size = np.bincount(row)
    low, differ, spare = size_classes(percent, 2 * int(size.max(initial=0)) + 2)
    own = np.searchsorted(low, size, side="right") - 1
    for up in (0, 1):
        level = own + up
        listed = (size > 0) & (differ[level] > 0)
        if up:
            listed &= size * 100 >= low[level] * percent
        blocks = differ[level] + 1 + spare[level]
        here = listed[row]
        r, s = row[here], g[here]
        if not len(r):
            continue
        block = ((s >> np.uint64(32)) * blocks[r].astype(np.uint64)) >> np.uint64(32)
        new = np.flatnonzero(np.concatenate(([True], (r[1:] != r[:-1]) | (block[1:] != block[:-1]))))
        place = mix((level[r[new]].astype(np.uint64) << np.uint64(40)) + block[new])
        content = np.add.reduceat(mix(s ^ np.uint64(0x5851F42D4C957F2D)), new)
        sparse = np.flatnonzero(listed & (blocks - np.bincount(r[new], minlength=len(size)) > spare[level]))
        rows += [r[new], sparse]
        keys += [mix(content ^ place), mix(level[sparse].astype(np.uint64))]
    row, key = np.concatenate(rows), np.concatenate(keys)
    order = np.argsort(row, kind="stable")
    return row[order], key[order]


def _lists(row: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def set_ids(row: np.ndarray, g: np.ndarray, n: int) -> pa.Array:
    """A 64-bit hash of each whole set; null for an empty one."""
    count = np.bincount(row, minlength=n)
    some = np.flatnonzero(count)
    ids = np.zeros(n, dtype=np.uint64)
    if len(some):
        first = (np.cumsum(count) - count)[some]
        ids[some] = mix(np.add.reduceat(mix(g ^ np.uint64(0x2545F4914F6CDD1D)), first) + count[some].astype(np.uint64))
    return pa.array(ids.view(np.int64), mask=count == 0)


def _bitmaps(row: np.ndarray, g: np.ndarray, n: int) -> pa.Array:
    """For every set, whether an odd number of its shingles falls on each bit.

    The bits are a power of two, so a wide bitmap folds into a narrower one.
    """
    bits = np.maximum(BITS, 1 << np.ceil(np.log2(np.maximum(np.bincount(row, minlength=n), 1))).astype(np.int64))
    ends = np.cumsum(bits)
    place = (ends - bits)[row] + (g & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(bool)).tobytes()
    return pa.array([packed[(e - b) // 8: e // 8] for e, b in zip(ends.tolist(), bits.tolist(), strict=True)], pa.binary())


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Size, hash and parity bitmap of every document's set."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, maps = [], [], []
        for _, data, offsets in text_runs(batch.column("text")):
            n = len(offsets) - 1
            row, g = shingle_sets(data, offsets, words)
            sizes.append(pa.array(np.bincount(row, minlength=n).astype(np.int64)))
            sets.append(set_ids(row, g, n))
            maps.append(_bitmaps(row, g, n))
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.concat_arrays(sizes), pa.concat_arrays(sets), pa.concat_arrays(maps)],
            ["id", "size", "node", "bitmap"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, each, f"id {type_of(docs, id_col)}, size long, node long, bitmap binary")


def _index(docs: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """Index keys of every set, once for each task that meets it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int] = set()
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text")):
                n = len(offsets) - 1
                row, g = shingle_sets(data, offsets, words)
                sets = set_ids(row, g, n)
                new = np.zeros(n, dtype=bool)
                for i, node in enumerate(sets.to_pylist()):
                    if node is not None and node not in listed:
                        listed.add(node)
                        new[i] = True
                row, key = block_keys(row[new[row]], g[new[row]], percent)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), sets.take(pa.array(row))], ["key", "node"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "key long, node long")


def shared_entries(listed: DataFrame) -> DataFrame:
    """The entries of index keys that occur more than once.

    All entries take more room than the texts, so they are shuffled once: both
    sides of the join read the same columns, and Spark keeps an inner join
    above the shuffle.
    """
    listed = listed.where("key is not null").repartition("key")
    shared = listed.groupBy("key").agg(F.count("node").alias("entries")).where("entries > 1")
    return listed.join(shared.select("key"), "key").distinct()


def full_sets(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    """All shingles of every document's set."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets, shingles = [], []
        for _, data, offsets in text_runs(batch.column("text")):
            row, g = shingle_sets(data, offsets, words)
            sets.append(set_ids(row, g, len(offsets) - 1))
            shingles.append(_lists(row, g, len(offsets) - 1))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(sets), pa.concat_arrays(shingles)], ["node", "shingles"])

    return map_batches(docs.select(F.col(text_col).alias("text")), each, "node long, shingles array<long>")


def _close_pairs(entries: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of an index list with different labels whose sizes and bitmaps
    allow a link; with ``nearest`` only the closest partner of each entry."""
    def compare(key: np.ndarray, part: np.ndarray, node: np.ndarray, size: np.ndarray, label: np.ndarray,
                bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
        least, partner = np.full(len(key), np.iinfo(np.int64).max), np.full(len(key), -1)
        live, lag = np.arange(len(key)), 0
        while True:
            lag += 1
            live = live[live >= lag]
            live = live[(key[live] == key[live - lag]) & (part[live] == part[live - lag])]
            if not len(live):
                break
            other = live - lag
            open_ = (label[live] != label[other]) & (
                np.minimum(size[live], size[other]) * 100 >= np.maximum(size[live], size[other]) * percent)
            one, other = live[open_], other[open_]
            differ = np.bitwise_count(bitmap[one] ^ bitmap[other]).sum(axis=1, dtype=np.int64)
            close = differ * (100 + percent) <= (size[one] + size[other]) * (100 - percent)
            one, other, differ = one[close], other[close], differ[close]
            if nearest:
                for x, y in ((one, other), (other, one)):
                    better = differ < least[x]
                    least[x[better]], partner[x[better]] = differ[better], y[better]
            elif len(one):
                yield pairs(node[one], node[other], differ)
        some = np.flatnonzero(partner >= 0)
        if len(some):
            yield pairs(node[some], node[partner[some]], least[some])

    def pairs(a: np.ndarray, b: np.ndarray, differ: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(differ)], ["a", "b", "differ"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            key, part = table["key"].to_numpy(), table["part"].to_numpy()
            same = (key == key[-1]) & (part == part[-1])
            cut = len(key) - int(same.sum())
            kept = table.slice(cut)
            yield from over(table.slice(0, cut))
        if kept is not None:
            yield from over(kept)

    def over(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows < 2:
            return
        columns = [table[c].to_numpy() for c in ("key", "part", "node", "size", "label")]
        maps = table["bitmap"].to_pylist()
        width = np.array([len(m) for m in maps])
        new = np.flatnonzero(np.concatenate(([True], (columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1]))))
        least = np.repeat(np.minimum.reduceat(width, new), np.diff(np.append(new, len(width))))
        for w in np.unique(least):  # the sets of a list are compared at the width of its narrowest bitmap
            own = np.flatnonzero(least == w)
            bits = np.empty((len(own), w // 8), dtype=np.uint64)
            for wide in np.unique(width[own]):
                here = np.flatnonzero(width[own] == wide)
                raw = np.frombuffer(b"".join(maps[i] for i in own[here]), dtype=np.uint64)
                bits[here] = np.bitwise_xor.reduce(raw.reshape(len(here), wide // w, w // 8), axis=1)
            yield from compare(*(c[own] for c in columns), bits)

    ship_package(entries.sparkSession)
    rows = entries.select("key", "part", "node", "size", "label", "bitmap")
    return rows.repartition("key", "part").sortWithinPartitions("key", "part", "node").mapInArrow(run, "a long, b long, differ long")


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sets have the similarity asked for."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")


def jaccard_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Link documents whose sets of word shingles have Jaccard similarity of
    ``percent`` / 100 or more, and group them by links.

    One row for each row of ``docs``: its id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links.  No link is missed
    and none is approximate.  A text with fewer than ``words`` words has its
    whole sequence as one shingle.  Documents without words, or with a null
    text, have no shingles and are linked with nothing.  Rows that repeat an
    id each count by their own text; a null id counts as larger than others.
    """
    docs = texts(docs, text_col)
    sketches = staged(_sketches(docs, id_col, text_col, words), "set_sketches")
    classes = sketches.where("node is not null").groupBy("node").agg(
        F.min("id").alias("least"), F.any_value("size").alias("size"), F.any_value("bitmap").alias("bitmap"))
    classes = staged(classes, "set_classes")

    listed = staged(shared_entries(_index(docs, text_col, words, percent)), "shared_lists")
    # Close sets agree on many blocks; of lists with the same members one is enough.
    members = listed.groupBy("key").agg(
        F.count(F.lit(1)).alias("entries"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    chosen = members.where("entries > 1").groupBy("entries", "x", "y").agg(F.min("key").alias("key"))
    listed = staged(listed.join(chosen.select("key", "entries"), "key"), "index_lists")

    # A long list is cut into blocks, and each task compares two of them.
    blocks = F.ceil(F.col("entries") / LIST_BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    entries = listed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    entries = entries.select("key", "node", (F.least("own", "with") * blocks + F.greatest("own", "with")).alias("part"))
    entries = entries.join(classes.select("node", "size", "bitmap"), "node")

    reached = None
    for nearest in (True, True, False):
        labelled = entries.withColumn("label", F.col("node"))
        if reached is not None:
            labels = reached.select("node", F.col("component").alias("label"))
            labelled = entries.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        pairs = _close_pairs(labelled, percent, nearest)
        if nearest:
            pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("differ", "b")).alias("b"))
        pairs = staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "close_pairs")
        # Only the sets of these pairs are read in full, each from one of its documents.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes, "node")
        wanted = staged(wanted.select(F.col("least").alias("wanted_id")).distinct(), "wanted_ids")
        sets = full_sets(docs.join(wanted, docs[id_col].eqNullSafe(wanted["wanted_id"]), "left_semi"), text_col, words)
        found = linked_pairs(pairs, staged(sets.dropDuplicates(["node"]), "close_sets"), percent)
        reached = components(found) if reached is None else joined_components(reached, found)

    answers = classes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = answers.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = staged(answers.join(least, "component").select("node", "component_id"), "set_answers")
    some = sketches.where("node is not null").join(answers, "node")
    none = sketches.where("node is null").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"]
    return some.select(*columns).union(none.select(*columns))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents with one row left of each group of near duplicates: that
    with the smallest id, and the first of the rows that repeat it.  Null ids
    sort last."""
    marked = staged(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    rows = marked.select("row", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    found = jaccard_classes(rows, "row", "text", words, percent).join(rows.select("row", "id"), "row")
    first = F.min(F.struct(F.col("id").isNull().alias("absent"), "id", "row")).alias("first")
    stays = found.groupBy("component_id").agg(first).select("first.row")
    return marked.join(stays, "row", "left_semi").select("doc.*")
