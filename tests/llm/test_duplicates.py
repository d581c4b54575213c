"""Exact and near duplicates against brute force on rows built here."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from surveil.llm.components import components, joined_components
from surveil.llm.exact_dedup import exact_duplicates, split_buckets
from surveil.llm.jaccard_join import jaccard_classes, keep_one_of_each, shared_entries
from surveil.llm.minhash import minhash_classes

SCHEMA = "doc_id long, text string, source string, component_id long, key long"


def frame(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None, 7, 7) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


def near_copies():
    """Made-up texts: families of copies with random edits, odd rows and shared lines."""
    rng = random.Random(5)
    line = " ".join(words(rng, 12))
    out = [None, "", " \n", "one", "ONE", "one two", "one  two", "two one", "é É", "É É", "x" * 3000, line]
    for size in (12, 30, 80, 300, 900):
        for _ in range(3):
            base = words(rng, size)
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + size // 25)):
                    copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(50))
                out.append(" ".join(copy) + rng.choice(["", "", "\n" + line]))
    out += [out[-1].upper()] * 30
    rng.shuffle(out)
    return out


def brute_force(texts, n, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((top(i), top(j)))
            parent[b] = a
    return {(i, len(s), top(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_classes_equal_brute_force(spark, n, percent):
    texts = near_copies()
    found = jaccard_classes(frame(spark, texts), words=n, percent=percent).collect()
    assert len(found) == len(texts)
    assert {tuple(r) for r in found} == brute_force(texts, n, percent)


@pytest.mark.parametrize("n", [4, 5])
def test_minhash_classes_equal_brute_force(spark, n):
    texts = near_copies()
    found = minhash_classes(frame(spark, texts), words=n, percent=80).collect()
    assert len(found) == len(texts)
    assert {tuple(r)[:3] for r in found} == brute_force(texts, n, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_minhash_keeps_one_row_of_repeated_and_null_ids(spark):
    text = "a b c d e f g"
    found = minhash_classes(frame(spark, [text] * 4 + [None, "", "z", "z"], [3, 3, None, None, 5, 5, None, None])).collect()
    assert sorted((r.component_id or 0, r.n_shingles, r.kept) for r in found) == [
        (0, 1, False), (0, 1, True), (3, 3, False), (3, 3, False), (3, 3, False), (3, 3, True), (5, 0, True), (5, 0, True)]
    assert minhash_classes(frame(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, ["a b c d e f g"] * 3 + [None, "", "z"])
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [0, 3, 4, 5]
    assert keep_one_of_each(docs).columns == docs.columns
    copies = frame(spark, ["a b c d e f g"] * 6 + ["h i j k l m n"] * 3, [None, None, None, 4, 4, 4, None, None, None])
    assert sorted((r.text, r.doc_id) for r in keep_one_of_each(copies).collect()) == [("a b c d e f g", 4), ("h i j k l m n", None)]


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_classes(frame(spark, [])).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (103, 103)]
    rows = components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert dict(map(tuple, rows)) == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
    assert len(rows) == 44


def test_later_links_join_components(spark):
    def links(*pairs):
        return spark.createDataFrame(pairs, "a long, b long")

    reached = components(links((5, 6), (6, 7), (10, 11), (20, 21)))
    assert sorted(map(tuple, joined_components(reached, links((7, 5), (11, 10))).collect())) == sorted(map(tuple, reached.collect()))
    rows = joined_components(reached, links((11, 6), (21, 1), (30, 31), (7, 10))).collect()
    assert dict(map(tuple, rows)) == dict.fromkeys((5, 6, 7, 10, 11), 5) | dict.fromkeys((1, 20, 21), 1) | {30: 30, 31: 30}
    assert len(rows) == 10


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_groups_with_and_without_colliding_keys(spark, key_bits):
    texts = ["a b", "a\t\n b", " a b", "a b ", None, "", " ", "\r\n", "A b", "a b", "a b", "long " * 50000]
    rows = exact_duplicates(frame(spark, texts), key_bits=key_bits, capacity=64).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        group = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), r.doc_id == group[0])
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_rows_repeating_an_id_keep_one_and_null_ids_lose(spark):
    rows = exact_duplicates(frame(spark, ["a", "a", "a", "b"], [None, 4, 4, None])).collect()
    assert sorted((r.keep_id or -1, r.group_size, r.kept) for r in rows) == [(-1, 1, True), (4, 3, False), (4, 3, False), (4, 3, True)]
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_directory_splits_only_overfull_buckets():
    sizes = {0: 9, 1: 1, 2: 1, 3: 1, 4: 1, 6: 2}
    directory, bits = split_buckets(sizes, 3, 4)
    assert bits == 3
    filled = np.bincount(directory, weights=[sizes.get(i, 0) for i in range(8)])
    assert sorted(filled) == [1, 2, 3, 9]


def test_index_entries_are_shuffled_once(spark):
    rows = [(1, 10), (1, 11), (1, 11), (2, 10), (None, 10), (None, 11)]
    found = shared_entries(spark.createDataFrame(rows, "key long, node long"))
    assert sorted(map(tuple, found.collect())) == [(1, 10), (1, 11)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
