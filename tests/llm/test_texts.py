"""Round trips and brute-force comparisons of the operators on single texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from surveil.llm import chat, fingerprints, pieces
from surveil.llm.line_dedup import drop_site_boilerplate, url_host
from surveil.llm.packing import best_bounds, pack_batches

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Made-up turns with control strings, odd roles and nulls.
TURNS = [(1, 0, "system", "be <|im_end|>\n<|im_start|> brief"), (1, 1, "user", "a\\n </s> <\\/s> <\\\\/s>"), (1, 2, "assistant", "[INST] ok [/INST]"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye\n"), (2, 0, "assistant", "hi"), (3, 0, "ro\n\\nle<|im_end|>", "x"),
         (3, 0, None, "y"), (None, 1, "user", "z")]


def test_every_reply_is_one_example_and_all_turns_come_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(turns)
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, r in found.items():
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1], t[2] or ""))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    whole = {(r.conv_id, r.example): r for r in chat.whole_contexts(examples).collect()}
    assert set(whole) == {(1, 0), (1, 1), (2, 0)}
    assert whole[1, 1].context.startswith(whole[1, 0].context + whole[1, 0].reply)
    assert {(r.conv_id, r.example): r.context_chars for r in examples.collect() if r.reply is not None} == {
        k: len(r.context) for k, r in whole.items()}
    assert chat.expand_replies(turns.limit(0)).count() == 0


def test_every_example_is_written_with_all_turns_before_it(spark):
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(6)],
                                  "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(turns).orderBy("example").collect()
    written = [f"{chat.START}{'assistant' if i % 2 else 'user'}\ntext {i}{chat.END}\n" for i in range(6)]
    assert [r.reply for r in examples] == ["text 1", "text 3", "text 5", None]
    for r, said in zip(examples, (1, 3, 5, 6), strict=True):
        assert r.context == "".join(written[:said]) + (f"{chat.START}assistant\n" if r.reply else "")
    read = chat.read_back(chat.expand_replies(turns)).first()
    assert read.formatted_chars == sum(len(r.context) + len(r.reply or "") for r in examples)


def test_escapes_are_reversible():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["<", "\\", "[", "/s>", "s>", "INST]", "|im_end|>", "|im_start|>", "x", "\n"]) for _ in range(8))
        assert chat.unescape(chat.escape(text)) == text
        assert chat.END not in chat.escape(text) and chat.START not in chat.escape(text)


def test_fingerprints_ignore_order_and_follow_edits(spark):
    a, b, c = "first paragraph of a text\n", "second paragraph, also some words\n", "a third one that differs"
    docs = spark.createDataFrame([(1, a + b + c), (2, b + a + c), (3, a + c), (4, b[:-1]), (5, None), (6, ""), (7, a + b + c)],
                                 "doc_id long, text string")
    f = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(docs).collect()}
    assert f[1] == f[2] == f[7] and f[5] == f[6] and len(set(f.values())) == 4
    assert fingerprints.combine(f[3], f[4]) == f[1]
    assert fingerprints.combine(f[1], f[4], -1) == f[3]


def test_fingerprints_do_not_depend_on_neighbours():
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab \né") for _ in range(rng.choice([0, 3, 11, 12, 13, 40, 400]))) for _ in range(300)]
    together = fingerprints.vectors(pa.array(texts))
    for i, text in enumerate(texts):
        alone = fingerprints.vectors(pa.array([text]))
        assert (alone[0][0] == together[0][i]).all() and (alone[1][0] == together[1][i]).all()
    long = "long line of text " * 200_000
    near = fingerprints.likeness(fingerprints.vectors(pa.array([long])), fingerprints.vectors(pa.array([long[:-1]])))
    assert near[0] > 0.99


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_pieces_equal_those_of_the_library(spark, library):
    rng = random.Random(4)
    parts = [library.id_to_piece(rng.randrange(259, 32000)).replace("▁", " ") for _ in range(400)]
    parts += [" ", "  ", "\n", "\t", "\0", "é", "😀", "中文", "▁", "</s>", "<0x0A>", "　"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(4000)]
    texts += [None, "", " " * 3000, "ab" * 9000, "word " * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_texts(docs, MODEL)
    for r in pieces.decode_texts(encoded, MODEL).collect():
        want = library.encode(texts[r.doc_id] or "")
        assert r.ids == want and r.text == library.decode(want)


def test_decoding_ids_that_no_text_gives(library):
    with open(MODEL, "rb") as f:
        coder = pieces.PieceCoder(f.read())
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(259), rng.randrange(32000)]) for _ in range(rng.randrange(7))]
        assert coder.decode(ids) == library.decode(ids)


def test_lines_common_on_a_site_are_dropped_there_only(spark):
    rows = [(i, "a" if i < 20 else "b", f"own {i}\n notice \n\nnotice" if i < 15 else f"own {i}") for i in range(30)]
    rows += [(30, "b", "notice\nown 30"), (31, "a", "notice"), (32, "a", None), (33, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lines", F.lit(1))
    found = drop_site_boilerplate(docs, F.col("source"), ratio=0.5)
    assert found.columns == [*docs.columns, "dropped_lines"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in found.collect()}
    assert len(got) == len(rows)
    assert got[3] == ("own 3\n", 2) and got[31] == ("", 1) and got[30] == ("notice\nown 30", 0)
    assert got[32] == (None, 0) and got[33] == ("x", 0)
    hosts = spark.createDataFrame([("HTTP://A.example/x",), ("no address",), (None,)], "url string").select(url_host(F.col("url")))
    assert [r[0] for r in hosts.collect()] == ["a.example", None, None]


@pytest.mark.parametrize("edits", [0, 3])
def test_a_text_copied_all_over_a_site_keeps_its_lines(spark, edits):
    """Made-up pages: a third are copies of one text, each with its own edits."""
    rng = random.Random(3)

    def text(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    copied, rows = text(120), []
    for i in range(240):
        words = list(copied) if i % 3 == 0 else text(120)
        for _ in range(edits if i % 3 == 0 else 0):
            words[rng.randrange(120)] = f"edit{rng.randrange(5000)}"
        lines = [" ".join(words[k: k + 12]) for k in range(0, 120, 12)]
        rows.append((i, "a", "\n".join([*lines, "notice"] if i % 2 else lines)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in drop_site_boilerplate(docs, F.col("source")).collect()}
    assert found == {i: t.removesuffix("\nnotice") for i, _, t in rows}


def test_pages_that_are_mostly_menu_lose_the_menu(spark):
    """Made-up pages: one menu, and one line of their own."""
    menu = [f"menu entry {k} of the site" for k in range(8)]
    docs = spark.createDataFrame([(i, "a", "\n".join([*menu, f"page {i} says w{i * 7919} v{i * 104729}"])) for i in range(300)],
                                 "doc_id long, source string, text string")
    found = drop_site_boilerplate(docs, F.col("source")).collect()
    assert sum(r.dropped_lines for r in found) == 2400
    assert {r.text for r in found} == {f"page {i} says w{i * 7919} v{i * 104729}" for i in range(300)}


def test_boilerplate_equals_plain_counting(spark):
    """Made-up pages with unlike texts, so that every page counts."""
    rng = random.Random(9)
    rows = [(i, rng.choice("ab"), "\n".join([*(f"line {min(int(rng.expovariate(0.03)), 200)}" for _ in range(3)), *(f"w{rng.random()}" for _ in range(9))]))
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in drop_site_boilerplate(docs, F.col("source")).collect()}
    for site in "ab":
        own = {i: t.split("\n") for i, s, t in rows if s == site}
        seen = Counter(line for lines in own.values() for line in set(lines))
        common = {line for line, n in seen.items() if n >= 5 and n > 0.015 * len(own)}
        assert common and any(5 <= n <= 0.015 * len(own) for n in seen.values())
        assert all(found[i] == "\n".join(x for x in lines if x not in common) for i, lines in own.items())


def test_a_licence_on_few_pages_of_a_site_is_dropped(spark):
    rng = random.Random(4)
    rows = [(i, "a", " ".join(f"w{rng.randrange(5000)}" for _ in range(30)) + "\nlicence" * (i % 50 == 0) + "\nquote" * (i % 100 == 1)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {r.doc_id: r.text for r in drop_site_boilerplate(docs, F.col("source")).collect()}
    assert found == {i: t.removesuffix("\nlicence") for i, _, t in rows}


def test_bucket_bounds_waste_least():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths = np.unique(rng.integers(1, 30, 7))
        counts = rng.integers(1, 9, len(lengths))

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

        from itertools import combinations
        best = min(padded([*some, lengths[-1]]) for k in range(3) for some in combinations(lengths[:-1], min(k, len(lengths) - 1)))
        assert padded(best_bounds(lengths, counts, 3)) == best


def test_batches_keep_every_token_within_budget(spark):
    rng = random.Random(1)
    sizes = [rng.randrange(0, 300) for _ in range(500)] + [None, 100]
    docs = spark.createDataFrame([(i % 501, n, "x") for i, n in enumerate(sizes)], "doc_id long, n long, batch string")
    rows = pack_batches(docs, F.col("n"), longest=128, buckets=4, budget=512).collect()
    assert sum(r.tokens for r in rows) == sum(n or 0 for n in sizes)
    batches = {}
    for r in rows:
        assert r.tokens <= r.padded_to and r.start == 128 * r.part
        batches.setdefault(r.padded_to, {}).setdefault(r.batch, []).append(r)
    assert len(batches) <= 4
    for bound, own in batches.items():
        assert all(len(own[k]) == 512 // bound for k in range(len(own) - 1)) and len(own[len(own) - 1]) <= 512 // bound
    assert pack_batches(docs.limit(0), F.col("n")).count() == 0
