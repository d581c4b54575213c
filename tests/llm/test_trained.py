"""Trained operators on small made-up texts: accuracy, odd rows, empty tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveil.llm import recurrent
from surveil.llm.language import identify_language, keep_known_languages, train_language_model
from surveil.llm.page_text import STRETCH, _with_recurring, extract_text, page_blocks, recurring_blocks, train_labeller
from surveil.llm.quality import keep_good_texts, score_quality

SOUNDS = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["sch", "und", "ei", "ber"], "zé": ["é", "ou", "ê", "ch"]}


def text_of(rng, lang, words):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, text_of(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(sorted(SOUNDS) * 80)]
    rows += [(900, None, "xa"), (901, "", None), (902, "123 € -", "yb"), (903, text_of(rng, "yb", 300_000), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("own"))


def test_languages_of_unseen_texts(docs):
    model = train_language_model(docs.where("doc_id % 5 != 0"))
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("doc_id % 5 = 0 and doc_id < 900").collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang in truth.items()]) > 0.97
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0, False) for i in (900, 901, 902))
    assert found[903].lang_pred == "yb" and len(found) == docs.count()
    kept = keep_known_languages(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.accepted}


def test_without_labels_no_language_is_known(docs):
    model = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, model).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, docs):
    rng = random.Random(9)
    bad = [(1000 + i, " ".join(w + rng.choice(["###", "$$"]) for w in text_of(rng, "xa", 30).split()), "xa", "own") for i in range(100)]
    every = docs.union(spark.createDataFrame(bad, docs.schema))
    labels = every.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality")).where("doc_id % 5 != 0")
    rows = score_quality(every, labels).where("doc_id % 5 = 0 and (doc_id < 900 or doc_id >= 1000)").collect()
    assert np.mean([r.predicted == (r.doc_id < 1000) for r in rows]) > 0.97
    kept = keep_good_texts(every, labels)
    assert kept.columns == docs.columns and kept.where("doc_id >= 1000").count() < 5
    assert {r.score for r in score_quality(every, labels.limit(0)).collect()} == {0.5}
    assert score_quality(every.limit(0), labels).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in recurrent.make_parameters(rng, 3, 2).items()}
    x, mask = rng.normal(size=(5, 3, 3)), np.arange(5)[:, None] < np.array([5, 2, 4])
    truth = rng.integers(0, 2, mask.shape) * 1.0

    def loss():
        c = recurrent.run(x, mask, p)[0]
        return -(np.log(np.where(truth == 1, c, 1 - c)) * mask).sum() / mask.sum()

    _, grads, dx = recurrent.run(x, mask, p, truth)
    for values, grad in [*((p[k], grads[k]) for k in p), (x, dx)]:
        at = tuple(int(rng.integers(n)) for n in values.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        assert abs((up - loss()) / 2e-3 - grad[at]) < 1e-3
        values[at] += 1e-3


def page(rng, i):
    around = f"<nav><ul><li><a href=x>{text_of(rng, 'xa', 2)}</a><li><a href=y>More</a></ul></nav>"
    body = "".join(f"<p>{text_of(rng, 'xa', 15)}" for _ in range(3))
    return f"<html><head><title>t</title><script>'</p>'</script></head><body>{around}<article><h1>Story {i}</h1>{body}</article><footer>&copy; {i}</footer>"


def test_article_of_unseen_pages(spark):
    rng = random.Random(10)
    rows = [(i, page(rng, i)) for i in range(60)] + [(60, None), (61, ""), (62, "<p"), (63, "a < b &amp; c <!-- x"), (64, "<article>" + "<p>word word" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r.text for r in extract_text(pages, train_labeller(pages.where("page_id < 40"))).collect()}
    assert len(found) == len(rows) and found[60] == found[61] == found[62] == ""
    for i in range(40, 60):
        want = [b.text for b in page_blocks(rows[i][1]) if "article" in b.path]
        assert len(want) == 4 and found[i] == "\n".join(want)


def without_names(html):
    for tag in ("nav", "aside", "article"):
        html = html.replace(f"<{tag}>", "<div>").replace(f"</{tag}>", "</div>")
    return html


def test_article_without_telling_markup(spark):
    """Pages whose markup names nothing: what recurs on a site is no article."""
    rng = random.Random(12)
    notice = {site: text_of(rng, "yb", 14) for site in ("a", "b")}
    rows = []
    for i in range(80):
        site = "ab"[i % 2]
        body = "".join(f"<p>{text_of(rng, 'xa', 15)}</p>" for _ in range(3))
        rows.append((i, site, f"<nav><p><a href=x>Home</a></p></nav><aside><p>{notice[site]}</p></aside><article><h1>Story {i}</h1>{body}</article>"))
    plain = [(100 + i, site, without_names(html)) for i, site, html in rows]
    odd = [(200, None, None), (201, None, "<p>x"), (202, "a", "")]
    pages = spark.createDataFrame(rows + plain + odd, "page_id long, host string, html string").withColumn("_page", F.lit(1)).withColumn("recurring", F.lit(2))
    site = F.col("host")
    shared = recurring_blocks(pages, site)
    labeller = train_labeller(pages.where("page_id < 100"), site=site, recurring=shared)
    found = {r.page_id: r.text for r in extract_text(pages, labeller, site=site, recurring=shared).collect()}
    assert len(found) == 163 and found[200] == found[202] == ""
    want = {i: "\n".join(b.text for b in page_blocks(html) if "article" in b.path) for i, _, html in rows}
    assert all(found[i] == want[i] for i in want)
    assert np.mean([found[100 + i] == want[i] for i in want]) > 0.95
    assert recurring_blocks(pages.limit(0), site).count() == 0


def test_recurring_blocks_equal_counting(spark):
    """A block counts once for each different page of its site."""
    rows = [("a", f"<p>menu<p>own {i}<p>menu") for i in range(3)] + [("a", "<p>copied")] * 5 + [("b", "<p>menu<p>b"), (None, "<p>menu")]
    pages = spark.createDataFrame(rows, "host string, html string")
    found = recurring_blocks(pages, F.col("host")).collect()
    assert len(found) == 3 and len({tuple(r.recurring) for r in found}) == 1 and len(found[0].recurring) == 1


def test_recurring_blocks_are_never_sent_whole_to_every_task(spark):
    pages = spark.createDataFrame([(1, "a", "<p>x</p>")], "page_id long, host string, html string")
    known = spark.createDataFrame([(5, [7])], "page long, recurring array<long>")
    joined = _with_recurring(pages, "html", F.col("host"), known)
    assert [r["_recurring"] for r in joined.collect()] == [None]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_long_pages_are_learned_from(spark):
    page = "<article>" + "".join(f"<p>word {i}" for i in range(3 * STRETCH)) + "x" * 200_000
    pages = spark.createDataFrame([(1, page)], "page_id long, html string")
    text = extract_text(pages, train_labeller(pages, copies=60)).first().text
    assert text.count("\n") == 3 * STRETCH - 1


def test_blocks_of_broken_markup():
    blocks = page_blocks("<div class='Ad-Box'>a&nbsp;<b>b<br>c</div>\n<p title='>'>d &lt;e&gt;<style>p{}</style><p>f\n g</i></body>h")
    assert [(b.text, b.path) for b in blocks] == [("a b c", ("div", ".ad", ".box")), ("d <e>", ("p",)), ("f g", ("p",)), ("h", ("p",))]


@pytest.mark.parametrize("tag", ["<svg class='icon'/>", "<button>", "<select><option>", "<button-bar></button-bar>", "<iframe src='x' />", "<script src='x' />"])
def test_elements_without_an_end_hide_no_text(tag):
    texts = [b.text for b in page_blocks(f"<body><nav>{tag}</nav>{tag}<article><p>one<p>two</article><button>no<p>no</p></button><svg><text>no</text></svg><p>three")]
    assert texts == ["one", "two", "three"]
