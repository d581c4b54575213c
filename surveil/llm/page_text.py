"""Main text of web pages, with a recurrent labeller of text blocks.

A page is the sequence of its leaf blocks: stretches of text between two
block-level tags.  Each block becomes a vector: the mean embedding of the
hashed names on its tag path, that of its hashed words, and a few measures.  A
bidirectional LSTM reads the whole sequence and decides for every block
whether it belongs to the article.

No page comes with labels.  Training labels are read off markup that says what
a part of the page is.  Where none does, long blocks that do not recur on other
pages of the site count as the article.  Copies of the training pages with other
names, moved parts or no names at all teach the labeller the rest: menus,
notices and adverts recur on a site, and articles do not.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveil.llm import recurrent
from surveil.llm.staging import staged, texts
from surveil.llm.words import text_runs, word_hashes
from surveil.session import ship_package

#: Names of tags, and of classes and ids (with a dot), that hold the article.
ARTICLE = ("article", "main", ".article", ".content", ".post", ".entry", ".story", ".main", ".body")
#: Names of what surrounds it.
AROUND = ("nav", "header", "footer", "aside", "form", "dialog", ".nav", ".menu", ".navbar", ".header", ".footer", ".sidebar",
          ".ad", ".ads", ".advert", ".advertisement", ".banner", ".promo", ".sponsored", ".notice", ".cookie", ".consent",
          ".comment", ".comments", ".reply", ".replies", ".related", ".share", ".social", ".breadcrumb", ".newsletter",
          ".subscribe", ".login", ".search", ".widget", ".popup")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Elements whose text is never read, if they have an end.
_LEFT_OUT = frozenset("noscript template svg select button iframe object".split())
_RAW = frozenset("script style title textarea".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PATH_BUCKETS, WORD_BUCKETS, PATH_WIDTH, WORD_WIDTH, MEASURES = 1024, 4096, 12, 8, 5
#: Pages labelled at once, and most items of a padded batch.
PAGES, ITEMS = 500, 40_000
#: Different pages of a site that carry a block which recurs there.
RECURS = 3
#: Most blocks of a page, and characters of a block, that training reads.
STRETCH, BLOCK_CHARS = 400, 20_000


@dataclass
class Block:
    """A stretch of text, the names on its tag path, how much is linked, and
    whether other pages of the site carry it too."""

    text: str
    path: tuple[str, ...]
    linked: float
    recurs: bool = False


@dataclass
class _Parser:
    stack: list[tuple[str, tuple[str, ...], int]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    blocks: list[Block] = field(default_factory=list)

    def text(self, raw: str) -> None:
        if raw:
            self.parts.append(raw)
            self.linked += len(raw) * self.in_link

    def flush(self) -> None:
        if self.parts:
            raw = "".join(self.parts)
            if text := " ".join(html.unescape(raw).split()):
                path = tuple(name for _, names, _ in self.stack for name in names)
                self.blocks.append(Block(text, path, self.linked / len(raw)))
            self.parts, self.linked = [], 0

    def tag(self, closing: bool, name: str, attributes: str) -> None:
        if name in INLINE:
            if name == "a":
                self.in_link = not closing
            elif name == "br":
                self.text(" ")
            return
        self.flush()
        if closing:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == name:
                    if name in _LEFT_OUT:
                        del self.blocks[self.stack[i][2]:]
                    del self.stack[i:]
                    break
        elif name not in _VOID and not (name in _LEFT_OUT | _RAW and attributes.endswith("/")):
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.stack and self.stack[-1][0] == name:
                self.stack.pop()
            named = [w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower()) if w]
            self.stack.append((name, (name, *("." + w for w in named)), len(self.blocks)))


def page_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page, without scripts, styles and comments.

    References are decoded, white space is one space.  Broken markup is read
    as far as it makes sense: a button or drawing without an end hides nothing.
    """
    parser, at = _Parser(), 0
    for m in _MARKUP.finditer(page):
        parser.text(page[at: m.start()])
        at = m.end()
        name = m[3] or m[6]
        if name:
            parser.tag(bool(m[2] or m[5]), name.lower(), m[4] or m[7] or "")
        elif m[1] and m[1].lower() not in INLINE:
            parser.flush()
    parser.text(page[at:])
    parser.flush()
    return parser.blocks


def marked_label(block: Block) -> int:
    """What markup says of a block, or else its length: 1 for the article."""
    if any(name in AROUND for name in block.path):
        return 0
    if any(name in ARTICLE for name in block.path):
        return 1
    heading = any(name in HEADINGS for name in block.path)
    return int((heading or block.text.count(" ") >= 9) and block.linked < 0.3 and not block.recurs)


def _block_hash(block: Block) -> int:
    return int.from_bytes(hashlib.blake2b(block.text.encode(), digest_size=8).digest(), "little", signed=True)


def _page_key(site: Column, html_col: str) -> Column:
    return F.xxhash64(F.coalesce(site.cast("string"), F.lit("")), F.col(html_col).cast("string"))


def recurring_blocks(pages: DataFrame, site: Column, html_col: str = "html") -> DataFrame:
    """``(page, recurring)``: hashes of the blocks that at least ``RECURS``
    different pages of the same site carry, for each page that has any.

    ``page`` is a hash of site and content, so copies of a page count once.
    Pages without a site count as one site.
    """
    @F.arrow_udf("array<long>")
    def hashes(column: pa.Array) -> pa.Array:
        return pa.array([sorted({_block_hash(b) for b in page_blocks(p or "")}) for p in column.to_pylist()], pa.list_(pa.int64()))

    ship_package(pages.sparkSession)
    rows = texts(pages, html_col).select(F.xxhash64(site.cast("string")).alias("site"), _page_key(site, html_col).alias("page"),
                                         hashes(F.col(html_col)).alias("blocks"))
    rows = staged(rows.dropDuplicates(["page"]), "page_blocks").select("site", "page", F.explode("blocks").alias("block"))
    common = rows.groupBy("site", "block").count().where(F.col("count") >= RECURS).drop("count")
    return staged(rows.join(common, ["site", "block"]).groupBy("page").agg(F.collect_list("block").alias("recurring")), "recurring_blocks")


def _with_recurring(pages: DataFrame, html_col: str, site: Column | None, recurring: DataFrame | None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """The content of ``pages``, the columns to ``keep``, and the hashes of
    each page's recurring blocks in ``_recurring``."""
    columns = list(dict.fromkeys([*keep, html_col]))
    if site is None or recurring is None:
        return pages.select(*columns, F.array().cast("array<long>").alias("_recurring"))
    # The table grows with the pages, so it is never sent whole to every task.
    known = recurring.select(F.col("page").alias("_page"), F.col("recurring").alias("_recurring")).hint("merge")
    return pages.select(*columns, _page_key(site, html_col).alias("_key")).join(known, F.col("_key") == F.col("_page"), "left").drop("_key", "_page")


def _read(page: str | None, recurring: list[int] | None) -> list[Block]:
    blocks = page_blocks(page or "")
    if recurring:
        known = set(recurring)
        for b in blocks:
            b.recurs = _block_hash(b) in known
    return blocks


def _bag(table: np.ndarray, bucket: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean embedding of each row's buckets, and each bucket's share of it."""
    share = (1 / np.maximum(np.bincount(row, minlength=n), 1))[row].astype(np.float32)
    out = np.zeros((n, table.shape[1]), dtype=np.float32)
    for k in range(table.shape[1]):
        out[:, k] = np.bincount(row, weights=table[bucket, k] * share, minlength=n)
    return out, share


class BlockLabeller:
    """The trained labeller; ``parameters`` are all its arrays."""

    def __init__(self, rng: np.random.Generator, hidden: int) -> None:
        self.parameters = recurrent.make_parameters(rng, PATH_WIDTH + WORD_WIDTH + MEASURES, hidden)
        self.parameters["paths"] = rng.normal(0, 0.5, (PATH_BUCKETS, PATH_WIDTH)).astype(np.float32)
        self.parameters["words"] = rng.normal(0, 0.1, (WORD_BUCKETS, WORD_WIDTH)).astype(np.float32)

    def vectors(self, blocks: list[Block]) -> tuple[np.ndarray, list]:
        known: dict[tuple[str, ...], list[int]] = {}
        paths = []
        for b in blocks:
            if b.path not in known:
                known[b.path] = sorted({zlib.crc32(name.encode()) % PATH_BUCKETS for name in b.path})
            paths.append(known[b.path])
        path_row = np.repeat(np.arange(len(blocks)), [len(p) for p in paths])
        path = np.array([i for p in paths for i in p], dtype=np.int64)
        column, rows, words = pa.array([b.text for b in blocks], pa.large_string()), [], []
        for first, data, offsets in text_runs(column):
            starts, h = word_hashes(data, offsets)
            rows.append(first + np.searchsorted(offsets, starts, side="right") - 1)
            words.append((h % np.uint64(WORD_BUCKETS)).astype(np.int64))
        word_row, word = np.concatenate(rows), np.concatenate(words)
        a, share_a = _bag(self.parameters["paths"], path, path_row, len(blocks))
        b, share_b = _bag(self.parameters["words"], word, word_row, len(blocks))
        size = np.array([len(x.text) for x in blocks])
        measures = np.stack([np.log1p(size) / 4 - 1, [x.linked for x in blocks], [x.text[-1] in ".!?:\"" for x in blocks],
                             np.bincount(word_row, minlength=len(blocks)) > 9, [x.recurs for x in blocks]], axis=1).astype(np.float32)
        return np.concatenate((a, b, measures), axis=1), [("paths", path, path_row, share_a, 0), ("words", word, word_row, share_b, PATH_WIDTH)]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Chance that each block of each page belongs to the article."""
        out = [np.zeros(len(p)) for p in pages]
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest, own = len(pages[order[-1]]), [order.pop()]
            while order and (len(own) + 1) * longest <= ITEMS:
                own.append(order.pop())
            x, mask, _ = self.padded([pages[i] for i in own])
            chance, _, _ = recurrent.run(x, mask, self.parameters)
            for k, i in enumerate(own):
                out[i] = chance[: len(pages[i]), k]
        return out

    def padded(self, pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, list]:
        """Vectors of all blocks as (step, page, value), and where they are."""
        sizes = np.array([len(p) for p in pages])
        mask = np.arange(sizes.max())[:, None] < sizes
        vectors, sources = self.vectors([b for p in pages for b in p])
        x = np.zeros((*mask.shape, vectors.shape[1]), dtype=np.float32)
        x.transpose(1, 0, 2)[mask.T] = vectors
        return x, mask, sources


def _varied(blocks: list[Block], labels: list[int], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The page as another site might build it."""
    kind = rng.random()
    if rng.random() < 0.1:  # a page that its site carries in several versions
        blocks = [replace(b, recurs=True) for b in blocks]
    elif rng.random() < 0.2:  # a page that is alone on its site
        blocks = [replace(b, recurs=False) for b in blocks]
    if kind < 0.35:  # markup that says nothing
        return [replace(b, path=tuple("div" if n in ARTICLE or n in AROUND else n for n in b.path if n[0] != ".")) for b in blocks], labels
    names: dict[str, str] = {}

    def renamed(path: tuple[str, ...]) -> tuple[str, ...]:
        for n in path:
            if n not in names:
                names[n] = str(rng.choice(ARTICLE if n in ARTICLE else AROUND)) if n in ARTICLE or n in AROUND else n
        return tuple(names[n] for n in path)

    out = [(replace(b, path=renamed(b.path)), y) for b, y in zip(blocks, labels, strict=True)]
    inside = [i for i, (_, y) in enumerate(out) if y]
    if kind > 0.6 and inside:  # readers' comments, forms and adverts stand inside the article, and read like it
        at, source = int(rng.choice(inside)), out[int(rng.choice(inside))][0]
        path = (*out[at][0].path, "div", str(rng.choice(AROUND)))
        out[at + 1: at + 1] = [(replace(source, path=path), 0)] * int(rng.integers(1, 4))
    return [b for b, _ in out], [y for _, y in out]


def _stretches(pages: DataFrame, html_col: str, sample: int, site: Column | None, recurring: DataFrame | None) -> list[list[Block]]:
    """Blocks of ``sample`` different pages, from anywhere in a long page."""
    @F.arrow_udf("array<struct<text string, path array<string>, linked double, recurs boolean>>")
    def stretch(column: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for page, own in zip(column.to_pylist(), known.to_pylist(), strict=True):
            blocks = _read(page, own)
            first = zlib.crc32(page.encode()) % max(1, len(blocks) - STRETCH + 1)
            out.append([{"text": b.text[:BLOCK_CHARS], "path": b.path, "linked": b.linked, "recurs": b.recurs}
                        for b in blocks[first: first + STRETCH]])
        return pa.array(out, pa.list_(pa.struct([("text", pa.string()), ("path", pa.list_(pa.string())), ("linked", pa.float64()), ("recurs", pa.bool_())])))

    ship_package(pages.sparkSession)
    some = texts(pages, html_col).where(F.length(html_col) > 0)
    order = F.xxhash64(html_col)
    # About twice the sample passes the hash, so no more than that leaves the tasks.
    share = min(1.0, 2 * sample / max(1, some.agg(F.approx_count_distinct(order)).first()[0]))
    chosen = _with_recurring(some.where(F.pmod(order, F.lit(1 << 30)) < int(share * (1 << 30))), html_col, site, recurring)
    chosen = chosen.select(order.alias("order"), stretch(F.col(html_col), F.col("_recurring")).alias("blocks")).dropDuplicates(["order"])
    rows = chosen.orderBy("order").limit(sample).collect()
    return [[Block(b["text"], tuple(b["path"]), b["linked"], b["recurs"]) for b in r["blocks"]] for r in rows if r["blocks"]]


def train_labeller(pages: DataFrame, html_col: str = "html", sample: int = 240, copies: int = 5, hidden: int = 12,
                   seed: int = 11, site: Column | None = None, recurring: DataFrame | None = None) -> BlockLabeller:
    """Train on ``sample`` different pages, chosen by a hash of their content,
    and on ``copies`` variations of each.

    Only these reach the driver: of each page up to ``STRETCH`` blocks in a
    row, from anywhere in it, and up to ``BLOCK_CHARS`` characters of a block.
    ``recurring`` comes from ``recurring_blocks`` with the same ``site``.
    """
    rng = np.random.default_rng(seed)
    labeller = BlockLabeller(rng, hidden)
    known = [(b, [marked_label(x) for x in b]) for b in _stretches(pages, html_col, sample, site, recurring)]
    made = known + [_varied(b, y, rng) for b, y in known for _ in range(copies)]
    adam = recurrent.Adam(labeller.parameters, 0.01)
    for _ in range(4 if made else 0):
        order = rng.permutation(len(made))
        order = order[np.argsort([len(made[i][0]) + rng.integers(12) for i in order], kind="stable")]
        batches = [order[i: i + 32] for i in range(0, len(order), 32)]
        for k in rng.permutation(len(batches)):
            own = [made[i] for i in batches[k]]
            x, mask, sources = labeller.padded([b for b, _ in own])
            truth = np.zeros(mask.shape, dtype=np.float32)
            truth.T[mask.T] = [y for _, ys in own for y in ys]
            _, grads, dx = recurrent.run(x, mask, labeller.parameters, truth)
            flat = dx.transpose(1, 0, 2)[mask.T]
            for name, bucket, row, share, start in sources:
                table = labeller.parameters[name]
                grads[name] = np.stack([np.bincount(bucket, weights=flat[row, start + c] * share, minlength=len(table))
                                        for c in range(table.shape[1])], axis=1).astype(np.float32)
            adam.step(labeller.parameters, grads)
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", html_col: str = "html",
                 keep: Sequence[str] = (), site: Column | None = None, recurring: DataFrame | None = None) -> DataFrame:
    """``(id, text)`` and the columns to ``keep``: the article of every whole
    page, its blocks in order and one to a line; empty if there is none or the
    page is null.  ``recurring`` comes from ``recurring_blocks`` with the same
    ``site``; without it no block counts as recurring."""
    def each(column: pa.Array, known: pa.Array) -> Iterator[str]:
        for at in range(0, len(column), PAGES):
            rows = zip(column.slice(at, PAGES).to_pylist(), known.slice(at, PAGES).to_pylist(), strict=True)
            read = [_read(page, own) for page, own in rows]
            for blocks, chance in zip(read, labeller.label(read), strict=True):
                yield "\n".join(b.text for b, c in zip(blocks, chance, strict=True) if c >= 0.5)

    @F.arrow_udf("string")
    def extracted(column: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(each(column, known), pa.string())

    ship_package(pages.sparkSession)
    rows = _with_recurring(pages, html_col, site, recurring, [id_col, *keep])
    return rows.select(id_col, *keep, extracted(F.col(html_col).cast("string"), F.col("_recurring")).alias("text"))
