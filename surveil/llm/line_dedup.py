"""Boilerplate lines, found by how common they are on their own site.

A line that stands on many different pages of a site (a notice, a menu, a
licence) is furniture of the site, even if other sites never show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import staged, texts

_BLANK = " \t\x0b\x0c\r"
#: Hashes in the sketch of a text, how many of them look for near copies, and
#: the share of word triples that makes two texts near copies.
SKETCH, PROBES, NEAR = 64, 8, 0.6
#: Copies that one row of their first page's text is compared with.
COPIES = 256


def url_host(url: Column) -> Column:
    """Host of a web address in lower case; null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_BLANK)))


def _least_hashes(words: Column) -> Column:
    """The least hashes of a text's word triples, in order."""
    triples = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(F.sort_array(F.array_distinct(triples)), 1, SKETCH)


def _common_share(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the texts of two sketches."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, F.greatest(F.size(a), F.size(b)))
    return F.size(F.array_intersect(F.array_intersect(least, a), b)) / F.size(least)


def _same_content(a: Column, b: Column) -> Column:
    """Whether the lines that two texts do not share also have most words in
    common, or one text has no such lines."""
    def lines(text: Column) -> Column:
        return F.array_remove(F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANK))), "")

    def words(own: Column) -> Column:
        return F.array_distinct(F.split(F.array_join(own, " "), r"\s+"))

    rest_a, rest_b = F.array_except(lines(a), lines(b)), F.array_except(lines(b), lines(a))
    common = F.size(F.array_intersect(words(rest_a), words(rest_b)))
    return (F.size(rest_a) == 0) | (F.size(rest_b) == 0) | (2 * common >= F.size(F.array_union(words(rest_a), words(rest_b))))


def _true_copies(near: DataFrame, pages: DataFrame) -> DataFrame:
    """Those ``(of, copy, first)`` whose texts differ in edits only.

    Pages that share a long menu are near copies too, but what they do not
    share has nothing in common.  ``pages`` holds ``(site, page, text)``.  The
    text of a page with many copies is dealt out in several rows.
    """
    groups = near.groupBy("of", "first").agg(F.floor(F.count(F.lit(1)) / COPIES).alias("last"))
    near = near.join(groups.select(F.col("of").alias("o"), F.col("first").alias("f"), "last"), F.col("of").eqNullSafe(F.col("o")) & (F.col("first") == F.col("f")))
    near = near.select("of", "copy", "first", F.pmod("copy", F.col("last") + 1).alias("part"))
    wanted = near.select("of", F.explode(F.array("copy", "first")).alias("wanted")).distinct()
    found = pages.join(wanted, F.col("site").eqNullSafe(F.col("of")) & (F.col("page") == F.col("wanted")), "left_semi")
    found = staged(found.groupBy("site", "page").agg(F.any_value("text").alias("text")), "near_copies")
    heads = found.join(groups, F.col("site").eqNullSafe(F.col("of")) & (F.col("page") == F.col("first"))).select(
        F.col("site").alias("o"), F.col("page").alias("f"), F.col("text").alias("a"), F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("p"))
    both = near.join(heads, F.col("of").eqNullSafe(F.col("o")) & (F.col("first") == F.col("f")) & (F.col("part") == F.col("p"))).select("of", "copy", "a")
    both = both.join(found, F.col("of").eqNullSafe(F.col("site")) & (F.col("copy") == F.col("page")))
    return both.where(_same_content(F.col("a"), F.col("text"))).select("of", "copy").distinct()


def different_pages(docs: DataFrame, site: Column, text_col: str = "text") -> DataFrame:
    """``(site, page, lines)``: the keys of the lines of each site's pages, with
    one page for each text and for each group of near copies.

    A page is left out if it shares more than ``NEAR`` of its word triples with
    the first page of its site that has one of its ``PROBES`` least hashes, and
    the lines that differ are edits of each other.  The first page of a group
    therefore always counts.
    """
    lines = F.array_distinct(F.transform(F.split(text_col, "\n"), lambda x: F.when(F.btrim(x, F.lit(_BLANK)) != "", _line_key(x))))
    pages = texts(docs, text_col).select(site.alias("site"), F.xxhash64(text_col).alias("page"), F.array_compact(F.coalesce(lines, F.array())).alias("lines"),
                                         F.split(F.coalesce(text_col, F.lit("")), r"\s+").alias("words"))
    pages = pages.select("site", "page", "lines", _least_hashes(F.col("words")).alias("least"))
    # The upper half of a hash keeps its order and is enough to compare two texts.
    halves = F.transform("least", lambda x: F.shiftright(x, 32).cast("int"))
    pages = pages.select("site", "page", "lines", F.slice("least", 1, PROBES).alias("probes"), halves.alias("sketch"))
    pages = staged(pages.groupBy("site", "page").agg(*(F.any_value(c).alias(c) for c in ("lines", "probes", "sketch"))), "site_texts")

    probes = pages.select("site", "page", F.explode("probes").alias("probe"))
    first = probes.groupBy("site", "probe").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = first.select(F.col("site").alias("of"), F.col("probe").alias("at"), "first")
    met = probes.join(first, F.col("site").eqNullSafe(F.col("of")) & (F.col("probe") == F.col("at"))).where("page > first")
    met = met.select("of", F.col("page").alias("copy"), "first").distinct()
    for page, sketch in (("first", "a"), ("copy", "b")):
        own = pages.select("site", "page", F.col("sketch").alias(sketch))
        met = met.join(own, F.col("of").eqNullSafe(F.col("site")) & (F.col(page) == F.col("page"))).drop("site", "page")
    near = staged(met.where(_common_share(F.col("a"), F.col("b")) > NEAR).select("of", "copy", "first"), "near_pages")
    copies = _true_copies(near, texts(docs, text_col).select(site.alias("site"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text")))
    return pages.join(copies, F.col("site").eqNullSafe(F.col("of")) & (F.col("page") == F.col("copy")), "left_anti").select("site", "page", "lines")


def boilerplate_lines(docs: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.015,
                      least_pages: int = 5) -> DataFrame:
    """``(site, lines)``: per site, the keys of lines that more than ``ratio``
    of its different pages carry, and ``least_pages`` at least.  The ratio
    decides on sites of more than ``least_pages`` / ``ratio`` pages (333).

    A page counts once for a line, however often it repeats it, and copies and
    near copies count as one page: a text is not furniture for being copied.
    A site has at most (lines a page) / ``ratio`` such lines, so its array
    stays short.
    """
    pages = different_pages(docs, site, text_col)
    # The null key counts the pages themselves, so one pass gives both numbers.
    seen = pages.select("site", F.explode(F.array_union("lines", F.array(F.lit(None).cast("long")))).alias("line"))
    counts = staged(seen.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(
        (F.col("pages") >= least_pages) | F.col("line").isNull()), "site_lines")
    totals = counts.where("line is null").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    common = counts.where("line is not null").join(totals, F.col("site").eqNullSafe(F.col("of")))
    return common.where(F.col("pages") > ratio * F.col("total")).groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_site_boilerplate(docs: DataFrame, site: Column, text_col: str = "text", ratio: float = 0.015,
                          least_pages: int = 5) -> DataFrame:
    """The documents without the boilerplate lines of their site.

    Adds ``dropped_lines``.  Rows, their other columns and the order of the
    remaining lines stay.  Blank lines stay.  A text of which nothing is left
    becomes empty, and a null text stays null.  Documents with a null site
    count as one site.
    """
    found = staged(boilerplate_lines(docs, site, text_col, ratio, least_pages), "boilerplate")
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    joined = texts(docs, text_col).withColumn("_own_site", site).join(found, F.col("_own_site").eqNullSafe(F.col("_site")), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_lines", _line_key(x)) | (F.btrim(x, F.lit(_BLANK)) == ""))
    changed = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    return changed.withColumns({
        "dropped_lines": F.when(F.col("_kept").isNotNull(), F.size(lines) - F.size("_kept")).otherwise(0),
        text_col: F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(text_col)),
    }).drop("_own_site", "_site", "_lines", "_kept")
