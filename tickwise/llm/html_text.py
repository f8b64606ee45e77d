"""Main text of web pages, by a style tree of each site.

Pages of one host share templates.  Merging their element trees shows, for every branch, how many
page layouts it has and how often its texts come back on other pages.  Menus, adverts and footers
look alike and repeat; articles differ.  The importance of a branch is the entropy of its layouts and
texts over the host's pages; branches of low importance are taken out of each page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import map_batches, read
from tickwise.session import cut_lineage

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<(script|style|template|textarea|noscript|title|svg|iframe|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
                    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S | re.I)
"""A comment, an element whose content is no text, or a tag; quotes count only around an attribute's value."""
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_LEAF = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr tbody thead tfoot caption figcaption address ul ol dl table "
                  "hr summary".split())
"""Elements that break blocks of text but are no branch of their own."""
_SIDE_ELEMENTS = frozenset("nav footer aside form menu dialog button head".split())
_SIDE_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav "
                        "navbar navigation newsletter notice popup promo related share sharing sidebar signup social sponsored subscribe".split())
"""Elements and class names that page authors use for what surrounds an article."""
_SIDE_DEPTH = 8
"""Named elements of a branch that are looked at, from the outermost; more are nested only where end tags are missing."""
BROADCAST_COPIES = 1_000_000
"""Digests of repeated pages up to this many (about 30 MB) are broadcast; more are joined by a shuffle."""
LEAST_BESIDE = 0.1
"""An element holds the article if the important text beside it is less than this share of that within it."""
BROADCAST_HOSTS = 200_000
"""Template tables of up to this many hosts (about 100 MB) are broadcast; more are joined by a shuffle."""


def blocks(page: str | None) -> list[tuple[str, str]]:
    """``(branch, text)`` of each block of text, in page order.

    A branch names the sectioning elements around the block, with their classes.  Unclosed elements,
    stray end tags and a page that breaks off are read as browsers read them, more or less.
    """
    found, text, stack, at = [], [], [], 0
    branch = ""

    def close_block() -> None:
        if text:
            if line := " ".join(html.unescape("".join(text)).split()):
                found.append((branch, line))
            text.clear()

    page = page or ""
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        name = (m.group(3) or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        close_block()
        if name in _LEAF or name in _VOID:
            continue
        if m.group(2):
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif not m.group(4).endswith("/"):
            names = sorted({re.sub("[0-9]+", "", w) for g in _NAMES.findall(m.group(4)) for w in "".join(g).lower().split()})
            stack.append((name, ".".join([name, *names])))
        branch = ">".join(s for _, s in stack)
    if at < len(page):
        text.append(page[at:])
    close_block()
    return found


@lru_cache(4096)
def side_elements(branch: str) -> tuple[str, ...]:
    """The branch's elements, outermost first, whose tag or a word of whose class names says that they aren't the article.

    Each is given as the branch that ends with it.  ``html`` and ``body`` hold the article whatever their classes say.
    """
    parts, named = branch.split(">"), []
    for i, part in enumerate(parts):
        name, _, classes = part.partition(".")
        heads_page = name == "header" and not any(re.match("(article|main)\\b", p) for p in parts[:i])
        if heads_page or name in _SIDE_ELEMENTS or name not in ("html", "body") and not _SIDE_NAMES.isdisjoint(re.split("[^a-z]+", classes)):
            named.append(">".join(parts[:i + 1]))
            if len(named) == _SIDE_DEPTH:
                break
    return tuple(named)


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _with_shares(pages: DataFrame) -> DataFrame:
    """``host, html, share`` of every page; the shares of a host's equal pages add up to 1."""
    hosted = pages.select(_host("url").alias("host"), "html").withColumn("digest", F.xxhash64("host", "html"))
    copies = cut_lineage(hosted.groupBy("digest").agg((1 / F.count("*")).alias("share")).where("share < 1"))
    if copies.count() <= BROADCAST_COPIES:
        copies = F.broadcast(copies)
    return hosted.join(copies, "digest", "left").select("host", "html", F.coalesce("share", F.lit(1.0)).alias("share"))


def _entropy(features: DataFrame) -> DataFrame:
    """Per host and branch: its pages, how evenly its features differ, from 0 (all alike) to 1, and the named elements near it."""
    keys, kind = ["host", "branch"], F.col("kind")
    per = features.groupBy(*keys, "kind", "feature").agg(F.sum("n").alias("n"))
    sums = per.groupBy(*keys).agg(
        F.sum(F.when(kind == "layout", F.col("n"))).alias("own_pages"),
        *(F.sum(F.when(kind == c, F.col("n"))).alias(f"{c}_n") for c in ("layout", "text")),
        *(F.sum(F.when(kind == c, F.col("n") * F.log("n"))).alias(f"{c}_log") for c in ("layout", "text")),
        F.collect_list(F.when(kind.isin("inside", "outside"), F.struct(
            F.col("feature").alias("element"), (kind == "inside").alias("inside"), F.col("n").alias("chars")))).alias("near"))
    varied = [1 - F.coalesce(F.col(f"{c}_log") / F.col(f"{c}_n"), F.lit(0)) / F.log(F.greatest("own_pages", F.lit(2))) for c in ("layout", "text")]
    return sums.select(*keys, "own_pages", F.greatest(F.lit(0), 0.3 * varied[0] + 0.7 * varied[1]).alias("own"), "near")


def branch_importance(pages: DataFrame, least: float = 0.4) -> DataFrame:
    """``host, branch, importance`` over all pages (``url, html``).

    Copies of a page count as one page, as they are no sign of a template.
    A host with few pages says little, so its figure is blended with that of equal branches on all
    hosts.  A branch in an element that its own names call a menu, an advert or the like counts a quarter.
    Such a name means nothing on an element that holds the article itself, as a form around the whole
    page or a wrapper of class ``no-sidebar`` does: one beside which its pages have hardly any text of
    an importance of at least ``least``.
    """
    def read_features(b):
        count: Counter = Counter()
        for host, page, share in zip(b["host"], b["html"], b["share"]):
            layouts: dict[str, list[int]] = {}
            chars: Counter = Counter()
            for branch, text in blocks(page):
                layouts.setdefault(branch, []).append(len(text).bit_length())
                chars[branch] += len(text)
                count[host, branch, "text", _digest(text)] += share
            beside: dict[tuple[str, ...], list[str]] = {}
            for branch, layout in layouts.items():
                count[host, branch, "layout", _digest(str(layout))] += share
                beside.setdefault(side_elements(branch), []).append(branch)
            for around in {named[:i] for named in beside for i in range(1, len(named) + 1)}:
                element = _digest(around[-1])
                for i in range(len(around)):
                    for branch in beside.get(around[:i], ()):
                        count[host, branch, "outside", element] += share * chars[branch]
            for named, branches in beside.items():
                for element in map(_digest, named):
                    for branch in branches:
                        count[host, branch, "inside", element] += share * chars[branch]
        keys = list(zip(*count)) if count else [[], [], [], []]
        return {"host": keys[0], "branch": keys[1], "kind": keys[2], "feature": keys[3], "n": list(count.values())}

    rows = map_batches(_with_shares(pages), read_features,
                       "host string, branch string, kind string, feature bigint, n double")
    by_host = _entropy(rows)
    everywhere = by_host.groupBy("branch").agg((F.sum(F.col("own") * F.col("own_pages")) / F.sum("own_pages")).alias("common"))
    weight = F.col("own_pages") / (F.col("own_pages") + 10)
    blended = weight * F.col("own") + (1 - weight) * F.col("common")
    scored = cut_lineage(by_host.join(everywhere, "branch").select("host", "branch", blended.alias("importance"), "near"))

    near = scored.select("host", "branch", "importance", F.inline("near"))
    content = [F.sum(F.when((F.col("importance") >= least) & (F.col("inside") == flag), F.col("chars")).otherwise(0)) for flag in (True, False)]
    sides = near.groupBy("host", "element").agg(content[0].alias("within"), content[1].alias("beside")).where(
        F.col("beside") >= LEAST_BESIDE * F.col("within")).select("host", "element")
    named = near.where("inside").join(sides, ["host", "element"]).select("host", "branch", F.lit(0.25).alias("factor")).distinct()
    return scored.join(named, ["host", "branch"], "left").select(
        "host", "branch", (F.col("importance") * F.coalesce("factor", F.lit(1.0))).alias("importance"))


def main_text(pages: DataFrame, least: float = 0.4) -> DataFrame:
    """``page_id, url, text`` per page: the blocks of branches with an importance of at least ``least``.

    White space within a block becomes one space; blocks are joined by line feeds.  A page without
    html, or without such a block, has an empty text.  Repeated pages stay.
    """
    low = branch_importance(pages, least).where(F.col("importance") < least).groupBy("host").agg(F.collect_set("branch").alias("dropped"))
    low = cut_lineage(low)
    if low.count() <= BROADCAST_HOSTS:
        low = F.broadcast(low)

    def extract(b):
        texts = []
        for page, dropped in zip(b["html"], b["dropped"]):
            dropped = frozenset(dropped or ())
            texts.append("\n".join(t for branch, t in blocks(page) if branch not in dropped))
        return {"page_id": b["page_id"], "url": b["url"], "text": texts}

    joined = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", _host("url").alias("host")).join(low, "host", "left")
    return map_batches(joined.select("page_id", "url", "html", "dropped"), extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
