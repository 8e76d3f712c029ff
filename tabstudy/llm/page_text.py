"""Main text of web pages, cleaned with a style tree of each site.

The element trees of a host's pages are merged: elements with the same path of tags and
classes are one node, inside articles too. A node whose inner structure and text hardly vary
between pages is part of the template. Its importance is an entropy over the pages that have
it, and branches of low importance are removed from every page. An <article> or <main> tag
only weighs in on the importance. Markup that names clutter (nav, footer, class="ad" ...)
decides without statistics, so pages of small sites are cleaned too; a name that only has
such a word in it (class="notice-period"), or that an article's text may have as well
(class="discussion"), weighs in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabstudy.storage import checkpointed

# Elements without text for readers; their content may hold '<' and is skipped to the end tag.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr",
          # formulas: their parts are read as one word
          "math", "mi", "mn", "mo", "ms", "mtext", "mrow", "msup", "msub", "msubsup", "mfrac", "msqrt", "mroot", "mover",
          "munder", "munderover", "mmultiscripts", "mprescripts", "mpadded", "mphantom", "mspace", "mstyle", "merror",
          "menclose", "mtable", "mtr", "mtd", "semantics"}
CLUTTER_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
# Classes and roles, outside articles also ids, that name clutter.
CLUTTER = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
           "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "discussion",
           "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
           "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing",
           "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these, names that an article's own text may have too (a paper's discussion); there they only weigh in.
AMBIGUOUS = {"discussion", "search", "widget"}
# Start tags that end an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
BLOCKS_IN_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
               "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NUMBERS = re.compile(r"\d+")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Blocks of less importance, after weighting, are removed.
LEAST = 0.3
# Importance of elements on too few pages to compare.
UNKNOWN = 0.5
IN_ARTICLE = 2.0
BESIDE_ARTICLE = 0.5
CLUTTER_WORD = 0.5


def text_blocks(html: str) -> list[tuple[str, bool, bool, str]]:
    """(path, in an article, clutter word, text) of each block in page order, without named clutter.

    The path joins the tags and classes of the elements around the block; numbers in classes
    (post-123) are left out, since they tell pages apart and not elements. The third is True
    if a name around it has a word for clutter among others. No name makes an article itself
    clutter. Broken markup is read leniently: a missing end tag ends with its parent, an
    unknown one is ignored.
    """
    blocks: list[tuple[str, bool, bool, str]] = []
    stack: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]  # tag, path, clutter, article, clutter word
    parts: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1], stack[-1][3], stack[-1][4], text))
        parts.clear()

    at = 0
    while True:
        token = TOKEN.search(html, at)
        piece = html[at: token.start()] if token else html[at:]
        if piece and not stack[-1][2]:
            parts.append(piece)
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if any(t not in INLINE for t, *_ in stack[depth:]):
                    flush()
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
            else:
                flush()
                closes = CLOSES.get(tag, {"p"} if tag in BLOCKS_IN_P else ())
                if stack[-1][0] in closes or closes and stack[-1][0] in INLINE:
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), 0)
                    if stack[depth][0] in closes:
                        del stack[depth:]
        if tag in VOID:
            continue
        _, path, clutter, article, worded = stack[-1]
        names = [(name.lower(), a or b or c) for name, a, b, c in NAMES.findall(token[3])] if "=" in token[3] else []
        named = " ".join(value for _, value in names)
        clutter = clutter or tag in CLUTTER_TAGS or tag == "header" and not article
        if tag in ("article", "main") or ("role", "main") in names or "articleBody" in named:
            worded = worded and article
            article = True
        elif names and tag not in ("html", "body"):
            clutter_names = CLUTTER if article else CLUTTER | {"header"}
            whole = " ".join(value for name, value in names if name != "id" or not article).lower().split()
            clutter = clutter or not (clutter_names - AMBIGUOUS if article else clutter_names).isdisjoint(whole)
            worded = worded or tag not in INLINE and any(w.lower() in clutter_names for w in WORDS.findall(named))
        if tag not in INLINE:
            classes = {NUMBERS.sub("0", w) for name, value in names if name == "class" for w in value.split()}
            path = f"{path}/{tag}" + "".join(f".{w}" for w in sorted(classes))
        elif clutter and not stack[-1][2]:
            flush()  # what comes before inline clutter keeps its own block
        stack.append((tag, path, clutter, article, worded))
    flush()
    return blocks


def digest(text: str) -> int:
    """A signed 64-bit hash."""
    return xxh64_intdigest(text) - (1 << 63)


def page_nodes(blocks: list[tuple[str, bool, bool, str]]) -> list[tuple[int, int]]:
    """(path, structure and text) of every element path around the blocks, as hashes."""
    nodes: dict[str, list[str]] = {}
    for path, _, _, text in blocks:
        steps = path.split("/")
        for depth in range(2, len(steps) + 1):
            nodes.setdefault("/".join(steps[:depth]), []).append("/".join(steps[depth: depth + 1]) + ">" + text)
    return [(digest(path), digest("\n".join(inner))) for path, inner in nodes.items()]


def main_text(blocks: list[tuple[str, bool, bool, str]], importance: dict[int, float]) -> str:
    """The blocks that no branch of low importance holds.

    A block counts as its least important element. Inside an article it weighs double, and
    half where a name around it has a word for clutter. If
    articles hold at least half of the page's remaining text, what stands beside them weighs
    half again, so it stays only where it is known to differ from page to page.
    """
    known: dict[str, float] = {}
    for path in {path for path, *_ in blocks}:
        steps = path.split("/")
        known[path] = min((importance.get(digest("/".join(steps[:depth])), UNKNOWN) for depth in range(2, len(steps) + 1)),
                          default=UNKNOWN)
    kept = [(known[path] * (IN_ARTICLE if article else 1) * (CLUTTER_WORD if worded else 1), article, text)
            for path, article, worded, text in blocks]
    kept = [block for block in kept if block[0] >= LEAST]
    inside = sum(len(text) for _, article, text in kept if article)
    if 2 * inside >= sum(len(text) for *_, text in kept):
        kept = [block for block in kept if block[1] or block[0] * BESIDE_ARTICLE >= LEAST]
    return " ".join(text for *_, text in kept)


def style_tree(pages: DataFrame, url: str, html: str, least_pages: int = 4) -> DataFrame:
    """(host, path, importance): the nodes of each host's style tree; paths are hashes.

    With m different pages of a host having a node, its importance is the entropy of its
    structures and texts to base m: 0 if all pages agree, 1 if all differ. Pages that differ
    in named clutter only count once, and nodes on fewer than ``least_pages`` are left out.
    """
    @F.pandas_udf("struct<page: long, paths: array<long>, inners: array<long>>")
    def nodes(batch: pd.Series) -> pd.DataFrame:
        found = []
        for source in batch:
            blocks = text_blocks(source)
            of_page = page_nodes(blocks)
            found.append((digest("\n".join(f"{path}>{text}" for path, _, _, text in blocks)), [n[0] for n in of_page], [n[1] for n in of_page]))
        return pd.DataFrame(found, columns=["page", "paths", "inners"])

    found = pages.select(host(url).alias("host"), nodes(F.coalesce(html, F.lit(""))).alias("n"))
    found = found.select("host", "n.page", F.explode(F.arrays_zip("n.paths", "n.inners")).alias("n"))
    found = found.select("host", "page", F.col("n.paths").alias("path"), F.col("n.inners").alias("inner")).distinct()
    counts = found.groupBy("host", "path", "inner").agg(F.count(F.lit(1)).alias("n"))
    by_path = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"))
    return by_path.where(F.col("pages") >= max(2, least_pages)).select(
        "host", "path", (1 - F.col("nlogn") / F.col("pages") / F.log("pages")).alias("importance"))


def host(url: str):
    """The URL's host in lower case; '' if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


# Style trees are broadcast if they have at most this many nodes together, and this many for a host.
BROADCAST_NODES = 1_000_000
HOST_NODES = 256
# Pages of one host that share a copy of its tree, where trees are not broadcast.
PAGES_PER_TREE = 20_000


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page: blocks in page order, joined by one space.

    NULL, empty and text-free pages give ''. Pages without a host are one site. White space
    within a block is one space; nothing is capped. Equal pages give equal text. An input
    column named like ``text`` is replaced.
    """
    tree = checkpointed(style_tree(pages, url, html))
    sites = checkpointed(tree.groupBy("host").agg(
        F.collect_list(F.struct("path", "importance")).alias("__nodes")).withColumnRenamed("host", "__host"))
    size = sites.agg(F.sum(F.size("__nodes")).alias("all"), F.max(F.size("__nodes")).alias("most")).first()
    placed = pages.withColumn("__page", F.coalesce(html, F.lit(""))).withColumn("__host", host(url))
    if (size["all"] or 0) <= BROADCAST_NODES and (size["most"] or 0) <= HOST_NODES:
        rows = placed.join(F.broadcast(sites), "__host", "left")
    else:
        rows = behind_their_trees(placed, sites)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        of_host, importance = None, {}
        for batch in batches:
            found = []
            for source, site, paths, values in zip(*batch):
                if paths is not None:
                    of_host, importance = site, dict(zip(paths.tolist(), values.tolist()))
                elif site != of_host:
                    of_host, importance = site, {}
                found.append(None if source is None else main_text(text_blocks(source), importance))
            yield pd.Series(found, dtype=object)

    # Its results depend on the rows before, so Spark must not move filters or evaluate it elsewhere.
    in_order = extracted.asNondeterministic()
    found = rows.withColumn(text, in_order("__page", "__host", "__nodes.path", "__nodes.importance"))
    return found.where(F.col(text).isNotNull()).select(*dict.fromkeys([*pages.columns, text]))


def behind_their_trees(placed: DataFrame, sites: DataFrame) -> DataFrame:
    """The pages of each host sorted behind a row with the host's tree, which has no page.

    A task then holds one tree at a time, whatever the number of pages. Large hosts are dealt
    over several tasks by a hash of the whole row, each with a copy of the tree. Only they are
    listed in a broadcast, one row for at least ``PAGES_PER_TREE`` pages.
    """
    large = F.broadcast(placed.groupBy("__host").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > PAGES_PER_TREE).select("__host", F.ceil(F.col("n") / PAGES_PER_TREE).cast("int").alias("__shares")))
    shares = F.coalesce("__shares", F.lit(1))
    dealt = placed.join(large, "__host", "left").withColumn("__share", F.pmod(F.xxhash64(*placed.columns), shares).cast("int"))
    trees = sites.join(large, "__host", "left").withColumn("__share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return dealt.unionByName(trees, allowMissingColumns=True).repartition("__host", "__share").sortWithinPartitions(
        "__host", "__share", F.col("__nodes").isNull())
