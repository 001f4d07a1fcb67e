"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Each page is parsed into a tree
of its containers (divisions, sections, lists, ...); a container's own
headings and paragraphs are one slot of text. Per host the most frequent tree is
the wrapper, and every other tree is aligned with it by simple tree matching
(Yang, "Identifying syntactic differences between two programs", 1991), which
pairs as many containers as possible without changing their order. A slot that
holds the same text on nearly all different pages of the host is part of the
template; slots whose text varies are content.

Markup that says what it is counts before that: navigation, footers, asides, forms,
adverts, notices and comments are never content, and on pages that mark an
article or main part, only text inside it can be.

Spark counts texts per host and slot over all pages; what crosses the network
for that is a few hashes per page. A host of any size is combined on the map
side, and only distinct trees are aligned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.texts import map_texts, text_udf
from starlens.session import checkpoint, run_dir

MIN_PAGES = 3  # different pages that must agree before a slot counts as constant
CONSTANT = 0.8  # share of the different pages
RUN = 8  # equal neighbours from here on are items of a list, and share a slot
DEPTH = 30  # containers nested deeper belong to the slot of the one around them

# Quoted values may hold any character; a tag never goes on past another one's start.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/<>]*+)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>=]++|=)*+)>"
    r"|<[!?/][^<>]*+>",
    re.DOTALL,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_CUT_OFF = re.compile(r"<[A-Za-z/!?][^<>]*\Z")

RAW_TEXT = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
TEXT_BLOCKS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "blockquote", "figcaption", "caption",
    "address", "summary", "legend", "option", "hr", "center",
}
CONTAINERS = {
    "div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "fieldset", "figure", "details",
    "ul", "ol", "dl", "menu", "table", "thead", "tbody", "tfoot", "dialog", "hgroup",
}
# A new one ends an open one of the same group, up to the innermost list or table.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}
SCOPES = {"ul", "ol", "dl", "menu", "table"}

# What elements, ARIA roles and the words of class names and ids say about their text.
NEVER = {"nav", "aside", "footer", "dialog", "noscript", "template", "svg", "select", "button", "canvas", "object", "datalist"}
NEVER_ROLES = {"navigation", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "banner"}
COMMENTS = {"comment", "comments", "disqus", "respond"}
OTHER = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "login",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "search",
    "sidebar", "footer", "masthead", "share", "sharing", "social", "related", "recommended",
}
MENTIONS = {"has", "with", "without", "no", "not"}  # as in "with-sidebar"
_OPEN, _ARTICLE, _OUT, _NEVER = range(4)


def _says(tag: str, attributes: str, around: int) -> int:
    """What kind of text an element holds, given the kind of the element around it."""
    words, roles = set(), set()
    for name, *values in _NAMES.findall(attributes) if attributes else ():
        for value in "".join(values).lower().split():
            own = set(re.split(r"[^a-z0-9]+", value))
            if name.lower() == "role":
                roles.add(value)
            elif not own & MENTIONS:
                words |= own
    if around == _NEVER or tag in NEVER or roles & NEVER_ROLES or words & COMMENTS:
        return _NEVER
    if tag in ("article", "main") or roles & {"main", "article"}:
        return _ARTICLE
    if tag == "form" or words & OTHER or ((tag == "header" or "header" in words) and around != _ARTICLE):
        return _OUT
    return around


def parse_page(html: str | None) -> tuple[str, list[int], list[str]]:
    """A page's tree of containers, and each text block with the number of its container.

    The tree is written as ``parent.tag`` per container, separated by spaces;
    number 0 is the page itself. Blocks are in page order, with references
    decoded and white space joined. Unclosed and stray tags are treated much as
    browsers do.
    """
    html = html or ""
    tree, children, places = ["0."], {}, Counter()
    stack, open_tags = [("", 0, 0, _OPEN)], Counter()  # tag, container, depth, kind
    blocks: list[tuple[int, int, str]] = []
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((block[0], block[1], text))
        pieces.clear()

    def close(tag: str) -> None:
        while True:
            top = stack.pop()[0]
            open_tags[top] -= 1
            if top == tag:
                return

    at, block = 0, (0, _OPEN)
    while True:
        found = _MARKUP.search(html, at)
        text = html[at : found.start()] if found else _CUT_OFF.sub("", html[at:])
        if text and stack[-1][3] < _OUT:
            if not pieces:
                block = stack[-1][1], stack[-1][3]
            pieces.append(unescape(text))
        if not found:
            end_block()
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        is_block = tag in CONTAINERS or tag in TEXT_BLOCKS
        if is_block:
            end_block()
        elif tag in ("br", "td", "th"):
            pieces.append(" ") if pieces else None
        if found["end"]:
            if open_tags[tag]:
                close(tag)
            continue
        if tag in RAW_TEXT:
            end = re.compile(f"</{re.escape(tag)}[^<>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID or tag in ("html", "body", "head"):
            continue
        if is_block and open_tags["p"]:
            close("p")
        for same in ENDED_BY.get(tag, ()):
            if open_tags[same] and not _inside_scope(stack, same):
                close(same)
        _, container, depth, around = stack[-1]
        kind = _says(tag, found["attributes"], around)
        if not is_block and kind == around and not open_tags[tag]:
            continue  # inline markup that says nothing
        if tag in CONTAINERS and depth < DEPTH:
            places[container, tag] += 1
            key = container, tag, min(places[container, tag], RUN)
            if key not in children:
                children[key] = len(tree)
                tree.append(f"{container}.{tag}")
            container, depth = children[key], depth + 1
        stack.append((tag, container, depth, kind))
        open_tags[tag] += 1
    if any(kind == _ARTICLE for _, kind, _ in blocks):
        blocks = [b for b in blocks if b[1] == _ARTICLE]
    return " ".join(tree), [b[0] for b in blocks], [b[2] for b in blocks]


def _inside_scope(stack: list[tuple], tag: str) -> bool:
    """Whether a list or table was opened since the innermost ``tag``."""
    for element in reversed(stack):
        if element[0] == tag:
            return False
        if element[0] in SCOPES:
            return True
    return True


def match_trees(a: str, b: str) -> list[int]:
    """For each container of ``a`` its partner in ``b``, or -1, by simple tree matching."""
    if a == b:
        return list(range(a.count(" ") + 1))
    tags, under = [], []
    for tree in (a, b):
        nodes = [node.partition(".") for node in tree.split(" ")]
        tags.append([n[2] for n in nodes])
        below = defaultdict(list)
        for i, n in enumerate(nodes[1:], 1):
            below[int(n[0])].append(i)
        under.append(below)
    partners: dict[tuple[int, int], list[tuple[int, int]]] = {}
    sizes: dict[tuple[int, int], int] = {}

    def size(i: int, j: int) -> int:
        """Pairs in the largest matching of the trees below ``i`` and ``j``, these two included."""
        if tags[0][i] != tags[1][j]:
            return 0
        if (i, j) not in sizes:
            x, y = under[0][i], under[1][j]
            best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
            for m, p in enumerate(x):
                for n, q in enumerate(y):
                    best[m + 1][n + 1] = max(best[m][n + 1], best[m + 1][n], best[m][n] + size(p, q))
            m, n, pairs = len(x), len(y), []
            while m and n:
                if best[m][n] == best[m - 1][n]:
                    m -= 1
                elif best[m][n] == best[m][n - 1]:
                    n -= 1
                else:
                    m, n = m - 1, n - 1
                    pairs.append((x[m], y[n]))
            partners[i, j], sizes[i, j] = pairs, 1 + best[-1][-1]
        return sizes[i, j]

    size(0, 0)
    found, todo = [-1] * len(tags[0]), [(0, 0)]
    while todo:
        i, j = todo.pop()
        found[i] = j
        todo += partners[i, j]
    return found


def _slot_names(tree: str, wrapper: str) -> list[str]:
    """A name per container of ``tree``, equal for containers that pages of a host have in common."""
    names, places = [], Counter()
    for node, partner in zip(tree.split(" "), match_trees(tree, wrapper)):
        parent, _, tag = node.partition(".")
        places[parent, tag] += 1
        # Containers that the wrapper lacks are told apart by their way from one that it has.
        names.append(str(partner) if partner >= 0 else f"{names[int(parent)]}/{tag}{places[parent, tag]}")
    return names


@F.pandas_udf(T.ArrayType(T.StringType()))
def _named_slots(tree: pd.Series, wrapper: pd.Series) -> pd.Series:
    return pd.Series([_slot_names(*pair) for pair in zip(tree, wrapper)], dtype=object)


def _host(url: str = "url") -> Column:
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def _page_slots(pages: DataFrame) -> DataFrame:
    """``host, tree, page, slots, texts``: hashes of each page's slots and of all of them together."""

    def work(batch) -> dict:
        out = {"host": batch.column("host"), "tree": [], "page": [], "slots": [], "texts": []}
        for html in batch.column("html").to_pylist():
            tree, slots, texts = parse_page(html)
            joined = defaultdict(xxhash.xxh3_64)
            for slot, text in zip(slots, texts):
                joined[slot].update(text.encode("utf-8", "surrogatepass") + b"\n")
            hashes = [h.intdigest() >> 1 for h in joined.values()]
            out["tree"].append(tree)
            out["slots"].append(list(joined))
            out["texts"].append(hashes)
            out["page"].append(xxhash.xxh3_64_intdigest(repr(hashes)) >> 1)
        return out

    columns = {"host": "string", "tree": "string", "page": "long", "slots": "array<long>", "texts": "array<long>"}
    return map_texts(pages.select(_host().alias("host"), "html").where("host is not null"), work, columns, text="html")


def template_slots(pages: DataFrame) -> DataFrame:
    """``host, tree, template``: containers whose text belongs to the host's template, for trees that have any."""
    found = checkpoint(_page_slots(pages))
    trees = found.groupBy("host", "tree").count()
    wrappers = trees.groupBy("host").agg(F.max(F.struct("count", "tree")).alias("_w"))
    aligned = trees.join(wrappers, "host").select("host", "tree", _named_slots("tree", F.col("_w.tree")).alias("names"))
    aligned = checkpoint(aligned)
    texts = found.select("host", "tree", "page", F.explode(F.arrays_zip("slots", "texts")).alias("_s")).join(aligned, ["host", "tree"])
    texts = texts.select("host", F.col("names")[F.col("_s.slots").cast("int")].alias("name"), F.col("_s.texts").alias("text"), "page")
    # Pages that are equal in all slots are copies and count once.
    alike = texts.distinct().groupBy("host", "name", "text").agg(F.count(F.lit(1)).alias("n"))
    slots = alike.groupBy("host", "name").agg(F.max("n").alias("most"), F.sum("n").alias("all"))
    constant = slots.where((F.col("most") >= MIN_PAGES) & (F.col("most") >= CONSTANT * F.col("all"))).select("host", "name")
    named = aligned.select("host", "tree", F.posexplode("names").alias("slot", "name"))
    return named.join(constant, ["host", "name"]).groupBy("host", "tree").agg(F.collect_list("slot").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of each page, one row per row of ``pages``.

    The columns ``page_id``, ``url`` and ``html`` are read. Blocks of text are
    joined by an empty line, in page order; character references are decoded
    and white space inside a block becomes one space. The cells of a table row
    are one block. A null or empty page has an empty text. Pages whose URL is
    null or names no host, and pages of hosts with fewer than three different pages,
    are read by their markup alone. Repeated rows are returned each.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "page_templates")
    template_slots(pages).write.parquet(path)  # as a stored table, its size is known to the planner
    templates = spark.read.parquet(path).withColumnRenamed("host", "_host")

    def work(html: list) -> dict:
        parsed = [parse_page(h) for h in html]
        return dict(zip(("tree", "slots", "texts"), map(list, zip(*parsed))))

    parsed = text_udf(work, {"tree": "string", "slots": "array<int>", "texts": "array<string>"})(F.col("html"))
    rows = pages.select("page_id", "url", _host().alias("_host"), parsed.alias("_p"))
    rows = rows.select("page_id", "url", "_host", "_p.*").join(templates, ["_host", "tree"], "left")
    content = F.filter("texts", lambda _, i: ~F.array_contains("template", F.col("slots")[i]))
    text = F.array_join(F.when(F.col("template").isNull(), F.col("texts")).otherwise(content), "\n\n")
    return rows.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
