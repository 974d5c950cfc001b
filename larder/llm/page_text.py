"""Main text of web pages, by wrappers learned from all pages of the same host.

Pages of one host are built from one template. Their document trees are
aligned by the tags that lead to each block: a text that nearly all unlike
pages of the host have in the same place is part of the template, and text
that varies there is content. Headings always are content, as articles of one
kind share them. Tags and class names narrow the choice first: menus, forms,
adverts and the like hold no content, and where a page has article elements,
its content lies in them.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import ROWS_PER_CALL, read_pages, utf8
from larder.session import shared_root

# A text is part of a host's template if at least this share of its unlike pages have it, and this many.
SHARED_BY = 0.9
LEAST_PAGES = 3
# Templates of up to this size are sent to every task that reads pages.
SENT_BYTES = 8_000_000
# Pages that vary in less than this share of their text are versions of one article, not of one template.
LEAST_VARYING = 0.25

CONTENT_TAGS = {"article", "main"}
CHROME_TAGS = {
    "head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "svg", "canvas", "object", "dialog"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Class names that mark such parts too, alone or together with words that only say where a part stands:
# "site-header" is one, "article-header" and "no-sidebar" are not.
CHROME_NAMES = set(
    "ad ads advert adverts advertisement sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar header masthead footer cookie cookies consent notice notices popup modal newsletter subscribe share "
    "social related comment comments replies disqus".split())
PLACE_NAMES = set(
    "site page main global top bottom left right upper lower primary secondary bar box list section area block "
    "container wrapper widget".split())
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "img"}
# Elements whose end tag may be missing, with those whose start ends them.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """An element: its tag, its class and id, and its children, which are nodes or texts."""

    __slots__ = ("tag", "name", "children")

    def __init__(self, tag: str, name: str = ""):
        self.tag, self.name, self.children = tag, name, []

    def size(self) -> int:
        """The characters of all text in the element, white space and what its tags rule out left aside."""
        total, waiting = 0, [self]
        while waiting:
            for child in waiting.pop().children:
                if isinstance(child, str):
                    total += len("".join(child.split()))
                elif child.tag not in CHROME_TAGS:
                    waiting.append(child)
        return total


class TreeBuilder(HTMLParser):
    """Builds a page's tree; missing and stray end tags are put right the way browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.close_before(tag)
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        node = Node(tag, names)
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def close_before(self, tag: str) -> None:
        """End the open elements that cannot hold ``tag``."""
        for at in range(len(self.open) - 1, 0, -1):
            its = self.open[at].tag
            if its == "p" and tag not in INLINE_TAGS | {"br"} or tag in CLOSED_BY.get(its, ()):
                del self.open[at:]
                return
            if its not in INLINE_TAGS:
                return

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if tag in INLINE_TAGS and self.open[at].tag not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@functools.lru_cache(10_000)
def names_chrome(names: str) -> bool:
    """Whether any of some class names marks a menu, an advert or the like."""
    for name in names.lower().split():
        words = set(re.split("[-_]+", name)) - {""}
        if words & CHROME_NAMES and words <= CHROME_NAMES | PLACE_NAMES:
            return True
    return False


class Page:
    """A page's tree, with the parts that cannot hold its main text."""

    def __init__(self, html: str):
        self.root = parse(html)
        self.total: int | None = None

    def is_chrome(self, node: Node) -> bool:
        """Tags decide alone; a name does not if most of the page's text stands in the element."""
        if node.tag in CHROME_TAGS:
            return True
        if not node.name or node.tag == "body" or not names_chrome(node.name):
            return False
        if self.total is None:
            self.total = self.root.size()
        return 2 * node.size() <= self.total

    def content_roots(self) -> list[Node]:
        """The outermost article elements that do not lie in a menu, comment or the like; without any, the page."""
        found, waiting = [], [self.root]
        while waiting:
            its = waiting.pop()
            if isinstance(its, str) or self.is_chrome(its):
                continue
            if its.tag in CONTENT_TAGS:
                found.append(its)
            else:
                waiting.extend(reversed(its.children))
        return found or [self.root]


def placed_blocks(html: str) -> Iterator[tuple[int | None, str]]:
    """The blocks of a page that can hold content, in page order: each one's place and text.

    A place is a number for the tags of the block elements around the text, or None for a heading.
    """
    page = Page(html)
    parts: list[str] = []
    place: int | None = 0

    def flush() -> Iterator[tuple[int, str]]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield place, text

    waiting: list = [x for root in reversed(page.content_roots()) for x in (None, (root, 0))]
    while waiting:
        if (entry := waiting.pop()) is None:
            yield from flush()
            continue
        its, around = entry
        if isinstance(its, str):
            if not parts or not its.isspace():
                place = around
            parts.append(its)
        elif its.tag == "br":
            parts.append(" ")
        elif not page.is_chrome(its):
            if its.tag not in INLINE_TAGS:
                yield from flush()
                waiting.append(None)
                around = None if around is None or its.tag in HEADINGS else zlib.crc32(
                    f"/{its.tag}".encode("utf-8", "replace"), around)
            waiting.extend((child, around) for child in reversed(its.children))
    yield from flush()


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def page_blocks(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host`` and per page its ``blocks``: a key for place and text, and the text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                blocks = [[{"place": place, "text": text} for place, text in placed_blocks((html or b"").decode("utf-8"))]
                          for html in utf8(part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(blocks, kind)], ["page_id", "url", "blocks"])

    kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string())]))
    found = pages.select("page_id", "url", "html").mapInArrow(
        find, "page_id bigint, url string, blocks array<struct<place: bigint, text: string>>")
    key = lambda block: F.when(block["place"].isNotNull(), F.xxhash64(block["place"], block["text"]))
    return found.select("page_id", "url", host_of(F.col("url")).alias("host"), F.transform(
        "blocks", lambda block: F.struct(key(block).alias("key"), block["text"].alias("text"))).alias("blocks"))


def host_templates(blocks: DataFrame) -> DataFrame:
    """Per host with a template, the keys of the blocks that nearly all its unlike pages have.

    A host's list is no longer than a page has blocks. Pages are told apart by
    their blocks, so copies of one page count once.
    """
    unlike = blocks.select("host", F.array_distinct("blocks.key").alias("keys"), F.xxhash64("blocks").alias("page")).distinct()
    sizes = unlike.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    having = (unlike.select("host", F.explode("keys").alias("key")).where("key IS NOT NULL")
              .groupBy("host", "key").agg(F.count("*").alias("n")))
    return (having.join(sizes, "host").where(F.col("n") >= SHARED_BY * F.col("pages"))
            .groupBy("host").agg(F.collect_list("key").alias("template")))


def sent_if_small(templates: DataFrame) -> DataFrame:
    """``templates``, worked out once and, if small, marked to be sent to the pages, so that these stay where they are."""
    templates = templates.checkpoint()
    size = templates.agg(F.sum(F.length("host") + 8 * F.size("template"))).first()[0] or 0
    return F.broadcast(templates) if size <= SENT_BYTES else templates


def joined(blocks: Column) -> Column:
    return F.array_join(F.transform(blocks, lambda block: block["text"]), "\n\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url`` and ``text``, the main text; empty where a page has none.

    Blocks are joined by an empty line. Null html gives an empty text, a null or
    odd url counts as a host of its own, and repeated rows stay.
    """
    spark = pages.sparkSession
    path = f"{shared_root(spark)}/page-blocks-{uuid.uuid4().hex}"
    page_blocks(pages).write.parquet(path, compression="zstd")  # pages are parsed only once
    blocks, learned = (spark.read.parquet(path) for _ in range(2))
    varying = F.filter("blocks", lambda block: block["key"].isNull() | ~F.array_contains("template", block["key"]))
    wrapped = blocks.join(sent_if_small(host_templates(learned)), "host", "left").select(
        "page_id", "url", joined(F.col("blocks")).alias("all"),
        F.when(F.col("template").isNotNull(), joined(varying)).alias("varying"))
    is_template = F.length("varying") >= LEAST_VARYING * F.length("all")
    return wrapped.select("page_id", "url", F.when(is_template, F.col("varying")).otherwise(F.col("all")).alias("text"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return page_texts(read_pages(spark, tables_dir)).withColumn("n_chars", F.length("text").cast("long"))
