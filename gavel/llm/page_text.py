"""Main text of web pages, with a template deduced for each host.

The tokens of a page are its elements, each named by its path, and its blocks
of text. A token's occurrence vector says how often it stands on each page of
the host. Tokens with equal vectors form a class. Texts in the class of an
element are the same wherever it stands, so they belong to the template. The
classes of elements that stand once on a page nest, from the whole page down to
the one that holds its own text; its remaining slots are the main text.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.storage import stored

#: A text must be constant on this many pages to count as template.
LEAST_PAGES = 4
#: The part of a page's own text that the element with its main text must hold.
MAIN_SHARE = 0.7

#: Elements whose text is never part of an article.
_SIDE_TAGS = frozenset("head title script style noscript template nav footer aside form button select option "
                       "textarea iframe object svg canvas dialog menu".split())
#: Words of class, id and role attributes that mark side matter.
_SIDE_WORDS = frozenset("ad ads advert advertisement sponsor sponsored banner cookie cookies consent notice alert popup modal "
                        "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus "
                        "newsletter subscribe promo related share social".split())
_INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                         "small span strike strong sub sup time tt u var wbr".split())
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset(("h1", "h2", "h3"))
#: Elements that end when another of their kind begins.
_CLOSED_BY_NEXT = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"),
                   "th": ("td", "th"), "tr": ("tr", "td", "th")}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*(?:>|\Z)|<[a-z][^<>]*\Z",
    re.IGNORECASE | re.DOTALL)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Element:
    """An element that may hold blocks of text, or the page itself."""

    tag: str
    path: int
    parent: int
    side: bool
    start: int
    in_article: bool = False
    chars: int = 0
    last: int = 0
    has_text: bool = False
    has_heading: bool = False


def parse_page(page: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """A page's elements in order, and its blocks of text with the element that each stands in.

    ``path`` is a checksum of the open elements and their classes, ``chars``
    the length of all text in the element but for side matter, ``last`` the
    last element inside it. Text is decoded; its white space is single spaces.
    """
    page = page or ""
    elements, blocks, parts = [Element("", 0, 0, False, 0)], [], []
    stack, open_tags, own = [0], Counter(), 0

    def end_block() -> None:
        nonlocal own
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            at = elements[stack[-1]]
            at.has_text = True
            blocks.append((stack[-1], text))
            own += 0 if at.side else len(text)
            if at.tag in _HEADINGS:
                above = elements[at.parent]
                above.has_heading = True
                if above.tag in ("header", "hgroup"):
                    elements[above.parent].has_heading = True

    def close(depth: int) -> None:
        for i in stack[depth:]:
            elements[i].chars, elements[i].last = own - elements[i].start, len(elements) - 1
            open_tags[elements[i].tag] -= 1
        del stack[depth:]
    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(html.unescape(page[at:token.start()]))
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE_TAGS:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag))
            continue
        if elements[stack[-1]].tag in _CLOSED_BY_NEXT.get(tag, ()):
            close(len(stack) - 1)
        above = elements[stack[-1]]
        marks = " ".join(next(filter(None, m), "") for m in _MARKS.findall(token[4] or "")).lower()
        side = above.side or tag in _SIDE_TAGS or (tag == "header" and not above.in_article) \
            or (tag not in ("html", "body", "article", "main") and not _SIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", marks)))
        elements.append(Element(tag, zlib.crc32(f"{tag} {marks}".encode(), above.path) >> 1, stack[-1], side, own,
                                above.in_article or tag in ("article", "main")))
        if tag not in _VOID_TAGS:
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
    parts.append(html.unescape(page[at:]))
    end_block()
    close(0)
    return elements, blocks


def text_mark(text: str) -> int:
    """A checksum of 32 bits that is never 0, which stands for no text."""
    return zlib.crc32(text.encode()) or 1


def story_mark(text: str) -> int:
    """The least checksum of three words in a row: mostly the same for slightly different copies of a text."""
    words = text.encode().split()
    return min(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:], strict=False))), default=zlib.crc32(text.encode()))


def page_tokens(page: str | None) -> Iterator[tuple[int, int, int, int, int, bool, int]]:
    """A page's tokens: path, text (0 for an element), occurrences, characters, characters of the page, direct text, story.

    ``story`` is one of 64 bits that tells pages with different stories apart.
    It comes from the longest block of the page other than the text itself.
    """
    elements, blocks = parse_page(page)
    found: dict[int, list] = {}
    for element in elements[1:]:
        if not element.side:
            token = found.setdefault(element.path, [0, 0, False])
            token[0] += 1
            token[1] += element.chars
            token[2] |= element.has_text
    for path, (n, chars, direct) in found.items():
        yield path, 0, n, chars, elements[0].chars, direct, 0
    texts = Counter((elements[i].path, text) for i, text in blocks if not elements[i].side)
    longest = sorted({text for _, text in texts}, key=len)[-2:]
    stories = [1 << story_mark(text) % 63 for text in longest]
    for (path, text), n in texts.items():
        story = stories[0] if text == longest[-1] else stories[-1]
        yield path, text_mark(text), n, len(text), elements[0].chars, True, story


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, constant, main): each host's template texts, as path and checksum, and the paths that may hold the main text.

    Vectors are compared by the sum of a hash of every page and count, which
    partial aggregation can build, so a host with a third of all pages is no
    burden. A text that only copies of one story share is no template.
    """
    names = ["page", "host", "path", "text", "n", "chars", "page_chars", "direct", "story"]
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int64())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page, host, *token) for page, host, source in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
                    for token in page_tokens(source)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    vectors = stored(
        pages.select(F.xxhash64("page_id", "url"), "host", "html")
        .mapInArrow(count, "page long, host string, path long, text long, n int, chars long, page_chars long, direct boolean, story long")
        .groupBy("host", "path", "text")
        .agg(F.sum(F.xxhash64("page", "n").cast("decimal(38,0)")).alias("vector"), F.count(F.lit(1)).alias("pages"),
             F.max("n").alias("most"), F.max("direct").alias("direct"), F.bit_count(F.bit_or("story")).alias("stories"),
             (F.sum("chars") / F.greatest(F.sum("page_chars"), F.lit(1))).alias("share"))
        .filter((F.col("text") == 0) | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    # So many of 63 bits are set if every page tells a story of its own; half of them will do.
    different = 63 * (1 - F.exp(-F.col("pages") / 63)) / 2
    constant = vectors.filter((F.col("text") > 0) & (F.col("stories") > different)) \
        .join(vectors.filter("text = 0").select("host", "vector"), ["host", "vector"], "left_semi") \
        .select("host", (F.col("path") * (1 << 32) + F.col("text")).alias("constant"), F.lit(None).cast("long").alias("main"))
    main = vectors.filter((F.col("text") == 0) & (F.col("most") == 1) & ~F.col("direct") & (F.col("share") >= MAIN_SHARE)) \
        .select("host", F.lit(None).cast("long").alias("constant"), F.col("path").alias("main"))
    return constant.unionAll(main).groupBy("host").agg(F.collect_set("constant").alias("constant"), F.collect_set("main").alias("main"))


def main_text(page: str | None, constant: set[int], main: set[int]) -> str:
    """The text in the page's own slots, one line per block.

    The slots are those of the innermost element that usually holds the main
    text on this host and does so here. An element with a heading of its own
    isn't left for one inside it.
    """
    elements, blocks = parse_page(page)
    inner = 0
    for i, element in enumerate(elements):
        if element.path in main and not element.side and elements[inner].last >= i and not elements[inner].has_heading \
                and element.chars >= MAIN_SHARE * elements[0].chars:
            inner = i
    return "\n".join(text for i, text in blocks if inner <= i <= elements[inner].last and not elements[i].side
                     and elements[i].path * (1 << 32) + text_mark(text) not in constant)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page: page_id, url, text and n_chars, its number of code points.

    NULL and empty pages, and pages without text of their own, give an empty
    text; an empty table gives no rows. Very long pages are read whole. Pages with a NULL or unreadable url share a host.
    Rows that repeat a page repeat its text. Other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source, set(constant or ()), set(main or ())) for source, constant, main in
                     zip(*(batch[c].to_pylist() for c in ("html", "constant", "main")), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])
    # Joined from its stored rows, so that Spark can split a host with a large share of the pages.
    return rows.join(stored(host_templates(rows), "host-templates"), "host", "left").select("page_id", "url", "html", "constant", "main") \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
