"""Main text of web pages: parser events, text-to-tag ratios and a smoothed threshold.

The standard library's parser streams a page's tags and texts.  They form lines,
one for each block of text, with their text-to-tag ratio.  A Gaussian window
smooths the ratios, so a short paragraph between long ones counts as text, and
lines above the standard deviation of a page's ratios form the content cluster.
The region around the whole cluster is the content: the article element, or else
the innermost element that holds the main heading too.  All its lines are kept,
whatever their length, but for lists of links and what its markup names as
something else: menus, adverts, forms, notices, comments and the like.

Inside a block white space becomes one space; blocks are joined by an empty line.
Null and empty pages, and pages without such a region, give an empty text.
Repeated rows are extracted one by one, and an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table

# Elements whose text is never part of an article.
SKIPPED_TAGS = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object option script select "
                         "style svg template textarea title".split())
# Elements that hold others and may hold the article.
CONTAINER_TAGS = SKIPPED_TAGS | frozenset("article blockquote body details div dl figure header html main ol section table td th ul".split())
# Elements that begin and end a block of text.
BLOCK_TAGS = CONTAINER_TAGS - {"td", "th"} | frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACED_TAGS = frozenset("br td th".split())
ARTICLE_TAGS = frozenset(("article", "main"))
PAGE_TAGS = frozenset(("html", "body"))
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

# Elements whose end tag may be left out, by the start tags that then end them.
INLINE_TAGS = frozenset("button datalist iframe noscript object option script select style svg template textarea title".split())
ENDED_BY = dict.fromkeys(BLOCK_TAGS - INLINE_TAGS | frozenset("center dir fieldset hgroup search".split()), frozenset("p"))
ENDED_BY |= {"li": frozenset(("li", "p")), **dict.fromkeys(("dd", "dt"), frozenset(("dd", "dt", "p"))), **dict.fromkeys(("rp", "rt"), frozenset(("rp", "rt")))}
ENDED_BY |= {**dict.fromkeys(("td", "th"), frozenset("td th p".split())), "tr": frozenset("td th p caption tr".split()),
             **dict.fromkeys(("tbody", "tfoot", "thead"), frozenset("td th p caption tr tbody tfoot thead".split()))}
# Elements that shield those around them from such start tags; parts of a table reach as far as the table.
SHIELDS = CONTAINER_TAGS - {"div"}
TABLE_PARTS = frozenset("tbody td tfoot th thead tr".split())
TABLE_SHIELDS = frozenset(("table", "template"))

# Words in a class, id or role that name something beside the article.
SKIPPED_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription toolbar widget".split())
# Words that do so only outside an article, which may have a heading of its own.
PAGE_HEADER_NAMES = frozenset("header masthead topbar".split())

# Words that say how such a thing is laid out.  Any other word beside them, as in "share-price", gives a name another meaning.
LAYOUT_NAMES = frozenset(
    "area bar block bottom box btn button buttons center column container content footer form group header inner item items left line link "
    "links list main message msg outer overlay panel right row section side site slot text thread title top unit wrap wrapper zone".split())

NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ATTRIBUTES = ("class", "id", "role")
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)
LINK_SHARE = 0.5       # above it, a line outside the cluster is a list of links


@dataclass
class Region:
    """An open or closed element that holds others."""
    tag: str
    parent: int
    skipped: bool
    in_article: bool


@dataclass
class Line:
    """A block of text, the innermost region around it and whether it is a main heading."""
    region: int
    text: str
    tags: int
    linked: int
    is_title: bool


class PageLines(HTMLParser):
    """Collects the lines of a page that its markup does not rule out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions = [Region("", 0, False, False)]     # a region's number is its place; parents come first
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = self.in_title = False

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append(Line(self.open[-1], text, self.tags, self.linked, self.in_title))
                self.tags = self.linked = 0
            self.parts = []

    @staticmethod
    def skips(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        """Whether an element's name or attributes say that it is no part of an article."""
        if tag in SKIPPED_TAGS or tag == "header" and not in_article:
            return True
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in (values.get("style") or "").replace(" ", ""):
            return True
        skipped = SKIPPED_NAMES if in_article else SKIPPED_NAMES | PAGE_HEADER_NAMES
        names = [{part.lower() for part in NAME_PARTS.findall(name)} for attribute in ATTRIBUTES for name in (values.get(attribute) or "").split()]
        return tag not in PAGE_TAGS and any(name & skipped and name <= skipped | LAYOUT_NAMES for name in names)

    def close_regions(self, depth: int) -> None:
        """Close the open regions from ``depth`` on."""
        for number in self.open[depth:]:
            self.open_tags[self.regions[number].tag] -= 1
        del self.open[depth:]

    def end_omitted(self, ended: frozenset[str], shields: frozenset[str]) -> None:
        """Close the open elements named ``ended``, whose end tags were left out, unless one of ``shields`` lies within."""
        if not any(self.open_tags[tag] for tag in ended):
            return
        outermost = len(self.open)
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.regions[self.open[depth]].tag
            if tag in ended:
                outermost = depth
            elif tag in shields:
                break
        self.close_regions(outermost)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            self.in_link, self.in_title = False, tag == "h1"
        elif tag in SPACED_TAGS:
            self.parts.append(" ")
        if tag in ENDED_BY:
            self.end_omitted(ENDED_BY[tag], TABLE_SHIELDS if tag in TABLE_PARTS else SHIELDS)
        if self.regions[self.open[-1]].tag == "head" and tag not in HEAD_TAGS:
            self.close_regions(-1)
        self.tags += 1
        if tag == "a":
            self.in_link = True
        if tag in VOID_TAGS or not attrs and tag not in CONTAINER_TAGS:
            return
        around = self.regions[self.open[-1]]
        in_article = around.in_article or tag in ARTICLE_TAGS
        skipped = around.skipped or self.skips(tag, attrs, in_article)
        if skipped or tag in CONTAINER_TAGS:
            self.regions.append(Region(tag, self.open[-1], skipped, in_article))
            self.open.append(len(self.regions) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            self.in_title = False
        elif tag == "a":
            self.in_link = False
        if tag != "p" and tag in ENDED_BY and not self.open_tags[tag]:
            self.end_omitted(frozenset("p"), SHIELDS)
        while self.open_tags[tag]:
            closed = self.regions[self.open.pop()].tag
            self.open_tags[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.regions[self.open[-1]].tag == "head" and data.strip():
            self.close_regions(-1)
        if not self.regions[self.open[-1]].skipped:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marked sections up to the next bracket, as browsers do, whatever their keyword."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def region_around(page: PageLines, lines: list[Line]) -> int:
    """The innermost region that holds all of ``lines``."""
    held = [0] * len(page.regions)
    for line in lines:
        held[line.region] += 1
    for number in range(len(held) - 1, 0, -1):
        held[page.regions[number].parent] += held[number]
    return max(number for number, count in enumerate(held) if count == len(lines))


def content_region(page: PageLines, in_cluster: np.ndarray) -> int:
    """The article element around the whole cluster, or else the innermost region that holds it and the main headings."""
    region = region_around(page, [line for line, content in zip(page.lines, in_cluster) if content])
    if not page.regions[region].in_article:
        return region_around(page, [line for line, content in zip(page.lines, in_cluster) if content or line.is_title])
    while page.regions[page.regions[region].parent].in_article:
        region = page.regions[region].parent
    return region


def inside(page: PageLines, region: int) -> list[bool]:
    """For every region, whether it is ``region`` or lies in it."""
    found = [number == region for number in range(len(page.regions))]
    for number in range(region + 1, len(found)):
        found[number] = found[page.regions[number].parent]
    return found


def main_text(html: str) -> str:
    """The article's text of one page."""
    page = PageLines()
    # No tag ends behind the last bracket: what follows is text, and the parser need not look for one at every "<".
    end = html.rfind(">") + 1
    page.feed(html[:end])
    page.close()
    page.handle_data(unescape(html[end:].partition("<!--")[0]))
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines])
    ratios = sizes / np.array([max(line.tags, 1) for line in lines])
    reach = len(SMOOTHING) // 2
    smooth = (np.convolve(ratios, SMOOTHING)[reach:-reach] / np.convolve(np.ones(len(lines)), SMOOTHING)[reach:-reach])
    in_cluster = smooth >= min(ratios.std(), smooth.max())
    kept = inside(page, content_region(page, in_cluster))
    # Links make a list where several stand together; a single one belongs to the text around it.
    links = np.array([False, *[not content and line.linked > LINK_SHARE * len(line.text) for line, content in zip(lines, in_cluster)], False])
    listed = links[1:-1] & (links[:-2] | links[2:])
    return "\n\n".join(line.text for line, is_listed in zip(lines, listed) if kept[line.region] and not is_listed)


def extract_text(pages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the main ``text`` of every row's ``html``."""
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*keep, "text"])

    rows = pages.select(*keep, F.col("html").alias("_html"))
    return rows.mapInArrow(extracted, rows.withColumnRenamed("_html", "text").schema)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text and its length for every page of the ``pages`` table."""
    found = extract_text(read_table(spark, folder, "pages"), "page_id", "url")
    return found.withColumn("n_chars", F.length("text").cast("long"))
