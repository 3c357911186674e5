"""Main text of web pages from parser events and text-to-tag ratios.

A streaming parser turns the page into blocks of text and leaves out what its
tags or class names mark as furniture.  Names do not hide an element that turns
out to hold the article.  Each block gets the ratio of its text
to the tags around it.  Smoothed over neighbouring blocks, the ratios split
into two clusters by their standard deviation; sections with a block in the
upper cluster are content and keep all of their blocks, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_TEXT_SCHEMA = "page_id long, url string, text string, n_chars long"
SMOOTHING = 1.0

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that lie inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that are never part of an article's text.
FURNITURE = set("script style noscript template head title nav footer aside form button select textarea iframe svg canvas object dialog menu".split())
# Elements whose blocks are judged together.
SECTIONS = set("article main section div td body".split())
# Elements that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
# Elements whose end tag may be missing: those that a new one of their kind ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"tr"}, "tbody": {"tbody", "thead", "tfoot"}, "thead": {"tbody", "thead", "tfoot"}, "tfoot": {"tbody", "thead", "tfoot"},
}
# What a new list entry looks past to find the one before; table parts look up to their table.
LOOSE = INLINE | {"p", "div", "address"}
TABLE_PARTS = set("td th tr tbody thead tfoot".split())
# Class, id and role names of menus, notices, adverts and reader comments.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav|navbar|navigation|menu|breadcrumbs?"
    r"|sidebar|footer|header|masthead|comments?|disqus|newsletter|subscribe|share|sharing|social|related|popup|modal)(?=$|[\s_-])",
    re.I,
)
# Names that tell how a page is laid out or head an article, such as has-sidebar, sidebar-right and article-header.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:\S*[_-])?(?:has|no|with|without)[_-]\S*|\S*sidebar[_-]+(?:left|right|open|closed|enabled|disabled)"
    r"|\S*comments?[_-]+(?:open|closed|enabled|disabled)|(?:\S*[_-])?(?:article|content|entry|post|story|section)[_-]+(?:header|sidebar\S*))(?!\S)",
    re.I,
)
# Names of lists whose entries are often articles of their own.
LIST_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|promo\w*|sponsor\w*)(?=$|[\s_-])", re.I)


class PageBlocks(HTMLParser):
    """Collects (section, text, tags) for every block of text outside the furniture.

    Blocks in elements that only their names hide wait until the end of the
    page, as an article may still follow inside the element.  Elements without
    an end tag end where HTML ends them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open elements as (tag, hidden, section), and how many are open of each tag.
        self.open: list[tuple[str, bool, int]] = []
        self.count: Counter[str] = Counter()
        # Open elements with a furniture name as (depth, name, lists among them); names count from 1.
        self.named: list[tuple[int, int, int]] = []
        self.outer, self.hiding = [0], [False]
        self.blocks: list[tuple[int, str, int, int]] = []
        self.parts: list[str] = []
        self.tags = self.sections = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][2] if self.open else 0, text, self.tags, self.named[-1][1] if self.named else 0))
            self.tags = 0
        self.parts.clear()

    def _close(self, depth: int) -> None:
        """End the elements from ``depth`` on."""
        if self.named and self.named[-1][0] >= depth:
            self._end_block()
        self.count.subtract(tag for tag, _, _ in self.open[depth:])
        del self.open[depth:]
        while self.named and self.named[-1][0] >= depth:
            self.named.pop()

    def _end_unclosed(self, tag: str) -> None:
        """End the paragraph, list entry or table part that a new ``tag`` ends."""
        if tag in ENDS_PARAGRAPH and self.count["p"]:
            depth = len(self.open) - 1
            while self.open[depth][0] in INLINE and depth:
                depth -= 1
            if self.open[depth][0] == "p":
                self._close(depth)
        ended = ENDED_BY.get(tag, ())
        if any(self.count[other] for other in ended):
            for depth in range(len(self.open) - 1, -1, -1):
                other = self.open[depth][0]
                if other in ended:
                    self._close(depth)
                    break
                if other == "table" or tag not in TABLE_PARTS and other not in LOOSE:
                    break

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
            self._end_unclosed(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, hidden, section = self.open[-1] if self.open else ("", False, 0)
        in_article = self.count["article"] + self.count["main"] > 0
        if tag in SECTIONS and not in_article:
            self.sections += 1
            section = self.sections
        hidden = hidden or tag in FURNITURE or (tag == "header" and not in_article)
        names = LAYOUT_NAMES.sub("", " ".join(value for name, value in attrs if name in ("class", "id", "role") and value))
        _, name, lists = self.named[-1] if self.named else (0, 0, 0)
        if tag in ("article", "main") and not hidden:
            if tag == "main" or not lists:
                # Elements around one that is already shown are shown too.
                while self.hiding[name]:
                    self.hiding[name] = False
                    name = self.outer[name]
        elif tag in INLINE:
            hidden = hidden or bool(FURNITURE_NAMES.search(names))
        elif tag not in ("html", "body", "article", "main") and FURNITURE_NAMES.search(names):
            self.outer.append(name)
            self.hiding.append(True)
            self.named.append((len(self.open), len(self.hiding) - 1, lists + bool(LIST_NAMES.search(names))))
        self.open.append((tag, hidden, section))
        self.count[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                break
            if self.open[depth][0] in SECTIONS and tag in INLINE | {"p", "li"}:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)

    def finish(self) -> list[tuple[int, str, int]]:
        self.close()
        self._end_block()
        # An element is hidden by its own name or by one around it, which always has a smaller number.
        for name in range(1, len(self.hiding)):
            self.hiding[name] |= self.hiding[self.outer[name]]
        shown, tags = [], 0
        for section, text, own, name in self.blocks:
            tags += own
            if not self.hiding[name]:
                shown.append((section, text, tags))
                tags = 0
        return shown


def content_sections(blocks: list[tuple[int, str, int]]) -> set[int]:
    """Sections with a block whose smoothed text-to-tag ratio reaches the upper cluster."""
    ratios = np.array([len(text) / max(1, tags) for _, text, tags in blocks])
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    return {blocks[i][0] for i in np.flatnonzero(smooth >= smooth.std() - 1e-9)}


def main_text(html: str | None) -> str:
    """The content blocks in page order, one per line; empty if the page has none.

    A tag cut off at the end of the page is ignored.
    """
    parser = PageBlocks()
    parser.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    blocks = parser.finish()
    if not blocks:
        return ""
    content = content_sections(blocks)
    return "\n".join(text for section, text, _ in blocks if section in content)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length for every page; null html counts as empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, PAGE_TEXT_SCHEMA)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
