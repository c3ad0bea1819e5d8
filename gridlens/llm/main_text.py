"""Extract the main text of web pages by the tag paths that carry it.

A page is read as blocks of text, each at the end of a path of elements. For
every path the text, punctuation and link text of its blocks are added up. Paths
with much text and punctuation per block carry the content, paths of menus and
notices have little of either, or mostly links. The figures are smoothed over
neighbouring blocks, so a short heading between paragraphs counts with them, and
fused into one score; paths above a share of the best one are content. The text
is then taken from the element that holds them, whole.

Elements that can't hold main text (scripts, menus, forms, page headers) and
those named as adverts, notices, comments and the like are never read.

Defined cases: a null or blank page, or one without text, has an empty text; a
page cut off in the middle is read as far as it goes; an empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import tables
from gridlens.llm.word_arrays import in_small_parts

# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("""head script style noscript template title nav footer aside form button select textarea menu dialog iframe object
    svg canvas audio video map""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element closes an open one of the second kind, up to the nearest of the third.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog".split())
# Names of classes and ids of what isn't main text. Beside one of them only words of the second list may stand,
# so "page-sidebar" is a sidebar and "with-sidebar" isn't.
UNWANTED = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices notification alert popup modal overlay newsletter subscribe signup subscription paywall sidebar aside widget widgets related
    recommended recommendations share sharing social menu nav navbar navigation breadcrumb breadcrumbs header footer masthead comment
    comments commentlist disqus reply replies respond discussion login search toolbar pagination pager copyright disclaimer""".split())
PLAIN = frozenset("""site page global main top bottom left right box container wrapper wrap area bar section list block inner outer item items
    links link form user reader readers message text body content unit slot panel row col primary secondary the of and js id post posts
    article articles story news legal media buttons icons""".split())
OF_ARTICLE = re.compile("post|article|entry|story", re.I)
UNWANTED_ANYWAY = frozenset("comment comments commentlist disqus advertisement advert newsletter".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？؟،]")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACES = " \t\n\r\f\v"
WEIGHTS = (1, 3, 1)
CONTENT_SHARE = 0.25
REGION_SHARE = 0.8
MOSTLY_LINKS = 0.6


def is_unwanted(name: str) -> bool:
    """Whether a class or id names something other than main text."""
    parts = {part.lower() for part in NAME_PARTS.findall(name)}
    named = parts & UNWANTED
    return bool(named) and (parts <= UNWANTED | PLAIN or (bool(named & UNWANTED_ANYWAY) and not parts & {"with", "has", "no"}))


def is_header(tag: str, names: list[str]) -> bool:
    return tag == "header" or any(re.search("header|masthead", name, re.I) and is_unwanted(name) for name in names)


@dataclass(slots=True)
class Element:
    tag: str
    label: str
    parents: tuple[int, ...]  # numbers of the elements around it and its own
    read: bool | None  # None: only headings are


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    element: Element

    def is_link(self) -> bool:
        return self.linked > MOSTLY_LINKS * len(self.text)


class PageReader(HTMLParser):
    """Collects the blocks of text of one page; elements left open are closed as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = [Element("", "", (0,), True)]
        self.count = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.link_depth = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, min(self.linked, len(text)), self.open[-1]))
        self.pieces, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        self.end_block()
        del self.open[depth:]
        if self.link_depth > depth:
            self.link_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link_depth = len(self.open)
            elif tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        if tag in EMPTY:
            return
        closed, within = CLOSES.get(tag, ({"p"}, {"table", "td", "th", "button", "object"}))
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in within:
                break
            if self.open[depth].tag in closed:
                self.close_to(depth)
                break
        around = self.open[-1]
        self.count += 1
        given = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden", "style")}
        classes = given.get("class", "").split()
        names = [] if tag in HEADINGS or tag in ("html", "body", "main") else [*classes, given.get("id", "")]
        read = around.read
        if is_header(tag, names):
            # The header of an article has its title; that of a page has nothing to read.
            in_article = any(e.tag in ("article", "main") for e in self.open) or any(OF_ARTICLE.search(n) for n in names)
            read = None if in_article and read is not False else False
        elif (tag in UNREAD or "hidden" in given or given.get("role") in ROLES or any(map(is_unwanted, names))
              or "display:none" in given.get("style", "").replace(" ", "")):
            read = False
        elif read is None and tag in HEADINGS:
            read = True
        label = ".".join([tag, *sorted(n for n in classes if n.isalpha())])
        self.open.append(Element(tag, f"{around.label}/{label}", (*around.parents, self.count), read))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link_depth = 0
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].read:
            self.pieces.append(data)
            if self.link_depth and self.open[-1].tag not in HEADINGS:
                self.linked += len(data.strip(SPACES))


def smoothed(values: list[float]) -> list[float]:
    """Weighted means over each value and its neighbours; there is nothing beyond the ends."""
    reach = len(WEIGHTS) // 2
    padded = [0.0] * reach + values + [0.0] * reach
    return [sum(w * v for w, v in zip(WEIGHTS, padded[i:], strict=False)) / sum(WEIGHTS) for i in range(len(values))]


def path_scores(blocks: list[Block]) -> dict[str, float]:
    """Score of every tag path: text per block, raised by punctuation and lowered by links."""
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for block in blocks:
        total = totals[block.element.label]
        for k, value in enumerate((1, len(block.text), len(PUNCTUATION.findall(block.text)), block.linked)):
            total[k] += value
    ratio = {path: (chars / n * (1 - linked / chars) ** 2, marks / n) for path, (n, chars, marks, linked) in totals.items()}
    texts = smoothed([ratio[b.element.label][0] for b in blocks])
    marks = smoothed([ratio[b.element.label][1] for b in blocks])
    scores: dict[str, float] = defaultdict(float)
    for block, text, mark in zip(blocks, texts, marks, strict=True):
        scores[block.element.label] += text * (1 + math.log1p(mark)) / totals[block.element.label][0]
    for path, (_, chars, _, linked) in totals.items():
        if linked > MOSTLY_LINKS * chars:
            scores[path] = 0.0
    return scores


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of main text among ``blocks``, in page order."""
    marked = next(filter(None, ([b for b in blocks if re.search(rf"/{tag}\b", b.element.label)] for tag in ("article", "main"))), [])
    scores = path_scores(marked or blocks)
    if marked:
        return [b for b in marked if scores[b.element.label] > 0]
    least = CONTENT_SHARE * max(scores.values(), default=0.0)
    chosen = [i for i, b in enumerate(blocks) if scores[b.element.label] > 0 and scores[b.element.label] >= least and not b.is_link()]
    if not chosen:
        return []
    # The innermost element that holds nearly all content, but no single block of it.
    held: dict[int, int] = defaultdict(int)
    for i in chosen:
        for number in blocks[i].element.parents[:-1] or (0,):
            held[number] += len(blocks[i].text)
    region = max(number for number, chars in held.items() if chars >= REGION_SHARE * held[0])
    around = next(b.element for b in blocks if region in b.element.parents)
    first, last = chosen[0], chosen[-1]
    if around.label.split("/")[around.parents.index(region)].split(".")[0] not in ("", "html", "body"):
        inside = [i for i, b in enumerate(blocks) if region in b.element.parents and not b.is_link()]
        first, last = inside[0], inside[-1]
    while first and blocks[first - 1].element.tag in HEADINGS:
        first -= 1
    return [b for i, b in enumerate(blocks) if scores[b.element.label] > 0 and (
        (i < first and b.element.tag == "h1") or (first <= i <= last and (region in b.element.parents or b.element.tag in HEADINGS)))]


def main_text(html: str | None) -> str:
    """The main text of one page, a line per block."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return "\n".join(b.text for b in content_blocks(reader.blocks))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_small_parts(batches, "html"):
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(map(main_text, batch["html"].to_pylist()), pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        extracted, "page_id bigint, url string, text string")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every landed page with its length."""
    return extract_main_text(tables.read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
