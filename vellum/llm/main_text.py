"""Main text of web pages: the article without what surrounds it.

Pages are cut into text blocks, each block is labelled with the whole page in
view, and the main blocks are joined in page order. White space inside a block
becomes one space, and character references are decoded.

Null and empty HTML give an empty text. Unclosed, misplaced and unknown tags are
tolerated, and so are end tags that HTML lets pages leave out. Formulas count as
text. Pages are read whole, and repeated pages are judged alike. An empty table
gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.block_labeller import Block, BlockLabeller, trained_labeller
from vellum.llm.word_runs import slices

#: Pages whose words fill the labeller's training layouts, and the most words taken from them.
SAMPLE_PAGES, SAMPLE_WORDS = 100, 20_000
_PAGE_BYTES = 4 << 20

UNSEEN = set("script style noscript template title svg iframe object select datalist annotation annotation-xml".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
FORMULA = set("math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle mpadded mfenced msub msup msubsup munder mover munderover mtable mtr mtd".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that don't part the text around them.
WITHIN = UNSEEN | INLINE | FORMULA
#: Elements that end at the next of their kind: the kind, and the elements beyond which it doesn't reach.
ENDED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}


class _Reader(HTMLParser):
    """Collects a page's blocks. Only tags that don't run within a line part them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, str]] = []
        #: How often each element is open, from the outermost in.
        self._around: Counter[str] = Counter()
        self._paragraph: int | None = None
        self._unseen = 0
        self._text: list[str] = []
        self._path: tuple[str, ...] = ()

    def part(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._path, text))
        self._text = []

    def _close(self, k: int) -> None:
        for tag, element in self._open[k:]:
            self._unseen -= tag in UNSEEN
            self._around[element] -= 1
            if not self._around[element]:
                del self._around[element]
        del self._open[k:]
        if self._paragraph is not None and self._paragraph >= k:
            self._paragraph = None

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags:
                self._close(k)
            elif self._open[k][0] not in within:
                continue
            break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag not in WITHIN:
            self.part()
            # A new block ends an open paragraph.
            if self._paragraph is not None:
                self._close(self._paragraph)
            if tag in ENDED_BY_NEXT:
                self._close_last(*ENDED_BY_NEXT[tag])
        if tag not in EMPTY:
            if tag == "p":
                self._paragraph = len(self._open)
            names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            self._open.append((tag, f"{tag} {names}" if names else tag))
            self._around[self._open[-1][1]] += 1
            self._unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in WITHIN:
            self.part()
        self._close_last({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            if not any(map(str.strip, self._text)):
                self._path = tuple(self._around)
            self._text.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.part()
    return reader.blocks


def learn_blocks(pages: DataFrame) -> BlockLabeller:
    """A labeller trained with words of ``SAMPLE_PAGES`` different ``pages`` (``html``)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch["html"]:
                found = {word for _, text in page_blocks(html.as_py()) for word in text.split()}
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string())})

    drawn = pages.where("html is not null").select("html", F.xxhash64("html").alias("draw"))
    last = drawn.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).agg(F.max("draw")).first()[0]
    sample = drawn.where(F.col("draw") <= F.lit(last).cast("long")).groupBy("draw").agg(F.any_value("html").alias("html"))
    found = sample.select("html").mapInArrow(words, "word string").distinct().orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS)
    return trained_labeller([row["word"] for row in found.collect()])


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id, url, text`` of ``pages`` (``page_id``, ``url``, ``html``)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "html", _PAGE_BYTES)):
            pages = [page_blocks(html) for html in batch["html"].to_pylist()]
            texts = [
                " ".join(text for (_, text), is_main in zip(blocks, kept) if is_main)
                for blocks, kept in zip(pages, labeller.label(pages))
            ]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return pages.mapInArrow(extract, "page_id long, url string, text string")
