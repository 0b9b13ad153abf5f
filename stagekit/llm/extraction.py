"""The main text of web pages, found by a graphical model on the tree of their blocks.

Each block of a page (a paragraph, heading, list, box) is part of the article, of the frame that holds the
article, or of the rest. How a block looks (its tag, the words of its class, how long its own text is and how
much of that links elsewhere) and what the block around it is both speak for one of these. Messages are summed up
the tree and then passed down it, which gives the probability of each block given the whole page. Both
kinds of evidence are learned from labelled pages by counting.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagekit.llm.common import use_small_batches
from stagekit.llm.page_layouts import labelled_page

#: Labelled pages to learn from, by default.
TRAINING_PAGES = 2000
#: Elements that begin a block of their own; all others belong to the text around them.
BLOCKS = frozenset(
    "address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content isn't text of the page.
HIDDEN = frozenset("canvas iframe noembed noframes noscript object script select style svg template textarea title xmp".split())
#: Open elements that the start of another one ends, and the elements that keep them open.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, set()),
}
#: Blocks that may stand in a paragraph.
IN_PARAGRAPH = frozenset(("button", "label", "option", "td", "th", "tr", "tbody"))
LENGTHS = (1, 20, 60, 150, 400)
#: How much a block's tag and size count beside its names: they depend on each other.
SHAPE_WEIGHT = 0.7
#: What a block may be, and the marks of labelled pages for it.
FRAME, MAIN, REST = LABELS = range(3)
MARKS = {"main": MAIN, "other": REST}

_TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?|<[!?/][^>]*>?""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A block element: its place in the tree, what names it, and how much text it has of its own."""

    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    part: str | None = None
    chars: int = 0
    linked: int = 0
    #: The same with all blocks below.
    all_chars: int = 0
    all_linked: int = 0

    def look(self) -> tuple:
        """What the model sees of the block: blocks of equal looks have equal signs."""
        return self.tag, self.names, bisect(LENGTHS, self.chars), 2 * self.all_linked > self.all_chars


def signs(tag: str, names: frozenset[str], size: int, links: bool) -> list[str]:
    """The signs of a look: its tag and size, each with whether most of the text is links, and its names."""
    kind = "links" if links else "plain"
    return [f"<{tag}> {kind}", f"{size} {kind}", *names]


@dataclass
class Page:
    """The blocks of a page in order, its body first, and its texts, each with the index of its block."""

    blocks: list[Block] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def _names(attributes: str) -> tuple[frozenset[str], str | None]:
    words, part = set(), None
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            words.update(w.lower() for w in _NAME_WORDS.findall("".join(values)))
        elif name == "data-part":
            part = "".join(values)
    return frozenset(words), part


@lru_cache(maxsize=64)
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I)


def read_page(html: str) -> Page:
    """The blocks and texts of any HTML, well formed or not; a block's white space becomes single spaces."""
    page = Page([Block(-1, "body")])
    blocks, open_ = page.blocks, [0]
    pieces: list[str] = []
    links = linked = at = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(unescape(text))
        if links:
            linked += len(text)

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.texts.append((open_[-1], text))
            blocks[open_[-1]].chars += len(text)
            blocks[open_[-1]].linked += linked
        pieces.clear()
        linked = 0

    while match := _TAG.search(html, at):
        if match.start() > at:
            add(html[at : match.start()])
        at = match.end()
        end, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if tag in HIDDEN and not end:
            closing = _end_of(tag).search(html, at)
            if closing:
                at = closing.end()
            elif tag in ("script", "style"):
                at = len(html)
        elif tag == "a":
            links = not end
        elif tag == "br":
            pieces.append(" ")
        elif tag == "body" and not end:
            blocks[0].names, blocks[0].part = _names(attributes)
        elif tag in BLOCKS:
            flush()
            if end:
                for k in range(len(open_) - 1, 0, -1):
                    if blocks[open_[k]].tag == tag:
                        del open_[k:]
                        break
                continue
            if blocks[open_[-1]].tag == "p" and tag not in IN_PARAGRAPH:
                open_.pop()
            if tag in ENDED_BY:
                ended, kept_by = ENDED_BY[tag]
                cut = len(open_)
                for k in range(len(open_) - 1, 0, -1):
                    if blocks[open_[k]].tag in kept_by:
                        break
                    if blocks[open_[k]].tag in ended:
                        cut = k
                del open_[cut:]
            blocks.append(Block(open_[-1], tag, *_names(attributes)))
            if tag != "hr":
                open_.append(len(blocks) - 1)
    add(html[at:])
    flush()
    for block in reversed(blocks):
        block.all_chars += block.chars
        block.all_linked += block.linked
        if block.parent >= 0:
            blocks[block.parent].all_chars += block.all_chars
            blocks[block.parent].all_linked += block.all_linked
    return page


@dataclass(frozen=True)
class PageModel:
    """What was learned: log probabilities of each sign by label, P(block's label | parent's), and P(body's label)."""

    signs: dict[str, tuple[float, ...]]
    follows: tuple[tuple[float, ...], ...]
    body: tuple[float, ...]

    def evidence(self, look: tuple) -> list[float]:
        """How well a block's look alone speaks for each label; signs never seen say nothing."""
        weights = [SHAPE_WEIGHT, SHAPE_WEIGHT, *[1.0] * len(look[1])]
        known = [(w, self.signs[s]) for w, s in zip(weights, signs(*look), strict=True) if s in self.signs]
        logs = [sum(w * v[label] for w, v in known) for label in LABELS]
        most = max(logs)
        return [max(exp(v - most), 1e-30) for v in logs]

    def marginals(self, blocks: list[Block]) -> list[list[float]]:
        """The probability of each label for each block, given the whole page."""
        follows, n = self.follows, len(blocks)
        looks = [block.look() for block in blocks]
        evidence = {look: self.evidence(look) for look in set(looks)}
        below = [evidence[look] for look in looks]
        upward = [[1.0] * 3] * n
        for k in range(n - 1, 0, -1):  # children come after their parents
            own = below[k]
            upward[k] = message = _shares([f[0] * own[0] + f[1] * own[1] + f[2] * own[2] for f in follows])
            parent = blocks[k].parent
            below[parent] = _shares([a * m for a, m in zip(below[parent], message, strict=True)])
        around = [list(self.body)] + [[0.0] * 3] * (n - 1)
        out = [_shares([a * b for a, b in zip(self.body, below[0], strict=True)])]
        for k in range(1, n):
            parent = blocks[k].parent
            rest = [a * b / m for a, b, m in zip(around[parent], below[parent], upward[k], strict=True)]
            around[k] = own = _shares([sum(r * f[label] for r, f in zip(rest, follows, strict=True)) for label in LABELS])
            out.append(_shares([a * b for a, b in zip(own, below[k], strict=True)]))
        return out

    def main_text(self, html: str) -> str:
        """The texts of the blocks that belong to the article, one to a line."""
        page = read_page(html)
        found = self.marginals(page.blocks)
        return "\n".join(text for block, text in page.texts if found[block][MAIN] >= 0.5)


def _shares(values: list[float]) -> list[float]:
    total = sum(values)
    return [max(v / total, 1e-100) for v in values]


def block_labels(blocks: list[Block]) -> list[int]:
    """The labels of a labelled page's blocks: their own mark, or else what holds for the block around."""
    labels: list[int] = []
    for block in blocks:
        labels.append(MARKS[block.part] if block.part else labels[block.parent] if labels else FRAME)
    return labels


def _observed(html: str) -> Iterator[tuple[str, int, int]]:
    """(sign, parent's label, label) for each block of a labelled page; '' stands for the block itself.

    The body has no parent; its own label is counted under ``<>``.
    """
    blocks = read_page(html).blocks
    labels = block_labels(blocks)
    for block, label in zip(blocks, labels, strict=True):
        yield ("", labels[block.parent], label) if block.parent >= 0 else ("<>", FRAME, label)
        for sign in signs(*block.look()):
            yield sign, FRAME, label


def model_of_counts(seen: dict[tuple[str, int, int], int]) -> PageModel:
    """The model that fits the counts of ``_observed``."""
    blocks = [[seen.get(("", up, label), 0) + 0.1 for label in LABELS] for up in LABELS]
    totals = [sum(row[label] for row in blocks) for label in LABELS]
    # One more of each, in proportion to the labels, keeps rare signs from deciding alone.
    prior = [t / sum(totals) for t in totals]
    found = {
        sign: tuple(log((seen.get((sign, FRAME, label), 0) + prior[label]) / totals[label]) for label in LABELS)
        for sign in sorted({s for s, *_ in seen} - {"", "<>"})
    }
    bodies = [seen.get(("<>", FRAME, label), 0) + 0.1 for label in LABELS]
    return PageModel(found, tuple(tuple(n / sum(row) for n in row) for row in blocks), tuple(n / sum(bodies) for n in bodies))


def learn_pages(labelled: DataFrame, html_col: str = "html") -> PageModel:
    """Learn from pages whose elements say by ``data-part`` what they are: ``main`` or ``other``.

    An element's mark holds for all below it, up to the next mark; what has none is the frame. Counts are added
    up by Spark; only one number for each sign and label reaches the driver. Null pages are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(seen for html in batch[html_col].dropna() for seen in _observed(html))
            yield pd.DataFrame([(*seen, n) for seen, n in found.items()], columns=["sign", "up", "label", "n"])

    counted = labelled.select(html_col).mapInPandas(count, "sign string, up int, label int, n long")
    rows = counted.groupBy("sign", "up", "label").agg(F.sum("n").alias("n")).collect()
    return model_of_counts({(r["sign"], r["up"], r["label"]): r["n"] for r in rows})


def training_pages(spark: SparkSession, pages: int = TRAINING_PAGES) -> DataFrame:
    """Labelled pages in common layouts, the same ones each time."""
    make = F.pandas_udf(lambda seeds: seeds.map(labelled_page), "string")
    return spark.range(pages).select(make("id").alias("html"))


def main_text(html: Column, model: PageModel) -> Column:
    """The main text of whole pages; empty where a page is null or has none.

    Character references are decoded, white space within a block becomes one space, and the article's
    blocks stand on lines of their own.
    """
    use_small_batches()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: model.main_text(html or ""))

    return extract(html)
