"""Extract the main text of web pages with a conditional random field over their blocks.

A page is the sequence of its leaf blocks: the text between the starts and ends of
block elements. Each block has features of the elements around it and of its text.
A linear-chain model, trained on labelled pages, scores the features and the changes
between main text and the rest, and the best labelling of a page decides what stays.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.sample_pages import labelled_pages

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr"
    " math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = frozenset("head title script style noscript template textarea select option button svg iframe object canvas audio video".split())
#: Elements that end when one of the second set starts inside them.
_CLOSED_BY = {
    "p": None,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
}
_IN_HEAD = frozenset("base link meta title style script noscript template".split())


class Element(NamedTuple):
    """An open element: its tag and features, the block element around it, and its place among the open ones."""

    tag: str
    names: list[str]
    around: Element | None
    place: int
    number: int


class Blocks(HTMLParser):
    """Collects a page's blocks as (element around it, features of its text, text).

    Blocks share the elements around them, so a page takes room and time in
    proportion to its length, however deeply it is nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[Element | None, list[str], str]] = []
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()
        self.block: Element | None = None
        self.unseen = self.links = self.linked = self.blocks = 0
        self.parts: list[str] = []

    def _end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((self.block, text_features(text, self.linked), text))
        self.parts, self.linked = [], 0

    def _close(self, place: int) -> None:
        outer = next((element for element in self.open[place:] if element.tag not in _INLINE), None)
        if outer:
            self._end_block()
            self.block = outer.around
        for element in self.open[place:]:
            self.count[element.tag] -= 1
            self.unseen -= element.tag in _UNSEEN
            self.links -= element.tag == "a"
        del self.open[place:]

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in _IN_HEAD:
            self._end_head()
        if tag not in _INLINE:
            self._end_block()
            if self.block and self.block.tag in _CLOSED_BY and (self.block.tag == "p" or tag in _CLOSED_BY[self.block.tag]):
                self._close(self.block.place)
        if tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            names = [] if tag in _INLINE else [f"<{tag}>"]
            if tag not in _INLINE:
                for key, value in attrs:
                    if key in ("class", "id", "role") and value:
                        names += [f".{word}" for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())]
            element = Element(tag, names, self.block, len(self.open), self.blocks)
            self.open.append(element)
            if tag not in _INLINE:
                self.block, self.blocks = element, self.blocks + 1
            self.count[tag] += 1
            self.unseen += tag in _UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag):
        if self.count[tag]:
            self._close(next(place for place in range(len(self.open) - 1, -1, -1) if self.open[place].tag == tag))

    def handle_data(self, data):
        if self.unseen and data.strip():
            self._end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    @classmethod
    def parsed(cls, html: str) -> list[tuple[Element | None, list[str], str]]:
        parser = cls()
        parser.feed(html)
        parser.close()
        parser._end_block()
        return parser.found

    @classmethod
    def of(cls, html: str) -> list[tuple[list[str], str]]:
        """The blocks as (all features, text), which repeats those of the elements around them; for training pages."""
        return [([*(name for element in reversed(list(_outwards(around))) for name in element.names), *_nearest(around), *own], text) for around, own, text in cls.parsed(html)]


def _outwards(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.around


def _nearest(element: Element | None) -> list[str]:
    """Features of the innermost element that has a class, id or role."""
    return next((["^" + name for name in outer.names] for outer in _outwards(element) if len(outer.names) > 1), [])


def text_features(text: str, linked: int) -> list[str]:
    """Features of a block's own text: its length, how much of it is links, and how it ends."""
    blanks = text.count(" ")
    length = next(k for k, most in enumerate((0, 3, 9, 24, 10**9)) if blanks <= most)
    share = 0 if not linked else 1 if linked * 2 < len(text) else 2
    return ["bias", f"words{length}", f"links{share}", f"stop{text[-1] in '.!?…'}", f"mark{'©' in text}"]


class Field:
    """Weights of a two-label chain: of the features for the main text, and of each change of label."""

    def __init__(self, weights: dict[str, float], changes: np.ndarray):
        self.weights, self.changes = weights, changes

    def labels(self, blocks: list[list[str]]) -> list[int]:
        """The best labelling, 1 for main text, by Viterbi's algorithm."""
        return self._best([self._sum(features) for features in blocks])

    def _sum(self, features: Iterable[str]) -> float:
        return sum(self.weights.get(name, 0.0) for name in features)

    def _scores(self, blocks: list[tuple[Element | None, list[str], str]]) -> Iterator[float]:
        """The score of each block for the main text; that of the elements around it is summed once for each element."""
        known: dict[int, tuple[float, float]] = {-1: (0.0, 0.0)}
        for around, own, _ in blocks:
            new = list(itertools.takewhile(lambda element: element.number not in known, _outwards(around)))
            for element in reversed(new):
                total, nearest = known[element.around.number if element.around else -1]
                if len(element.names) > 1:
                    nearest = self._sum("^" + name for name in element.names)
                known[element.number] = total + self._sum(element.names), nearest
            yield sum(known[around.number if around else -1]) + self._sum(own)

    def _best(self, scores: list[float]) -> list[int]:
        (stay, enter), (leave, keep) = self.changes.tolist()
        rest, main, steps = 0.0, 0.0, []
        for place, score in enumerate(scores):
            if place:
                from_main, to_main = main + leave > rest + stay, main + keep > rest + enter
                rest, main = (main + leave if from_main else rest + stay), (main + keep if to_main else rest + enter)
                steps.append((from_main, to_main))
            main += score
        label = int(main > rest)
        result = [label]
        for step in reversed(steps):
            label = int(step[label])
            result.append(label)
        return result[::-1] if scores else []

    def text(self, html: str | None) -> str:
        """The main text of a page, one block a line."""
        blocks = Blocks.parsed(html or "")
        return "\n".join(text for (*_, text), main in zip(blocks, self._best(list(self._scores(blocks))), strict=True) if main)


def train(pages: Iterable[tuple[list[list[str]], list[int]]], epochs: int = 25, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit a field to pages (features of the blocks, labels), by the gradient of their likelihood."""
    pages = [page for page in pages if page[0]]
    names = {name: k for k, name in enumerate(Counter(name for blocks, _ in pages for block in blocks for name in block))}
    rows = [(np.array([names[n] for b in blocks for n in b]), np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]), np.array(y)) for blocks, y in pages]
    weights, changes = np.zeros(len(names)), np.zeros((2, 2))
    squares, change_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for group in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 10)):
            slope, change_slope = decay * weights, decay * changes
            for k in group:
                found, block, labels = rows[k]
                scores = np.zeros((len(labels), 2))
                scores[:, 1] = np.bincount(block, weights[found], len(labels))
                single, double = marginals(scores, changes)
                slope += np.bincount(found, (single - labels)[block], len(names)) / len(group)
                np.add.at(double, (labels[:-1], labels[1:]), -1)
                change_slope += double / len(group)
            squares += slope**2
            change_squares += change_slope**2
            weights -= rate * slope / np.sqrt(squares) * 3
            changes -= rate * change_slope / np.sqrt(change_squares)
    return Field(dict(zip(names, weights.tolist(), strict=True)), changes)


def marginals(scores: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of label 1 at each place of a chain, and the expected number of each change."""
    local, moves = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(changes)
    forth, back = np.empty_like(local), np.ones_like(local)
    forth[0] = local[0] / local[0].sum()
    for k in range(1, len(local)):
        step = (forth[k - 1] @ moves) * local[k]
        forth[k] = step / step.sum()
    for k in range(len(local) - 2, -1, -1):
        step = moves @ (local[k + 1] * back[k + 1])
        back[k] = step / step.sum()
    both = forth * back
    pairs = forth[:-1, :, None] * moves * (local[1:] * back[1:])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_extractor(spark: SparkSession, pages: Iterable[tuple[str, list[int]]] | None = None) -> Callable[[Column], Column]:
    """Train on labelled pages (html, label of each block); returns the main text of a column of pages.

    Without pages of one's own, those of `sample_pages` are taken. Character
    references are decoded, and white space inside a block becomes one blank. A
    null or empty page, or one without main text, gives an empty text.
    """
    field = spark.sparkContext.broadcast(train(([b[0] for b in Blocks.of(html)], labels) for html, labels in pages or labelled_pages()))

    @F.arrow_udf("string")
    def main_text(pages: pa.Array) -> pa.Array:
        return pa.array([field.value.text(page.as_py()) for page in pages], pa.string())

    return main_text
