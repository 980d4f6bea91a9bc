"""Headline element matching over one HTML page (runs inside Spark tasks).

A page is parsed once with the standard library's ``html.parser`` into a flat
list of elements and text nodes; each rule then scans that list. The tree rules
follow lenient parsing of real-world pages:

* tag and attribute names are lower case; attribute values keep their case;
* an end tag closes everything opened since its matching start tag, and an end
  tag with no open match is ignored; a ``p`` does not close an open ``p``;
* void elements such as ``br`` hold nothing;
* comments, and the contents of ``script`` and ``style``, give no elements and no
  text; elements inside ``template`` match, but give no text;
* a text node made only of ASCII whitespace becomes one newline if it holds
  one, else one space, unless it stands in ``pre`` or ``textarea``; entities are
  decoded;
* elements still open at the end of the page end there, and a cut-off tag or
  comment at the very end is dropped.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run on executors; pickling the module by value means
# executors need nothing installed beyond PySpark and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold content.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
})
# Elements whose contents are neither elements nor text of the page.
RAW_CONTAINERS = frozenset({"script", "style"})
# Elements whose contents give no text, and those that keep white space as written.
SILENT_CONTAINERS = RAW_CONTAINERS | {"template"}
VERBATIM_CONTAINERS = frozenset({"pre", "textarea"})
# The characters a whitespace-only text node may consist of.
ASCII_SPACES = frozenset(" \n\t\x0c\r")

_CLASS_GAP = re.compile(r"[ \t\n\f\r]+")

# A rule: (rule_index, tag or None for any, {attribute: value} or None for none).
Rule = tuple[int, "str | None", "dict[str, str] | None"]


class _PageCollector(HTMLParser):
    """Records every element with its attributes and the span of text nodes it holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        # [tag, attrs, first text node, end text node (None while open)]
        self.elements: list[list] = []
        self._stack: list[tuple[str, int | None]] = []
        self._pending: list[str] = []
        # How many open elements are of each kind of container.
        self._raw = self._silent = self._verbatim = 0

    def _flush(self) -> None:
        if not self._pending:
            return
        node = "".join(self._pending)
        self._pending = []
        if not node:
            return
        if not self._verbatim and all(ch in ASCII_SPACES for ch in node):
            node = "\n" if "\n" in node else " "
        if not self._silent:
            self.texts.append(node)

    def _enter(self, tag: str, step: int = 1) -> None:
        self._raw += step * (tag in RAW_CONTAINERS)
        self._silent += step * (tag in SILENT_CONTAINERS)
        self._verbatim += step * (tag in VERBATIM_CONTAINERS)

    def handle_starttag(self, tag, attrs):
        self._flush()
        index = None
        if not self._raw:
            values = {}
            for key, value in attrs:
                values[key] = "" if value is None else value
            index = len(self.elements)
            self.elements.append([tag, values, len(self.texts), None])
        if tag in VOID_ELEMENTS:
            if index is not None:
                self.elements[index][3] = len(self.texts)
            return
        self._stack.append((tag, index))
        self._enter(tag)

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self._stack) - 1, -1, -1):
            if self._stack[depth][0] == tag:
                break
        else:
            return
        while len(self._stack) > depth:
            name, index = self._stack.pop()
            if index is not None:
                self.elements[index][3] = len(self.texts)
            self._enter(name, -1)

    def handle_data(self, data):
        self._pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.upper().startswith("CDATA["):
            self._pending.append(data[6:])
            self._flush()

    def finish(self) -> None:
        """End of page: drop a cut-off tag or comment, then close what is open."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        self.close()
        self._flush()
        end = len(self.texts)
        while self._stack:
            _, index = self._stack.pop()
            if index is not None:
                self.elements[index][3] = end


def parse_page(html: str) -> _PageCollector:
    """Parse one page into its element list and text nodes."""
    collector = _PageCollector()
    try:
        collector.feed(html)
        collector.finish()
    except (AssertionError, ValueError):
        collector._flush()
        end = len(collector.texts)
        for element in collector.elements:
            if element[3] is None:
                element[3] = end
    return collector


def _attribute_matches(name: str, wanted: str, actual: str | None) -> bool:
    if actual is None:
        return False
    if actual == wanted:
        return True
    if name == "class":
        return wanted in _CLASS_GAP.split(actual)
    return False


def element_matches(tag: str, attrs: dict[str, str], rule_tag: str | None,
                    rule_attrs: dict[str, str] | None) -> bool:
    """Whether an element satisfies a rule's tag and every one of its attributes."""
    if rule_tag is not None and tag != rule_tag:
        return False
    if rule_attrs:
        for name, wanted in rule_attrs.items():
            if not _attribute_matches(name, wanted, attrs.get(name)):
                return False
    return True


def match_rules(html: str, rules: Sequence[Rule]) -> Iterable[tuple[int, int, str]]:
    """Yield ``(rule_index, match_index, text)`` for each rule, in document order.

    A rule with neither a tag nor an attribute condition (``[0, 0]``) matches
    nothing; an empty attribute condition is met by every element.
    """
    page = parse_page(html)
    texts = page.texts
    for rule_index, rule_tag, rule_attrs in rules:
        if rule_tag is None and rule_attrs is None:
            continue
        match_index = 0
        for tag, attrs, start, end in page.elements:
            if element_matches(tag, attrs, rule_tag, rule_attrs):
                match_index += 1
                yield rule_index, match_index, "".join(texts[start:end])


# So many pages are held as Python text, with what was found on them, at a time.
PAGES_AT_ONCE = 16


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pages in slices of a few pages, so that memory does not grow with the batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


MATCH_ARROW_SCHEMA = pa.schema([
    ("capture_id", pa.int64()), ("site", pa.string()), ("fetched_at", pa.timestamp("us")),
    ("rule_index", pa.int32()), ("match_index", pa.int32()), ("text", pa.string())])


def matches_of_batches(batches: Iterator[pa.RecordBatch],
                       fixed_rules: list | None) -> Iterator[pa.RecordBatch]:
    """Matches of each page of each Arrow batch, as Arrow batches of a few pages' matches.

    Input columns: ``capture_id``, ``site``, ``fetched_at``, ``html`` and, unless
    ``fixed_rules`` applies to every page, ``rules`` (a list of
    ``{rule_index, tag, attrs}`` per page). Output rows carry the page's first
    three columns and ``rule_index``, ``match_index`` and ``text``.
    """
    for batch in _few_pages(batches):
        htmls = batch.column("html").to_pylist()
        site_rules = None if fixed_rules is not None else batch.column("rules").to_pylist()
        rows, rule_idx, match_idx, texts = [], [], [], []
        for row, html in enumerate(htmls):
            if html is None:
                continue
            if fixed_rules is not None:
                rules = fixed_rules
            else:
                rules = sorted(
                    ((r["rule_index"], r["tag"], None if r["attrs"] is None else dict(r["attrs"]))
                     for r in (site_rules[row] or [])), key=lambda rule: rule[0])
            for rule_index, match_index, text in match_rules(html, rules):
                rows.append(row)
                rule_idx.append(rule_index)
                match_idx.append(match_index)
                texts.append(text)
        take = pa.array(rows, type=pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("capture_id").take(take),
            batch.column("site").take(take),
            batch.column("fetched_at").take(take),
            pa.array(rule_idx, type=pa.int32()),
            pa.array(match_idx, type=pa.int32()),
            pa.array(texts, type=pa.string()),
        ], schema=MATCH_ARROW_SCHEMA)


def candidate_rules(html: str) -> Iterable[tuple[str | None, str | None, str | None, bytes]]:
    """Every rule that some element of a page meets, with the digest of each non-empty cleaned text it selects.

    Rules are a tag, an attribute value, or both, as ``(tag, attribute, value)`` with
    null for what a rule leaves open; each class of an element is a value of its own.
    """
    page = parse_page(html)
    found = set()
    for tag, attrs, start, end in page.elements:
        title = "".join(page.texts[start:end]).strip()
        if not title:
            continue
        digest = hashlib.md5(title.replace("\n", " ").encode("utf-8", "replace")).digest()
        found.add((tag, None, None, digest))
        for name, whole in attrs.items():
            for value in filter(None, _CLASS_GAP.split(whole)) if name == "class" else (whole,):
                found.add((None, name, value, digest))
                found.add((tag, name, value, digest))
    return found


def candidates_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``candidate_rules`` of each page of Arrow batches with ``site`` and ``html``, as rows with their site."""
    names = ["site", "tag", "attribute", "value", "digest"]
    for batch in _few_pages(batches):
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist(), strict=True):
            rows = [(site, *rule) for rule in candidate_rules(html or "")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            kinds = [pa.string()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)
