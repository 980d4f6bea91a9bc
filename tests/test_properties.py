"""Property tests: the HTML matcher against generated trees, positions against a sort."""

from __future__ import annotations

import html as htmllib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse.operators.html_match import match_rules
from feedpulse.operators.positions import ordered_positions

TAGS = ["div", "h2", "span", "a", "p"]
CLASSES = ["headline", "big", "x"]
WORDS = st.text(alphabet="ab &<>\"'é\xa0", min_size=0, max_size=6)


@st.composite
def trees(draw, depth=0):
    tag = draw(st.sampled_from(TAGS))
    classes = draw(st.lists(st.sampled_from(CLASSES), max_size=2, unique=True))
    children = []
    for _ in range(draw(st.integers(0, 3 if depth < 3 else 0))):
        if draw(st.booleans()):
            children.append(draw(WORDS))
        else:
            children.append(draw(trees(depth=depth + 1)))
    return tag, classes, children


def render(node) -> str:
    if isinstance(node, str):
        return htmllib.escape(node, quote=False)
    tag, classes, children = node
    attr = f' class="{" ".join(classes)}"' if classes else ""
    return f"<{tag}{attr}>" + "".join(render(c) for c in children) + f"</{tag}>"


def text_of(node) -> str:
    if isinstance(node, str):
        return node
    return "".join(text_of(c) for c in node[2])


def walk(node):
    if isinstance(node, str):
        return
    yield node
    for child in node[2]:
        yield from walk(child)


@settings(max_examples=400, deadline=None)
@given(st.lists(trees(), min_size=1, max_size=4), st.sampled_from(TAGS),
       st.sampled_from(CLASSES))
def test_matches_equal_a_tree_walk(forest, tag, cls):
    page = "".join(render(t) for t in forest)
    rules = [(1, tag, None), (2, None, {"class": cls}), (3, tag, {"class": cls})]
    got = list(match_rules(page, rules))
    elements = [e for t in forest for e in walk(t)]

    def expected_text(e):
        # Adjacent strings form one text node; a node of spaces only becomes one
        # space (the words hold no other ASCII whitespace).
        pieces, run = [], []
        for child in e[2] + [None]:
            if isinstance(child, str):
                run.append(child)
                continue
            node = "".join(run)
            run = []
            if node:
                pieces.append(" " if set(node) <= {" "} else node)
            if child is not None:
                pieces.append(expected_text(child))
        return "".join(pieces)

    want = []
    for index, wanted_tag, wanted_class in [(1, tag, None), (2, None, cls), (3, tag, cls)]:
        found = [e for e in elements
                 if (wanted_tag is None or e[0] == wanted_tag)
                 and (wanted_class is None or wanted_class in e[1])]
        want += [(index, i + 1, expected_text(e)) for i, e in enumerate(found)]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 23)), min_size=1, max_size=40,
                unique=True))
def test_positions_equal_a_sort(spark, pairs):
    df = spark.createDataFrame(pairs, "d int, h int")
    got = sorted((r["position"], r["d"], r["h"])
                 for r in ordered_positions(df, F.col("d"), ["d", "h"]).collect())
    assert got == [(i + 1, d, h) for i, (d, h) in enumerate(sorted(pairs))]
