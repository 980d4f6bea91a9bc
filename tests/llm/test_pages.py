"""Main text of pages: held-out labelled pages, written-out cases, and the chain's arithmetic."""

import itertools
import time

import numpy as np

from feedpulse.llm import queries
from feedpulse.llm.pages import Blocks, Field, fit_extractor, marginals, train
from feedpulse.llm.sample_pages import labelled_pages

PAGES = {
    1: ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two&nbsp;<b>three</b><p>Four<br>five.</article><footer>&copy; us</footer>", "A & B\nOne two three\nFour five."),
    2: (None, ""),
    3: ("", ""),
    4: (
        "<div id='content'><p>Some real text here, of a story that goes on.</p><div class=ad>Buy this now.</div><p>Yes.</p></div>"
        "<section class=comments><h2>Comments</h2><div class=comment><p>I do not agree with any of this at all.</p></div></section><script>var x='<p>no</p>'</script>",
        "Some real text here, of a story that goes on.\nYes.",
    ),
    5: ("<article>" + "<p>word</p>" * 20000 + "</article>", "\n".join(["word"] * 20000)),
    6: ("<article><p>cut off &lt;here", "cut off <here"),
    8: ("<head><title>Feeds</title><article><p>The head of this page was never closed.</p></article>", "The head of this page was never closed."),
    9: ("<article><p>Here <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "Here a=2 holds."),
    7: ("<nav><ul><li><a href=/>Home</a></li></ul></nav>", ""),
}


def test_cases(spark):
    frame = spark.createDataFrame([(k, html, "x") for k, (html, _) in PAGES.items()] * 2, "page_id long, html string, text string")
    found = frame.select("page_id", fit_extractor(spark)(frame.html).alias("found")).collect()
    assert len(found) == 2 * len(PAGES)
    for r in found:
        assert r.found == PAGES[r.page_id][1]
    assert frame.limit(0).select(fit_extractor(spark)(frame.html)).count() == 0


def test_labels_match_blocks_and_held_out_pages(spark):
    pages = list(labelled_pages(200, seed=77))
    assert all(len(Blocks.of(html)) == len(labels) for html, labels in pages)
    frame = spark.createDataFrame([(k, html) for k, (html, _) in enumerate(pages)], "page_id long, html string")
    found = {r.page_id: r.found for r in frame.select("page_id", fit_extractor(spark)(frame.html).alias("found")).collect()}
    right = sum(found[k] == "\n".join(b[1] for b, y in zip(Blocks.of(html), labels, strict=True) if y) for k, (html, labels) in enumerate(pages))
    assert right / len(pages) > 0.85


def test_scores_of_shared_elements_match_those_of_all_features():
    field = train(([b[0] for b in Blocks.of(html)], labels) for html, labels in labelled_pages(60, seed=3))
    for html, _ in labelled_pages(100, seed=12):
        blocks = Blocks.of(html)
        expected = "\n".join(text for (_, text), main in zip(blocks, field.labels([b[0] for b in blocks]), strict=True) if main)
        assert field.text(html) == expected


def test_deeply_nested_page_takes_seconds():
    """A megabyte of elements that are never closed, and end tags that close none."""
    field = Field({"<article>": 9.0}, np.zeros((2, 2)))
    started = time.monotonic()
    assert field.text("<article>" + "<div>word</i>" * 80_000) == "\n".join(["word"] * 80_000)
    assert field.text("<article>" + "<b>" * 100_000 + "<div>word</div>" * 60_000).count("word") == 60_000
    assert time.monotonic() - started < 30


def test_shared_pages(spark, data_root):
    found = queries.page_texts(spark, f"{data_root}/odd").collect()
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()}
    assert len(found) == len(html)
    for r in found:
        article = (html[r.page_id] or "").partition("<article>")[2].partition("</article>")[0]
        assert r.text == "\n".join(text for _, text in Blocks.of(article))
        assert r.n_chars == len(r.text)


def test_chain_against_all_labellings():
    draw = np.random.default_rng(4)
    scores, changes = np.column_stack([np.zeros(6), draw.normal(size=6)]), draw.normal(size=(2, 2))
    total = {y: sum(scores[k, y[k]] for k in range(6)) + sum(changes[a, b] for a, b in itertools.pairwise(y)) for y in itertools.product((0, 1), repeat=6)}
    field = Field({str(k): scores[k, 1] for k in range(6)}, changes)
    assert tuple(field.labels([[str(k)] for k in range(6)])) == max(total, key=total.get)
    weight = {y: np.exp(t) for y, t in total.items()}
    single, double = marginals(scores, changes)
    assert np.allclose(single, [sum(w for y, w in weight.items() if y[k]) / sum(weight.values()) for k in range(6)])
    assert np.isclose(double[0, 1], sum(w * sum(p == (0, 1) for p in itertools.pairwise(y)) for y, w in weight.items()) / sum(weight.values()))
