"""Headline rules, element matching, and title cleaning and de-duplication."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import headlines
from feedpulse.operators.html_match import match_rules, matches_of_batches

# A front page made up for the tests, with nesting, entities, a script decoy and a comment.
PAGE = """<h2> Alpha
beta </h2>
<div class="big kicker"><b>Gam</b>ma &amp; co</div>
<h2 class="kicker">Delta</h2>
<p class="headline-x">No</p>
<h2></h2>
<h2>delta</h2>
<span data-tone="loud">T</span><span data-tone="soft">F</span><span>none</span>
<script>var t="<h2>fake</h2>";</script><!-- <h2>old</h2> -->"""

FETCHED = dt.datetime(2024, 1, 1, 0, 8, 0)


def _texts(html, rules):
    return [t for _, _, t in match_rules(html, headlines.normalise_rules(rules))]


def test_three_rule_forms_and_nested_text():
    assert _texts(PAGE, [[0, {"class": "kicker"}], ["h2", 0]]) == [
        "Gamma & co", "Delta", " Alpha\nbeta ", "Delta", "", "delta"]
    assert _texts(PAGE, [["div", {"class": "kicker"}]]) == ["Gamma & co"]
    assert _texts(PAGE, [["span", {"data-tone": "soft"}], ["span", {"data-tone": "loud"}]]
                  ) == ["F", "T"]
    assert _texts(PAGE, [["h4", 0]]) == []


def test_rule_forms_at_the_edges():
    html = "<div><b>x</b></div><br>"
    assert _texts(html, [[0, {}]]) == ["x", "x", ""]
    assert _texts(html, [[0, 0]]) == []


def test_unclosed_and_cut_off_markup():
    html = "<article><p><b>one<br><p>two</p></article><p>three"
    assert _texts(html, [["p", 0]]) == ["onetwo", "two", "three"]
    assert _texts("<h2>a<!-- x -->b</h2><h2>c <b>cut<h2 cla", [["h2", 0]]) == ["ab", "c cut"]
    assert _texts("<h2>x</h2><!-- <h2>y</h2>", [["h2", 0]]) == ["x"]


def test_hidden_containers_and_case():
    html = ("<DIV CLASS='k'>A<template><h2>t</h2>T</template>B<style>h2{}</style></DIV>"
            "<h2 class='K'>no</h2>")
    assert _texts(html, [["div", {"class": "k"}], ["h2", 0]]) == ["AB", "", "no"]
    assert _texts(html, [[0, {"class": "k"}]]) == ["AB"]


def test_whitespace_nodes_and_entities():
    html = "<h2>\n \t<b>a</b>  <b>b</b>&nbsp;&#8217;&quot;</h2>"
    assert _texts(html, [["h2", 0]]) == ["\na b\xa0’\""]
    html = "<pre> \n </pre><textarea>\t</textarea><p> \n </p><pre><b>  </b></pre><b>\t</b>"
    assert _texts(html, [["pre", 0], ["textarea", 0], ["p", 0], ["b", 0]]) == [" \n ", "  ", "\t", "\n", "  ", " "]


def _rules(spark, rows):
    return spark.createDataFrame(
        [(site, "https://example.test/", rules, pos) for site, rules, pos in rows],
        schemas.SITE_RULES)


def test_site_rules_parse_and_report_invalid(spark):
    rules = _rules(spark, [
        ("one", '[[0, {"class": "kicker"}], ["h2", 0]]', 1),
        ("odd", '[\n [0, 0],\n ["h2", 0]\n]', 2),
        ("two", '[["span", {"class": "title", "lang": "en"}]]', 3),
    ])
    got = sorted((r["site"], r["rule_index"], r["tag"], r["attrs"])
                 for r in headlines.parse_site_rules(rules).collect())
    assert got == [("odd", 2, "h2", None), ("one", 1, None, {"class": "kicker"}),
                   ("one", 2, "h2", None), ("two", 1, "span", {"class": "title", "lang": "en"})]
    invalid = [tuple(r) for r in headlines.invalid_site_rules(rules).collect()]
    assert invalid == [("odd", 1, "any_element_without_attributes")]


def test_page_titles_dedupe_within_a_capture(spark):
    pages = spark.createDataFrame(
        [(1, "one", FETCHED, FETCHED, 200, PAGE), (1, "one", FETCHED, FETCHED, 200, PAGE),
         (2, "one", FETCHED, FETCHED, 404, "<h2>Delta</h2>"),
         (3, "nobody", FETCHED, FETCHED, 200, PAGE),
         (4, "one", FETCHED, FETCHED, 200, None)],
        schemas.PAGE_CAPTURES)
    rules = headlines.parse_site_rules(
        _rules(spark, [("one", '[[0, {"class": "kicker"}], ["h2", 0]]', 1)]))
    matches = headlines.page_rule_matches(pages, rules)
    assert matches.filter(F.col("capture_id") == 1).count() == 6
    titles = headlines.page_titles(matches)
    got = [(r["capture_id"], r["position"], r["title"])
           for r in titles.orderBy("capture_id", "position").collect()]
    assert got == [(1, 1, "Gamma & co"), (1, 2, "Delta"), (1, 3, "Alpha beta"), (1, 4, ""),
                   (1, 5, "delta"), (2, 1, "Delta")]


def test_fixed_rule_list_over_pages(spark):
    pages = spark.createDataFrame([(7, "s", FETCHED, FETCHED, 200, PAGE.replace("kicker", "headline"))], schemas.PAGE_CAPTURES)
    got = [(r["rule_index"], r["match_index"], r["text"]) for r in
           headlines.match_pages(pages).orderBy("rule_index", "match_index").collect()]
    assert got[0] == (1, 1, " Alpha\nbeta ")
    assert (2, 1, "Gamma & co") in got and (2, 2, "Delta") in got


def test_page_titles_of_landed_pages_equal_a_plain_python_run(spark, data_root):
    import os

    from feedpulse import entrypoints
    path = os.path.join(data_root, "odd")
    rules = {}
    for r in entrypoints.site_rules(spark, path).collect():
        rules.setdefault(r["site"], []).append(
            (r["rule_index"], r["tag"], None if r["attrs"] is None else dict(r["attrs"])))
    want, seen_captures = [], set()
    pages = spark.read.parquet(os.path.join(path, "page_captures.parquet")).collect()
    for page in pages:
        if page["capture_id"] in seen_captures or page["site"] not in rules or page["html"] is None:
            continue
        seen_captures.add(page["capture_id"])
        kept = []
        for _, _, text in match_rules(page["html"], sorted(rules[page["site"]], key=lambda x: x[0])):
            title = text.strip().replace("\n", " ")
            if title not in kept:
                kept.append(title)
        want += [(page["capture_id"], i + 1, t) for i, t in enumerate(kept)]
    got = entrypoints.page_titles(spark, path).select("capture_id", "position", "title")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 0


def test_a_class_is_the_whole_value_or_one_name_of_it():
    html = '<p class="a  b">1</p><p class="a b">2</p><p class="c\ta">3</p><p class="a\xa0b">4</p>'
    assert _texts(html, [["p", {"class": "a b"}]]) == ["2"]
    assert _texts(html, [["p", {"class": "a"}]]) == ["1", "2", "3"]


def test_matching_holds_few_pages_of_a_batch_at_a_time():
    # Made up for the test: 500 pages of 100 KB in one batch.
    page = "<h2>Title</h2><p>" + "word " * 20_000
    batch = pa.RecordBatch.from_pydict({
        "capture_id": list(range(500)), "site": ["a"] * 500, "fetched_at": [FETCHED] * 500, "html": [page] * 500})
    tracemalloc.start()
    found = [i for part in matches_of_batches(iter([batch]), [(1, "h2", None)]) for i in part.column("capture_id").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(500))
    assert peak < 10e6


def test_tasks_get_few_pages_however_large_the_table(spark):
    # Made up for the test: 600 pages of 100 KB, in one partition.
    pages = spark.range(0, 600, 1, 1).withColumn("html", F.concat(F.col("id").cast("string"), F.repeat(F.lit("word "), 20_000)))
    spread = headlines.spread_pages(pages)
    dealt = [r["n"] for r in spread.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("html")).alias("n")).collect()]
    assert sum(dealt) == pages.agg(F.sum(F.octet_length("html"))).first()[0]
    assert max(dealt) < 1.1 * headlines.TASK_BYTES
    assert headlines.spread_pages(pages.limit(0)).count() == 0
