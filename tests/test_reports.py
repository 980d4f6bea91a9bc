"""Rule health and shared topics on hand-derived rows."""

from __future__ import annotations

import datetime as dt

from feedpulse import schemas
from feedpulse.operators import headlines, listings, reports

MORNING, NOON = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 12)
DAY = MORNING.date()


def test_rule_health(spark):
    page = "<h1>Alpha</h1><h2>Alpha</h2><h2> </h2>"
    rows = [(1, "a", MORNING, MORNING, 200, page), (1, "a", MORNING, MORNING, 200, page),
            (2, "a", NOON, NOON, 503, "<h1>Down</h1>"), (3, "bare", NOON, NOON, 200, page)]
    pages = spark.createDataFrame(rows, schemas.PAGE_CAPTURES)
    rules = headlines.parse_site_rules(spark.createDataFrame(
        [("a", "https://a.example", '[["h1", 0], ["h2", 0], ["h3", 0]]', 1)], schemas.SITE_RULES))
    health = reports.rule_health(pages, rules, headlines.page_rule_matches(pages, rules))
    assert {tuple(r) for r in health.collect()} == {
        ("a", DAY, 1, 2, 1, 2, 2, 2),
        ("a", DAY, 2, 2, 1, 1, 2, 0),
        ("a", DAY, 3, 2, 1, 0, 0, 0),
        ("bare", DAY, None, 1, 0, 0, 0, 0),
    }


def test_shared_topics(spark):
    titles = spark.createDataFrame(
        [(1, "a", NOON, 1, "Flood, FLOOD in Genève"), (2, "a", MORNING, 1, "Flood, FLOOD in Genève"),
         (3, "b", NOON, 1, "Flood ends"), (3, "b", NOON, 2, "")],
        "capture_id long, site string, fetched_at timestamp_ntz, position int, title string")
    # Made up for this test: listing bodies with a post that has no title and one without a name.
    body = ('{"data": {"children": [{"data": {"name": "t3_1", "subreddit": "X", "title": "genève flood?"}},'
            '{"data": {"name": "t3_2", "title": "Flood"}}, {"data": {"name": "t3_3", "subreddit": "y"}},'
            '{"data": {"title": "ends"}}]}}')
    payloads = spark.createDataFrame(
        [(1, "x", NOON, NOON, body), (2, "x", MORNING, MORNING, body), (3, "x", NOON, NOON, None)],
        schemas.LISTING_PAYLOADS)
    topics = reports.shared_topics(titles, listings.post_titles(payloads))
    assert {tuple(r) for r in topics.collect()} == {
        (DAY, "flood", 2, 2, 2, 1, MORNING, MORNING),
        (DAY, "genève", 1, 1, 1, 1, MORNING, MORNING),
    }
