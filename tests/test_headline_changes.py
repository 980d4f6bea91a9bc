"""Reworded headlines and replacement rules, each against a plain search."""

from __future__ import annotations

import datetime as dt
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa

from feedpulse import schemas
from feedpulse.operators import headline_changes, headlines
from feedpulse.operators.html_match import candidates_of_batches, match_rules, parse_page

T0 = dt.datetime(2025, 3, 1, 10, 8, 0)


def _pages(seed=1):
    """Made up for the test: front pages of two sites whose headlines are reworded, moved and dropped."""
    pick = random.Random(seed)
    words = "storm hits coast Mayor resigns over budget vote new bridge opens late".split()
    rows, shown = [], {"s1": [], "s2": []}
    for k in range(40):
        site = pick.choice(["s1", "s2"])
        titles = [t if pick.random() < 0.5 else " ".join(w if pick.random() < 0.8 else pick.choice(words) for w in t.split(" "))
                  for t in shown[site] if pick.random() < 0.9]
        titles += [" ".join(pick.choices(words, k=5)) for _ in range(3)] + (["..."] if k % 5 == 0 else []) + (["!"] if k % 5 == 1 else [])
        shown[site] = titles[:8]
        html = "".join(f"<div class='story {'x' if i % 3 else 'lead'}' id='{i}'><h2>{t}</h2>\n<p lang=en>{t}</p></div>" for i, t in enumerate(shown[site]))
        rows.append((k, site, T0 + dt.timedelta(hours=k // 2), T0, 500 if k % 9 == 4 else 200, f"<body><nav>menu</nav>{html}</body>"))
    return rows + rows[:3]


def _titles(spark, pages):
    rules = spark.createDataFrame([("s1", "l", '[["h2", 0]]', 1), ("s2", "l", '[["h2", 0]]', 2)], schemas.SITE_RULES)
    return headlines.page_titles(headlines.landed_rule_matches(pages, headlines.parse_site_rules(rules)))


def test_revisions_equal_a_greedy_search_over_all_pairs(spark):
    pages = spark.createDataFrame(_pages(), schemas.PAGE_CAPTURES)
    titles = _titles(spark, pages).cache()
    by_page = defaultdict(list)
    for row in sorted(titles.collect(), key=lambda r: r["position"]):
        if row["title"]:
            by_page[row["site"], row["fetched_at"], row["capture_id"]].append(row["title"])
    status = {r[0]: r[4] for r in _pages()}
    order = sorted(key for key in by_page if status[key[2]] < 400)

    def similarity(a, b):
        a, b = (set(re.findall(r"\w+", t.lower())) for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 0.0

    for threshold in (0.5, 0.0):
        want = []
        for before, after in zip(order, order[1:]):
            if before[0] != after[0]:
                continue
            old = [(i, t) for i, t in enumerate(by_page[before]) if t not in by_page[after]]
            new = [(i, t) for i, t in enumerate(by_page[after]) if t not in by_page[before]]
            pairs = sorted((-similarity(o[1], n[1]), o, n) for o in old for n in new if similarity(o[1], n[1]) >= threshold)
            used = set()
            for score, o, n in pairs:
                if ("old", o) not in used and ("new", n) not in used:
                    used |= {("old", o), ("new", n)}
                    want.append((before[0], before[2], after[2], after[1], o[1], n[1], -score))
        got = headline_changes.headline_revisions(titles, pages, threshold)
        assert want and sorted(map(tuple, got.collect())) == sorted(want)


def test_rules_are_ranked_by_the_headlines_they_select(spark):
    rows = _pages()
    pages = spark.createDataFrame(rows, schemas.PAGE_CAPTURES)
    titles = _titles(spark, pages)
    known = defaultdict(set)
    for row in titles.collect():
        known[row["site"]].add(row["title"])
    since = dt.date(2025, 3, 2)
    rules, selected = defaultdict(set), defaultdict(set)
    recent = [r for r in rows if r[2].date() >= since]
    for _, site, *_, html in recent:
        for tag, attrs, *_ in parse_page(html).elements:
            values = [(name, v) for name, value in attrs.items() for v in (value.split() if name == "class" else [value])]
            rules[site] |= {(tag, None, None)} | {(t, *v) for t in (tag, None) for v in values}
    for _, site, *_, html in recent:
        for tag, name, value in rules[site]:
            texts = (text.strip().replace("\n", " ") for _, _, text in match_rules(html, [(1, tag, {name: value} if name else None)]))
            selected[site, tag, name, value] |= {t for t in texts if t}
    want = []
    for site in known:
        scored = []
        for rule in rules[site]:
            texts = selected[(site, *rule)]
            if texts & known[site]:
                scored.append((-2 * len(texts & known[site]) / (len(texts) + len(known[site])), tuple((v is not None, v or "") for v in rule), rule, texts))
        want += [(site, i, *rule, len(texts & known[site]), len(texts), -score) for i, (score, _, rule, texts) in enumerate(sorted(scored)[:6], 1)]
    got = headline_changes.replacement_rules(titles, pages, since, 6)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_candidates_hold_few_pages_of_a_batch_at_a_time():
    # Made up for the test: 500 pages of 100 KB in one batch.
    page = "<h2>Title</h2>" + "word " * 20_000
    batch = pa.RecordBatch.from_pydict({"site": ["a"] * 500, "html": [page] * 500})
    tracemalloc.start()
    found = sum(part.num_rows for part in candidates_of_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 500
    assert peak < 10e6
