"""Mixing of sources: targets, exact budgets, and the texts that a mix holds."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedpulse.llm.mixture import mixed_texts, mixture

SCHEMA = "doc_id long, text string, source string, size int, key string"


def _rows():
    """Made up for the test: sources of very different sizes, one holding most rows."""
    pick = random.Random(5)
    rows = []
    for k in range(900):
        source = "big" if k % 3 else pick.choice(["a", "b", "é", "𝒛", "tiny" if k < 9 else "b", None])
        rows.append((k, " ".join("wörd" for _ in range(pick.randrange(40))) + pick.choice(["", "\n", " \t"]), source, -1, "x"))
    return rows + [(1000, None, "a", 0, None), (1001, "", "empty", 0, None), (None, "one two", "b", 0, None), rows[0], rows[0]]


def _targets(sizes, weights, epochs=3):
    """Shares by weight, what a source cannot give being dealt out again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), sum(sizes.values())
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * share >= epochs * sizes[s]}
        if not full:
            return target | {s: weight[s] * share for s in open_sources}
        target |= {s: epochs * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def test_each_source_gives_its_target_to_the_word(spark):
    rows = _rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    mixed = mixture(documents, (5, 2, 1))
    got = mixed.collect()
    assert len(got) == len(rows) and mixed.columns == ["doc_id", "text", "source", "key", "size", "source_size", "target", "taken"]
    sizes, taken = Counter(), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = _targets(sizes, (5, 2, 1))
    for row in got:
        assert row["size"] == len((row["text"] or "").split())
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(want[row["source"]])
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[row["source"]] += row["taken"]
    for source, target in want.items():
        assert taken[source] == int(target + 1e-6), source
    assert sorted(map(repr, got)) == sorted(map(repr, mixture(documents.repartition(2), (5, 2, 1)).collect()))

    texts = mixed_texts(mixed).collect()
    held = Counter()
    for row in texts:
        held[row["source"]] += len(row["text"].split())
    assert held == {s: n for s, n in taken.items() if n}


def test_given_weights_and_an_empty_table(spark):
    documents = spark.createDataFrame(_rows(), SCHEMA)
    weights = spark.createDataFrame([("a", 1.0), (None, 3.0)], "source string, weight double")
    got = mixture(documents, weights, budget=100).groupBy("source").sum("taken").collect()
    assert {r[0]: r[1] for r in got if r[1]} == {"a": 25, None: 75}
    assert mixture(documents.limit(0), (5, 2, 1)).count() == 0
