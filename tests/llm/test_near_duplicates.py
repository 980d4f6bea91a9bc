"""Near-duplicate classes, against all pairs; and the steps on their own."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from feedpulse.llm.components import connected
from feedpulse.llm.near_duplicates import near_duplicates, one_of_each, signatures


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def classes(rows):
    """Doc id -> least id of its class, from all pairs."""
    sets, least = {k: shingles(t) for k, t in rows}, {k: k for k, _ in rows}

    def root(k):
        while least[k] != k:
            k = least[k]
        return k

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {k: root(k) for k in sets}


def corpus():
    """Texts made up of random words: copies with few and with many edits, chains, shared passages, and odd rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(4000)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]

    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            text[draw.randrange(len(text))] = draw.choice(words)
        return text

    base, passage, texts = prose(200), prose(60), []
    texts += [edited(base, draw.choice([0, 1, 2, 3, 5, 9])) for _ in range(60)]
    texts += [prose(60) + passage + prose(60) for _ in range(60)]
    step = prose(300)
    for _ in range(40):
        step = edited(step, 5)
        texts.append(step)
    parts = [prose(20) for _ in range(12)]
    texts += [sum(draw.sample(parts, 10), []) for _ in range(40)]
    texts += [prose(n) for n in (1, 2, 3, 4, 5, 6, 30000)]
    texts = [" ".join(t) for t in texts]
    return list(enumerate([*texts, *texts[-7:], "w1 w2 w3", "W1, w2; w3!", "w1 w2", "", "", None, None, " \n", "..."]))


def test_classes_match_all_pairs(spark):
    rows = corpus()
    frame = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, bucket int, node string")
    expected = classes(rows)
    found = {r.doc_id: r.class_id for r in near_duplicates(frame).collect()}
    assert found == expected
    kept = one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_copies_with_a_block_repeated(spark):
    """Pairs of the same made-up words, of which one text repeats a block 100 times."""
    draw = random.Random(8)
    texts = []
    for _ in range(60):
        block, rest = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (60, 140))
        texts += [block + rest, block * 100 + rest]
    rows = list(enumerate(" ".join(t) for t in texts))
    expected = classes(rows)
    assert len(set(expected.values())) == 60
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(frame).collect()} == expected


def test_odd_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f"), (3, None), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter((r.doc_id, r.class_id) for r in near_duplicates(frame).collect()) == {(1, 1): 2, (None, None): 1, (2, 1): 1, (3, 3): 2}
    assert Counter(r.doc_id for r in one_of_each(frame).collect()) == {1: 1, None: 1, 3: 1}
    assert near_duplicates(frame.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    random_words = np.random.default_rng(3).integers(0, 10**6, 900).astype(str)
    texts = pa.array([" ".join(random_words[:600]), " ".join(random_words[200:800])])
    a, b = signatures(texts, 4000)
    assert abs((a == b).mean() - 396 / 796) < 0.04


def test_components(spark):
    path = [(k, k + 1) for k in range(100, 140)] + [(k, 7) for k in range(200, 260)] + [(5, 5), (300, 301), (301, 300), (139, 9)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {k: 9 for k in range(100, 141)} | {k: 7 for k in range(200, 260)} | {301: 300}
