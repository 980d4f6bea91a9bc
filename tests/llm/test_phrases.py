"""Phrase collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa

from feedpulse.llm.phrases import _hashed, collocations


def _plain(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {}
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    part = longer[i : i + size]
                    inside[part] = max(inside.get(part, 0), a)
        scored = []
        for phrase, a in candidates.items():
            if inside.get(phrase, 0) >= a:
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def _texts(seed, rows=300):
    """Made up for the test: random words of uneven frequency, with fixed phrases among them."""
    pick = random.Random(seed)
    vocabulary = [f"W{k}é" if k % 3 else f"w{k}" for k in range(40)]
    fixed = ["new york city hall", "la la la la la la", "a b", "red  tape\tworm", "w1 w2 w3 w4 w5 w6 w7"]
    texts = []
    for _ in range(rows):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else vocabulary[int(40 * pick.random() ** 3)] for _ in range(pick.randrange(60))]
        texts.append(("".join(p + pick.choice([" ", " ", " ", " ", ", ", ".\n"]) for p in parts), pick.choice(["en", "en", "fr", None])))
    return texts + [(None, "en"), ("", "fr"), (" \t ", None), ("...", "en"), texts[0], texts[0]]


def test_equals_a_plain_count(spark):
    rows = _texts(1)
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for top, least, reach in ((2000, 8, 2), (15, 8, 4)):
        got = sorted(map(tuple, collocations(documents, top, least, reach).collect()))
        assert got == _plain(rows, top, least), (top, least, reach)


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "text string, lang string, phrase int, count int")
    assert collocations(none).count() == 0
    rows = [("one two three", "en", 1, 2)] * 120
    got = collocations(spark.createDataFrame(rows, "text string, lang string, phrase int, count int")).collect()
    assert [tuple(r) for r in got] == [("en", 1, "one two three", 120, 120, 120, 360, 3000)]


def test_a_phrase_ranks_only_by_all_its_cuts(spark):
    """Made up for the test: `x b c` looks stronger than `d e` while `b c` is not counted, as b and c are frequent."""
    rows = [("x b c", "en")] * 6 + [("x", "en")] * 12 + [("b c", "en")] * 24 + [("b", "en")] * 270 + [("d e", "en")] * 40
    got = collocations(spark.createDataFrame(rows, "text string, lang string"), 1, 4, 5).collect()
    assert [tuple(r) for r in got] == [("en", 1, "d e", 40, 40, 40, 428, 10700)] == _plain(rows, 1, 4)


def test_a_single_word_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([("alone", "en")], "text string, lang string").coalesce(1)).count() == 0


def test_hashing_works_on_small_slices_of_a_batch():
    # Made up for the test: 2,000 texts of 2 KB in one batch.
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 200] * 2000, "lang": ["en"] * 2000})
    tracemalloc.start()
    rows = sum(part.num_rows for part in _hashed(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 2000
    assert peak < 25e6, peak


def test_long_texts_are_hashed_into_short_rows():
    """Rows reach Python in batches of thousands, whatever their size."""
    # Made up for the test: 1,000 pieces of three words, and texts without words.
    batch = pa.RecordBatch.from_pydict({"text": ["one two three, " * 1000, "", None, "...", "four"], "lang": ["en", "en", "fr", "fr", "de"]})
    rows = [(row["lang"], row["words"]) for part in _hashed(iter([batch])) for row in part.to_pylist()]
    assert max(len(words) for _, words in rows) <= 8 * 68
    assert all(words[:8] == bytes(8) for _, words in rows)
    assert sum(len(words) for lang, words in rows if lang == "en") == 8 * 4 * 1000
    assert [len(words) for lang, words in rows if lang != "en"] == [16]
