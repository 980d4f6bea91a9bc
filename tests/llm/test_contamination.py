"""Benchmark text in documents, against a word-by-word search."""

import hashlib
import re

import pytest

from feedpulse.llm import contamination as module
from feedpulse.llm import queries
from feedpulse.llm.contamination import contamination, without_contaminated


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(documents, items, size=10):
    """Doc id -> (words, hit words, items), by looking for every window at every word."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(len(words) - size + 1, 1) if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in documents:
        words, hit, found = words_of(text), set(), set()
        for k in range(len(words)):
            for n in lengths:
                if k + n <= len(words) and tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k : k + n])]
        result[doc] = (len(words), len(hit), sorted(found))
    return result


ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (2, "Été ÉTÉ short item"),
    (3, None),
    (4, "... !!"),
    (5, "a a a a a a a a a a a a"),
    (5, "one two three four five six seven eight nine ten eleven twelve"),
    (12, "two three four five six seven eight nine ten eleven"),
]
DOCUMENTS = [
    (1, "Zero ONE two three-four five six seven eight nine ten, eleven; twelve thirteen"),
    (2, "one two three four five six seven eight nine"),
    (3, None),
    (4, ""),
    (5, "x Été ÉTÉ short item y été été short item"),
    (6, "a " * 11 + "b " + "a " * 30),
    (7, "!!! ???"),
    (8, "eleven " + "one two three four five six seven eight nine ten " * 3),
    (9, "four five six seven eight nine ten eleven twelve one two three"),
    (10, "word " * 20000 + "two three four five six seven eight nine ten eleven"),
]


def result(frame):
    return {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in frame.collect()}


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 700, 0])
def test_small_rows(spark, monkeypatch, broadcast_bytes):
    """All windows in memory, only their rarest words, or neither."""
    monkeypatch.setattr(module, "BROADCAST_BYTES", broadcast_bytes)
    documents = spark.createDataFrame([(*d, "x") for d in DOCUMENTS], "doc_id long, text string, word string")
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id long, text string, count int")
    assert result(contamination(documents, items)) == searched(DOCUMENTS, ITEMS)
    kept = without_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 7, 9}


def test_long_texts_send_no_whole_text_per_word(spark, monkeypatch):
    monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    tail = "two three four five six seven eight nine ten eleven"
    documents = spark.createDataFrame([(1, "one " * 300_000 + tail)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one one " + tail)], "item_id long, text string")
    assert result(contamination(documents, items)) == {1: (300_010, 12, ["1"])}


def test_empty_tables(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert result(contamination(documents, items)) == searched(DOCUMENTS, [])
    assert contamination(documents.limit(0), items).count() == 0


def test_shared_tables(spark, data_root):
    path = f"{data_root}/odd"
    read = lambda name, key: [(r[0], r[1]) for r in spark.read.parquet(f"{path}/{name}.parquet").select(key, "text").collect()]
    expected = searched(read("documents", "doc_id"), read("benchmark", "item_id"))
    found = queries.benchmark_contamination(spark, path).collect()
    assert len(found) == len(expected)
    assert sum(r.contaminated for r in found) > 0
    for r in found:
        words, hit, items = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (words, hit, len(items), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(items).encode()).hexdigest()
