"""Passages that repeat across documents, against every run of fifty words."""

import random
import re
import string

import numpy as np

from feedpulse.llm import repeats
from feedpulse.llm.repeats import repeated_passages, sliding


LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def searched(rows, size=50):
    """(doc_id, begin, end) of words inside runs of `size` words that another document holds; only A-Z count as a-z."""
    texts = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for k, t in rows}
    owners = {}
    for k, text in texts.items():
        for i in range(len(text) - size + 1):
            owners.setdefault(tuple(text[i : i + size]), set()).add(k)
    result = set()
    for k, text in texts.items():
        begin = end = None
        for i in range(len(text) - size + 1):
            if len(owners[tuple(text[i : i + size])]) > 1:
                if end is not None and i <= end:
                    end = i + size
                else:
                    result |= {(k, begin, end)} if end is not None else set()
                    begin, end = i, i + size
        result |= {(k, begin, end)} if end is not None else set()
    return result


def test_passages_match_every_run(spark):
    """The texts are made up of random words."""
    draw = random.Random(9)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passages = [prose(n) for n in (50, 55, 80, 300)]
    short = prose(49)
    texts = [prose(draw.randrange(40)) + passages[k % 4] + prose(draw.randrange(200)) for k in range(80)]
    texts += [prose(30) + short + prose(30) for _ in range(5)]
    texts += [passages[3], passages[0], prose(30000) + passages[1], prose(200)]
    once = prose(70)
    texts += [once + prose(9) + once, prose(50), prose(3)]
    rows = list(enumerate(" ".join(t) for t in texts))
    rows += [(200, None), (201, ""), (202, " ".join(passages[2][:49])), rows[0]]
    frame = spark.createDataFrame([(*r, 5) for r in [*rows, (None, rows[0][1])]], "doc_id long, text string, begin int")
    assert {tuple(r) for r in repeated_passages(frame).collect()} == searched(rows)
    assert repeated_passages(frame.limit(0)).count() == 0


def test_phrase_of_many_texts_late_in_a_passage(spark):
    """Pairs of texts share a passage that ends in a phrase of all texts; the words are made up."""
    draw = random.Random(4)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    phrase = prose(20)
    passages = [prose(35) + phrase for _ in range(60)]
    rows = list(enumerate(" ".join(prose(20) + passage + prose(60)) for passage in passages * 2))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == searched(rows)


def test_passage_repeated_many_times_in_one_text(spark):
    """One text holds a passage more often than an Arrow batch has rows; the words are made up."""
    draw = random.Random(6)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage = prose(50)
    often = [word for _ in range(2500) for word in passage + prose(9)]
    rows = list(enumerate(" ".join(text) for text in (prose(30) + passage, often, passage + prose(30))))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == searched(rows)


def test_words_around_places_are_stored_once(spark, monkeypatch):
    """Forty texts share one passage of made-up words; its surroundings are stored once, not once for each text."""
    stored = []
    monkeypatch.setattr(repeats, "materialised", lambda df, keep=repeats.materialised: stored.append(keep(df)) or stored[-1])
    passage = " ".join(f"w{k}" for k in range(60))
    frame = spark.createDataFrame([(k, passage) for k in range(40)], "doc_id long, text string")
    assert {tuple(r) for r in repeated_passages(frame).collect()} == {(k, 0, 60) for k in range(40)}
    assert 0 < sum(df.count() for df in stored if "after" in df.columns) < 40


def test_shared_tables(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    expected = {(k, w) for k, a, b in searched([tuple(r) for r in frame.collect()]) for w in range(a, b)}
    found = {(r.doc_id, w) for r in repeated_passages(frame).collect() for w in range(r.begin, r.end)}
    assert found == expected


def test_sliding():
    values = np.random.default_rng(2).integers(0, 99, 200)
    for width in (1, 7, 43):
        assert (sliding(values, width, np.minimum) == np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)).all()
