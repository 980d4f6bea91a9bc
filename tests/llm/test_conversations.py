"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import re

from feedpulse.llm.conversations import repaired_turns, repairs, search, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, edit int, place string"


def _plain(turns):
    """The least (cost, edits) over all edits, by trying every prefix in order of cost and then of its edits."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, place, roles, lines = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (place, roles[-1:], audit) in done or cost > 3 * len(turns):
            continue
        done.add((place, roles[-1:], audit))
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if place < len(turns):
            role, text, fault = turns[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(queue, (more, audit + "K", place + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (more + 2, audit + "R", place + 1, roles + new[0], (*lines, f"{new}:{text}")))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", place, roles + new[0], (*lines, f"{new}:")))


def _faults(turns):
    seen, result = set(), []
    for role, text in turns:
        fault = ""
        if not text.strip(" \t\n\x0b\x0c\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(" \t\n\x0b\x0c\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        result.append((role, text, fault))
    return result


def test_repairs_equal_a_search_through_all_edits(spark):
    # Made up for the test: every order of up to four turns, some of them damaged.
    kinds = [("system", "Be kind."), ("user", "Why?"), ("user", "Why"), ("assistant", "So. \n"), ("tool", "x!"), ("assistant", " ")]
    talks = [t for n in range(1, 5) for t in itertools.product(kinds, repeat=n)][:1100]
    rows = [(i, 10 * (i % 3) + k + (k > 1), role, text, 0, "x") for i, talk in enumerate(talks) for k, (role, text) in enumerate(talk)]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = repairs(conversations)
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired_turns(conversations, found)).collect()}
    got = {r["conv_id"]: r for r in found.collect()}
    assert len(got) == len(talks)
    for i, talk in enumerate(talks):
        turns = _faults(talk)
        cost, audit, text = _plain(turns)
        row, faults = got[i], [f for *_, f in turns]
        assert (row["cost"], row["audit"]) == (cost, audit), talk
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(talk))
        assert row["gaps"] == (len(talk) > 2)
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(None, None, None, None, 0, ""), (None, 1, "user", "Hi.", 0, ""), (1, None, "user", "a.", 0, ""), (1, None, "user", "a.", 0, ""),
            (1, 5, "assistant", "b.", 0, ""), (2, 3, "", "c.", 0, "")]
    got = {r["conv_id"]: tuple(r)[1:8] for r in repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: (0, 1, 0, 0, 1, 5, "DKI"), 1: (0, 0, 1, 0, 1, 3, "KDK"), 2: (0, 0, 0, 0, 0, 3, "D")}
    none = spark.createDataFrame([], SCHEMA)
    assert repairs(none).count() == 0 and repaired_turns(none, repairs(none)).count() == 0


def test_a_long_conversation_takes_time_in_proportion():
    marks = bytes([4, 8, 4, 4, 9, 6, 11, 0, 12]) * 20_000
    cost, audit, given = search(marks)
    assert len(audit) - audit.count("I") == len(marks) and len(given) == len(audit) and cost > 0
