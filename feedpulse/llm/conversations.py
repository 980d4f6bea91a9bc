"""Repair conversations whose turns are missing, repeated, blank or in the wrong order.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last. A depth-first branch-and-bound search finds the cheapest
edits that make one so. It keeps an explicit stack of prefixes and the cheapest whole
repair so far. Each prefix is held against a lower bound for the turns that are left
and against the prefixes that already reached its place; what cannot win is dropped.

The search sees one mark per turn, never a text. Texts join the edits afterwards,
spread over all tasks, so one very long conversation does not gather in memory.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What keeping or re-roling a truncated turn costs more.
TRUNCATED_COST = 1

#: Initials of roles, in the order in which marks count them; all others come after.
_INITIALS = "sua"
#: Faults, in the order in which marks count them. The first two force a turn out.
_FAULTS = ("", "truncated", "blank", "duplicate")
#: States by the last role that stands: none, system, user, assistant. A repair ends in the first or last.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a turn that is given a role, and so what that role must be.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ENDS = (_NONE, _ASSISTANT)
_BLANKS = " \t\n\x0b\x0c\r"
_CLOSING = (".", "!", "?")


def _steps(mark: int, state: int):
    """What may be done with a turn: (edit, cost, next state), by edit."""
    initial, fault = divmod(mark, len(_FAULTS))
    yield DELETE, COST[DELETE], state
    if fault < 2:
        follows = initial + 1 == _NEXT[state] or (initial == 0 and state == _NONE)
        if follows:
            yield KEEP, COST[KEEP] + fault * TRUNCATED_COST, initial + 1
        yield REROLE, COST[REROLE] + fault * TRUNCATED_COST, _NEXT[state]


def _bounds(marks: bytes) -> list[list[float]]:
    """The least that the turns from each place on can cost from each state, whatever the edits are called."""
    after = [0 if state in _ENDS else math.inf for state in range(4)]
    bounds = []
    for place in range(len(marks), -1, -1):
        if place < len(marks):
            after = [min(cost + after[to] for _, cost, to in _steps(marks[place], state)) for state in range(4)]
        for _ in range(2):
            after = [min(after[state], COST[INSERT] + after[_NEXT[state]]) for state in range(4)]
        bounds.append(after)
    return bounds[::-1]


def search(marks: bytes) -> tuple[int, str, str]:
    """The cheapest repair of a conversation's marks: its cost, its edits, and the role initials it gives (blank if it gives none).

    Of equally cheap repairs the one whose edits sort first wins. Branches are tried
    in that order. So of two prefixes that reach a place at one cost the first
    dominates, and a repair that only equals the best one so far is no better.
    """
    bounds = _bounds(marks)
    cheapest, best = int(bounds[0][_NONE]) + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, _NONE, 0, None)]
    while stack:
        place, state, cost, trail = stack.pop()
        if cost + bounds[place][state] >= cheapest or reached.get((place, state), cheapest) <= cost:
            continue
        reached[place, state] = cost
        if place == len(marks) and state in _ENDS:
            cheapest, best = cost, trail
            continue
        steps = [] if place == len(marks) else [(edit, place + 1, to, cost + more) for edit, more, to in _steps(marks[place], state)]
        steps.append((INSERT, place, _NEXT[state], cost + COST[INSERT]))
        for edit, to_place, to, total in sorted(steps, reverse=True):
            given = " sua"[to] if edit in (REROLE, INSERT) else " "
            stack.append((to_place, to, total, (edit + given, trail)))
    edits = []
    while best is not None:
        edits.append(best[0])
        best = best[1]
    edits.reverse()
    return cheapest, "".join(e[0] for e in edits), "".join(e[1] for e in edits)


_remembered = functools.lru_cache(maxsize=1 << 14)(search)

_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_EDIT = pa.struct([("place", pa.int32()), ("edit", pa.string()), ("given", pa.string()), ("turn_key", pa.int64())])
_REPAIR = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in _COUNTS], ("audit", pa.string()), ("edits", pa.list_(_EDIT))])
_REPAIR_DDL = f"conv_id long, {', '.join(f'{name} long' for name in _COUNTS)}, audit string, edits array<struct<place:int,edit:string,given:string,turn_key:long>>"


def _repair(marks: np.ndarray, keys: np.ndarray) -> tuple[dict, pa.StructArray]:
    """Counts and audit of one conversation, from the marks and keys of its turns in order; and its edits."""
    initial, fault = np.divmod(marks.astype(np.int64), len(_FAULTS))
    cost, audit, given = (_remembered if len(marks) < 64 else search)(marks.tobytes())
    sound = np.isin(initial[:-1] * 4 + initial[1:], (1, 6, 9))
    row = {name: int((fault == _FAULTS.index(name)).sum()) for name in _COUNTS[:3]} | {"illegal": int((~sound).sum()), "cost": cost, "audit": audit}
    inserted = np.frombuffer(audit.encode(), np.uint8) == ord(INSERT)
    turn = np.cumsum(~inserted) - 1
    own = pa.array(keys[turn] if len(keys) else np.zeros(len(turn), np.int64), mask=inserted)
    return row, pa.StructArray.from_arrays(
        [pa.array(np.arange(len(audit), dtype=np.int32)), pa.array(list(audit), pa.string()), pa.array(list(given), pa.string()), own], fields=list(_EDIT))


def _search_all(batches):
    """Rows of repairs from rows (conv_id, mark, turn_key), which come sorted by conversation."""
    held, current = [], None
    for batch in itertools.chain(batches, [None]):
        found = []
        ids = batch.column("conv_id").to_pylist() if batch is not None else [object()]
        edges = [0, *[k for k in range(1, len(ids)) if ids[k] != ids[k - 1]], len(ids)]
        for start, stop in itertools.pairwise(edges):
            if held and ids[start:stop] and ids[start] != current:
                marks, keys = (np.concatenate(part) for part in zip(*held, strict=True))
                found.append((current, *_repair(marks, keys)))
                held = []
            if batch is not None and stop > start:
                current = ids[start]
                rows = batch.slice(start, stop - start)
                held.append((rows.column("mark").to_numpy().astype(np.uint8), rows.column("turn_key").to_numpy()))
        if found:
            ends = np.cumsum([0, *[len(edits) for _, _, edits in found]], dtype=np.int32)
            edits = pa.ListArray.from_arrays(ends, pa.concat_arrays([edits for _, _, edits in found]))
            columns = [pa.array([row[name] for _, row, _ in found], _REPAIR.field(name).type) for name in (*_COUNTS, "audit")]
            yield pa.RecordBatch.from_arrays([pa.array([key for key, _, _ in found], pa.int64()), *columns, edits], schema=_REPAIR)


def repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    Takes conversations(conv_id, turn, role, text); other columns are ignored. Turns
    go by `turn`, nulls first, then by role and text. `gaps` counts missing turn
    numbers. A turn is `blank` without characters other than white space, else
    `duplicate` if role and text stood before, else `truncated` without a closing
    mark. `illegal` counts neighbours whose roles may not follow each other. `audit`
    spells the edits: K keeps a turn, R gives it the role that is due, D deletes it
    and I inserts an empty one. `edits` holds them with the initial of the role given
    and a key of the turn. Null roles and texts count as empty ones, and all rows
    without a conv_id are one conversation. An empty table has no repairs.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    initial = F.array_position(F.array(*map(F.lit, _INITIALS)), F.substring(role, 1, 1)) - 1
    rows = conversations.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 40).alias("opening"), turn_key(),
        F.md5(text.cast("binary")).alias("digest"), F.right(F.rtrim(text, F.lit(_BLANKS)), F.lit(1)).alias("closing"),
        F.when(initial >= 0, initial).otherwise(len(_INITIALS)).alias("initial"))
    rows = rows.repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("turn_key")]
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(*order)) > 1
    fault = F.when(F.col("closing") == "", "blank").when(before, "duplicate").when(~F.col("closing").isin(*_CLOSING), "truncated").otherwise("")
    place = F.array_position(F.array(*map(F.lit, _FAULTS)), fault) - 1
    marked = rows.withColumn("mark", (F.col("initial") * len(_FAULTS) + place).cast("int"))
    found = marked.sortWithinPartitions("conv_id", *order).select("conv_id", "mark", "turn_key").mapInArrow(_search_all, _REPAIR_DDL)
    numbers = conversations.groupBy(F.col("conv_id").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return found.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", *_COUNTS, "audit", "edits")


def turn_key() -> Column:
    """What tells the turns of a conversation apart; equal turns are alike."""
    return F.xxhash64("turn", "role", "text").alias("turn_key")


def repaired_turns(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that stand after `repairs` of the same conversations: (conv_id, place, edit, role, text), to be read by `place`."""
    edits = found.select(F.col("conv_id").alias("of"), F.explode("edits").alias("e")).select("of", "e.*").where(F.col("edit") != DELETE)
    turns = conversations.select("conv_id", turn_key(), "role", "text").distinct()
    same = F.col("of").eqNullSafe(F.col("conv_id")) & (edits["turn_key"] == turns["turn_key"])
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
    return edits.join(turns, same, "left").select(F.col("of").alias("conv_id"), "place", "edit", role.alias("role"), text.alias("text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as text, one line `role:text` per turn of turns(conv_id, place, role, text): (conv_id, sha256).

    A digest must read a conversation in order, in one task; it never holds more of it than a batch of rows.
    """

    def digest(batches):
        current, running = None, None
        for batch in itertools.chain(batches, [None]):
            done = []
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line")), strict=True) if batch is not None else [(object(), "")]
            for key, line in rows:
                if running is None or key != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done])], ["conv_id", "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).alias("line")
    rows = turns.select("conv_id", "place", line).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return rows.select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")
