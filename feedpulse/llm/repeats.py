"""Find passages that repeat across documents with a sparse suffix array of their words.

A suffix is kept only where an anchor starts: the run of eight words that has the
least hash in some run of fifty. Anchors depend on the words alone, so copies of a
passage keep the same suffixes. Each is known by its surroundings, up to 42 words
before its start and 50 from there on, and equal surroundings are one entry.

An entry that several documents hold repeats as a whole. The others are sorted by
their words onwards and by their words backwards, compared with the neighbours of
other documents, and the matches extended both ways. The nearest neighbours also
bound how far any match can reach, which settles most entries. Where documents that
match further on sort in between others, runs of fifty words are compared by hash.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import words
from feedpulse.llm.hash_sets import bit_set, in_set
from feedpulse.operators.sizing import broadcast_if_small
from feedpulse.session import materialised

#: Words of the shortest passage reported, and of an anchor.
PASSAGE, ANCHOR = 50, 8
#: Words before an anchor that a passage of the shortest length around it can hold.
BEFORE = PASSAGE - ANCHOR
#: Every run of fifty words around an anchor holds so many words onwards from its start, or backwards from its end.
CORE = PASSAGE - BEFORE // 2
#: Suffixes whose surroundings are laid out at a time.
AT_ONCE = 10_000
#: A key with more than one in so many rows is hot; there are never more hot keys than this.
HOT = 10_000
#: So many entries or anchors that neighbours leave open are broadcast, so that the words of all entries need no shuffle.
FEW = 250_000

_FACTORS = words.mix(np.arange(1, BEFORE + PASSAGE + 1, dtype=np.uint64)) | np.uint64(1)
_ONE = np.uint64(1)


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each run of `width` values, in two passes over blocks."""
    count = len(values) - width + 1
    padded = np.append(values, np.repeat(values[-1:], -len(values) % width)).reshape(-1, width)
    forth = choose.accumulate(padded, axis=1).reshape(-1)
    back = choose.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return choose(back[:count], forth[width - 1 : width - 1 + count])


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` words, from those of its two halves, which overlap if the width is odd."""
    if width == 1:
        return hashes
    half = (width + 1) // 2
    halves = run_hashes(hashes, half)
    count = len(hashes) - width + 1
    return words.mix(halves[:count] * np.uint64(0x9E3779B97F4A7C15) + halves[width - half :][:count])


def below(bits: np.ndarray) -> np.ndarray:
    """Numbers whose lowest `bits` bits are set."""
    return (_ONE << bits.astype(np.uint64)) - _ONE


def anchors(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where anchors start among the words of several texts, each one's text, and how many words before it its first and last run of fifty start."""
    if len(hashes) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    text = np.searchsorted(ends, np.arange(len(hashes)), "right")
    mask = np.uint64(2**28 - 1)
    grams = run_hashes(hashes, ANCHOR)
    least = sliding((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), BEFORE + 1, np.minimum)
    starts = np.flatnonzero(text[: len(least)] == text[PASSAGE - 1 :])
    found, first, count = np.unique((least[starts] & mask).astype(np.int64), return_index=True, return_counts=True)
    most = found - starts[first]
    return found, text[found], most, most - count + 1


def cores(hashes: np.ndarray, at: np.ndarray, most: np.ndarray, fewest: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Two hashes of the words that all runs around an anchor hold, if they start near it or far from it, each with whether there are such runs."""
    runs = run_hashes(hashes, CORE) if len(at) else hashes
    near, far = fewest <= BEFORE // 2, most > BEFORE // 2
    onwards, backwards = np.zeros((2, len(at)), np.uint64)
    onwards[near], backwards[far] = runs[at[near]], ~runs[at[far] - BEFORE // 2]
    return (onwards, near), (backwards, far)


def _cores(batches):
    """Rows (core, doc_id) of rows (doc_id, text)."""
    for batch in batches:
        for start, texts in words.slices(batch.column("text")):
            hashes, ends = words.hashed_words(texts)
            at, text, most, fewest = anchors(hashes, ends)
            for core, used in cores(hashes, at, most, fewest):
                ids = batch.column("doc_id").take(pa.array(start + text[used]))
                yield pa.RecordBatch.from_arrays([pa.array(core[used].view(np.int64)), ids], ["core", "doc_id"])


def _binary(rows: np.ndarray, shown: np.ndarray) -> pa.Array:
    """Each row of numbers as bytes that sort as the numbers do; empty where not shown."""
    data = rows[shown].astype(">u4")
    ends = np.append(0, np.cumsum(shown * rows.shape[1] * 4)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data.tobytes())])


def _suffixes(batches, shared):
    """Rows (doc_id, place, entry, runs, count, before, after) of rows (doc_id, text), of anchors with a core in the set `shared`.

    `runs` has bit k set if the anchor is that of the run of fifty words that starts
    k words before it. The words themselves, and how many rows share them, stand only
    in a document's first row of an entry.
    """
    for batch in batches:
        for start, texts in words.slices(batch.column("text")):
            hashes, ends = words.hashed_words(texts)
            begins = np.append(0, ends[:-1]).astype(np.int64)
            at, text, most, fewest = anchors(hashes, ends)
            likely = np.zeros(len(at), bool)
            for core, used in cores(hashes, at, most, fewest):
                likely |= used & in_set(core, shared.value)
            at, text, runs = at[likely], text[likely], (below(most + 1) & ~below(fewest))[likely]
            for part in range(0, len(at), AT_ONCE):
                places, owner, bits = (x[part : part + AT_ONCE] for x in (at, text, runs))
                near = places[:, None] + np.append(np.arange(-1, -BEFORE - 1, -1), np.arange(PASSAGE))
                inside = (near >= begins[owner][:, None]) & (near < ends[owner][:, None])
                around = np.where(inside, hashes[np.clip(near, 0, len(hashes) - 1)], np.uint64(0))
                entry = words.mix((around * _FACTORS).sum(axis=1, dtype=np.uint64))
                order = np.lexsort((entry, owner))
                new = np.ones(len(order), bool)
                new[1:] = (entry[order][1:] != entry[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                count = np.zeros(len(order), np.int64)
                count[order[new]] = np.diff(np.append(np.flatnonzero(new), len(order)))
                short = np.where(inside, np.maximum(around >> np.uint64(32), _ONE), np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(start + owner)),
                        pa.array(places - begins[owner], pa.int32()),
                        pa.array(entry.view(np.int64)),
                        pa.array(bits.view(np.int64)),
                        pa.array(count),
                        _binary(short[:, :BEFORE], count > 0),
                        _binary(short[:, BEFORE:], count > 0),
                    ],
                    ["doc_id", "place", "entry", "runs", "count", "before", "after"],
                )


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return words.text_bytes(column)[0].view(">u4").reshape(-1, width)


def _common(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words each row shares with another from the start; beyond the end of a text there are none."""
    differs = (rows != rows[other]) | (rows == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])


def _compared(batches, onwards: bool):
    """Rows (entry, count, found, possible) of sorted entries that one document holds alone.

    `found` are the runs of fifty words shared with the nearest entries of other
    documents, `possible` those that any entry may share. Where a batch starts or
    ends before another document is met, all are possible.
    """
    for batch in batches:
        low, high, runs = (batch.column(name).to_numpy() for name in ("low", "high", "runs"))
        before, after = _rows(batch.column("before"), BEFORE), _rows(batch.column("after"), PASSAGE)
        new = np.ones(len(low) + 1, bool)
        new[1:-1] = (low[1:] != low[:-1]) | (low[1:] != high[1:]) | (low[:-1] != high[:-1])
        edges, group = np.flatnonzero(new), np.cumsum(new[:-1]) - 1
        found, reach, open_ended = np.zeros(len(low), np.uint64), np.zeros(len(low), np.int64), np.zeros(len(low), bool)
        for other in (edges[group] - 1, edges[group + 1]):
            missing = (other < 0) | (other >= len(low))
            other = np.where(missing, np.arange(len(low)), other)
            ahead, back = _common(after, other), _common(before, other)
            back[ahead < ANCHOR] = -1
            found |= np.where(missing, np.uint64(0), below(back + 1) & ~below(PASSAGE - ahead))
            reach = np.maximum(reach, ahead if onwards else back + 1)
            open_ended |= missing
        possible = ~below(PASSAGE - reach) if onwards else below(reach)
        possible[open_ended] = ~np.uint64(0)
        runs, alone = runs.view(np.uint64), low == high
        columns = [batch.column("entry").to_numpy(), batch.column("count").to_numpy(), (found & runs).view(np.int64), (possible & runs).view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x[alone]) for x in columns], ["entry", "count", "found", "possible"])


def _runs(batches):
    """Rows (entry, bit, run, low, high) of entries: the hash of each run of fifty words around the anchor."""
    for batch in batches:
        around = np.hstack([_rows(batch.column("before"), BEFORE)[:, ::-1], _rows(batch.column("after"), PASSAGE)])
        bits = batch.column("runs").to_numpy().view(np.uint64)[:, None] >> np.arange(BEFORE + 1, dtype=np.uint64) & _ONE
        row, back = np.nonzero(bits)
        if len(row):
            hashes = run_hashes(words.mix(around.astype(np.uint64).reshape(-1)), PASSAGE)[row * around.shape[1] + BEFORE - back]
            kept = [batch.column(name).take(pa.array(row)) for name in ("entry", "low", "high")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(_ONE << back.astype(np.uint64)).view(pa.int64()), pa.array(hashes.view(np.int64))], ["entry", "low", "high", "bit", "run"])


def _passages(batches):
    """Rows (doc_id, begin, end) of rows (doc_id, places, runs): runs of fifty words that overlap or touch are one passage."""
    for batch in batches:
        places, runs = batch.column("places"), batch.column("runs")
        owner = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        bits = runs.flatten().to_numpy().view(np.uint64)[:, None] >> np.arange(BEFORE + 1, dtype=np.uint64) & _ONE
        row, back = np.nonzero(bits)
        doc, place = owner[row], places.flatten().to_numpy()[row] - back
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        new = np.ones(len(doc) + 1, bool)
        new[1:-1] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + PASSAGE)
        first, last = new[:-1], new[1:]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc[first])), pa.array(place[first], pa.int32()), pa.array(place[last] + PASSAGE, pa.int32())], ["doc_id", "begin", "end"]
        )


def _spread_join(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """Rows joined with a table of (key, count, ...) that says how many rows each key has; the rows of hot keys stay where they are."""
    hot = F.col("count") > F.lit((keyed.agg(F.sum("count")).first()[0] or 0) / HOT)
    common = F.broadcast(keyed.where(hot).drop("count"))
    rest = rows.join(common.select(key), key, "left_anti").join(keyed.where(~hot).drop("count"), key)
    return rows.join(common, key).unionByName(rest)


def _neighbours(entries: DataFrame, onwards: bool) -> DataFrame:
    """Entries compared with their neighbours in the order of their words onwards, or of their anchor and the words before it."""
    order = ["after", "before"] if onwards else [F.substring("after", 1, 4 * ANCHOR), "before", "after"]
    ordered = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(functools.partial(_compared, onwards=onwards), "entry long, count long, found long, possible long")


def _unsettled(entries: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows (entry, found) for the anchors of entries that neighbours leave open: the runs that other documents hold, by hash."""
    anchor = F.substring("after", 1, 4 * ANCHOR).alias("anchor")
    still = broadcast_if_small(marks.where("(possible & ~found) != 0").select("entry"), FEW)
    still = materialised(entries.select("entry", anchor).join(still, "entry").select("anchor").distinct())
    around = entries.select("*", anchor).join(broadcast_if_small(still, FEW), "anchor", "left_semi").drop("anchor")
    runs = materialised(around.mapInArrow(_runs, "entry long, low long, high long, bit long, run long"))
    shared = runs.groupBy("run").agg(F.min("low").alias("least"), F.max("high").alias("greatest"), F.count("*").alias("count"))
    shared = materialised(shared.where("least < greatest").select("run", "count"))
    return _spread_join(runs, shared, "run").groupBy("entry").agg(F.bit_or("bit").alias("found"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that other documents hold too: doc_id, begin and end, in words with an exclusive end.

    Takes documents(doc_id, text); other columns are ignored. Passages of one
    document that overlap or touch are one row. Null, empty and shorter texts, and
    rows without an id, have none; repeated rows count as one document. A passage
    that only repeats within its document is not reported. Words are compared by
    32 bits of their hashes where matches are extended.
    """
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    held = texts.mapInArrow(_cores, "core long, doc_id long").groupBy("core").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = documents.sparkSession.sparkContext.broadcast(bit_set(held.where("low < high").select("core")))

    columns = "doc_id long, place int, entry long, runs long, count long, before binary, after binary"
    suffixes = texts.mapInArrow(functools.partial(_suffixes, shared=shared), columns)
    grouped = suffixes.where("length(after) > 0").groupBy("entry", "runs", "before", "after")
    entries = materialised(grouped.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("count").alias("count")))

    whole = entries.where("low < high").select("entry", "count", F.col("runs").alias("found"), F.col("runs").alias("possible"))
    compared = _neighbours(entries, True).unionByName(_neighbours(entries, False))
    marks = compared.groupBy("entry", "count").agg(F.bit_or("found").alias("found"), F.bit_and("possible").alias("possible"))
    marks = materialised(marks.unionByName(whole))
    found = marks.select("entry", "count", "found").unionByName(_unsettled(entries, marks).withColumn("count", F.lit(0)))
    found = found.groupBy("entry").agg(F.max("count").alias("count"), F.bit_or("found").alias("found")).where("found != 0")

    # The texts are read again for the places: keeping the first reading would store the words around each place too.
    places = materialised(suffixes.select("doc_id", "place", "entry"))
    places = _spread_join(places, materialised(found), "entry").groupBy("doc_id").agg(F.collect_set(F.struct("place", "found")).alias("at"))
    places = places.select("doc_id", F.col("at.place").alias("places"), F.col("at.found").alias("runs"))
    return places.mapInArrow(_passages, "doc_id long, begin int, end int")
