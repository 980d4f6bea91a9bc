"""Mine collocations: phrases whose words occur together far more often than apart.

A phrase of 2 to 5 words that occurs `a` times scores a * n / (l * r) at its weakest
cut, with l and r the counts of its two parts and n those of all words. As a cannot
exceed r, no phrase scores more than n / l for any of its beginnings, nor n / r for
any of its endings. So the counts of single words already bound every phrase that
starts or ends with them. The search is best-first: it grows phrases at the words of
the best bounds, word by word from beginnings that are frequent themselves, and
stops for a language once its last reported score beats every bound that is left.

Words become 64-bit hashes once, in a table of their own. Tasks tell frequent words
and phrases by bit sets of one fixed size, whatever the corpus. A bit that two
phrases share only causes a count that the exact tables then drop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm import words
from feedpulse.llm.hash_sets import bit_set, in_set
from feedpulse.session import materialised, scratch_dir

LONGEST = 5
#: Texts and hashed words are worked on in slices of so many bytes. The arrays over a
#: slice take many times its bytes, and Python workers keep much of what they once took.
TEXT_BYTES, WORD_BYTES = 1 << 18, 1 << 20
#: Rows of hashed words end at the first piece that starts beyond a multiple of so many
#: words. Rows travel to Python in thousands, so whole texts would take a lot of memory.
ROW_WORDS = 64
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Kinds of bytes: blanks, parts of words, and marks that end a piece of text.
_BLANK, _WORD, _END = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[*b" \t"]] = _BLANK
_KIND[[*b".,;:!?\n\x0b\x0c\r"]] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_spans(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, ...]:
    """Words of all texts in order: hash, start, end, text, and whether a new piece starts there; then the lower-case bytes.

    Equal words of two languages have different hashes; none is 0.
    """
    data, ends = words.text_bytes(texts)
    kind = _KIND[data]
    starts, stops = words.runs(kind == _WORD, ends)
    held = kind[starts] == _WORD
    starts, stops = starts[held], stops[held]
    text = np.searchsorted(ends, starts, "right")
    piece = np.cumsum(kind == _END)[starts]
    opens = np.ones(len(starts), bool)
    opens[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    data = _LOWER[data]
    names, name_ends = words.text_bytes(langs)
    tongue = words.hash_spans(names, np.append(0, name_ends[:-1]).astype(np.int64), name_ends)
    hashes = words.mix(words.hash_spans(data, starts, stops) ^ (tongue[text] * _BASE))
    return np.maximum(hashes, np.uint64(1)), starts, stops, text, opens, data


def phrase_hashes(found: np.ndarray, longest: int = LONGEST) -> list[np.ndarray]:
    """Hashes of the phrases of 1, 2, ... words at each place of a row of words; 0 where a piece ends before the phrase does."""
    result = [found]
    for size in range(2, longest + 1):
        last = np.zeros(len(found), np.uint64)
        last[: max(len(found) - size + 1, 0)] = found[size - 1 :]
        whole = (result[-1] != 0) & (last != 0)
        result.append(np.where(whole, np.maximum(words.mix(result[-1] * _BASE + last), np.uint64(1)), np.uint64(0)))
    return result


def _hashed(batches):
    """Rows (lang, words) of rows (lang, text): the word hashes of some pieces of a text, with a 0 before each piece."""
    for batch in batches:
        for start, texts in words.slices(batch.column("text"), TEXT_BYTES):
            langs = batch.column("lang").slice(start, len(texts))
            hashes, _, _, text, opens, _ = word_spans(texts, langs)
            place = np.arange(len(hashes)) + np.cumsum(opens)
            row = np.zeros(len(hashes) + int(opens.sum()), np.uint64)
            row[place] = hashes
            pieces, owner = np.flatnonzero(row == 0), text[opens]
            first = np.ones(len(pieces), bool)
            first[1:] = (owner[1:] != owner[:-1]) | (pieces[1:] // ROW_WORDS != pieces[:-1] // ROW_WORDS)
            ends = np.append(pieces[first], len(row)).astype(np.int64) * 8
            blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(row)])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(owner[first])), blobs.cast(pa.binary())], ["lang", "words"])


def _rows_of(batches):
    """Slices of the table of hashed words: languages, where each row ends, and the words of all."""
    for batch in batches:
        for start, part in words.slices(batch.column("words"), WORD_BYTES):
            data, ends = words.text_bytes(part)
            if len(data):
                yield batch.column("lang").slice(start, len(part)), ends // 8, np.frombuffer(data.tobytes(), np.uint64)


def _count_words(batches):
    for langs, ends, found in _rows_of(batches):
        hashes, first, count = np.unique(found, return_index=True, return_counts=True)
        used = hashes != 0
        lang = langs.take(pa.array(np.searchsorted(ends, first[used], "right")))
        yield pa.RecordBatch.from_arrays([lang, pa.array(hashes[used].view(np.int64)), pa.array(count[used])], ["lang", "phrase", "count"])


def _grown(table: DataFrame, size: int, near, frequent) -> DataFrame:
    """Frequent phrases of `size` words that start or end with a word of the set `near`, as partial counts (phrase, count).

    A phrase can only be frequent if it is so without its last word and without its
    first. Those shorter phrases are looked up in the set `frequent`, as far as they
    start or end near too and so were counted; all single words were.
    """

    def count(batches):
        for _, _, found in _rows_of(batches):
            *_, shorter, whole = phrase_hashes(found, size)
            close = in_set(found, near.value)
            possible = in_set(shorter, frequent.value)
            at = np.flatnonzero(whole)
            if size > 2 and len(at):
                possible[: len(found) - size + 2] |= ~(close[: len(found) - size + 2] | close[size - 2 :])
            at = at[(close[at] | close[at + size - 1]) & possible[at] & possible[at + 1]]
            hashes, counts = np.unique(whole[at], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["phrase", "count"])

    return table.mapInArrow(count, "phrase long, count long")


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a table of numbers as lists, without a Python object for each."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _described(table: DataFrame, frequent) -> DataFrame:
    """What surrounds and makes up each phrase of the set `frequent`, as partial rows.

    `heads` and `tails` hold the hashes of its two parts at each cut. `before` and
    `after` are the word on either side if it is always the same one, else null.
    """

    def describe(batches):
        for langs, ends, found in _rows_of(batches):
            hashes = phrase_hashes(found)
            around = np.append(found, np.uint64(0)).view(np.int64)
            for size in range(2, LONGEST + 1):
                at = np.flatnonzero(in_set(hashes[size - 1], frequent.value))
                if not len(at):
                    continue
                order = at[np.argsort(hashes[size - 1][at], kind="stable")]
                phrase = hashes[size - 1][order]
                first = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
                one = order[first]
                sides = []
                for beside in (around[order - 1], around[order + size]):
                    sides += [np.minimum.reduceat(beside, first), np.maximum.reduceat(beside, first)]
                parts = [np.stack(part, axis=1).view(np.int64) for part in (
                    [hashes[cut - 1][one] for cut in range(1, size)], [hashes[size - cut - 1][one + cut] for cut in range(1, size)])]
                lang = langs.take(pa.array(np.searchsorted(ends, one, "right")))
                columns = [lang, pa.array(phrase[first].view(np.int64)), *map(_lists, parts), *map(pa.array, sides)]
                yield pa.RecordBatch.from_arrays(columns, _DESCRIBED)

    rows = table.mapInArrow(describe, "lang string, phrase long, heads array<long>, tails array<long>, b0 long, b1 long, a0 long, a1 long")
    merged = rows.groupBy("phrase").agg(
        F.min("lang").alias("lang"), F.min("heads").alias("heads"), F.min("tails").alias("tails"),
        F.min("b0").alias("b0"), F.max("b1").alias("b1"), F.min("a0").alias("a0"), F.max("a1").alias("a1"))
    return merged.select("lang", "phrase", "heads", "tails", *[
        F.when((F.col(f"{side}0") == F.col(f"{side}1")) & (F.col(f"{side}0") != 0), F.col(f"{side}0")).alias(name)
        for side, name in (("b", "before"), ("a", "after"))])


_DESCRIBED = ["lang", "phrase", "heads", "tails", "b0", "b1", "a0", "a1"]


def _scored(described: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Scores of the phrases that no longer phrase of the same count holds: (lang, phrase, a, l, r, n, score).

    A longer phrase that occurs as often holds every occurrence, so it shows as a
    neighbour that never changes. The weakest cut counts, the first among equals.
    A phrase is left out unless both parts of each cut have been counted: the cuts
    that are known could make it look stronger than it is.
    """
    alone = described.where((F.size("heads") == LONGEST - 1) | (F.col("before").isNull() & F.col("after").isNull()))
    alone = alone.join(counts.withColumnRenamed("count", "a"), "phrase").join(totals, "lang")
    cuts = alone.select("lang", "phrase", "a", "n", F.size("heads").alias("cuts"), F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
    left = counts.select(F.col("phrase").alias("head"), F.col("count").alias("l"))
    right = counts.select(F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cuts = cuts.join(left, F.col("part.heads") == F.col("head")).join(right, F.col("part.tails") == F.col("tail"))
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    cuts = cuts.withColumn("top", a * n * 1000).withColumn("bottom", l * r).withColumn("score", F.expr("top div bottom"))
    weakest = cuts.groupBy("lang", "phrase", "cuts").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("weakest"), F.count(F.lit(1)).alias("known"))
    return weakest.where(F.col("known") == F.col("cuts")).select("lang", "phrase", *[f"weakest.{c}" for c in ("a", "l", "r", "n", "score")])


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The phrases that may be among each language's first `top`: those, and all that tie with the last."""
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    return scored.withColumn("place", place).where(F.col("place") <= top)


def _written(documents: DataFrame, wanted) -> DataFrame:
    """The words of each phrase of the set `wanted`, as rows (phrase, text)."""

    def write(batches):
        for batch in batches:
            for start, texts in words.slices(batch.column("text"), TEXT_BYTES):
                found, starts, stops, _, opens, data = word_spans(texts, batch.column("lang").slice(start, len(texts)))
                place = np.arange(len(found)) + np.cumsum(opens)
                row = np.zeros(len(found) + int(opens.sum()), np.uint64)
                row[place] = found
                word = np.cumsum(row != 0) - 1
                data = data.tobytes()
                for size, hashes in enumerate(phrase_hashes(row), 1):
                    at = np.flatnonzero(in_set(hashes, wanted.value)) if size > 1 else []
                    if len(at):
                        distinct, first = np.unique(hashes[at], return_index=True)
                        spelt = [b" ".join(data[starts[k] : stops[k]] for k in range(word[i], word[i] + size)).decode() for i in at[first]]
                        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(spelt)], ["phrase", "text"])

    return documents.mapInArrow(write, "phrase long, text string").groupBy("phrase").agg(F.min("text").alias("text"))


def collocations(documents: DataFrame, top: int = 2000, least: int = 100, first_reach: int = 20) -> DataFrame:
    """Each language's `top` phrases by score: (lang, rank, phrase, a, l, r, n, score).

    Takes documents(text, lang); other columns are ignored. A-Z count as a-z. Marks
    `.,;:!?` and line ends part a text into pieces, which no phrase spans; words are
    parted by blanks and tabs. A null language is `und`; null and empty texts have no
    words. Phrases occur `least` times or more, and one that only ever occurs inside
    a longer phrase of at most five words is left out. Repeated rows count again.
    Ties go to the phrase that occurs more often, then to the lesser one by its bytes.

    The search first grows phrases at words that occur up to `least * first_reach`
    times. Where that does not settle a language, a second search goes as far as the
    scores found so far require, or over all its words if they are fewer than `top`.
    """
    spark = documents.sparkSession
    # No phrase spans two lines, and batches of lines take less memory than those of whole texts.
    lines = F.explode(F.split(F.coalesce("text", F.lit("")), "\n"))
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), lines.alias("text"))
    path = scratch_dir(spark, "phrases")
    texts.mapInArrow(_hashed, "lang string, words binary").write.parquet(path)
    table = spark.read.parquet(path)

    counted = table.mapInArrow(_count_words, "lang string, phrase long, count long")
    single = materialised(counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count")))
    totals = materialised(single.groupBy("lang").agg(F.sum("count").alias("n"), F.max("count").alias("most")))
    common = single.where(F.col("count") >= least)

    def share(phrases: DataFrame):
        return spark.sparkContext.broadcast(bit_set(phrases.select("phrase")))

    def searched(reach: DataFrame) -> DataFrame:
        """The best phrases of the languages of `reach`(lang, reach), grown at words of up to so many occurrences."""
        near = share(common.join(reach, "lang").where(F.col("count") <= F.col("reach")))
        levels, frequent = [common.select("phrase", "count")], share(common)
        for size in range(2, LONGEST + 1):
            grown = _grown(table, size, near, frequent).groupBy("phrase").agg(F.sum("count").alias("count"))
            levels.append(materialised(grown.where(F.col("count") >= least)))
            frequent = share(levels[-1])
        longer = levels[1]
        for level in levels[2:]:
            longer = longer.unionByName(level)
        described = _described(table, share(longer))
        return materialised(_best(_scored(described, longer.unionByName(levels[0]), totals), top))

    reach = totals.select("lang", F.lit(least * first_reach).cast("long").alias("reach"))
    best = searched(reach)
    last = best.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("last"))
    bound = F.when(F.col("found") >= top, F.expr("cast(n AS decimal(19,0)) * 1000 div greatest(last, 1)"))
    needed = totals.join(last, "lang", "left").select("lang", F.least("most", F.coalesce(bound, "most")).alias("reach"))
    open_ends = materialised(needed.where(F.col("reach") > least * first_reach))
    if not open_ends.isEmpty():
        best = best.join(open_ends, "lang", "left_anti").unionByName(searched(open_ends))

    named = best.join(_written(texts, share(best)), "phrase")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text"))
    named = named.withColumn("rank", rank).where(F.col("rank") <= top)
    return named.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
