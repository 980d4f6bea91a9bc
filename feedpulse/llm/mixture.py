"""Mix the sources of a corpus to target weights, exactly to the word.

Each document gets a hash-random key, and each source is sorted by it in ranges. The
sums of the ranges, and then the running sums inside the one range that a source's
budget falls into, show where to cut: documents before it are taken once more than
those after it, and the one at the cut only for the words that are still missing. No
source is ever sorted or summed in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from feedpulse.llm import words
from feedpulse.operators.positions import ordered_positions
from feedpulse.operators.sizing import broadcast_if_small
from feedpulse.session import materialised

#: Ranges of keys that each source is dealt over.
RANGES = 4096
#: How often a document may be taken, at most.
EPOCHS = 3

_IS_WORD = np.ones(256, bool)
_IS_WORD[[*b" \t\n\x0b\x0c\r"]] = False


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """The number of runs of other characters than ASCII white space in each text; 0 for null."""
    counts = []
    for _, part in words.slices(texts, 1 << 20):
        data, ends = words.text_bytes(part)
        starts, _ = words.runs(_IS_WORD[data], ends)
        starts = starts[_IS_WORD[data[starts]]]
        counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


@F.arrow_udf(StringType())
def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """The beginning of each text up to the end of its n-th word."""
    result = []
    for text, count in zip(texts.to_pylist(), counts.to_pylist(), strict=True):
        data = np.frombuffer((text or "").encode(), np.uint8)
        _, stops = words.runs(_IS_WORD[data], np.array([len(data)]))
        stops = stops[_IS_WORD[data[stops - 1]]]
        result.append(data[: stops[count - 1]].tobytes().decode() if count else "")
    return pa.array(result, pa.string())


def cycled_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Weights dealt in turn to distinct sources in code-point order, null last: the rows with `weight` more."""
    last = F.col("source").isNull()
    bucket = F.when(last, "1").otherwise(F.concat(F.lit("0"), F.substring("source", 1, 4)))
    placed = ordered_positions(sources.withColumn("last", last), bucket, ["last", "source"])
    turn = ((F.col("position") - 1) % len(weights) + 1).cast("int")
    return placed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).drop("last", "position")


def with_targets(sources: DataFrame, budget: int | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Words to take of each of sources(source, source_size, weight), as `target`.

    The budget, by default the sum of all sizes, is shared by weight. A source gives
    at most `epochs` times its size. What it cannot give is shared among the others
    by weight, until none is asked for more. Only sums reach the driver.
    """
    most = F.col("source_size") * epochs
    if budget is None:
        budget = sources.agg(F.sum("source_size").alias("n")).first()["n"] or 0
    share = 0.0
    while True:
        full = F.col("weight") * F.lit(share) >= most
        row = sources.agg(F.sum(F.when(full, most)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        fair = (budget - (row["given"] or 0)) / row["weight"] if row["weight"] else share
        if fair <= share:
            return sources.withColumn("target", F.when(full, most).otherwise(F.col("weight") * F.lit(share)).cast("double"))
        share = fair


def mixture(documents: DataFrame, weights: DataFrame | tuple[int, ...], budget: int | None = None, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """How many words a mix takes of each document: its columns and `size`, `source_size`, `target` and `taken`.

    Takes documents(doc_id, text, source), and weights(source, weight) or weights dealt
    in turn to the sources in order; a source without a weight gives nothing. Sizes
    count words parted by white space. Each source gives its target, in whole words.
    A document is taken whole as many times as `taken` holds its size; the rest is its
    beginning (see `mixed_texts`). A null source is a source of its own, null and
    empty texts have no words, and repeated rows count again. The same rows and seed
    give the same mix. Input columns of the added names are replaced.
    """
    rows = documents.drop("size", "source_size", "target", "taken").select(F.struct("*").alias("row"))
    key = F.xxhash64(F.lit(seed), "row.doc_id")
    rows = rows.withColumn("key", key).withColumn("range", F.pmod("key", F.lit(RANGES))).withColumn("size", word_count("row.text"))
    ranges = materialised(rows.groupBy(F.col("row.source").alias("source"), "range").agg(F.sum("size").alias("words")))

    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, tuple):
        sources = cycled_weights(sources, weights)
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0, ["weight"])
    sources = with_targets(materialised(sources), budget, epochs)
    whole = F.when(F.col("source_size") > 0, F.expr("cast(target AS long) div source_size")).otherwise(0)
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target").cast("long") - F.col("whole") * F.col("source_size"))

    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    cuts = ranges.withColumn("before", before).withColumnRenamed("source", "named")
    cuts = cuts.join(sources, F.col("named").eqNullSafe(F.col("source"))).where("before <= rest AND (rest < before + words OR source_size = 0)")
    cuts = cuts.groupBy("named").agg(F.min(F.struct("range", "before", "rest", "whole", "source_size", "target")).alias("cut"))
    placed = rows.join(broadcast_if_small(materialised(cuts)), F.col("row.source").eqNullSafe(F.col("named")))

    def taken(part: DataFrame, more) -> DataFrame:
        words_taken = (F.col("cut.whole") * F.col("size") + more).alias("taken")
        return part.select("row.*", "size", "cut.source_size", "cut.target", words_taken)

    apart = placed.where("range != cut.range")
    order = Window.partitionBy("named").orderBy("key", "row.doc_id", F.xxhash64("row.text")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("cut.before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    at_cut = placed.where("range = cut.range").withColumn("left", F.greatest(F.col("cut.rest") - start, F.lit(0)))
    return taken(apart, F.when(F.col("range") < F.col("cut.range"), F.col("size")).otherwise(0)).unionByName(
        taken(at_cut, F.least("left", "size")))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: each row of `mixture` once for every time it is taken, numbered by `epoch`; the last may be cut after a word."""
    times = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), times.cast("int"))))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    whole = rows.where(left >= F.col("size"))
    return whole.unionByName(rows.where(left < F.col("size")).withColumn("text", first_words("text", left)))
