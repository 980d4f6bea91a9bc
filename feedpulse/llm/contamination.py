"""Find benchmark text in documents by a prefix-filtered join on rare words.

Every benchmark item becomes windows of consecutive words. A document holds a
window only if it holds the window's rarest word, so that one word is the prefix
which candidates must share. Its place in the window then says where the window
would start in the document: candidates that would start before the text or end
behind it are dropped, and the others are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.words import word_array

#: Bytes of benchmark windows, or of their rarest words, up to which they are sent to every executor.
BROADCAST_BYTES = 64 << 20


def _fits_memory(rows: DataFrame, words: Column) -> bool:
    """Whether rows holding such an array of words take at most BROADCAST_BYTES, with what Spark adds to each."""
    size = F.octet_length(F.array_join(words, "")) + 16 * F.size(words) + 64
    return rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] <= BROADCAST_BYTES


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows (item_id, window) of `size` words; a shorter item is one window, a wordless one none."""
    words = benchmark.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items those windows come from.

    Takes documents(doc_id, text) and benchmark(item_id, text); other columns are
    ignored. Returns doc_id, text_hash, n_words, n_hit, items (ids as sorted
    strings) and contaminated. A null or wordless text has no words and no hit.
    Equal documents give one row; documents that share an id but not a text give
    one row each. An item without an id is found, but not listed.
    """
    windows = benchmark_windows(benchmark, size)
    small = _fits_memory(windows, F.col("window"))

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_array(F.col("text")).alias("words"))
    counts = texts.select(F.explode("words").alias("word"))
    if small:
        counts = counts.join(F.broadcast(windows.select(F.explode("window").alias("word")).distinct()), "word")
    counts = counts.groupBy("word").count()
    ranked = (
        windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
        .join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest"))
        .where("rarest.count > 0")
        .select("item_id", "window", F.col("rarest.word").alias("prefix"), F.col("rarest.place").alias("place"))
    )

    spans = _spans_in_memory(texts, ranked) if small else _spans_by_shuffle(texts, ranked, size)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["hit"] + F.greatest(span["end"] - F.greatest(seen["end"], span["begin"]), F.lit(0))).alias("hit"),
        ),
        lambda seen: seen["hit"],
    )
    return (
        spans.groupBy("doc_id", "text_hash")
        .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("item")).alias("items"), F.collect_set("span").alias("spans"))
        .select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated"))
    )


def _spans_in_memory(texts: DataFrame, ranked: DataFrame) -> DataFrame:
    """The windows found in each text (item, span), and at least one row per text; every executor holds all windows."""
    begin = F.col("position") - F.col("place")
    fits = (begin >= 0) & (begin + F.size("window") <= F.size("words"))
    same = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return (
        texts.select("doc_id", "text_hash", "words", F.posexplode_outer("words").alias("position", "word"))
        .join(F.broadcast(ranked), (F.col("word") == F.col("prefix")) & fits & same, "left")
        .where("prefix IS NOT NULL OR position IS NULL OR position = 0")
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.col("item_id").cast("string").alias("item"),
            F.when(F.col("prefix").isNotNull(), F.struct(begin.alias("begin"), (begin + F.size("window")).alias("end"))).alias("span"),
        )
    )


def _spans_by_shuffle(texts: DataFrame, ranked: DataFrame, size: int) -> DataFrame:
    """As _spans_in_memory, for more windows than an executor holds.

    Only places of rare words travel, each with the words that a window around it
    can cover, so that the rows shuffled grow with a text's length and no faster.
    """
    around = F.slice("words", F.greatest(F.col("position") - size + 2, F.lit(1)), 2 * size - 1)
    places = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("position", "word")).select(
        "doc_id", "text_hash", "position", "word", around.alias("around")
    )
    prefixes = ranked.select(F.col("prefix").alias("word")).distinct()
    if _fits_memory(prefixes, F.array("word")):
        prefixes = F.broadcast(prefixes)
    begin = F.col("position") - F.col("place")
    begin_around = F.least(F.col("position"), F.lit(size - 1)) - F.col("place")
    same = F.slice("around", F.greatest(begin_around, F.lit(0)) + 1, F.size("window")) == F.col("window")
    found = (
        places.join(prefixes, "word", "left_semi")
        .join(ranked, (F.col("word") == F.col("prefix")) & (begin >= 0) & same)
        .select(
            "doc_id",
            "text_hash",
            F.lit(0).cast("long").alias("n_words"),
            F.col("item_id").cast("string").alias("item"),
            F.struct(begin.alias("begin"), (begin + F.size("window")).alias("end")).alias("span"),
        )
    )
    lengths = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return lengths.unionByName(found, allowMissingColumns=True)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark window."""
    flagged = contamination(documents, benchmark, size).where("contaminated").select(F.struct("doc_id", "text_hash").alias("flagged"))
    rows = documents.select(F.struct("*").alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    return rows.join(flagged, key.eqNullSafe(F.col("flagged")), "left_anti").select("row.*")
