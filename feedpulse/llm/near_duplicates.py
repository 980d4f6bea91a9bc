"""Group near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the set of its five-word shingles. In a signature every shingle
arrives at random registers at exponentially distributed times, and each register
keeps its first arrival; a shingle stops once all registers have earlier ones. All
shingles weigh the same, however often a text repeats them, so two documents agree
in a register with the Jaccard similarity of their sets. Documents that agree in all
registers of a band are compared by their exact shingles, with the same similarity.

Equal texts are one node from the start. The members of a band's bucket are first
compared with the one that shares most buckets with others, which connects a large
group without its pairs. Members that are still in different groups then meet on
their rarest shingles: first with one member per shingle, which connects the groups
that a bucket mixed, and then all that are left, as far as the places of the shingle
allow the similarity. So no link is lost, however many share a bucket or a shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedpulse.llm import words
from feedpulse.llm.components import connected, settled
from feedpulse.session import materialised

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no band once in 10,000 pairs.
BANDS, ROWS = 30, 6
#: 64-bit numbers that hold the parities of a text's shingles.
PARITIES = 4
#: Ids up to which a list of documents is sent to every executor.
BROADCAST_IDS = 2_000_000


def distinct_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle of each text, in text order; a text of fewer words has one shingle of them all."""
    hashes, ends = words.hashed_words(texts)
    text = np.searchsorted(ends, np.arange(len(hashes)), "right")
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total = words.mix(total + np.where(at + k < ends[text], padded[at + k], np.uint64(k)))
    first = np.flatnonzero((at + size <= ends[text]) | (at == begins[text]))
    text, total = text[first], total[first]
    _, index = np.unique(words.mix(total ^ words.mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    index.sort()
    return text[index], total[index]


def signatures(texts: pa.Array, registers: int = BANDS * ROWS) -> np.ndarray:
    """The ProbMinHash signature of each text: the shingle that came first at each register; zeros for a text without words."""
    text, shingles = distinct_shingles(texts)
    first = np.full(len(texts) * registers, np.inf)
    winner = np.zeros(len(texts) * registers, np.uint64)
    arrival = np.zeros(len(shingles))
    draw = shingles
    while len(text):
        draw = words.mix(draw + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        at = text * registers + (words.mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, arrival)
        won = first[at] == arrival
        winner[at[won]] = shingles[won]
        going = arrival < first.reshape(-1, registers).max(axis=1)[text]
        text, shingles, arrival, draw = text[going], shingles[going], arrival[going], draw[going]
    return winner.reshape(-1, registers)


def _banded(batches):
    """Rows (doc_id, content, buckets) of rows (doc_id, content, text)."""
    for batch in batches:
        for start, texts in words.slices(batch.column("text")):
            found = signatures(texts).reshape(len(texts), BANDS, ROWS)
            buckets = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), 1))
            for row in range(ROWS):
                buckets = words.mix(buckets + found[:, :, row])
            empty = ~found.any(axis=(1, 2))
            lists = pa.ListArray.from_arrays(np.arange(0, (len(texts) + 1) * BANDS, BANDS, dtype=np.int32), pa.array(buckets.reshape(-1).view(np.int64)))
            lists = pa.compute.if_else(pa.array(empty), pa.scalar(None, lists.type), lists)
            part = batch.slice(start, len(texts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), lists], ["doc_id", "content", "buckets"])


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of shingles falls on each of 256 places, as bits.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    places = words.mix(shingles.astype(np.uint64)) % np.uint64(64 * PARITIES)
    odd = np.bincount(places.astype(np.int64), minlength=64 * PARITIES) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingled(batches):
    """Rows (doc_id, shingles, parities) of rows (doc_id, text): each text's distinct shingles, in 32 bits each."""
    for batch in batches:
        for start, texts in words.slices(batch.column("text")):
            text, shingles = distinct_shingles(texts)
            small = (shingles >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(s).view(np.int32) for s in np.split(small, np.searchsorted(text, np.arange(1, len(texts))))]
            columns = [batch.column("doc_id").slice(start, len(texts)), pa.array(sets, pa.list_(pa.int32())), pa.array([parities(s) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "parities"])


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """The Jaccard similarity of two sets of shingles."""
    result = []
    for a, b in zip(left, right, strict=True):
        a, b = a.values.to_numpy(), b.values.to_numpy()
        shared = len(a) + len(b) - len(np.union1d(a, b))
        result.append(shared / max(len(a) + len(b) - shared, 1))
    return pa.array(result, pa.float64())


def _rarest(members: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of rows (node, weight, shingles), as rows (token, node, weight, size, place).

    Of two sets so similar, each has one of the other's shingles among its rarest,
    in a share of one minus the similarity. So members meet where they share such a
    shingle, and texts that share frequent passages alone do not.
    """
    token = members.select("node", "weight", F.size("shingles").alias("size"), F.explode("shingles").alias("token"))
    counts = token.groupBy("token").agg(F.count("*").alias("count"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("count", "token"))
    ranked = token.join(counts, "token").withColumn("place", place)
    ranked = ranked.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1).where("count > 1")
    return settled(ranked.select("token", "node", "weight", "size", "place"))


def _meeting(rarest: DataFrame, components: DataFrame) -> DataFrame:
    """The rarest shingles that members of different components share, with the members' components."""
    placed = rarest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("token"), "token")


def _may_link(similarity: float) -> Column:
    """Whether members a and b, from different components, can be similar if the shingle that they meet on is the rarest they share.

    They then share at most what follows it in either, which must reach what the similarity asks of their sizes.
    Nor may their parities differ in more bits than so similar sets may differ in shingles.
    """
    both = F.col("a.size") + F.col("b.size")
    apart = F.lit(0)
    for k in range(PARITIES):
        apart = apart + F.bit_count(F.get("a.parities", F.lit(k)).bitwiseXOR(F.get("b.parities", F.lit(k))))
    most = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    least = both * (similarity / (1 + similarity)) - 1e-6
    differ = both * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (F.col("a.component") != F.col("b.component")) & (most >= least) & (apart <= differ)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_id and class_id.

    Takes documents(doc_id, text); other columns are ignored. `text_id` is the
    least id among equal texts, and `class_id` the least id of the class: documents
    joined by links of at least the given similarity. Null, empty and blank texts
    are in no class but their own. Every row gives one row; rows that share an id
    are one document, and a row without an id has no class.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.when(F.trim(text).rlike(r"^\s*$"), F.concat(F.lit("blank "), "doc_id")).otherwise(F.md5(text.cast("binary")))
    keyed = documents.where("doc_id IS NOT NULL").select("doc_id", content.alias("content"), text.alias("text"))
    signed = materialised(keyed.mapInArrow(_banded, "doc_id long, content string, buckets array<long>"))
    texts = materialised(signed.groupBy("content").agg(F.min("doc_id").alias("text_id"), F.any_value("buckets").alias("buckets")))

    member = texts.select(F.col("text_id").alias("node"), F.explode("buckets").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    member = settled(member.join(shared, "bucket"))
    nodes = settled(member.groupBy("node").agg(F.sum("size").alias("weight")))
    wanted = nodes.select(F.col("node").alias("doc_id"))
    wanted = F.broadcast(wanted) if nodes.count() <= BROADCAST_IDS else wanted
    shingles = settled(
        documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(_shingled, "doc_id long, shingles array<int>, parities array<long>")
    )

    def linked(pairs: DataFrame) -> DataFrame:
        left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
        right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
        compared = pairs.join(left, "a").join(right, "b").select("a", "b", jaccard("left", "right").alias("similarity"))
        return settled(compared.where(F.col("similarity") >= similarity).select("a", "b"))

    hubs = member.join(nodes, "node").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("node")).alias("node"))).alias("hub"))
    stars = member.join(hubs, "bucket").select(F.col("node").alias("a"), (-F.col("hub.node")).alias("b")).where("a != b").distinct()
    links = linked(stars)

    components = connected(links)
    grouped = member.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = grouped.join(mixed.select("bucket"), "bucket").select("node").distinct().join(nodes, "node")
    rarest = _rarest(apart.join(shingles, F.col("node") == F.col("doc_id")), similarity)
    sketches = shingles.select(F.col("doc_id").alias("node"), "parities")

    def joined(links: DataFrame) -> DataFrame:
        """The components once more links are known."""
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return connected(known.unionByName(links))

    meeting = settled(_meeting(rarest, components).join(sketches, "node"))
    hubs = meeting.groupBy("token").agg(F.max_by(F.struct("node", "component", "size", "place", "parities"), F.struct("weight", "node")).alias("b"))
    pairs = meeting.alias("a").join(hubs, "token").where(_may_link(similarity))
    components = joined(linked(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()))

    meeting = settled(_meeting(rarest, components).join(sketches, "node"))
    pairs = meeting.alias("a").join(meeting.alias("b"), (F.col("a.token") == F.col("b.token")) & (F.col("a.node") < F.col("b.node")) & _may_link(similarity))
    components = joined(linked(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()))

    classes = texts.join(components, F.col("text_id") == F.col("node"), "left").select(
        "content", "text_id", F.coalesce("component", "text_id").alias("class_id")
    )
    classed = signed.select("doc_id", "content").join(classes, "content").select("doc_id", "text_id", "class_id")
    missing = documents.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("text_id"), F.lit(None).cast("long").alias("class_id"))
    return classed.unionByName(missing)


def one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, of which no near duplicate has a lesser id; of rows that share an id one stays, and rows without one stay."""
    classes = materialised(near_duplicates(documents, similarity).where("doc_id IS NOT NULL"))
    dropped = classes.where("doc_id != class_id").select(F.col("doc_id").alias("dropped")).distinct()
    rows = documents.select(F.struct("*").alias("row"))
    kept = rows.join(dropped, F.col("row.doc_id") == F.col("dropped"), "left_anti")
    repeated = classes.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated"))
    if not repeated.isEmpty():
        again = F.col("row.doc_id") == F.col("repeated")
        once = kept.join(repeated, again, "left_semi").groupBy("row.doc_id").agg(F.any_value("row").alias("row")).select("row")
        kept = kept.join(repeated, again, "left_anti").unionByName(once)
    return kept.select("row.*")
