"""Nearest neighbours by inner product, found with multiprobe p-stable hashing.

Vectors are scaled and given one more component, so that all lie on the unit
sphere and the nearest have the largest inner product. In each of two tables,
projections on random normal vectors are cut into slots of equal width, and the
slots name a vector's bucket. A query visits the buckets in the order of the chance
that a neighbour lies there, until these chances add up to the share wanted. Each
bucket is searched in blocks of bounded size by exact inner products, and the best
of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import materialised

TABLES, PROJECTIONS, SLOT = 2, 3, 1.0
#: Slots of one projection; the outermost hold all beyond them. So there are TABLES * SLOTS ** PROJECTIONS buckets at most.
SLOTS = 6
#: The chance that each table alone shows a neighbour.
SHARE = 0.8
#: Vectors from which the usual similarity of neighbours is estimated.
SAMPLE_ROWS = 4000
BLOCK_ROWS, BLOCK_QUERIES = 10_000, 5_000


def usable(vectors: DataFrame, key: str) -> DataFrame:
    """Rows (key, vector) whose vector is not null or zero and holds finite numbers only."""
    rows = vectors.select(F.col(key), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col(key).isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Tables:
    """The random projections of all tables, for vectors of a width and a greatest length."""

    def __init__(self, width: int, length: float):
        random = np.random.default_rng(11)
        self.length = length
        self.normals = random.normal(size=(TABLES, width + 1, PROJECTIONS))
        self.shifts = random.uniform(-SLOT / 2, SLOT / 2, (TABLES, PROJECTIONS))

    def placed(self, x: np.ndarray) -> np.ndarray:
        """Vectors on the unit sphere."""
        x = x / self.length
        return np.column_stack([x, np.sqrt(np.maximum(1 - (x**2).sum(axis=1), 0))])

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        slots = np.floor((self.placed(x) @ self.normals[table] + self.shifts[table]) / SLOT) + SLOTS // 2
        return np.clip(slots, 0, SLOTS - 1).astype(np.int64) @ (SLOTS ** np.arange(PROJECTIONS))

    def chances(self, queries: np.ndarray, table: int, buckets: np.ndarray, similarity: float) -> np.ndarray:
        """The chance that a neighbour of such a similarity lies in each bucket: its projections spread normally about the query's."""
        unit = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
        normals = self.normals[table]
        along = unit @ normals
        spread = np.sqrt(np.maximum(1 - similarity**2, 1e-6)) * np.sqrt(np.maximum((normals**2).sum(axis=0) - along**2, 1e-6) / (len(normals) - 1))
        edges = (np.arange(1, SLOTS) - SLOTS // 2) * SLOT
        steps = (edges - self.shifts[table][:, None] - similarity * along[:, :, None]) / spread[:, :, None]
        below = 0.5 + 0.5 * np.vectorize(math.erf, otypes=[float])(steps / math.sqrt(2))
        slots = np.diff(below, axis=2, prepend=0, append=1)
        places = buckets[:, None] // SLOTS ** np.arange(PROJECTIONS) % SLOTS
        return np.prod([slots[:, k, places[:, k]] for k in range(PROJECTIONS)], axis=0)


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """For each query the ids and inner products of its k nearest vectors but its own, nearest first, ties to smaller ids."""
    for start in range(0, len(queries), 500):
        scores = queries[start : start + 500] @ vectors.T
        scores[own[start : start + 500, None] == ids] = -np.inf
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(scores), -np.inf)
        for row, (line, bound) in enumerate(zip(scores, least, strict=True)):
            near = np.flatnonzero((line >= bound - 1e-9 * (1 + abs(bound)) if np.isfinite(bound) else True) & (line > -np.inf))
            exact = (vectors[near] * queries[start + row]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield ids[near[order]], exact[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id and score, their inner product.

    Takes vectors(vec_id, embedding) and queries(query_id, embedding); other columns
    are ignored. Vectors and queries that are null, zero, not finite, or not of the
    most common width take no part. A vector with a query's id is not its neighbour.
    Ties go to the smaller vec_id; repeated rows count once.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable(vectors, "vec_id").withColumn("width", F.size("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    widths = rows.groupBy("width").agg(F.count("*").alias("count"), F.max(length).alias("length"))
    common = widths.orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], schema)
    tables = Tables(common.width, common.length * (1 + 1e-9))
    rows = rows.where(F.col("width") == common.width).select("vec_id", "vector").distinct()
    asked = usable(queries, "query_id").where(F.size("vector") == common.width).distinct()

    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks())
    some = sample[:200] / np.linalg.norm(sample[:200], axis=1, keepdims=True)
    found = np.sort(some @ sample.T / tables.length, axis=1)[:, ::-1]
    similarity = float(np.clip(np.quantile(found[:, min(k, len(sample) - 1)], 0.25), 0, 0.999))

    def index(batches):
        for batch in batches:
            for table in range(TABLES if len(batch) else 0):
                buckets = table * SLOTS**PROJECTIONS + tables.buckets(matrix(batch.column("vector")), table)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(buckets, pa.int64())], ["vec_id", "vector", "bucket"])

    indexed = materialised(rows.mapInArrow(index, "vec_id long, vector array<double>, bucket long"))
    sizes = {r.bucket: r["count"] for r in indexed.groupBy("bucket").count().collect()}

    def probe(batches):
        for batch in batches:
            for table in range(TABLES if len(batch) else 0):
                first = table * SLOTS**PROJECTIONS
                buckets = np.array(sorted(b for b in sizes if first <= b < first + SLOTS**PROJECTIONS))
                chances = tables.chances(matrix(batch.column("vector")), table, buckets - first, similarity)
                order = np.argsort(-chances, axis=1)
                before = np.cumsum(np.take_along_axis(chances, order, 1), axis=1) - np.take_along_axis(chances, order, 1)
                held = np.array([sizes[b] for b in buckets])[order]
                query, place = np.nonzero((before < share) | (np.cumsum(held, axis=1) - held < 10 * (k + 1)))
                part = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(buckets[order[query, place]], pa.int64())], ["query_id", "vector", "bucket"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        result = {"query_id": [], "vec_ids": [], "scores": []}
        if len(left) and len(right):
            asked_ids = left["query_id"].to_numpy()
            data = [matrix(side["vector"].combine_chunks()) for side in (left, right)]
            for query, (ids, scores) in zip(asked_ids, best(*data, right["vec_id"].to_numpy(), asked_ids, k), strict=True):
                result["query_id"].append(query)
                result["vec_ids"].append(ids)
                result["scores"].append(scores)
        return pa.table(result, pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    query_blocks = asked.count() // BLOCK_QUERIES + 1
    blocks = spark.createDataFrame([(b, n // BLOCK_ROWS + 1) for b, n in sizes.items()], "bucket long, blocks long")
    probes = asked.mapInArrow(probe, "query_id long, vector array<double>, bucket long").join(F.broadcast(blocks), "bucket")
    probes = probes.select(
        "query_id",
        "vector",
        "bucket",
        F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
    )
    targets = indexed.join(F.broadcast(blocks), "bucket").select(
        "vec_id",
        "vector",
        "bucket",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part"),
        F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
    )
    key = ("bucket", "part", "block")
    searched = probes.groupBy(*key).cogroup(targets.groupBy(*key)).applyInArrow(search, "query_id long, vec_ids array<long>, scores array<double>")
    far = F.transform("scores", lambda x: -x)
    pairs = F.arrays_zip(far.alias("far"), F.col("vec_ids").alias("vec_id"))
    merged = searched.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list(pairs))).alias("found"))
    top = merged.select("query_id", F.posexplode(F.slice(F.array_distinct(F.slice("found", 1, k * TABLES)), 1, k)).alias("place", "near"))
    return top.select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"), (-F.col("near.far")).alias("score"))
