"""Score the quality of documents from random-indexing word vectors and a small network.

Each token has a fixed sparse random vector. A token's word vector is the sum of
those of its neighbours over the whole corpus, so tokens used alike are close. A
document is the mean of its word vectors, and a two-layer network, trained on
labelled documents, turns that into a probability. A temperature, fitted on
labelled documents that the network did not see, calibrates it.

Tokens are hashed into a fixed number of buckets, so the word vectors have one
size for any corpus and can be sent to every executor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import words

BUCKETS = 1 << 14
WIDTH = 64
NEIGHBOURS = (-2, -1, 0, 1, 2)
#: Labelled documents that the network learns from, at most.
SAMPLE_ROWS = 20_000

#: Kinds of bytes: white space, marks, small letters and digits, capitals. Characters beyond ASCII count as small letters.
_KIND = np.ones(256, np.uint8)
_KIND[[*b" \t\r\n\f\v"]] = 0
_KIND[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = 2
_KIND[128:] = 2
_KIND[ord("A") : ord("Z") + 1] = 3
#: Tokens that stand for a shape: a word in capitals, and a word that repeats the one before it.
_CAPITALS, _REPEAT = 0, 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token buckets of all texts in order, and the number of tokens up to each text's end.

    Tokens are words and runs of marks. Words in capitals and repeated words give
    the token of that shape in place of their own.
    """
    data, ends = words.text_bytes(texts)
    kind = _KIND[data]
    starts, stops = words.runs(np.minimum(kind, 2), ends)
    seen = kind[starts] > 0
    starts, stops = starts[seen], stops[seen]
    hashes = words.hash_spans(data | np.uint8(32), starts, stops)
    found = (hashes % np.uint64(BUCKETS - 2)).astype(np.int64) + 2
    capitals = (kind[starts] == 3) & (kind[np.minimum(starts + 1, stops - 1)] == 3) & (stops - starts > 1)
    repeat = np.zeros(len(found), bool)
    repeat[1:] = hashes[1:] == hashes[:-1]
    found[capitals] = _CAPITALS
    found[repeat] = _REPEAT
    return found, np.searchsorted(starts, ends)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two nonzero components of each bucket's random vector."""
    seeds = words.mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))
    places = np.stack([seeds % np.uint64(WIDTH), (seeds >> np.uint64(16)) % np.uint64(WIDTH)]).astype(np.int64)
    signs = np.stack([(seeds >> np.uint64(40)) & np.uint64(1), (seeds >> np.uint64(41)) & np.uint64(1)]) * 2.0 - 1.0
    return places, signs


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One vector per bucket (float32, BUCKETS x WIDTH), from the neighbours of every token of every text."""

    def summed(batches):
        places, signs = index_vectors()
        total = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for _, texts in words.slices(batch.column(0)):
                found, ends = tokens(texts)
                text = np.searchsorted(ends, np.arange(len(found)), "right")
                for step in NEIGHBOURS:
                    here = np.arange(max(0, -step), len(found) - max(0, step))
                    here = here[text[here] == text[here + step]]
                    at, near = found[here] * WIDTH, found[here + step]
                    for place, sign in zip(places, signs, strict=True):
                        total += np.bincount(at + place[near], sign[near], BUCKETS * WIDTH)
        rows = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(rows.any(axis=1))
        columns = {"bucket": pa.array(used, pa.int32())} | {f"v{k}": rows[used, k] for k in range(WIDTH)}
        yield pa.RecordBatch.from_pydict(columns)

    schema = "bucket int, " + ", ".join(f"v{k} double" for k in range(WIDTH))
    parts = documents.select("text").mapInArrow(summed, schema)
    table = parts.groupBy("bucket").agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in range(WIDTH)]).toArrow()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    if len(table):
        vectors[table["bucket"].to_numpy()] = np.stack([table[f"v{k}"].to_numpy() for k in range(WIDTH)], axis=1)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    pooled = np.zeros((len(texts), vectors.shape[1]))
    for start, part in words.slices(texts):
        found, ends = tokens(part)
        begins = np.concatenate([[0], ends[:-1]])
        for first in range(0, len(found), 1 << 16):
            rows = np.arange(np.searchsorted(ends, first, "right"), np.searchsorted(begins, min(first + (1 << 16), len(found))))
            rows = rows[ends[rows] > begins[rows]]
            edges = np.maximum(begins[rows] - first, 0)
            pooled[start + rows] += np.add.reduceat(vectors[found[first : first + (1 << 16)]], edges, axis=0)
        pooled[start : start + len(part)] /= np.maximum(ends - begins, 1)[:, None]
    return pooled


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a temperature for the output."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.005, decay: float = 1e-4) -> Network:
    """A network fitted to rows x and labels y (0 or 1); every tenth row only sets the temperature.

    Without rows of both labels, the network gives every text the smoothed share of label 1.
    """
    random = np.random.default_rng(7)
    held = np.arange(len(y)) % 10 == 0
    layers = [random.normal(0, (2 / WIDTH) ** 0.5, (WIDTH, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = Network(x[~held].mean(axis=0) if (~held).any() else np.zeros(WIDTH), x[~held].std(axis=0) + 1e-6 if (~held).any() else np.ones(WIDTH), layers)
    if len(np.unique(y[~held])) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        model.layers = [np.zeros_like(w) for w in layers[:3]] + [np.array([np.log(share / (1 - share))])]
        return model
    inputs, target = (x[~held] - model.mean) / model.scale, y[~held].astype(float)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(target))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            w1, b1, w2, b2 = layers
            into = inputs[rows] @ w1 + b1
            active = np.maximum(into, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2[0], -30, 30))) - target[rows]) / len(rows)
            back = np.outer(error, w2) * (into > 0)
            slopes = [inputs[rows].T @ back + decay * w1, back.sum(axis=0), active.T @ error + decay * w2, np.array([error.sum()])]
            for w, m, v, slope in zip(layers, first, second, slopes, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held.any():
        raw, sign = model.logits(x[held]), np.where(y[held] == 1, 1.0, -1.0)
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * raw / t).mean()))
    return model


def labelled_texts(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to `rows` labelled documents (doc_id, text, label), spread over all ids by their hash.

    Takes labels(doc_id, label); rows whose label is neither 0 nor 1 are left out,
    and of several labels of one document the smaller counts.
    """
    chosen = labels.where("label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Callable[[Column], Column]:
    """Learn word vectors from all documents and a network from labelled ones; returns the score of a text column.

    Takes documents(doc_id, text) and labels(doc_id, label). Scores lie between 0
    and 1, higher where label 1 is likelier. A null, empty or blank text is scored
    as a document without words, by the same network.
    """
    context = documents.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(documents))

    def pooled(batches):
        for batch in batches:
            found = document_vectors(batch.column("text"), vectors.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(list(found), pa.list_(pa.float64()))],
                ["doc_id", "label", "vector"],
            )

    sample = labelled_texts(documents, labels, sample_rows).mapInArrow(pooled, "doc_id long, label int, vector array<double>")
    rows = sample.toArrow().sort_by("doc_id")
    x = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
    network = context.broadcast(train(x, rows["label"].to_numpy()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.probabilities(document_vectors(texts, vectors.value)))

    return score
