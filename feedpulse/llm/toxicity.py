"""Score the toxicity of documents by logistic regression over hashed word n-grams.

The features of a text are its distinct words, pairs of neighbouring words, and
pairs with one word between them, hashed into a fixed space. FTRL-proximal gives
each feature its own learning rate and leaves most weights at zero, so the model
that goes to every executor is small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm import words
from feedpulse.llm.quality import labelled_texts

SPACE = 1 << 20
#: Bytes to which words are also cut, so that forms of one word share a feature.
STEMS = (5, 7)
#: Labelled documents that the weights are learned from, at most.
SAMPLE_ROWS = 15_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every n-gram and skip-gram of all texts, and the text it is from; the same feature may come again."""
    hashes, ends, *stems = words.hashed_words(texts, STEMS)
    text = np.searchsorted(ends, np.arange(len(hashes)), "right")
    found, owners = [hashes, *(stem + np.uint64(1) for stem in stems)], [text] * (1 + len(stems))
    for step in (1, 2):
        near = text[step:] == text[: max(len(text) - step, 0)]
        pairs = words.mix(hashes[: max(len(hashes) - step, 0)][near] * np.uint64(2 * step + 1) + hashes[step:][near])
        found.append(pairs)
        owners.append(text[step:][near])
    return (np.concatenate(found) % np.uint64(SPACE)).astype(np.int32), np.concatenate(owners)


@dataclass
class Weights:
    """A bias, and the features whose weight is not zero."""

    bias: float
    places: np.ndarray
    values: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        table = np.zeros(SPACE)
        table[self.places] = self.values
        total = np.full(len(texts), self.bias)
        for start, part in words.slices(texts):
            found, owner = features(part)
            used = np.flatnonzero(table[found])
            pairs = np.unique(owner[used].astype(np.int64) * SPACE + found[used])
            total += np.bincount(start + pairs // SPACE, table[pairs % SPACE], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(rows: Iterable[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1, epochs: int = 3) -> Weights:
    """FTRL-proximal weights from (distinct features, label) of each document; the bias is not regularised."""
    rows = list(rows)
    z, n = np.zeros(SPACE), np.zeros(SPACE)
    positive = sum(label for _, label in rows)
    bias, spread = float(np.log((positive + 1) / (len(rows) - positive + 1))), 0.0
    order = np.random.default_rng(7)
    for _ in range(epochs if 0 < positive < len(rows) else 0):
        for k in order.permutation(len(rows)):
            at, label = rows[k]
            zs, ns = z[at], n[at]
            w = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2), 0)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            grown = ns + error**2
            z[at] = zs + error - (np.sqrt(grown) - np.sqrt(ns)) / alpha * w
            n[at] = grown
            spread += error**2
            bias -= alpha * error / (beta + np.sqrt(spread))
    kept = np.flatnonzero(np.abs(z) > l1)
    values = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return Weights(bias, kept.astype(np.int32), values)


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Callable[[Column], Column]:
    """Learn weights from labelled documents; returns the score of a text column.

    Takes documents(doc_id, text) and labels(doc_id, label). Scores lie between 0
    and 1, higher where label 1 is likelier. A null or wordless text gets the score
    of the bias alone, and so does every text if the labels are all the same.
    """

    def extracted(batches):
        for batch in batches:
            texts = batch.column("text")
            sets = []
            for _, part in words.slices(texts):
                found, owner = features(part)
                pairs = np.unique(owner.astype(np.int64) * SPACE + found)
                sets += np.split((pairs % SPACE).astype(np.int32), np.searchsorted(pairs // SPACE, np.arange(1, len(part))))
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), packed], ["doc_id", "label", "features"])

    sample = labelled_texts(documents, labels, sample_rows).mapInArrow(extracted, "doc_id long, label int, features binary")
    rows = sample.toArrow().sort_by("doc_id")
    learned = train((np.frombuffer(f.as_buffer(), np.int32), y) for f, y in zip(rows["features"], rows["label"].to_pylist(), strict=True))
    model = documents.sparkSession.sparkContext.broadcast(learned)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.probabilities(texts))

    return score
