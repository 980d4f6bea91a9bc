"""Words of whole texts: as Spark arrays, and as hashes over Arrow batches.

A word is a run of ASCII letters and digits and of any character beyond ASCII;
A-Z count as a-z. Both forms agree on where words start and end.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that no word holds.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*b"0123456789", *string.ascii_letters.encode()]] = True
_IS_WORD[128:] = True


def word_array(text: Column) -> Column:
    """The words of a text in order; an empty array for null or wordless texts."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(lower, BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal steps give unrelated hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, one after the other, and each text's end; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets[1:] - offsets[0]


def runs(kind: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal kinds; no run spans two texts."""
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.empty(len(kind), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[ends[ends < len(kind)]] = True
    starts = np.flatnonzero(edge)
    return starts, np.append(starts[1:], len(kind))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, whatever its length and place."""
    powers = np.empty(len(data) + 1, np.uint64)
    powers[0] = 1
    powers[1:] = _BASE
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers[1:] = _BASE_INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[stops] - sums[starts]) * powers[starts])


def hashed_words(texts: pa.Array, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of the words of all texts in order, and the number of words up to each text's end.

    For each stem length, hashes of the words cut to so many bytes follow.
    """
    data, ends = text_bytes(texts)
    starts, stops = runs(_IS_WORD[data], ends)
    word = _IS_WORD[data[starts]]
    starts, stops = starts[word], stops[word]
    data = _LOWER[data]
    cut = [hash_spans(data, starts, np.minimum(stops, starts + length)) for length in stems]
    return hash_spans(data, starts, stops), np.searchsorted(starts, ends), *cut


def slices(texts: pa.Array, size: int = 1 << 20):
    """Slices (start, texts) of a column of up to `size` bytes each, so that arrays over them stay small; a longer text comes alone."""
    _, ends = text_bytes(texts)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
        yield start, texts.slice(start, stop - start)
        start = stop
