"""Pack documents into training sequences of equal length and similar attention cost.

Attention costs a document a share in proportion to its tokens and one that grows
with their square. Full-length parts of long documents become sequences of their
own. The remaining parts go, in descending order, each to the sequence of lowest
cost that has room for it; a part that fits nowhere is cut. Each partition packs
its own documents in blocks of bounded size, so nothing is shuffled, and at most
one sequence per partition is not full.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedpulse.llm.tokens import WordEncoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Sequences whose parts are packed together.
BLOCK = 256


def attention_cost(length, quadratic: float = 1 / 2048):
    """The estimated cost of a part of so many tokens, in units of one token's linear cost."""
    return length + quadratic * length * length


def balanced(lengths: np.ndarray, capacity: int, sequences: int) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int]]]:
    """Assign parts to `sequences` sequences of `capacity` tokens.

    Returns (part, start, length, sequence) of each assigned piece, and (part,
    start) of the rests for which no room is left.
    """
    cost, room = np.zeros(sequences), np.full(sequences, capacity)
    pieces, rests = [], []
    for part in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[part])
        while left:
            fits = room >= left
            open_to = fits if fits.any() else room > 0
            if not open_to.any():
                rests.append((part, start))
                break
            to = int(np.argmin(np.where(open_to, cost, np.inf)))
            length = min(left, int(room[to]))
            pieces.append((part, start, length, to))
            cost[to] += attention_cost(length)
            room[to] -= length
            start, left = start + length, left - length
    return pieces, rests


def packed(documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack documents(doc_id, text) into sequences; one row per piece of a document.

    A document is its token ids by the tokenizer file (by default byte_bpe_50k.json
    in the folder that TOKENIZER_DIR names) and `end_id`; a null or empty text is
    `end_id` alone. A piece starts at `start` in its document and at `offset` in
    its sequence, and holds `length` ids: `ids`, as little-endian unsigned 32-bit
    numbers. Every row is packed, repeated rows too; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def pack(batches):
        encoder = WordEncoder(path)  # per task, so that the worker's memory is free for what follows
        sequence = TaskContext.get().partitionId() << 32
        parts: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, tokens of the document, ids
        held = 0

        def assigned(sequences: int):
            nonlocal parts, sequence, held
            pieces, rests = balanced(np.array([len(part[3]) for part in parts]), capacity, sequences)
            offsets = [0] * sequences
            rows = []
            for part, start, length, to in pieces:
                doc_id, begin, total, ids = parts[part]
                rows.append((doc_id, begin + start, total, ids[start : start + length], sequence + to, offsets[to]))
                offsets[to] += length
            parts = [(doc_id, begin + start, total, ids[start:]) for (doc_id, begin, total, ids), start in ((parts[p], s) for p, s in rests)]
            sequence += sequences
            held = sum(len(part[3]) for part in parts)
            return rows

        for batch in batches:
            rows = []
            texts = batch.column("text")
            for first in range(0, len(texts), 1000):
                some = texts.slice(first, 1000)
                for doc_id, ids in zip(batch.column("doc_id").slice(first, 1000).to_pylist(), encoder.encode(some), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    whole = len(ids) - len(ids) % capacity
                    for start in range(0, whole, capacity):
                        rows.append((doc_id, start, len(ids), ids[start : start + capacity], sequence, 0))
                        sequence += 1
                    if whole < len(ids):
                        parts.append((doc_id, whole, len(ids), ids[whole:]))
                        held += len(ids) - whole
                    if held >= BLOCK * capacity:
                        rows += assigned(held // capacity)
                yield piece_batch(rows)
                rows = []
        if held:
            yield piece_batch(assigned(-(-held // capacity)))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Arrow rows of pieces (doc_id, start, tokens of the document, ids, sequence, offset)."""
    doc_ids, starts, totals, ids, sequences, offsets = zip(*rows, strict=True) if rows else ((),) * 6
    ids = [piece.astype("<u4").tobytes() for piece in ids]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "start": pa.array(starts, pa.int64()),
        "length": pa.array([len(piece) // 4 for piece in ids], pa.int64()),
        "ids": pa.array(ids, pa.binary()),
        "doc_tokens": pa.array(totals, pa.int64()),
        "sequence_id": pa.array(sequences, pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)
