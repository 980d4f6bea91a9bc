"""Packing into sequences: every token once, gapless sequences, little padding, and balanced cost."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedpulse.llm.packing import attention_cost, balanced, packed
from feedpulse.llm.tokens import WordEncoder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

TEXTS = [
    None, "", " ", "a", "it's he'll'll 'twas 's't don't!'s ' s", "a  b\n\nc \n d\t\te  ", "日本 語 it's", "\x00a\x1cb",
    "'re", "12a3½ ª²", "<|endoftext|> a", "é" * 50, "word " * 30000, "same text", "same text", "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(PATH)
    found.encode_special_tokens = True
    return found


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="a s'trevldm1.!\n\té½日\x85\xa0", max_size=30), max_size=5))
def test_words_encode_as_whole_texts(texts):
    encoder = test_words_encode_as_whole_texts.__dict__.setdefault("encoder", WordEncoder(PATH, remembered=40))
    for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string())), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, tokenizer):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)]
    pieces = packed(spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(1), PATH).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for k, text in enumerate(TEXTS):
        ids = [i for _, part, _ in sorted(documents[k]) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {total for _, _, total in documents[k]} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) == -(-sum(p.length for p in pieces) // 1024)


def test_empty_table(spark):
    assert packed(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 1024, 400)
    sequences = int(lengths.sum()) // 1024
    pieces, rests = balanced(lengths, 1024, sequences)
    cost, used = np.zeros(sequences), np.zeros(sequences)
    for _, _, length, to in pieces:
        cost[to] += attention_cost(length)
        used[to] += length
    assert (used == 1024).all()
    assert sum(lengths[p] - s for p, s in rests) == lengths.sum() - 1024 * sequences
    in_order = np.add.reduceat(attention_cost(lengths), np.arange(0, 400, 2))
    assert cost.std() / cost.mean() < in_order.std() / in_order.mean()
