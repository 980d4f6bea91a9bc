"""Token ids of whole texts by a byte-level BPE tokenizer, encoding each distinct word once."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedpulse.llm import words

#: Characters below this are classified here; texts with others, or with control characters, go to the tokenizer whole.
_KNOWN = 0x250
_SPACE, _LETTER, _NUMBER, _MARK, _OTHER = range(5)
_CLASS = np.full(_KNOWN + 1, _OTHER, np.uint8)
for _k in range(0x20, _KNOWN):
    _category = unicodedata.category(chr(_k))
    if _category != "Cc":
        _CLASS[_k] = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}.get(_category[0], _MARK)
_CLASS[[9, 10, 11, 12, 13]] = _SPACE

#: The characters by which byte-level vocabularies show each byte: itself if it prints, else one from 256 on.
_PRINTS = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SHOWN = {k: k for k in _PRINTS} | {k: 256 + i for i, k in enumerate(sorted(set(range(256)) - set(_PRINTS)))}

#: Endings that are words of their own after an apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


def word_edges(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the tokenizer's words start in texts of known characters, given their code points and where texts start.

    A word is a run of letters, of numbers or of marks, with a blank before it; an
    ending after an apostrophe; or white space up to the last character before a word.
    """
    kind = _CLASS[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = kind[1:] != kind[:-1]
    text_start = np.zeros(len(points) + 1, bool)
    text_start[starts] = text_start[-1] = True
    edge |= text_start

    after = np.flatnonzero(edge[1:-1] & ~text_start[1:-1] & (kind[:-1] == _SPACE)) + 1
    edge[after - 1] = True
    edge[after[points[after - 1] == 32]] = False

    quotes = np.flatnonzero((points == 39) & edge[:-1])
    for ending in _ENDINGS:
        stop = quotes + 1 + len(ending)
        fits = stop <= len(points)
        for k, letter in enumerate(ending):
            fits &= points[np.minimum(quotes + 1 + k, len(points) - 1)] == ord(letter)
            fits &= ~text_start[np.minimum(quotes + 1 + k, len(points))]
        edge[quotes[fits] + 1] = False
        edge[stop[fits]] = True
    return np.flatnonzero(edge)


class WordEncoder:
    """Encodes texts with the file of a byte-level BPE tokenizer that changes no text before it splits it.

    Words seen before are looked up, up to a number that bounds memory.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        model = self.tokenizer.model
        found = [[token.id for token in model.tokenize(text.encode().decode("latin-1").translate(_SHOWN))] for text in texts]
        counts = np.array([len(ids) for ids in found], np.int64)
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        keys, begins, counts = (np.concatenate(pair) for pair in ((self.keys, keys), (self.begins, begins), (self.counts, counts)))
        order = np.argsort(keys)
        self.keys, self.begins, self.counts = keys[order], begins[order], counts[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids (uint32) of each text, without special tokens; none for null or empty texts."""
        result: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
        for start, part in words.slices(texts):
            strings = [text or "" for text in part.to_pylist()]
            points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(text) for text in strings])
            odd = np.flatnonzero(_CLASS[np.minimum(points, _KNOWN)] == _OTHER)
            whole = set(np.searchsorted(ends, odd, "right").tolist())
            for k in whole:
                result[start + k] = np.array(self.tokenizer.encode(strings[k], add_special_tokens=False).ids, np.uint32)
            plain = [k for k, text in enumerate(strings) if text and k not in whole]
            if plain:
                for k, ids in zip(plain, self._by_word([strings[k] for k in plain]), strict=True):
                    result[start + k] = ids
        return result

    def _by_word(self, strings: list[str]) -> list[np.ndarray]:
        text = "".join(strings)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(string) for string in strings])
        edges = word_edges(points, np.append(0, ends[:-1]))
        keys = words.hash_spans(points, edges[:-1], edges[1:])
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.keys, assume_unique=True))
        if len(self.keys) + len(new) > self.remembered:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [text[edges[k] : edges[k + 1]] for k in first[new]])
        at = np.searchsorted(self.keys, distinct)[which]
        counts = self.counts[at]
        stops = np.cumsum(counts)
        ids = self.ids[np.repeat(self.begins[at] - stops + counts, counts) + np.arange(stops[-1])]
        return np.split(ids, stops[np.searchsorted(edges[1:], ends[:-1])])
