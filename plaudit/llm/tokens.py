"""Token ids of whole text columns, for tokenizers that never join text across white space."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plaudit.llm.words import WHITESPACE, Words

#: Where a text may also be cut, as no token crosses these changes: between ASCII letters, digits and punctuation.
#: Apostrophes and bars start contractions and special tokens, so nothing is cut at them.
_KINDS = np.array([0 if b > 127 or chr(b) in "'|" or WHITESPACE[b] else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)

#: Words remembered by a task; beyond it the memory starts afresh.
REMEMBERED_WORDS = 4_000_000


class ColumnTokenizer:
    """Encodes a column at a time; each distinct word goes through the tokenizer once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.where, self.size = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text's followed by `end_id`, and where each text begins, with the total."""
        words = Words(column, WHITESPACE, kinds=_KINDS)
        distinct, first, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self._learn(words, distinct, first)
        at = np.searchsorted(self.known, distinct)
        where, size = self.where[at].astype(np.int64)[word], self.size[at].astype(np.int64)[word]
        ends = np.cumsum(size) + words.text
        starts = ends - size
        bounds = np.concatenate([[0], np.concatenate([[0], np.cumsum(size)])[words.first[1:]] + np.arange(1, len(column) + 1)])
        ids = np.full(bounds[-1], end_id, np.uint32)
        total = int(size.sum())
        inside = np.arange(total) - np.repeat(np.cumsum(size) - size, size)
        ids[np.repeat(starts, size) + inside] = self.ids[np.repeat(where, size) + inside]
        return ids, bounds

    def _learn(self, words: Words, distinct: np.ndarray, first: np.ndarray) -> None:
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if not len(new):
            return
        data = words.data.tobytes()
        begin, end = words.start[first[new]].tolist(), words.end[first[new]].tolist()
        texts = [data[a:b].decode() for a, b in zip(begin, end, strict=True)]
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, each), np.uint32, len(each))
        where = (len(self.ids) + np.cumsum(size) - size).astype(np.uint32)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(each), np.uint32, int(size.sum()))])
        known = np.concatenate([self.known, distinct[new]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.where, self.size = np.concatenate([self.where, where])[order], np.concatenate([self.size, size])[order]
