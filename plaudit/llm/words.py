"""Words of whole text columns as numpy arrays: positions and 64-bit hashes.

The texts of an Arrow batch lie end to end in one UTF-8 buffer. All separators used
here are ASCII, which never occurs inside a multi-byte character, so words are found
and hashed on the bytes, many documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds a task's memory. A longer text is taken alone, whole.
CHUNK_BYTES = 1 << 20

WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NON_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Words:
    """Words of the texts in `column`, in order; a null text has none.

    start, end: byte positions in `data`; first: per text the index of its first word,
    with the total at the end. With `kinds`, a number for each byte, a word also ends
    between two bytes of different kinds above 0.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray, lower: bool = False, kinds: np.ndarray | None = None) -> None:
        self.data, self.bounds = text_bytes(column)
        self.lower = lower
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        np.take(~separators, self.data, out=inside[:-1])
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        if kinds is not None:
            kind = kinds[self.data]
            starts[1:-1] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        edges = self.bounds[:-1]
        starts[edges] = inside[edges]
        ends = inside[:-1] & (~inside[1:] | starts[1:])
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes; equal words have equal hashes in every batch and task."""
        found, i = np.zeros(len(self), np.uint64), 0
        # About a chunk of bytes at a time, as each byte takes several numbers; a longer word is taken whole.
        while i < len(self):
            begin = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, begin + CHUNK_BYTES, "right")))
            data, start, end = self.data[begin : self.end[j - 1]], self.start[i:j] - begin, self.end[i:j] - begin
            table, powers, inverse = _tables(seed, self.lower, len(data))
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(table[data] * powers[: len(data)], out=sums[1:])
            found[i:j] = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
            i = j
        return found

    def windows(self, hashes: np.ndarray, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of `size` consecutive words of one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        owner = self.text
        start = np.flatnonzero(owner[:n] == owner[size - 1 :])
        factors = _random(1000 + seed, size)
        total = hashes[:n] * factors[0]
        for k in range(1, size):
            total += hashes[k : k + n] * factors[k]
        return start, mix(total[start])


def distinct_runs(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each text's distinct runs of `size` words, by row and then by hash.

    Words are separated by ASCII white space and compared without regard to ASCII case. A text
    with fewer words is one run; one without words has none.
    """
    words = Words(column, WHITESPACE, lower=True)
    hashes, counts, owner = words.hashes(), words.counts, words.text
    rows, found = [], []
    for n in range(1, size + 1):
        if n == size or (counts == n).any():
            start, run = words.windows(hashes, n)
            row = owner[start]
            mine = slice(None) if n == size else counts[row] == n
            rows.append(row[mine])
            found.append(run[mine])
    row, run = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(run)
    # Sorting short integers stably takes one pass.
    order = order[np.argsort(row[order].astype(np.uint16 if len(column) < 1 << 16 else np.int64), kind="stable")]
    row, run = row[order], run[order]
    new = np.append(True, (row[1:] != row[:-1]) | (run[1:] != run[:-1]))[: len(row)]
    return row[new], run[new]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text begins, with the total at the end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts from their UTF-8 bytes, end to end, and where each begins."""
    array = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    return array.cast(pa.string())


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about `size` bytes of text each; rows stay whole and in order."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(lengths) - lengths // 2) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > begin:
                yield batch.slice(begin, end - begin)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _random(seed: int, n: int) -> np.ndarray:
    """Odd 64-bit numbers that depend on the seed alone."""
    with np.errstate(over="ignore"):
        counter = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(counter + np.uint64(seed) * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)


_CACHE: dict = {}


def _tables(seed: int, lower: bool, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, and powers of the hash's base and of its inverse modulo 2**64, at least n + 1 of each."""
    table, powers, inverse = _CACHE.get((seed, lower), (None, (), ()))
    if len(powers) <= n:
        table = _random(seed, 256)
        if lower:
            table[0x41:0x5B] = table[0x61:0x7B]
        base = int(_random(2000 + seed, 1)[0])
        length = max(n + 1, CHUNK_BYTES * 5 // 4)
        powers, inverse = (_powers(b, length) for b in (base, pow(base, -1, 1 << 64)))
        if n < 4 * CHUNK_BYTES:
            _CACHE[seed, lower] = table, powers, inverse
    return table, powers, inverse


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)
