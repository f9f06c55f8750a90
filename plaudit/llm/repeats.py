"""Substring deduplication: cut passages that an earlier document already has.

A passage is a run of consecutive words. Most runs occur once, so they are never shuffled
as such. A count-min sketch finds the others:

1. Documents are dealt into blocks. Each block counts its runs in the cells of a sketch with
   one row of very many cells, kept as the short list of cells in use.
2. The sketches are merged by ranges of cells. Different runs may share a cell, so a merged
   count is never too low: a run counted once is surely unique. Each block learns which of
   its cells count more.
3. Only runs in those cells are grouped exactly, once per block however often it has them,
   and each block learns which of them belong to an earlier document elsewhere.

Every step moves a few bytes per run, and no step needs all of a frequent run's places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.llm.words import WHITESPACE, Words, chunks, strings

#: Text per block of documents and per range of the sketch; they bound what a task holds.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 24 << 20
#: Cells of a range are numbered with so many bits, about ten for each run in it.
CELL_BITS = 26


def cut_repeated_text(docs: DataFrame, span: int = 13, single_spaces: bool = False) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and with n_words and n_removed.

    Words are separated by ASCII white space. A word is removed if some run of `span` words
    around it also stands in a document with a smaller doc_id (long; a null one counts as
    the largest). All runs are judged on the texts as given. Removed words take the white
    space after them along; the rest stays as it is, or is joined by single spaces if
    `single_spaces` is set. Shorter texts stay whole; a null text stays null and has no
    words. Input columns with the names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, ranges = max(1, -(-size // BLOCK_BYTES)), max(12, -(-size // RANGE_BYTES))
    # The same exchange of the texts feeds all three passes over them.
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    runs = _Runs(span, ranges)
    sketches = dealt.groupBy("_block").applyInArrow(lambda block: runs.sketch(block), "_range int, _block int, high binary, low binary, twice binary")
    counted = sketches.groupBy("_range").applyInArrow(_merge, "_range int, _block int, repeated binary")
    repeated = dealt.groupBy("_block").cogroup(counted.groupBy("_block")).applyInArrow(
        lambda block, counts: runs.repeated(block, counts), "_range int, _block int, run binary, check binary, doc binary"
    )
    owned = repeated.groupBy("_range").applyInArrow(_find_owners, "_block int, run binary")
    fields = [f for f in dealt.schema.fields if f.name != "_block"]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy("_block").cogroup(owned.groupBy("_block")).applyInArrow(runs.cutter(single_spaces), schema)


class _Runs:
    """The passes over a block of documents; each finds the same runs again instead of storing them."""

    def __init__(self, span: int, ranges: int) -> None:
        self.span, self.ranges = span, ranges

    def _of(self, docs: pa.Table, seed: int = 0) -> np.ndarray:
        """Hashes of all runs, in order of the documents."""
        found = [np.zeros(0, np.uint64)]
        for batch in chunks(docs.to_batches()):
            words = Words(batch.column("text"), WHITESPACE)
            found.append(words.windows(words.hashes(), self.span, seed)[1])
        return np.concatenate(found)

    def _range(self, runs: np.ndarray) -> np.ndarray:
        return ((runs >> np.uint64(32)) * np.uint64(self.ranges)) >> np.uint64(32)

    def _cells(self, runs: np.ndarray) -> np.ndarray:
        """Each run's range, and in its low bits its cell there."""
        return (self._range(runs) << np.uint64(CELL_BITS)) | (runs & np.uint64((1 << CELL_BITS) - 1))

    def _by_range(self, ranges: np.ndarray) -> list[tuple[int, int, int]]:
        """(range, begin, end) of each range that occurs in the sorted array."""
        begin = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])[: len(ranges)])
        return list(zip(ranges[begin].tolist(), begin.tolist(), [*begin[1:].tolist(), len(ranges)][: len(begin)], strict=True))

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Each range's cells in use, in order, and whether a cell counts more than one here.

        The upper and lower halves of the cells lie apart: the upper ones hardly change from
        one to the next, so they take little room in a compressed shuffle.
        """
        cells, n = np.unique(self._cells(self._of(docs)), return_counts=True)
        high = ((cells & np.uint64((1 << CELL_BITS) - 1)) >> np.uint64(16)).astype(np.uint16)
        low, twice = cells.astype(np.uint16), n > 1
        rows = [(r, *(x[a:b].tobytes() for x in (high, low, twice))) for r, a, b in self._by_range(cells >> np.uint64(CELL_BITS))]
        return _table(docs, rows, ["_range", "high", "low", "twice"])

    def repeated(self, docs: pa.Table, counted: pa.Table) -> pa.Table:
        """One entry for each run in a cell that counts more than one, with the smallest doc_id here."""
        docs, ids = _in_order(docs)
        runs = self._of(docs)
        cells, cell = np.unique(self._cells(runs), return_inverse=True)
        # The answers for all ranges, in order, line up with the cells.
        repeated = _joined(counted.sort_by("_range")["repeated"], bool)
        kept = np.flatnonzero(repeated[cell])
        run, first = np.unique(runs[kept], return_index=True)
        check = (self._of(docs, seed=1)[kept[first]] >> np.uint64(32)).astype(np.uint32)
        doc = ids[self._owner(docs)[kept[first]]]
        rows = [(r, run[a:b].tobytes(), check[a:b].tobytes(), doc[a:b].tobytes()) for r, a, b in self._by_range(self._range(run))]
        return _table(docs, rows, ["_range", "run", "check", "doc"])

    def _owner(self, docs: pa.Table) -> np.ndarray:
        """The row of each run's document."""
        found, row = [np.zeros(0, np.int64)], 0
        for batch in chunks(docs.to_batches()):
            counts = Words(batch.column("text"), WHITESPACE).counts
            found.append(np.repeat(np.arange(row, row + len(counts)), np.maximum(counts - self.span + 1, 0)))
            row += len(counts)
        return np.concatenate(found)

    def cutter(self, single_spaces: bool):
        def cut(docs: pa.Table, owned: pa.Table) -> pa.Table:
            docs, ids = _in_order(docs)
            runs, owner = self._of(docs), ids[self._owner(docs)]
            _, first, run = np.unique(runs, return_index=True, return_inverse=True)
            elsewhere = _joined(owned["run"], np.uint64)
            removed = (owner[first[run]] < owner) | np.isin(runs, elsewhere)
            out, at = [], 0
            for batch in chunks(docs.drop(["_block"]).to_batches()):
                words = Words(batch.column("text"), WHITESPACE)
                n = np.maximum(words.counts - self.span + 1, 0)
                start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(words.first[:-1], n)
                start = start[removed[at : at + len(start)]]
                at += int(n.sum())
                change = np.bincount(start, minlength=len(words) + self.span) - np.bincount(start + self.span, minlength=len(words) + self.span)
                gone = np.cumsum(change)[: len(words)] > 0
                text = _without(words, gone, single_spaces)
                text = pc.if_else(batch.column("text").is_null(), None, text)
                n_removed = np.bincount(words.text[gone], minlength=batch.num_rows)
                columns = [text if name == "text" else batch.column(k) for k, name in enumerate(batch.schema.names)]
                out.append(pa.RecordBatch.from_arrays([*columns, pa.array(words.counts, pa.int64()), pa.array(n_removed, pa.int64())], [*batch.schema.names, "n_words", "n_removed"]))
            return pa.Table.from_batches(out)

        return cut


def _in_order(docs: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents by doc_id, and the ids."""
    ids = pc.fill_null(docs["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()
    order = np.argsort(ids, kind="stable")
    return docs.take(pa.array(order)).combine_chunks(), ids[order]


def _table(docs: pa.Table, rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of a range and packed arrays, marked with the block they come from."""
    block = docs["_block"][0].as_py()
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    arrays = [pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(columns)]
    return pa.table([arrays[0], pa.array([block] * len(rows), pa.int32()), *arrays[1:]], ["_range", "_block", *names[1:]])


def _joined(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _merge(sketches: pa.Table) -> pa.Table:
    """Add up the sketches of a range and tell each block which of its cells count more than one."""
    cells = (_joined(sketches["high"], np.uint16).astype(np.uint32) << np.uint32(16)) | _joined(sketches["low"], np.uint16)
    ordered = np.sort(cells)
    more = np.zeros(1 << CELL_BITS, bool)
    more[ordered[1:][ordered[1:] == ordered[:-1]]] = True
    more[cells[_joined(sketches["twice"], bool)]] = True
    ends = np.cumsum(pc.binary_length(sketches["twice"]).to_numpy()).tolist()
    repeated = [more[cells[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table([sketches["_range"], sketches["_block"], pa.array(repeated, pa.binary())], ["_range", "_block", "repeated"])


def _find_owners(entries: pa.Table) -> pa.Table:
    """For each block, its runs that stand in a document of another block with a smaller doc_id than any here."""
    run, check, doc = _joined(entries["run"], np.uint64), _joined(entries["check"], np.uint32), _joined(entries["doc"], np.int64)
    row = np.repeat(np.arange(len(entries)), pc.binary_length(entries["run"]).to_numpy() // 8)
    order = np.lexsort((doc, check, run))
    new = np.ones(len(order), bool)
    new[1:] = (run[order[1:]] != run[order[:-1]]) | (check[order[1:]] != check[order[:-1]])
    least = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    late = np.sort(order[doc[order] > least])
    ends = np.searchsorted(row[late], np.arange(len(entries) + 1))
    found = [run[late[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table([entries["_block"], pa.array(found, pa.binary())], ["_block", "run"])


def _without(words: Words, gone: np.ndarray, single_spaces: bool) -> pa.Array:
    """The texts without the words that are gone."""
    data, keep = words.data.copy(), np.ones(len(words.data), bool)
    last = np.searchsorted(words.first, np.arange(len(words)), "right")
    stop = np.where(np.arange(1, len(words) + 1) == words.first[last], words.bounds[last], np.append(words.start[1:], len(data))) if len(words) else words.start
    if single_spaces:
        keep[:] = False
        stay = np.flatnonzero(~gone)
        text = words.text[stay]
        more = np.append(text[1:] == text[:-1], False) if len(stay) else np.zeros(0, bool)
        data[words.end[stay[more]]] = 0x20
        begin, end = words.start[stay], words.end[stay] + more
        mark = True
    else:
        begin, end, mark = words.start[gone], stop[gone], False
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, begin, 1)
    np.add.at(edge, end, -1)
    keep[np.cumsum(edge[:-1], dtype=np.int8) > 0] = mark
    kept = np.concatenate([[0], np.cumsum(keep)])
    return strings(data[keep], kept[words.bounds])
