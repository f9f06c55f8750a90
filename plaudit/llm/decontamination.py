"""Benchmark decontamination: find benchmark passages inside training documents.

Winnowing keeps the smallest k-gram hash of every sliding window, on both sides. Two texts
that share `span` consecutive words share a whole window of k-grams, so both keep the same
smallest one: joining the kept hashes misses no shared span. Each place that is found is then
extended to the runs of `span` words around it, which count if an item has them. So a word
is looked at a fixed number of times, however often texts repeat themselves. A benchmark
item shorter than `span` words must occur as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.llm.words import NON_ALPHANUMERIC, Words, chunks, mix

#: Bytes of benchmark text that each task holds at a time. More text takes more passes over the documents,
#: each written to the checkpoint folder before the next one, as steps of one task would all be in memory together.
BENCHMARK_BYTES = 32 << 20

_SPANS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, span: int = 13, gram: int = 6) -> DataFrame:
    """`docs` with the columns n_words, spans, items and n_hit.

    docs needs `text`, benchmark `item_id` and `text`. Words are runs of ASCII letters and
    digits and of all other non-ASCII characters, compared without regard to ASCII case.
    spans lists word ranges [first, end), each made of runs of `span` consecutive words of an
    item or of whole shorter items; items the distinct item_ids they come from, n_hit the
    words in any span. Null and empty texts have no words and no spans; benchmark items
    without words match nothing. Input columns with the names of the new ones are replaced.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // BENCHMARK_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    out = docs.drop("n_words", "spans", "items", "n_hit")
    names = out.columns
    none = F.array().cast(_SPANS), F.array().cast("array<long>")
    out = out.select("*", F.lit(0).cast("long").alias("n_words"), none[0].alias("spans"), none[1].alias("items"))
    for k in range(parts):
        if k:
            out = out.checkpoint()
        items = benchmark.where(part == k).select(F.col("item_id").cast("long"), F.col("text").cast("string")).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(_Items(items, span, gram))
        out = out.mapInArrow(_search(index), out.schema)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["end"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return out.select(*names, "n_words", "spans", F.array_distinct("items").alias("items"), covered.alias("n_hit"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.05) -> DataFrame:
    """`docs` without those of whose words at least `share` repeat benchmark text; columns as given."""
    found = find_benchmark_text(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where((F.col("n_hit") == 0) | (F.col("n_hit") < share * F.col("n_words"))).select("doc.*")


class _Items:
    """The kept k-grams of long items, and by length the runs of words to look for."""

    def __init__(self, items: pa.Table, span: int, gram: int) -> None:
        words = Words(items["text"], NON_ALPHANUMERIC, lower=True)
        self.span, self.gram = span, gram
        self.ids = np.array(items["item_id"].to_pylist(), dtype=object)
        hashes, owner, counts = words.hashes(), words.text, words.counts
        start, found = words.windows(hashes, gram)
        kept = winnow(found, span - gram + 1) & (counts[owner[start]] >= span)
        self.grams = np.unique(found[kept])
        self.runs = {}
        for n in sorted({min(n, span) for n in counts.tolist() if n}):
            start, found = words.windows(hashes, n)
            whole = (counts[owner[start]] == n) | (n == span)
            self.runs[n] = _Runs(found[whole], owner[start[whole]])


class _Runs:
    """Runs of words of one length and which items have them. Runs of the same items share a group."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray) -> None:
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1]))[: len(hashes)]
        hashes, self.items = hashes[new], items[new]
        self.known, begin = np.unique(hashes, return_index=True)
        sets = np.add.reduceat(mix(self.items.astype(np.uint64) + np.uint64(1)), begin) if len(begin) else begin
        _, example, self.group = np.unique(sets, return_index=True, return_inverse=True)
        ends = np.append(begin[1:], len(hashes))
        self.begin, self.end = begin[example], ends[example]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of `hashes` are known, and their groups."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[at] == hashes)
        return hit, self.group[at[hit]]


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Mask of the hashes that are the smallest of some run of `window` neighbours."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(len(hashes), bool)
    least = _sliding(np.minimum, hashes, window)
    padded = np.zeros(n + 2 * (window - 1), np.uint64)
    padded[window - 1 : window - 1 + n] = least
    return _sliding(np.maximum, padded, window) == hashes


def _sliding(best: np.ufunc, x: np.ndarray, window: int) -> np.ndarray:
    """`best` of each run of `window` values, by doubling."""
    size = 1
    while 2 * size <= window:
        x, size = best(x[:-size], x[size:]), 2 * size
    rest = window - size
    return best(x[: len(x) - rest], x[rest:]) if rest else x


def _search(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield _add_hits(batch, index.value)

    return search


def _add_hits(batch: pa.RecordBatch, items: _Items) -> pa.RecordBatch:
    words = Words(batch.column("text"), NON_ALPHANUMERIC, lower=True)
    hashes, owner = words.hashes(), words.text
    edges = np.zeros(len(words) + 1, np.int64)
    found = set()
    for n, runs in items.runs.items():
        near = _near_shared_grams(words, hashes, items) if n == items.span else None
        if near is not None and not near.any():
            continue
        start, run = words.windows(hashes, n)
        if near is not None:
            start, run = start[near[start]], run[near[start]]
        hit, group = runs.find(run)
        np.add.at(edges, start[hit], 1)
        np.add.at(edges, start[hit] + n, -1)
        for text, k in np.unique(np.stack([owner[start[hit]], group], axis=1), axis=0).tolist():
            found.update((text, item) for item in runs.items[runs.begin[k] : runs.end[k]].tolist())
    spans, ids = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
    covered = np.cumsum(edges[:-1]) > 0
    first = np.isin(np.arange(len(words)), words.first)
    begins = np.flatnonzero(covered & (first | ~np.append(False, covered[:-1])[: len(words)]))
    ends = np.flatnonzero(covered & (np.append(first[1:], True)[: len(words)] | ~np.append(covered[1:], False)[: len(words)])) + 1
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        text = owner[begin]
        spans[text].append({"first": begin - int(words.first[text]), "end": end - int(words.first[text])})
    for text, item in sorted(found):
        if items.ids[item] is not None:
            ids[text].append(items.ids[item])
    new = {"n_words": pa.array(words.counts, pa.int64()), "spans": pa.array(spans, batch.schema.field("spans").type), "items": pa.array(ids, batch.schema.field("items").type)}
    columns = [new.get(name, batch.column(k)) for k, name in enumerate(batch.schema.names)]
    return pa.RecordBatch.from_arrays(columns, batch.schema.names)


def _near_shared_grams(words: Words, hashes: np.ndarray, items: _Items) -> np.ndarray:
    """Mask of the words at which a run of `span` words may start that holds a k-gram kept on both sides."""
    start, grams = words.windows(hashes, items.gram)
    kept = np.flatnonzero(winnow(grams, items.span - items.gram + 1))
    shared = start[kept[np.isin(grams[kept], items.grams)]]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.maximum(shared - (items.span - items.gram), 0), 1)
    np.add.at(edges, shared + 1, -1)
    return np.cumsum(edges[:-1]) > 0
