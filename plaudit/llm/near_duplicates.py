"""Near-duplicate detection: a multi-index join of b-bit MinHash signatures, confirmed on full shingle sets.

A signature has one symbol per hash function, the low bits of the smallest shingle hash.
Similar sets differ in few symbols. Signatures are split into chunks; by the pigeonhole
principle, two signatures that differ in less than twice as many symbols as there are
chunks have a chunk with at most one difference. Every chunk is indexed once for each
symbol that may be wrong, so all such pairs meet.

Pairs that meet are not listed. They only join loose clusters, whose members are then
compared on their full sets of shingles. Texts with the same set are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.components import connected_components, spanning_pairs
from plaudit.llm.words import _random, chunks, distinct_runs, mix
from plaudit.session import bounded_broadcast

#: Symbols in a chunk.
CHUNK = 6
#: Chunks are added until a pair at the similarity threshold fails to meet with at most this probability.
MISSED = 2e-6
#: Shingles of a cluster compared in one task; a larger cluster is compared in pairs of blocks.
CLUSTER_SHINGLES = 2_000_000


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Texts are compared as sets of runs of `shingle` words, separated by ASCII white space
    and without regard to ASCII case; a shorter text is one run. Two documents are linked if
    their sets share at least `percent` % of their union. component_id is the smallest
    doc_id reachable over links, so a document with its own id there stays when one of each
    group is kept. Null texts and texts without words have no shingles and no links. Other
    columns are ignored.
    """
    sketch = _Sketch(shingle, percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = texts.mapInArrow(lambda batches: sketch.sign(batches), "doc_id long, n_shingles long, set_a long, set_b long, symbols binary").checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.min("symbols").alias("symbols"))
    codes = ", ".join(f"c{i} long" for i in range(sketch.codes))
    keys = classes.select("rep", "symbols").mapInArrow(lambda batches: sketch.index(batches), f"key long, rep long, to long, {codes}")
    met = keys.repartition("key").sortWithinPartitions("key", "rep").mapInArrow(lambda batches: sketch.meet(batches), "a long, b long")
    clusters = connected_components(met)
    links = connected_components(_confirm(texts, clusters, sketch))
    by_set = classes.select("set_a", "set_b", "rep").join(links.withColumnRenamed("node", "rep"), "rep", "left")
    by_set = by_set.select("set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest doc_id."""
    groups = group_near_duplicates(docs, shingle, percent)
    copies = groups.where("component_id != doc_id").select("doc_id").checkpoint()
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(docs.columns)


def _confirm(texts: DataFrame, clusters: DataFrame, sketch: _Sketch) -> DataFrame:
    """Links (a, b) that connect what is linked within each cluster."""
    members = texts.join(bounded_broadcast(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))), "doc_id")
    sets = members.mapInArrow(lambda batches: sketch.sets(batches), "cluster long, doc_id long, shingles binary").checkpoint()
    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("shingles")) / F.lit(8 * CLUSTER_SHINGLES)).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = sets.join(sizes, "cluster").select("cluster", "doc_id", "shingles", block.alias("own"), other.alias("other"))
    dealt = dealt.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles")
    return (
        dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "doc_id")
        .mapInArrow(lambda batches: sketch.compare(batches), "a long, b long")
    )


class _Sketch:
    """Signatures for one shingle size and similarity threshold, and the steps that use them."""

    def __init__(self, shingle: int, percent: int) -> None:
        self.shingle, self.percent = shingle, percent
        same = percent / 100
        apart = 1 - same**CHUNK - CHUNK * (1 - same) * same ** (CHUNK - 1)
        self.chunks = ceil(log(MISSED) / log(apart)) if apart > 0 else 1
        self.symbols = CHUNK * self.chunks
        self.codes = ceil(self.symbols / 32)
        # Distances between codes of two bits per symbol: unrelated texts are about 0.75 of the symbols apart.
        mean = 0.75 * (1 - same)
        linked = self.symbols * mean + 5 * sqrt(self.symbols * mean * (1 - mean))
        self.far = max(0.6 * self.symbols, linked)
        self.near = (self.far - linked) / 2

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _random(7, self.symbols)
        for batch in chunks(batches):
            rows, shingles = distinct_runs(batch.column("text"), self.shingle)
            counts = np.bincount(rows, minlength=batch.num_rows)
            some = np.flatnonzero(counts)
            begin = (np.cumsum(counts) - counts)[some]
            symbols = np.zeros((batch.num_rows, self.symbols), np.uint16)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            if len(some):
                mixed = mix(shingles)
                for k, factor in enumerate(factors):
                    symbols[some, k] = (np.minimum.reduceat(mixed * factor, begin) >> np.uint64(16)).astype(np.uint16)
                sums[0, some] = np.add.reduceat(mixed, begin)
                sums[1, some] = np.add.reduceat(mix(mixed), begin)
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * self.symbols), len(symbols), [None, pa.py_buffer(symbols.tobytes())])
            columns = [batch.column("doc_id"), pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums), packed.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "symbols"])

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each chunk and symbol left out of it. Close texts that meet within a batch go on as a finished pair."""
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols = np.frombuffer(b"".join(batch.column("symbols").to_pylist()), np.uint16).reshape(-1, self.symbols).astype(np.uint64)
            bits = np.pad(symbols & np.uint64(3), ((0, 0), (0, 32 * self.codes - self.symbols))).reshape(-1, self.codes, 32)
            codes = (bits << (2 * np.arange(32, dtype=np.uint64))).sum(2, dtype=np.uint64)
            rep = batch.column("rep").to_numpy()
            small_first = np.argsort(rep)
            rep, symbols, codes = rep[small_first], symbols[small_first], codes[small_first]
            for c in range(self.chunks):
                chunk = symbols[:, c * CHUNK : (c + 1) * CHUNK]
                parts = mix(chunk + (np.arange(CHUNK, dtype=np.uint64) + np.uint64(1 + c * CHUNK) << np.uint64(20)))
                keys = (parts.sum(1, dtype=np.uint64)[:, None] - parts + np.arange(CHUNK, dtype=np.uint64)[None]).ravel()
                item = np.repeat(np.arange(len(rep)), CHUNK)
                order = np.argsort(keys, kind="stable")
                keys, item = mix(keys[order]), item[order]
                first = item[np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), np.arange(len(keys)), 0))]
                done = (first != item) & (_distance(codes[item], codes[first]) <= self.near)
                to = pa.array(rep[first], mask=~done)
                keys = np.where(done, mix(item.astype(np.uint64)), keys)
                columns = [pa.array(keys.view(np.int64)), pa.array(rep[item]), to, *(pa.array(codes[item, i].view(np.int64)) for i in range(self.codes))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "rep", "to", *(f"c{i}" for i in range(self.codes))])

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that join the texts of equal keys into loose clusters; rows come sorted by key.

        A text joins every leader of its key that isn't far, and leads itself if none is near.
        Two similar texts have leaders that are not far apart, so they end up together.
        `together` has the first leader that each leader is together with; one pair is enough
        to join them all.
        """
        last, leaders, their_codes = None, np.zeros(0, np.int64), np.zeros((0, self.codes), np.uint64)
        together = leaders
        for batch in batches:
            to = batch.column("to")
            ready = ~np.asarray(to.is_null())
            key, rep = batch.column("key").to_numpy(), batch.column("rep").to_numpy()
            a, b = [rep[ready]], [to.drop_null().to_numpy()]
            codes = np.stack([batch.column(f"c{i}").to_numpy() for i in range(self.codes)], axis=1).view(np.uint64)
            key, rep, codes = key[~ready], rep[~ready], codes[~ready]
            begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            first = np.repeat(begin, np.diff(np.append(begin, len(key))))
            apart = _distance(codes, codes[first])
            carried = len(key) and last == key[0]
            simple = (apart <= self.near) & ~((first == 0) & bool(carried))
            alone = np.arange(len(key)) == first
            a.append(rep[simple & ~alone])
            b.append(rep[first[simple & ~alone]])
            for i in np.flatnonzero(~simple):
                if key[i] != last:
                    last, leaders, their_codes = key[i], rep[first[i]][None], codes[first[i]][None]
                    together = leaders
                distance = _distance(their_codes, codes[i][None])
                joined = np.unique(together[distance <= self.far])
                a.append(np.full(len(joined), rep[i]))
                b.append(joined)
                if len(joined) > 1:
                    together = np.where(np.isin(together, joined), joined[0], together)
                if not (distance <= self.near).any():
                    leaders, their_codes = np.append(leaders, rep[i]), np.append(their_codes, codes[i][None], axis=0)
                    together = np.append(together, joined[0] if len(joined) else rep[i])
            if len(key) and last != key[-1]:
                last, leaders, their_codes = key[-1], rep[first[-1]][None], codes[first[-1]][None]
                together = leaders
            pairs = spanning_pairs(np.concatenate(a), np.concatenate(b))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows, shingles = distinct_runs(batch.column("text"), self.shingle)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            packed = [shingles[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("doc_id"), pa.array(packed, pa.binary())], ["cluster", "doc_id", "shingles"])

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the members of each group of rows with equal cluster, i and j."""
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = self._linked(np.array(ids, np.int64), sets)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("cluster", "i", "j", "doc_id", "shingles"))
            for cluster, i, j, doc, shingles in zip(*columns, strict=True):
                if group != (cluster, i, j):
                    if len(ids) > 1:
                        yield links()
                    group, ids, sets = (cluster, i, j), [], []
                ids.append(doc)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(ids) > 1:
            yield links()

    def _linked(self, ids: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """Pairs that connect all linked members. A member is compared only with those not connected to it yet."""
        size = np.array([len(s) for s in sets])
        distinct, element = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.append(0, np.cumsum(size))
        mark = np.zeros(len(distinct), bool)
        rest, elements = np.arange(len(ids)), element
        pairs = []
        while len(rest) > 1:
            root = rest[0]
            queue = [root]
            elements, rest = elements[size[root] :], rest[1:]
            while queue and len(rest):
                x = queue.pop()
                own = element[bounds[x] : bounds[x + 1]]
                mark[own] = True
                begin = np.cumsum(size[rest]) - size[rest]
                common = np.add.reduceat(mark[elements].astype(np.int32), begin)
                mark[own] = False
                found = 100 * common >= self.percent * (size[x] + size[rest] - common)
                if found.any():
                    pairs += [(ids[root], ids[y]) for y in rest[found]]
                    queue += rest[found].tolist()
                    elements = elements[np.repeat(~found, size[rest])]
                    rest = rest[~found]
        return np.array(pairs, np.int64).reshape(-1, 2)


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Symbols in which codes of two bits per symbol differ."""
    differ = x ^ y
    return np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(1, dtype=np.int64)
