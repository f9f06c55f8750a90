"""Exact join of texts by the Jaccard similarity of their word runs.

Two similar sets differ in few elements, at most D for sets up to a given size. So sets are
grouped in bands by size, and those of a band are split by hash into more than D parts: two
similar sets have a part in common that is the same in both. A set is also split as in the
band below if it has similar sets there. Very small sets, which may differ in one element only,
are indexed as a whole and without each of their elements.

Sets that share a part are not listed in pairs. They only join loose clusters, whose members
are compared in tiles of one size band. Each set has a bitmap, one hashed bit per element; bits that
differ between two bitmaps bound the overlap from above. What may still be similar is decided by
intersecting the sorted sets. No similar pair is missed at any step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.components import connected_components, spanning_pairs
from plaudit.llm.words import chunks, distinct_runs, mix
from plaudit.session import bounded_broadcast

#: Shingles of a tile compared in one task; a larger tile is compared in pairs of blocks.
TILE_SHINGLES = 2_000_000
#: Bytes of part digests that are brought together in one task.
RANGE_BYTES = 16 << 20
#: Part digests that a task collects before it sorts them by range.
INDEXED_PARTS = 1_000_000
#: Sizes in a band differ by at most this factor.
BAND = 2**0.5


def join_similar_texts(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Texts are compared as sets of runs of `shingle` words, separated by ASCII white space
    and without regard to ASCII case; a shorter text is one run. Two documents are linked if
    their sets share at least `percent` % of their union. component_id is the smallest
    doc_id reachable over links, itself included. Null texts and texts without words have no
    shingles and no links. Other columns are ignored.
    """
    bands = _Bands(shingle, percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = texts.mapInArrow(lambda batches: bands.sign(batches), "doc_id long, n_shingles long, set_a long, set_b long, parts long").checkpoint()
    size = 8 * signed.agg(F.coalesce(F.sum("parts"), F.lit(0))).first()[0]
    ranges = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    # The parts take far more space than the ids, so they are made from the texts again and shuffled only once.
    parts = texts.where("doc_id IS NOT NULL").mapInArrow(lambda batches: bands.index(batches, ranges), "range long, parts binary, least long, docs binary, pairs binary")
    clusters = connected_components(parts.groupBy("range").applyInArrow(_meet, "a long, b long"))
    # Texts with equal sets are one from here on.
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.min("n_shingles").alias("n_shingles"))
    members = classes.join(clusters.withColumnRenamed("node", "rep"), "rep").select(F.col("component").alias("cluster"), F.col("rep").alias("doc_id"), "n_shingles")
    links = connected_components(_confirm(texts, members, bands))
    by_set = classes.select("set_a", "set_b", "rep").join(links.withColumnRenamed("node", "rep"), "rep", "left")
    by_set = by_set.select("set_a", "set_b", F.coalesce("component", "rep").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _leaders(parts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct parts in order, the first document of each, and pairs that join all documents with a part in common."""
    order = np.lexsort((docs, parts))
    parts, docs = parts[order], docs[order]
    begin = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)])
    first = np.repeat(docs[begin], np.diff(np.append(begin, len(parts))))
    return parts[begin], docs[begin], spanning_pairs(docs[docs != first], first[docs != first])


def _pack(parts: np.ndarray, docs: np.ndarray) -> tuple[bytes, int, bytes]:
    """Digests in 6 bytes each, the smallest document, and how far the others are from it in as few bytes as they need."""
    least = docs.min()
    apart = (docs - least).view(np.uint64)
    width = next(t for t in (np.uint16, np.uint32, np.uint64) if apart.max() <= np.iinfo(t).max)
    return parts.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes(), int(least), apart.astype(width).tobytes()


def _unpack(parts: bytes, least: int, docs: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(parts) // 6
    digests = np.zeros((n, 8), np.uint8)
    digests[:, :6] = np.frombuffer(parts, np.uint8).reshape(n, 6)
    return digests.view("<u8").ravel(), np.frombuffer(docs, f"u{len(docs) // n}").astype(np.uint64).view(np.int64) + least


def _meet(rows: pa.Table) -> pa.Table:
    """Pairs that join all documents with a part in common in one range."""
    packed = zip(*(rows[c].to_pylist() for c in ("parts", "least", "docs")), strict=True)
    found = [_unpack(*row) for row in packed if row[0]]
    pairs = [np.frombuffer(b"".join(rows["pairs"].to_pylist()), np.int64).reshape(-1, 2)]
    if found:
        pairs.append(_leaders(*(np.concatenate(x) for x in zip(*found, strict=True)))[2])
    pairs = np.concatenate(pairs)
    return pa.table([pairs[:, 0], pairs[:, 1]], ["a", "b"])


def _confirm(texts: DataFrame, members: DataFrame, bands: _Bands) -> DataFrame:
    """Links (a, b) that connect what is linked within each cluster.

    The tiles are planned with ids and sizes alone. Only texts that meet others in a tile are moved."""
    tile = ["cluster", "band"]
    placed = members.mapInArrow(lambda batches: bands.place(batches), "cluster long, band int, doc_id long, n_shingles long").checkpoint()
    sizes = placed.groupBy(*tile).agg(F.ceil(F.sum("n_shingles") / F.lit(TILE_SHINGLES)).alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = placed.join(sizes.where("n > 1"), tile).select(*tile, "doc_id", own.alias("own"), other.alias("other"))
    dealt = dealt.select(*tile, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id").checkpoint()
    group = [*tile, "i", "j"]
    # The ids are the small side in any case, so the texts need not be sorted for the join.
    moved = texts.join(bounded_broadcast(dealt.hint("shuffle_hash")), "doc_id").select(*group, "doc_id", "text")
    return moved.repartition(*group).sortWithinPartitions(*group, "doc_id").mapInArrow(lambda batches: bands.compare(batches), "a long, b long")


class _Bands:
    """Size bands and their numbers of parts, for one shingle size and similarity threshold."""

    def __init__(self, shingle: int, percent: int) -> None:
        if not 0 < percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        self.shingle, self.percent = shingle, percent
        edge = 1
        while edge < 2**40 and self._differ(edge) < 2:
            edge += 1 if edge < 10_000 else edge
        #: The smallest size of each band. Sets of the first one may differ in one element from their smaller partners.
        self.edges = [1]
        while edge < 2**40:
            self.edges.append(edge)
            edge = max(edge + 1, int(edge * BAND))
        self.edges = np.array(self.edges)
        differ = np.array([self._differ(int(e) - 1) for e in self.edges[1:]] + [0])
        #: Parts of each band, of which any two similar sets share more than `spare`, so one of them isn't empty
        #: unless both sets have more empty parts than that.
        self.spare = np.where(np.arange(len(differ)) > 0, 1 + differ // 24, 0)
        self.parts = np.where(np.arange(len(differ)) > 0, differ + 1 + self.spare, 1)

    def _differ(self, size: int) -> int:
        """In how many elements a set of up to `size` elements may differ from a similar one that is not smaller."""
        return (size + 100 * size // self.percent) * (100 - self.percent) // (100 + self.percent)

    def _of(self, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sets and their band: first each set's own, then those below in which it has smaller partners."""
        sets = np.flatnonzero(sizes)
        band = np.searchsorted(self.edges, sizes[sets], "right") - 1
        while len(sets):
            yield sets, band
            below = (band > 0) & (100 * (self.edges[band] - 1) >= self.percent * sizes[sets])
            sets, band = sets[below], band[below] - 1

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digest of each text's set, and about how many parts it has."""
        for batch in chunks(batches):
            rows, shingles = distinct_runs(batch.column("text"), self.shingle)
            sizes = np.bincount(rows, minlength=batch.num_rows)
            mixed = mix(shingles)
            sums = np.zeros((2, batch.num_rows), np.uint64)
            np.add.at(sums[0], rows, mixed)
            np.add.at(sums[1], rows, mix(mixed))
            parts = np.zeros(batch.num_rows, np.int64)
            for sets, band in self._of(self._partnered(sizes)):
                parts[sets] += self.parts[band]
            columns = [batch.column("doc_id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.array(parts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "parts"])

    def _partnered(self, sizes: np.ndarray) -> np.ndarray:
        """The sizes, but 0 for sets too small to differ from a similar one: they have no partners but equal ones."""
        return np.where([self._differ(int(s)) > 0 for s in sizes], sizes, 0)

    def index(self, batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
        """Rows with the part digests of many texts in one range. Of texts that share a part among them one stands for all; they go on as pairs."""
        parts, docs = [], []

        def packed() -> pa.RecordBatch:
            found, first, pairs = _leaders(np.concatenate(parts), np.concatenate(docs))
            at = ((found >> np.uint64(16)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.searchsorted(at, np.arange(ranges + 1, dtype=np.uint64)).tolist()
            rows = [(k, *_pack(found[i:j], first[i:j]), b"") for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]
            rows.append((int(first[0]) % ranges, b"", 0, b"", pairs.tobytes()))
            types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["range", "parts", "least", "docs", "pairs"])

        for batch in chunks(batches):
            rows, shingles = distinct_runs(batch.column("text"), self.shingle)
            sizes, mixed, ids = np.bincount(rows, minlength=batch.num_rows), mix(shingles), batch.column("doc_id").to_numpy()
            for sets, band in self._of(self._partnered(sizes)):
                for owner, part in self._split(rows, mixed, sets, band, batch.num_rows):
                    # Parts that are equal by chance only make a cluster larger, so 48 bits are enough.
                    parts.append(part >> np.uint64(16))
                    docs.append(ids[owner])
            if sum(map(len, parts)) > INDEXED_PARTS:
                yield packed()
                parts, docs = [], []
        if sum(map(len, parts)):
            yield packed()

    def _split(self, rows: np.ndarray, mixed: np.ndarray, sets: np.ndarray, band: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Owner and digest of every part of the given sets."""
        many, first, bands = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        many[sets], bands[sets] = self.parts[band], band
        first[sets] = np.cumsum(many[sets]) - many[sets]
        mine = many[rows] > 0
        row, element = rows[mine], mixed[mine]
        part = (((element >> np.uint64(32)) * many[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64) + first[row]
        total = int(many.sum())
        digest = np.zeros(total, np.uint64)
        np.add.at(digest, part, element)
        owner = np.repeat(sets, many[sets])
        digest += mix((bands[owner] << 40 | np.arange(total) - first[owner]).astype(np.uint64) + np.uint64(1))
        empty = np.bincount(part, minlength=total) == 0
        kept = ~empty | (np.bincount(owner[empty], minlength=n) > self.spare[bands])[owner]
        yield owner[kept], mix(digest[kept])
        small = bands[row] == 0
        yield row[small], mix(digest[part[small]] - element[small])

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document once for every band in which it has partners."""
        for batch in batches:
            for sets, band in self._of(batch.column("n_shingles").to_numpy()):
                at = pa.array(sets)
                columns = [batch.column("cluster").take(at), pa.array(band, pa.int32()), batch.column("doc_id").take(at), batch.column("n_shingles").take(at)]
                yield pa.RecordBatch.from_arrays(columns, ["cluster", "band", "doc_id", "n_shingles"])

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the texts of each group of rows with equal cluster, band, i and j."""
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = self._links(np.array(ids, np.int64), sets)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in chunks(batches):
            rows, shingles = distinct_runs(batch.column("text"), self.shingle)
            found = np.split(shingles, np.searchsorted(rows, np.arange(1, batch.num_rows)))
            for *tile, doc, one in zip(*(batch.column(c).to_pylist() for c in ("cluster", "band", "i", "j", "doc_id")), found, strict=True):
                if group != tile:
                    if len(ids) > 1:
                        yield links()
                    group, ids, sets = tile, [], []
                ids.append(doc)
                sets.append(one)
        if len(ids) > 1:
            yield links()

    def _links(self, ids: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        """Pairs that connect all linked sets of a tile. A set is compared only with those not connected to it yet."""
        order = np.argsort([len(s) for s in sets], kind="stable")
        ids, sets = ids[order], [sets[i] for i in order]
        size = np.array([len(s) for s in sets])
        bits = _bitmaps(np.concatenate(sets), size)
        rest, pairs = np.arange(len(sets)), []
        while len(rest) > 1:
            root = rest[0]
            queue, rest = [root], rest[1:]
            while queue and len(rest):
                x = queue.pop()
                near = rest[np.searchsorted(100 * size[rest], self.percent * size[x]) : np.searchsorted(self.percent * size[rest], 100 * size[x], "right")]
                apart = np.bitwise_count(bits[near] ^ bits[x]).sum(1, dtype=np.int64)
                near = near[self._similar((size[near] + size[x] - apart) // 2, size[near] + size[x])]
                if not len(near):
                    continue
                near = near[self._similar(_overlaps(sets[x], [sets[y] for y in near]), size[near] + size[x])]
                pairs += [(ids[root], ids[y]) for y in near]
                queue += near.tolist()
                rest = np.setdiff1d(rest, near, assume_unique=True)
        return np.array(pairs, np.int64).reshape(-1, 2)

    def _similar(self, common: np.ndarray, both: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (both - common)


def _bitmaps(elements: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each set. A bit is set if an odd number of elements hash to it, so sets differ in at least as many elements as bits."""
    width = 64 * max(1, -(-len(elements) // (32 * len(size))))
    bits = np.zeros(len(size) * width, np.uint8)
    place = (((mix(elements) >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)).astype(np.int64)
    np.add.at(bits, np.repeat(np.arange(len(size)) * width, size) + place, np.uint8(1))
    return np.packbits(bits & 1).view(np.uint64).reshape(len(size), -1)


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements the sorted set `one` shares with each of the others."""
    elements = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, elements), len(one) - 1)
    begin = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat((one[place] == elements).astype(np.int64), begin)
