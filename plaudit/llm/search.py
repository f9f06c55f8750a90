"""Exact search for the largest inner products by norm-bucketed retrieval.

Vectors are grouped by length, longest first. While a task reads the groups it keeps each
query's best products so far. The worst of them, divided by the query's and the group's
length, is the cosine that a vector of the group must reach to matter. Above one the group
is skipped. A high threshold is checked on the query's largest coordinates, each of which
must lie in a narrow range; a low one on vector lengths alone. What passes is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Queries and candidates that a task holds at a time.
QUERY_ROWS, BUCKET_ROWS = 4096, 4096
#: Groups by length; the least tasks among which each block of queries divides them, and the most buckets of one task.
LENGTH_GROUPS, LANES, LANE_BUCKETS = 16, 6, 64
#: The cosine from which coordinates prune more than they cost, and how many are looked at.
COORDINATE_COSINE, COORDINATES = 0.7, 3


def top_products(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0) -> DataFrame:
    """query_id, rank, vec_id, score: the `k` largest inner products of each query with all other rows.

    vectors needs vec_id (long) and embedding. A component x counts as floor(scale * x), so
    scores are exact integers. `is_query` is the SQL condition of the query rows. Ties go
    to the smaller vec_id; a query with fewer than k other rows has them all. Vectors that
    are null or hold a null or non-finite component take no part; a shorter vector counts
    as padded with zeros. A query is not compared with rows of its own vec_id. Other columns
    are ignored.
    """
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = vectors.where(usable).select(
        F.col("vec_id").cast("long"),
        F.expr(f"transform(embedding, x -> floor(double({scale!r}) * double(x)))").alias("vector"),
        F.expr(f"coalesce({is_query}, false)").alias("is_query"),
    )
    whole = whole.withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).checkpoint()
    total = whole.agg(
        F.count("*").alias("n"),
        F.count_if("is_query").alias("queries"),
        F.percentile_approx("norm", [i / LENGTH_GROUPS for i in range(1, LENGTH_GROUPS)], 1000).alias("edges"),
    ).first()
    edges = F.array(*(F.lit(float(e)) for e in sorted(set(total["edges"] or []), reverse=True)))
    # A length that very many vectors share makes one group of many blocks.
    blocks = max(1, -(-total["n"] // BUCKET_ROWS))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    group = F.size(F.filter(edges, lambda e: e >= F.col("norm")))
    packed = "id int, part int, ids binary, vectors binary, width int"
    candidates = (
        whole.select("vec_id", "vector", group.alias("id"), spread.cast("int").alias("part"))
        .groupBy("id", "part").applyInArrow(_pack, packed)
    )
    query_blocks = max(1, -(-total["queries"] // QUERY_ROWS))
    queries = (
        whole.where("is_query").select("vec_id", "vector", F.lit(-1).alias("id"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"))
        .groupBy("id", "part").applyInArrow(_pack, packed)
    )
    lanes = min(blocks, max(LANES, blocks // LANE_BUCKETS))
    each_query_block = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    work = (
        candidates.select("*", F.pmod("part", F.lit(lanes)).alias("lane"), each_query_block.alias("block"))
        .union(queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.col("part").alias("block")))
        .repartition("block", "lane").sortWithinPartitions("block", "lane", "id", "part")
    )
    best = work.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    ranked = best.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("top"))
    return ranked.select("query_id", F.posexplode("top").alias("at", "t")).select("query_id", (F.col("at") + 1).alias("rank"), "t.vec_id", (-F.col("t.s")).alias("score"))


def _pack(rows: pa.Table) -> pa.Table:
    """One row for a block of vectors, longer ones first."""
    lists = rows["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((ids, -(matrix.astype(float) ** 2).sum(1)))
    small = np.int16 if len(matrix) and matrix.size and np.abs(matrix).max() < 2**15 else np.int64
    columns = [rows["id"][:1], rows["part"][:1], [ids[order].tobytes()], [matrix[order].astype(small).tobytes()], [matrix.shape[1] if small is np.int16 else -matrix.shape[1]]]
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32()]
    return pa.table([c.cast(t) if hasattr(c, "cast") else pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "part", "ids", "vectors", "width"])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    kind = np.int16 if row["width"] >= 0 else np.int64
    return ids, np.frombuffer(row["vectors"], kind).reshape(len(ids), abs(row["width"])).astype(np.int64)


class _Queries:
    """A block of queries and the best products of each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norm = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in a block of candidates, longest first."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, queries = _widen(vectors, width), _widen(self.vectors, width)
        norm = np.sqrt((vectors.astype(float) ** 2).sum(1))
        unit = vectors / np.maximum(norm, 1e-300)[:, None]
        exact = len(ids) and np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width < 2**53
        whole = vectors.astype(float) if exact else vectors
        for q in range(len(self.ids)):
            found = self._promising(q, queries[q], unit, norm)
            found = found[ids[found] != self.ids[q]]
            if not len(found):
                continue
            query = queries[q].astype(whole.dtype)
            score = (whole[found] @ query if len(found) < len(ids) - 1 else (whole @ query)[found]).astype(np.int64)
            scores, owners = np.concatenate([self.best[q][0], score]), np.concatenate([self.best[q][1], ids[found]])
            if len(scores) > 4 * self.k:
                least = np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
                scores, owners = scores[scores >= least], owners[scores >= least]
            order = np.lexsort((owners, -scores))[: self.k]
            self.best[q] = scores[order], owners[order]

    def _promising(self, q: int, query: np.ndarray, unit: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Candidates that may still reach the query's worst kept product; rounding is given room."""
        scores = self.best[q][0]
        if len(scores) < self.k or self.norm[q] == 0 or not len(norm) or norm[0] == 0:
            return np.arange(len(norm))
        cosine = scores[-1] / (self.norm[q] * norm[0]) - 1e-9
        if cosine > 1:
            return np.zeros(0, np.int64)
        if cosine < COORDINATE_COSINE:
            return np.arange(np.searchsorted(-norm, -scores[-1] / self.norm[q] * (1 - 1e-9), "right")) if scores[-1] > 0 else np.arange(len(norm))
        direction = query / self.norm[q]
        found = None
        for f in np.argsort(-np.abs(direction))[:COORDINATES]:
            middle = direction[f] * cosine
            reach = np.sqrt(max(0.0, (1 - cosine**2) * (1 - direction[f] ** 2))) + 1e-9
            # A larger product needs a cosine from the threshold up to one.
            low = middle - reach if direction[f] >= -cosine else -1.0
            high = middle + reach if direction[f] <= cosine else 1.0
            column = unit[:, f] if found is None else unit[found, f]
            inside = (column >= min(low, direction[f]) - 1e-9) & (column <= max(high, direction[f]) + 1e-9)
            found = np.flatnonzero(inside) if found is None else found[inside]
        return found

    def rows(self) -> pa.RecordBatch:
        owner = np.repeat(self.ids, [len(s) for s, _ in self.best])
        scores, ids = (np.concatenate([b[i] for b in self.best]) if self.best else np.zeros(0, np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])


def _widen(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, at = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["id"] == -1:
                    if queries:
                        yield queries.rows()
                    queries, at = _Queries(*_unpack(row), k), (row["block"], row["lane"])
                elif queries and at == (row["block"], row["lane"]):
                    queries.read(*_unpack(row))
        if queries:
            yield queries.rows()

    return search
