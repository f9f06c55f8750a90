"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows are leaves. The leaves of a tree are hashed together in runs of eight, those digests
again, and so on to the tree's own digest; the trees' digests lead to one root the same way.
A row's proof is its siblings on that way, so anyone who knows the root can check the row
alone.

No task sees a whole tree. 4096 leaves in a row form a superblock, which one group of rows
reduces to a single digest; 4096 of those form a superblock of the next layer, until one
digest is left. On the way back the members of each superblock meet the outer nodes that
their proofs need, cogrouped by superblock: the group finishes the tree inside, joins inner
and outer siblings, and folds each received row up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.session import materialize

#: Nodes hashed together.
FAN = 8

_NODES = "tree string, position long, size long, digest binary"
#: What the proofs of a node's descendants share: the digests above it, its siblings' digests up to the root as hex
#: text, and for each run on the way its place and the run's length.
_OUTER = "tree string, block long, subroot binary, root binary, siblings binary, places binary"


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 over each field's length in bytes, a colon and its value as text, or a dash if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def build_manifest(rows: DataFrame, key: str, tree: str, fields: Sequence[str], received: Column | None = None, proofs: bool = False, levels: int = 4) -> DataFrame:
    """`key`, leaf, subroot, root, proof_sha256, folded_root and verified for each row.

    rows: a leaf is the digest of `fields`. Rows with equal `tree` form a tree, its leaves
        ascending by `key`; trees come in order of their names' bytes. Nulls come first in both.
        Rows with equal keys come in order of their leaves.
    received: the digest of each row as a reader has it, to check against the manifest; null
        or left out: the leaf itself
    proof_sha256: digest of the row's siblings up to the root, left to right and level by level
    folded_root: what the received row and the siblings lead to; verified: whether that is the root
    proofs: also return `proof`, the siblings' digests end to end, 32 bytes each
    levels: of the tree inside a superblock, which so has up to 8 to the power of `levels` rows

    All digests are lowercase hex, and hex text is what gets hashed. An empty table has no rows.
    """
    leaves = rows.select(
        F.col(key).alias("key"),
        # Null becomes the empty name, which sorts before all others.
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        leaf_digest(*fields).alias("digest"),
        (F.lit(None).cast("binary") if received is None else received).alias("received"),
    )
    leaves = _numbered(leaves, "tree", "key", "digest")
    layers = _layers(leaves.select("tree", "position", "size", "digest"), levels)
    subroots = layers.pop()
    names = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", "name")
    top = _layers(names.select("tree", "position", "size", "digest"), levels)

    nothing = F.lit(b"")
    outer = top.pop().select("tree", F.col("position").alias("block"), nothing.alias("subroot"), F.col("digest").alias("root"), nothing.alias("siblings"), nothing.alias("places"))
    for layer in reversed(top):
        outer = _outer_nodes(layer, outer, levels)
    outer = names.select("name", "digest", F.col("position").alias("block")).join(outer, "block")
    outer = outer.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "siblings", "places")
    for layer in reversed(layers[1:]):
        outer = _outer_nodes(layer, outer, levels)
    return _finish(leaves, outer, key, dict(rows.dtypes)[key], proofs, levels)


def _numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """`nodes` with their position in their tree, from 0, and the tree's size, without a task that holds a whole tree."""
    place = F.monotonically_increasing_id()
    parts = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    # The upper bits of the generated number are the partition, the lower 33 the row in it.
    parts = materialize(parts.select("*", place.alias("_place"))).withColumn("_part", F.shiftright("_place", 33))
    sizes = parts.groupBy(tree, "_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select(tree, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return parts.join(sizes, [tree, "_part"]).select(*nodes.columns, (F.col("_place") + F.col("_shift")).alias("position"), "size")


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, then one node for each superblock of them, and so on until each tree has a single one."""

    def reduce(rows: pa.Table) -> pa.Table:
        first = rows.slice(0, 1).to_pylist()[0]
        digest = bytes.fromhex(_levels(rows.sort_by("position"), levels)[-1][0].decode())
        node = {"tree": first["tree"], "position": first["position"] // FAN**levels, "size": -(-first["size"] // FAN**levels), "digest": digest}
        return pa.Table.from_pylist([node], pa.schema([("tree", pa.string()), ("position", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())]))

    layers = [nodes]
    while len(layers) == 1 or nodes.where("size > 1").limit(1).count():
        nodes = materialize(nodes.groupBy("tree", _block(levels)).applyInArrow(reduce, _NODES))
        layers.append(nodes)
    return layers


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / FAN**levels).alias("block")


def _outer_nodes(layer: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """What the superblocks below `layer` need for their proofs, from what those above it need."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        subroot, root, *path = _only(above)
        siblings, places = zip(*_paths(_levels(rows, levels), *path), strict=True)
        n = rows.num_rows
        columns = [rows["tree"], rows["position"], *(pa.array(c, pa.binary()) for c in ([subroot] * n, [root] * n, siblings, places))]
        return pa.table(columns, ["tree", "block", "subroot", "root", "siblings", "places"])

    return layer.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "block")).applyInArrow(extend, _OUTER)


def _finish(leaves: DataFrame, outer: DataFrame, key: str, kind: str, proofs: bool, height: int) -> DataFrame:
    def finish(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        levels, (subroot, root, *path) = _levels(rows, height), _only(above)
        whole = _fold(levels[-1][0], *path)
        digests, folded, siblings = [], [], []
        for leaf, received, own in zip(levels[0], rows["received"].to_pylist(), _paths(levels, *path), strict=True):
            digests.append(sha256(own[0]).hexdigest())
            # All rows received as they were sent share the way up.
            changed = received is not None and received.hex().encode() != leaf
            folded.append((_fold(received.hex().encode(), *own) if changed else whole).decode())
            siblings.append(bytes.fromhex(own[0].decode()) if proofs else None)
        n, root = len(folded), root.hex()
        columns = {
            key: rows["key"],
            "leaf": [leaf.decode() for leaf in levels[0]],
            "subroot": [subroot.hex()] * n,
            "root": [root] * n,
            "proof_sha256": digests,
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
        return pa.table(columns | ({"proof": pa.array(siblings, pa.binary())} if proofs else {}))

    schema = f"`{key}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    blocks = leaves.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "block"))
    return blocks.applyInArrow(finish, schema + (", proof binary" if proofs else ""))


def _only(above: pa.Table) -> tuple[bytes, ...]:
    return tuple(above[c][0].as_py() for c in ("subroot", "root", "siblings", "places"))


def _hash(digests: bytes) -> bytes:
    return sha256(digests).hexdigest().encode()


def _levels(rows: pa.Table, most: int) -> list[list[bytes]]:
    """A superblock's nodes in order, level by level up to a single one, as hex text.

    In a larger tree every superblock has `most` levels above its nodes, however few the last one holds.
    """
    levels = [[d.hex().encode() for d in rows["digest"].to_pylist()]]
    whole_tree = rows["size"][0].as_py() <= FAN**most
    while len(levels[-1]) > 1 if whole_tree else len(levels) <= most:
        nodes = levels[-1]
        levels.append([_hash(b"".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)])
    return levels


def _paths(levels: list[list[bytes]], siblings: bytes, places: bytes) -> list[tuple[bytes, bytes]]:
    """For each lowest node its siblings up to the root, and its place and the run's length at each level."""
    paths = [(siblings, places)]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        paths = [
            (b"".join(run[:k] + run[k + 1 :]) + above, bytes([k, len(run)]) + place)
            for run, (above, place) in zip(runs, paths, strict=True)
            for k in range(len(run))
        ]
    return paths


def _fold(node: bytes, siblings: bytes, places: bytes) -> bytes:
    """The root that `node` and its siblings lead to."""
    for k, n in zip(places[::2], places[1::2], strict=True):
        run, siblings = siblings[: 64 * (n - 1)], siblings[64 * (n - 1) :]
        node = _hash(run[: 64 * k] + node + run[64 * k :])
    return node
