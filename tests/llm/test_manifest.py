"""The manifest against a plain recursive one over all rows, on small made-up rows with odd ones among them."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from plaudit.llm import manifest

SCHEMA = "doc_id long, text string, lang string, position string"
FIELDS = ["doc_id", "lang", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes, fan):
    """The last digest, and each node's siblings and place on the way there."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fan] for i in range(0, len(nodes), fan)]
        for path, at in zip(paths, spots, strict=True):
            run = runs[at // fan]
            path.append((run[: at % fan], run[at % fan + 1 :]))
        spots = [at // fan for at in spots]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest(spark, levels):
    """Superblocks of 8, 64 and 4096 rows give the same manifest; the small ones take several layers."""
    rows = [(i * 3 % 151, f"Text {i}" if i % 7 else None, ["en", "de", None, "", "é"][min(i % 9, 4)], "clash") for i in range(150)]
    rows += [(500, "alone", "zz", ""), (None, "no id", "en", ""), (3, "same id", "en", ""), (3, "same id", "en", ""), (7, "", "en", "")]
    rows += [(1000 + i, "many", f"l{i}", "") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    received = F.when(F.col("doc_id") % 3 == 0, manifest.leaf_digest("doc_id", "lang", F.lower("text")))
    got = manifest.build_manifest(docs, "doc_id", "lang", FIELDS, received, proofs=True, levels=levels).collect()

    trees = {}
    for doc_id, text, lang, _ in rows:
        trees.setdefault(lang, []).append((-1 if doc_id is None else doc_id, leaf(doc_id, lang, text), text))
    order = sorted(trees, key=lambda t: b"" if t is None else b"=" + t.encode())
    tops = [climb([x[1] for x in sorted(trees[t], key=lambda x: x[:2])], 8) for t in order]
    root, upper = climb([t[0] for t in tops], 8)
    expected = []
    for lang, (subroot, paths), above in zip(order, tops, upper, strict=True):
        for (doc_id, own, text), path in zip(sorted(trees[lang], key=lambda x: x[:2]), paths, strict=True):
            siblings = "".join("".join(left + right) for left, right in path + above)
            node = leaf(doc_id, lang, text and text.lower()) if doc_id % 3 == 0 else own
            for left, right in path + above:
                node = digest("".join([*left, node, *right]))
            expected.append((doc_id, own, subroot, root, digest(siblings), node, node == root, siblings))
    found = [(-1 if r.doc_id is None else r.doc_id, *r[1:7], r.proof.hex()) for r in got]
    assert sorted(found) == sorted(expected)
    assert {r.verified for r in got} == {True, False}


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", None, "")], SCHEMA)
    got = manifest.build_manifest(docs, "doc_id", "lang", FIELDS).first()
    assert got.leaf == got.subroot == got.root == got.folded_root == leaf(1, None, "a") and got.proof_sha256 == digest("")
    assert manifest.build_manifest(docs.limit(0), "doc_id", "lang", FIELDS).count() == 0
