"""The manifest and its proofs against a plain walk through the same tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clvkit.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _walk(nodes):
    """The top hash, and for each node its siblings on the way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        next_nodes, next_under = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for k, below in enumerate(under[start : start + 3]):
                for leaf in below:
                    paths[leaf].append((k, run))
            next_nodes.append(_hash("".join(run)))
            next_under.append(sum(under[start : start + 3], []))
        nodes, under = next_nodes, next_under
    return nodes[0], paths


def _expected(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, source, text, claimed text)."""
    key = lambda s: (s is not None, (s or "").encode())
    sources = sorted({r[1] for r in rows}, key=key)
    trees = []
    for source in sources:
        own = [(r[0], _hash("".join(map(_field, r[:3]))), _hash("".join(map(_field, (*r[:2], r[3]))))) for r in rows if r[1] == source]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *_walk([r[1] for r in own])))
    root, upper = _walk([t[1] for t in trees])
    out = []
    for (own, subroot, paths), above in zip(trees, upper):
        for (doc_id, leaf, claimed), path in zip(own, paths):
            proof = []
            for k, run in path + above:
                proof += run[:k] + run[k + 1 :]
                claimed = _hash("".join(run[:k] + [claimed] + run[k + 1 :]))
            out.append((doc_id, leaf, subroot, root, _hash("".join(proof)), claimed))
    return out


@pytest.mark.parametrize("block_levels", [2, 8])  # with 2, most nodes have several copies
def test_proofs_equal_a_plain_walk(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**block_levels)
    rows = []
    for source, n in ((None, 1), ("", 2), ("b", 100), ("é", 4), ("Z", 27), ("c", 28), ("d", 3), ("e", 1)):
        for i in range(n):
            text = None if i % 7 == 3 else f"line\n{i} é"
            rows.append((i * 5, source, text, text if i % 2 or text is None else text.replace("\n", "")))
    rows += [rows[5]] * 3 + [(None, "b", "", "changed"), (None, "b", None, None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, source string, text string, other string, tree int")

    def proven(table):
        leaf = lambda text: manifest.record_hash(F.col("id"), F.col("source"), F.col(text))
        hashed = table.select("id", "source", leaf("text").alias("leaf"), leaf("other").alias("claimed"))
        found = manifest.prove_leaves(manifest.build_manifest(hashed, "source", "id"), F.col("claimed"))
        return found.select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root")

    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, proven(table).collect()), key=order) == sorted(_expected(rows), key=order)
    for few in (rows[:1], rows[3:5]) if block_levels == 2 else ():
        got = proven(spark.createDataFrame([(*r, 1) for r in few], table.schema)).collect()
        assert sorted(map(tuple, got), key=order) == sorted(_expected(few), key=order)
    assert block_levels == 2 or proven(table.limit(0)).isEmpty()
