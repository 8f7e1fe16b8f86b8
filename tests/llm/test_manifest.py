"""Merkle manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stressline.llm import manifest

RECORDS = "doc_id bigint, source string, text string, root_of string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """(top node, siblings of each node level by level) of a list of digests."""
    proofs, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            start = at // 16 * 16
            proofs[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])))
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        own = [at // 16 for at in own]
    return nodes[0], proofs


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((i is not None, i or 0, leaf(i, s, t)) for i, x, t in rows if x == s) for s in sources}
    trees = {s: tree([m[2] for m in members[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return sorted(
        (digest, trees[s][0], root, tuple(trees[s][1][k] + above[n]))
        for n, s in enumerate(sources) for k, (_, _, digest) in enumerate(members[s])
    )


def proved(spark, rows):
    records = spark.createDataFrame([(*r, "x") for r in rows], RECORDS).repartition(5)
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    return manifest.prove_records(records.withColumn("digest", manifest.record_digest(fields)))


ODD = [(None, None, None), (7, None, "ü"), (7, None, "ü"), (8, "", ""), (9, "Z", "z" * 100_000), (9, "Z", "other"), (3, "é", "x"), (4, "a", "1:a")]


@pytest.mark.parametrize("rows", [
    ODD + [(i * 7 % 5003, "hot", f"text {i}") for i in range(4200)] + [(i, "exact", "t") for i in range(256)] + [(i, f"s{i % 20}", "t") for i in range(340)],
    [(1, "only", "one record")],
    [(i, "one source", "text") for i in range(17)],
    ODD,
])
def test_proofs_equal_a_tree_built_node_by_node(spark, rows):
    found = proved(spark, rows)
    assert sorted((r.digest, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()) == expected(rows)
    assert found.where(manifest.folded(F.col("digest"), F.col("proof")) != F.col("root")).count() == 0


def test_a_changed_record_does_not_give_the_root(spark):
    found = proved(spark, [(i, "s", f"text {i}") for i in range(40)])
    other = manifest.digest(F.concat("digest", F.lit("changed")))
    assert found.where(manifest.folded(other, F.col("proof")) == F.col("root")).count() == 0


def test_manifest_of_nothing(spark):
    assert proved(spark, []).count() == 0
