"""Merkle manifests against a plain tree in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from barsmith.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the siblings of each leaf from the bottom up."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for node in run:
                for i in owners[node]:
                    proofs[i] += "".join(nodes[x] for x in run if x != node)
        owners = [[i for node in run for i in owners[node]] for run in runs]
        nodes = [digest("".join(nodes[x] for x in run)) for run in runs]
    return nodes[0], proofs


# Source sizes around the fan-out, so trees have one to four levels and lone last nodes.
@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 1, "b": 16, "": 2}, {None: 257}, {"one": 1}, {str(i): 1 for i in range(18)}])
def test_manifest_equals_a_plain_tree(cluster, sizes):
    draw = random.Random(3)
    rows = [(i, source, draw.choice([None, "", "Text é", "x"])) for i, source in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rows += rows[:1] * 2
    draw.shuffle(rows)
    docs = cluster.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    docs = docs.withColumn("n", merkle.row_digest(["doc_id", "source", F.lower("text")]))
    found = merkle.verified(merkle.merkle_manifest(docs, ["doc_id", "source", "text"], carried=["n"]), "n").collect()

    subroots, own, want = [], [], []
    for source in sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode())):
        leaves = sorted((x[0], leaf(x), x) for x in rows if x[1] == source)
        subroot, proofs = plain_tree([x[1] for x in leaves])
        subroots.append(subroot)
        own.append([(*x, proof) for x, proof in zip(leaves, proofs)])
    root, upper = plain_tree(subroots)
    for subroot, proof, leaves in zip(subroots, upper, own):
        for doc_id, hashed, row, lower in leaves:
            want.append((doc_id, hashed, subroot, root, digest(lower + proof), row[2] == (row[2] and row[2].lower())))
    got = [(x.doc_id, x.leaf, x.subroot, x.root, x.proof_sha256, x.verified) for x in found]
    assert sorted(got) == sorted(want)


def test_an_empty_table_has_no_rows(cluster):
    docs = cluster.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.merkle_manifest(docs, ["doc_id", "text"]).count() == 0
