"""Manifests against a plain computation, on small rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from paddock.llm import merkle

SCHEMA = "id long, kind string, node string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes, run):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + run])) for i in range(0, len(nodes), run)]
    return nodes[0]


def rows_of(sizes):
    """Groups of the given sizes, one of them without a name, with repeated rows, nulls and a long text."""
    rows = [(i, kind, f"text é {i}" if i % 3 else None, i) for kind, n in sizes.items() for i in range(n)]
    return rows + [rows[0], rows[0], (7, next(iter(sizes)), "x" * 100_000, None)]


@pytest.mark.parametrize("run", [2, 8])
@pytest.mark.parametrize("sizes", [{None: 70, "a": 1, "é": 8, "z": 9, "b": 64}, {"a": 20}, {"a": 1, "b": 0}])
def test_roots_and_proofs(spark, run, sizes):
    rows = rows_of(sizes)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.manifest(df, merkle.digest([F.col("id"), F.col("node")]), "kind", ["id"], run)
    found = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    groups = {}
    for i, kind, text, _ in sorted(rows, key=lambda r: (r[0], leaf(r[0], r[2]))):
        groups.setdefault(kind, []).append(leaf(i, text))
    subroots = {k: top(groups[k], run) for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))}
    root = top(list(subroots.values()), run)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaf(r.row.id, r.row.node), subroots[r.row.kind], root, root)


def test_an_altered_row_leads_to_another_root(spark):
    df = spark.createDataFrame([(i, "a", str(i), i) for i in range(30)], SCHEMA)
    found = merkle.manifest(df, merkle.digest([F.col("id"), F.col("node")]), "kind", ["id"])
    received = merkle.digest([F.col("row.id"), F.when(F.col("row.id") == 4, "changed").otherwise(F.col("row.node"))])
    wrong = found.where(merkle.folded(received, F.col("proof")) != F.col("root")).select("row.id").collect()
    assert [r.id for r in wrong] == [4]


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), F.lit("x"), "kind", ["id"]).count() == 0
