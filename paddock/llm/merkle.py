"""Merkle manifests of datasets: one digest for a whole table, and for every row the proof that it belongs to it.

Rows are the leaves, ordered within groups. At every level each node is joined to its siblings by their places,
which follow from its own, and the node in slot zero of each run emits the parent. The last nodes of the groups, in
the order of the groups, are then joined into the root in the same way.

A digest is the lowercase hexadecimal SHA-256 of its inputs' concatenation. Rows that tie in their order are ordered by
their digest, so repeated rows take neighbouring places. An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import lookup_join, staged

RUN = 8


def digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in UTF-8, a colon and the value, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` in its tree, from 0, and the tree's ``size``, without sorting a tree in one task.

    Rows are dealt out by ranges of their order. A row's place is that in its range, after all rows of earlier ranges.
    """
    ranges = staged(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "manifest-ranges")
    of_tree = Window.partitionBy(tree)
    counts = ranges.groupBy(tree, "range").agg(F.count("*").alias("n"))
    size, through = F.sum("n").over(of_tree), F.sum("n").over(of_tree.orderBy("range"))
    counts = staged(counts.select(tree, "range", size.alias("size"), (through - F.col("n")).alias("before")), "manifest-counts")
    within = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order)) - 1
    placed = lookup_join(ranges.withColumn("within", within), counts, [tree, "range"], "inner")
    return placed.withColumn("place", F.col("before") + F.col("within")).drop("range", "before", "within")


def with_siblings(nodes: DataFrame, run: int) -> DataFrame:
    """Adds to each node what stands ``before`` and ``after`` it in its run: its siblings' digests, concatenated."""
    first = F.col("place") - F.col("place") % run
    slots = F.sequence(first, F.least(first + run, F.col("size")) - 1)
    wanted = nodes.select("tree", "place", F.explode(F.array_remove(slots, F.col("place"))).alias("sibling"))
    siblings = nodes.select("tree", F.col("place").alias("sibling"), F.col("node").alias("digest"))
    found = wanted.join(siblings, ["tree", "sibling"]).groupBy("tree", "place").agg(
        F.sort_array(F.collect_list(F.struct("sibling", "digest"))).alias("found")  # fewer than a run
    )

    def side(keep) -> Column:
        return F.coalesce(F.array_join(F.filter("found", keep)["digest"], ""), F.lit(""))

    before, after = side(lambda s: s["sibling"] < F.col("place")), side(lambda s: s["sibling"] > F.col("place"))
    return nodes.join(found, ["tree", "place"], "left").withColumns({"before": before, "after": after}).drop("found")


def climb(nodes: DataFrame, run: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels from ``nodes (tree, place, size, node)`` up, and what is left: one node for each tree.

    A tree that is down to one node keeps it while larger ones go on.
    """
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(staged(with_siblings(nodes, run), "manifest-level"))
        parent = F.when(F.col("size") == 1, F.col("node")).otherwise(F.sha2(F.concat("node", "after").cast("binary"), 256))
        nodes = levels[-1].where(F.col("place") % run == 0).select(
            "tree", F.floor(F.col("place") / run).alias("place"), F.ceil(F.col("size") / run).alias("size"), parent.alias("node")
        )
        largest = -(-largest // run)
    return levels, nodes


def descend(levels: list[DataFrame], above: DataFrame, run: int) -> DataFrame:
    """The nodes of the lowest level with all that ``above (tree, place, proof, ...)`` says of their last ancestors.

    A node's proof is its own step and then its parent's proof, which all nodes of its run share.
    """
    step = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
    for level in reversed(levels):
        parents = above.withColumnsRenamed({"place": "parent", "proof": "rest"})
        joined = level.withColumn("parent", F.floor(F.col("place") / run)).join(parents, ["tree", "parent"])
        above = joined.withColumn("proof", F.concat(step, "rest")).drop("parent", "rest", "before", "after", "size", "node")
    return above


def manifest(rows: DataFrame, leaf: Column, group: str, order: Sequence[str], run: int = RUN) -> DataFrame:
    """Each given row as ``row``, with its ``leaf``, its group's ``subroot``, the ``root`` and its ``proof``.

    Rows ascend by ``order`` within each value of ``group``; groups ascend by that value, null first. The proof holds
    the siblings' digests of each level from the leaf to the root; :func:`folded` follows it.
    """
    keys = [f"key{i}" for i in range(len(order))]
    leaves = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), *[F.col(c).alias(k) for c, k in zip(order, keys)], leaf.alias("node"))
    leaves = staged(leaves, "manifest-leaves")
    groups = numbered(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    groups = staged(groups.select(F.col("group").alias("of"), F.col("place").alias("tree"), F.col("size").alias("trees")), "manifest-groups")
    leaves = lookup_join(leaves, groups, F.col("group").eqNullSafe(F.col("of")), "inner").drop("group", "of", "trees")
    leaves = staged(numbered(leaves, "tree", [*keys, "node"]).drop(*keys).withColumn("leaf", F.col("node")), "manifest-places")

    levels, last = climb(leaves, run)
    subroots = last.join(groups, "tree").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("size"), "node", F.col("node").alias("subroot"))
    subroots = staged(subroots, "manifest-subroots")
    upper, root = climb(subroots, run)
    none = F.array().cast("array<struct<before:string,after:string>>")
    above = descend(upper, root.select("tree", "place", F.col("node").alias("root"), none.alias("proof")), run)
    if not upper:
        above = above.join(subroots.select("tree", "place", "subroot"), ["tree", "place"])
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "root", "proof")
    placed = descend(levels, staged(above, "manifest-upper-proofs"), run)
    if not levels:
        placed = placed.join(leaves.select("tree", "place", "row", "leaf"), ["tree", "place"])
    return placed.select("row", "leaf", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in order, concatenated."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
