"""Groups of near-copies: an exact set-similarity join on five-word shingles.

Two documents are linked if their shingle sets have a Jaccard similarity of at least 0.75.
Such sets have at least two shingles in common among the first quarter or so of each (its
prefix) in one order of all shingles. The order has frequent shingles last, so that passages
which many documents share rarely count. Rare shingles index a document by themselves. Frequent
ones do so in combinations of two; a document whose prefix has too many of them for that is
indexed by each, and meets the others there.

Candidates are weighed before they are verified on the whole sets. All rare shingles with a hash in
the lowest quarter are indexed, so two documents have no more in common than what they share
there and what the one with fewer shingles elsewhere has left. As only groups are asked for, each document is
first compared with a few others that stand for their index entries; only documents that this leaves in different
groups are compared with each other, so a group of n copies costs about n comparisons, and no link
between groups is lost. Under an entry of few documents they are weighed pair by pair. Entries of many are
gathered by the document that leads them, and their documents meet in blocks of bounded size, which
return only as many links as they have documents.

Null and empty texts are alone. A text of fewer than five words is one shingle. Equal sets are
one class from the start. Hashes of 64 bits stand for shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import BASE, lookup_join, mixed, read_table, staged, word_hashes

WORDS = 5
PERCENT = 75
#: A shingle is frequent from this many prefixes on; every task holds at most the ``FREQUENT_SHINGLES`` most frequent.
FREQUENT_FROM = 24
FREQUENT_SHINGLES = 1_000_000
#: Up to so many frequent shingles in a prefix are combined.
COMBINED = 16
#: Rare shingles with hashes below this are all indexed, so what two documents share of them is known.
COUNTED_BELOW = np.uint64(1 << 62)
#: Entries of a frequent shingle are dealt to so many tasks while single entries are sorted out.
PARTS = 32
#: Each index entry names so many rows that all others under it are compared with first, and each row is compared with at most ``TRIED`` of them.
STARTS, TRIED = 8, 8
#: Rows still apart are paired one by one under an index entry of up to ``PAIRED`` rows, else in blocks of about so many rows and shingles a side.
PAIRED = 24
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes of a text's five-word shingles, in ascending order."""
    words = word_hashes(text)
    n = len(words)
    size = min(n, WORDS)
    if not size:
        return words
    total = np.full(n - size + 1, np.uint64(size))
    for k in range(size):
        total = total * BASE + words[k : n - size + 1 + k]
    return np.unique(mixed(total))


def prefix_length(n: int, common: int) -> int:
    """How many shingles of a set of ``n`` hold ``common`` of those that it shares with any linked set."""
    return min(n, n - -(-PERCENT * n // 100) + common)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many prefixes hold, counted over all documents; any choice gives the same groups."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                prefixes = [s[: prefix_length(len(s), 1)] for s in map(shingles, batch["text"].drop_duplicates())]
                keys, n = np.unique(np.concatenate(prefixes), return_counts=True)
                yield pd.DataFrame({"shingle": keys.view(np.int64), "n": n.astype(np.int32)})

    counts = docs.select("text").mapInPandas(counted, "shingle long, n int").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


#: Kinds of index entries: rare shingles that are counted, other entries, and frequent shingles of a document with few or many of them.
COUNTED, OTHER, FEW, MANY = range(4)


def index_keys(own: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a set, and the kind of each.

    Two sets whose common entry is of the kind ``FEW`` for both have other entries in common if they are linked.
    """
    at = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
    often = frequent[at] == own if len(frequent) else np.zeros(len(own), bool)
    order = np.argsort(often, kind="stable")[: prefix_length(len(own), 2)]
    common = own[order][often[order]]
    rare = own[~often]
    rare = rare[: max(len(order) - len(common), np.searchsorted(rare, COUNTED_BELOW))]
    kinds = np.where(rare < COUNTED_BELOW, COUNTED, OTHER)
    if len(common) > COMBINED:
        return np.concatenate([rare, mixed(common)]), np.append(kinds, np.full(len(common), MANY))
    a, b = np.triu_indices(len(common), 1)
    pairs = mixed(common[a] * BASE + common[b])
    return np.concatenate([rare, pairs, mixed(common)]), np.concatenate([kinds, np.full(len(pairs), OTHER), np.full(len(common), FEW)])


def described(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """For each row its size, a hash of its whole set and its index entries, with a stable ``row`` number."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                own = shingles(text)
                keys, kinds = index_keys(own, shared.value)
                whole = mixed(np.bitwise_xor.reduce(mixed(own + BASE), keepdims=True) + own.sum(keepdims=True) * BASE)
                rows.append((len(own), len(own) - int((kinds == COUNTED).sum()), int(whole.view(np.int64)[0]), keys.view(np.int64), kinds.astype(np.int8).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "uncounted", "whole", "keys", "kinds"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            out.insert(1, "text_hash", batch["text_hash"])
            yield out

    schema = "doc_id long, text_hash long, n_shingles long, uncounted long, whole long, keys array<long>, kinds binary"
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(of, schema)
    return staged(rows.withColumn("row", F.monotonically_increasing_id()), "shingle-keys")


def components(links: DataFrame) -> DataFrame:
    """``row`` and the smallest ``group`` that links ``a, b`` lead to, for every row that has a link.

    Each round takes the smallest group next to a row and then that group's own; chains halve every time.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = staged(both.groupBy(F.col("a").alias("row")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = both.join(groups.withColumnRenamed("row", "b"), "b").groupBy(F.col("a").alias("row")).agg(F.min("group").alias("near"))
        stepped = groups.join(near, "row").select("row", F.col("group").alias("was"), F.least("group", "near").alias("next"))
        onward = groups.select(F.col("row").alias("next"), F.col("group").alias("after"))
        moved = staged(stepped.join(onward, "next").select("row", "was", F.least("next", "after").alias("group")), "groups")
        if moved.where("group != was").isEmpty():
            return moved.select("row", "group")
        groups = moved.select("row", "group")


def whole_sets(wanted: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``row`` and its whole set, ``own``, for each wanted ``row``, made anew from the texts of these only."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "own": [shingles(t).view(np.int64) for t in batch["text"]]})

    keys = staged(rows.select("row", "doc_id", "text_hash").join(wanted.select("row").distinct(), "row"), "wanted-rows")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text")
    found = lookup_join(texts, keys, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "inner")
    return staged(found.select("row", "text").mapInPandas(sets, "row long, own array<long>"), "whole-sets")


def verified(pairs: DataFrame, own: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets are similar enough."""
    # A row that comes twice has its set twice; the pairs are made distinct after all.
    joined = pairs.join(own.select(F.col("row").alias("a"), F.col("own").alias("x")), "a").join(own.select(F.col("row").alias("b"), F.col("own").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return joined.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def similar(left: list[np.ndarray], right: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """A table of which sets on the left are similar enough to which on the right."""
    sets, n = left + right, len(left)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    keys, column = np.unique(np.concatenate(sets), return_inverse=True)
    on_both = (np.bincount(column[owner < n], minlength=len(keys)) > 0) & (np.bincount(column[owner >= n], minlength=len(keys)) > 0)
    owner, column = owner[on_both[column]], (np.cumsum(on_both) - 1)[column[on_both[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, len(right)))
    for start in range(0, int(on_both.sum()), columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        grid = np.zeros((len(sets), columns), np.float32)
        grid[owner[part], column[part] - start] = 1
        common += grid[:n] @ grid[n:].T
    return 100 * common >= PERCENT * (sizes[:n, None] + sizes[None, n:] - common)


def block_links(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs ``a, b`` that connect the rows of a block as all links between its sides do, at most one for each row."""
    sides = block[block["first"]], block[~block["first"]]
    if not len(sides[0]) or not len(sides[1]):
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    linked = similar(*(list(side["own"]) for side in sides))
    none = linked.shape[1]
    right = np.arange(none)
    while True:
        left = np.where(linked, right, none).min(axis=1)
        onward = np.minimum(right, np.where(linked, left[:, None], none).min(axis=0))
        if (onward == right).all():
            break
        right = onward
    a, b = (side["row"].to_numpy() for side in sides)
    pairs = pd.DataFrame({"a": np.concatenate([a[left < none], b]), "b": b[np.concatenate([left[left < none], right])]})
    return pairs[pairs["a"] != pairs["b"]]


def blocks(entries: DataFrame) -> DataFrame:
    """Deals rows to blocks with two sides, so that any two under a common ``key`` meet, unless both are of the kind ``FEW``.

    The same row leads most entries of a group of near-copies, so each of them is in few of these wholes.
    """
    leads = entries.groupBy("key").agg(F.min_by("row", F.xxhash64("row")).alias("lead"))
    members = entries.join(leads, "key").groupBy("lead", "row").agg(F.max(F.col("kind") != FEW).alias("full"), F.first("n_shingles").alias("n"))
    members = staged(members, "block-members")
    parts = lambda rows: F.greatest(F.ceil(F.count(rows) / BLOCK_ROWS), F.ceil(F.sum(F.when(rows.isNotNull(), F.col("n"))) / BLOCK_SHINGLES))
    counts = members.groupBy("lead").agg(parts(F.when(F.col("full"), 1)).alias("firsts"), parts(F.lit(1)).alias("seconds"))
    dealt = members.join(counts.where("firsts > 0"), "lead")
    place = lambda n: F.pmod(F.xxhash64("row"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    first = dealt.where("full").select("lead", "row", F.lit(True).alias("first"), place("firsts").alias("i"), every("seconds").alias("j"))
    return first.union(dealt.select("lead", "row", F.lit(False), every("firsts").alias("i"), place("seconds").alias("j")))


def possible(met: DataFrame, sizes: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of the rows that met at index entries of some ``kind``, without those that have too little in common."""
    counts = met.groupBy("a", "b").agg(F.count("*").alias("met"), F.sum((F.col("kind") == COUNTED).cast("long")).alias("counted"))
    of = lambda x: sizes.select(F.col("row").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("uncounted").alias(f"rest_{x}"))
    most = F.col("counted") + F.least("rest_a", "rest_b")
    return counts.join(of("a"), "a").join(of("b"), "b").where(100 * most >= PERCENT * (F.col("n_a") + F.col("n_b") - most)).select("a", "b", "met")


def similar_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The described rows of ``doc_id, text``, and for those with links their ``group``."""
    rows = described(docs, frequent_shingles(docs))
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("row"))
    checked = lambda pairs: verified(pairs, whole_sets(ends(pairs), rows, docs))
    classes = rows.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(rows.join(classes.drop("n"), ["whole", "n_shingles"]).select("row", F.col("first")), "copies")
    single = lookup_join(rows.select("row", "n_shingles", "keys", "kinds"), copies.where("row != first").select("row"), ["row"], "left_anti")

    entries = single.select("row", F.posexplode("keys").alias("at", "key"), "kinds").select(
        "row", "key", F.expr("cast(conv(hex(substring(kinds, at + 1, 1)), 16, 10) as int)").alias("kind")
    )
    often = F.col("kind").isin(FEW, MANY)
    part = F.when(often, F.pmod(F.xxhash64("row"), F.lit(PARTS))).otherwise(F.lit(0)).cast("int")
    counted = entries.withColumn("part", part).withColumn("n", F.count("*").over(Window.partitionBy("key", "part")))
    shared = staged(counted.where(often | (F.col("n") > 1)).drop("n", "part"), "shared-entries")
    # The same rows come first under most entries of a group. Rows of the kind FEW don't meet each other.
    chosen = F.array_distinct(F.array(*[F.min_by("row", F.xxhash64("row", F.lit(k))) for k in range(STARTS)]))
    starts = shared.where(F.col("kind") != FEW).groupBy("key").agg(chosen.alias("starts"))
    near = shared.join(starts, "key").select(F.explode("starts").alias("a"), F.col("row").alias("b"), "kind").where("a != b")
    sizes = rows.select("row", "n_shingles", "uncounted")
    best = F.slice(F.sort_array(F.collect_list(F.struct("met", "a")), asc=False), 1, TRIED)
    weighed = possible(near, sizes).groupBy("b").agg(best.alias("best")).select(F.explode("best.a").alias("a"), "b")
    links = staged(checked(staged(weighed.select("a", "b"), "first-pairs")), "first-links")

    groups = components(links)
    grouped = shared.join(groups, "row", "left").select("key", "kind", "row", F.coalesce("group", "row").alias("group"))
    open_keys = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min(F.col("kind") == FEW).alias("few"), F.count("*").alias("n_rows"))
    open_keys = open_keys.where("low != high and not few").select("key", "n_rows")
    left = staged(grouped.join(open_keys, "key").join(rows.select("row", "n_shingles"), "row"), "open-entries")
    dealt = staged(blocks(left.where(F.col("n_rows") > PAIRED)), "blocks")
    met = dealt.join(whole_sets(dealt, rows, docs), "row").groupBy("lead", "i", "j").applyInPandas(block_links, "a long, b long")

    # Two rows without a common entry of many rows share all that is counted under the others.
    left = left.where(F.col("n_rows") <= PAIRED)
    other = left.select("key", F.col("kind").alias("other_kind"), F.col("row").alias("b"), F.col("group").alias("other"), F.col("n_shingles").alias("n"))
    alike = (100 * F.least("n", "n_shingles") >= PERCENT * F.greatest("n", "n_shingles")) & ~((F.col("kind") == FEW) & (F.col("other_kind") == FEW))
    pairs = left.withColumnRenamed("row", "a").join(other, "key").where("a < b and group != other").where(alike).select("a", "b", "kind")
    more = checked(staged(possible(pairs, sizes).select("a", "b"), "open-pairs")).union(met)
    same_set = copies.where("row != first").select(F.col("first").alias("a"), F.col("row").alias("b"))
    return rows, components(links.union(more).union(same_set))


def with_components(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id, text_hash, row, n_shingles`` and ``component_id``, the smallest id of its group."""
    rows, groups = similar_groups(docs)
    members = rows.select("doc_id", "text_hash", "row", "n_shingles").join(groups, "row", "left").withColumn("group", F.coalesce("group", "row"))
    members = staged(members, "group-members")
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1")
    return members.join(smallest.drop("n"), "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id. Documents without words all stay."""
    members = with_components(docs.select("doc_id", "text"))
    best = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"), F.count("*").alias("n")).where("n > 1")
    dropped = members.join(best.select("group"), "group").join(best.select("row"), "row", "left_anti").select("doc_id", "text_hash")
    kept = members.join(best.select("row"), "row").select("doc_id", "text_hash", F.lit(True).alias("also_kept"))
    # A dropped row may be the same as the kept one but for its place; then one of them is taken.
    marks = staged(dropped.distinct().join(kept, (dropped.doc_id.eqNullSafe(kept.doc_id)) & (dropped.text_hash == kept.text_hash), "left").select(dropped.doc_id.alias("id"), dropped.text_hash.alias("hash"), "also_kept"), "dropped-documents")
    keyed = docs.select(F.struct("*").alias("doc")).withColumn("text_hash", F.xxhash64("doc.text"))
    judged = lookup_join(keyed, marks, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    repeated = judged.where("also_kept").dropDuplicates(["id", "hash"])
    return judged.where("hash is null").select("doc.*").union(repeated.select("doc.*"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every row of ``documents``."""
    return with_components(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")
