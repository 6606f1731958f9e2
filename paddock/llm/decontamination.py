"""Passages of a benchmark found in documents, also when they are reworded or cut.

Benchmark items and stretches of documents are weighted by how rare their words are in the
corpus and compared in the latent space of the items, which a randomised singular value
decomposition spans. Stretches near an item become candidates. A candidate counts as a leak if
a long subsequence of the item's words stands in it in order, or if a shorter one does and the
item's answer, its last sentence, is there too. Short items count only word for word, and the
shortest not at all, as their words stand together by chance.

The benchmark is taken in blocks of items, each compared with all documents, so its size is not
limited. For each block, the documents are read once, into the numbers of the words that the
items have too. Null and empty texts and items match nothing. Repeated rows of documents are reported
each; items with equal ids are separate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import lookup_join, read_table, staged, word_hashes

#: Items that are compared with all documents at once.
BLOCK = 2_000
RANK = 256
#: The weight of a word that stands in every text, so that items of frequent words only can still be near a stretch.
LEAST_WEIGHT = 0.1
#: Least cosine in the latent space between an item and a stretch of a document that is compared word by word. A stretch
#: that is longer than the item counts as long as it, so that what stands around a short item doesn't hide it.
NEAR = 0.6
#: An item leaks with this share of its words in order, or with the smaller one and this share of its answer.
IN_ORDER, PARTLY_IN_ORDER, ANSWER = 0.7, 0.55, 0.8
#: Shorter answers could stand anywhere.
ANSWER_WORDS = 4
#: An item of fewer words matches nothing.
LEAST_WORDS = 5
#: An item of fewer words has to stand in a document word for word.
REWORDED_FROM = 10
SENTENCE = re.compile(r"(?<=[.!?])\s+")


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word the places where it stands, as the bits of a number."""
    places: dict[int, int] = {}
    for i, x in enumerate(words.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    return places


def shared_in_order(length: int, places: dict[int, int], text: np.ndarray) -> float:
    """The share of ``length`` words with these places in their longest common subsequence with ``text``.

    A row of the usual table is held as the bits of one number; words that only the text has don't change it.
    """
    full = row = (1 << length) - 1
    for met in [places[x] for x in text.tolist() if x in places]:
        met &= row
        row = ((row + met) | (row - met)) & full
    return 1 - row.bit_count() / length


def word_numbers(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """``doc_id, text_hash`` of each row and its ``numbers``: per word of the text, its place among the sorted ``words``, or -1.

    The numbers are the bytes of 32-bit integers.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            numbers = []
            for text in batch["text"]:
                own = word_hashes(text)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                numbers.append(np.where(known[at] == own, at, -1).astype(np.int32).tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "numbers": numbers})

    return texts.mapInPandas(numbered, "doc_id long, text_hash long, numbers binary")


def document_counts(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """In how many different texts each of ``size`` words occurs, and how many texts there are, from rows of ``text_hash, numbers``.

    Each row counts as its share of the rows with the same text, so that the shares of equal texts add up to one.
    """
    copies = staged(texts.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    shares = lookup_join(texts.select("text_hash", "numbers"), copies, ["text_hash"]).select("numbers", (1 / F.coalesce("copies", F.lit(1))).alias("share"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last place, which is also that of other words, counts the texts.
        total = np.zeros(size + 1)
        for batch in batches:
            for numbers, share in zip(batch["numbers"], batch["share"]):
                total[np.union1d(np.frombuffer(numbers, np.int32), -1)] += share
        yield pd.DataFrame({"word": np.flatnonzero(total), "n": total[total > 0]})

    sums = shares.mapInPandas(counted, "word long, n double").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size + 1, np.int64)
    counts[sums["word"].to_numpy(np.int64)] = sums["n"].round()
    return counts[:-1], int(counts[-1])


def latent_words(items: DataFrame, words: np.ndarray, weights: np.ndarray, rank: int = RANK, rounds: int = 2, seed: int = 5) -> np.ndarray:
    """A vector for each word: the leading right singular vectors of the items' weighted word counts.

    Random directions are multiplied by the matrix and its transpose, item by item in parallel
    tasks; the products are sums over items, of one small vector a word.
    """
    rank = min(rank, len(words))
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(words), rank)))[0]
    for _ in range(rounds):
        shared = items.sparkSession.sparkContext.broadcast((words, weights, basis))

        def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, weight, directions = shared.value
            total = np.zeros_like(directions)
            for batch in batches:
                for text in batch["text"]:
                    at, n = np.unique(np.searchsorted(known, word_hashes(text)), return_counts=True)
                    row = n * weight[at]
                    total[at] += np.outer(row, row @ directions[at])
            used = np.flatnonzero(total.any(axis=1))
            if len(used):
                yield pd.DataFrame({"word": used, "row": list(total[used])})

        parts = items.select("text").mapInPandas(multiplied, "word long, row array<double>").toPandas()
        product = np.zeros((len(words), rank))
        # Tasks without items give no rows.
        for word, row in zip(parts["word"], parts["row"]):
            product[word] += row
        basis = np.linalg.qr(product)[0]
    return basis


class Items:
    """A block of benchmark items with their word hashes, answers and places in the latent space."""

    def __init__(self, ids: list, texts: list[str], words: np.ndarray, weights: np.ndarray, basis: np.ndarray):
        self.ids, self.weights = ids, weights
        self.latent = (basis * weights[:, None]).astype(np.float32)
        self.texts = [np.searchsorted(words, word_hashes(t)) for t in texts]
        answers = [np.searchsorted(words, word_hashes(SENTENCE.split(t.strip())[-1])) for t in texts]
        self.in_order = [(len(t), word_places(t)) for t in self.texts]
        self.answers = [(len(t), word_places(t)) for t in answers]
        vectors = np.array([self.latent[t].sum(axis=0) for t in self.texts])
        self.norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        self.vectors = vectors / self.norms[:, None]
        lengths = np.array([len(t) for t in self.texts])
        self.step = max(int(np.median(lengths)) // 4, 1)
        mass = np.array([(weights[t] ** 2).sum() for t in self.texts])
        # Items of up to about the median length are compared with stretches of four steps, longer ones with stretches of
        # twice, four times, ... as many. A stretch with less than the least weight in known words is too poor to be near any of them.
        doublings = np.maximum(np.rint(np.log2(lengths / (4 * self.step))), 0).astype(int)
        self.sizes = [(4 << int(k), np.flatnonzero(doublings == k), PARTLY_IN_ORDER * mass[doublings == k].min() / 2) for k in np.unique(doublings)]

    def leaks(self, own: np.ndarray) -> list[tuple[int, float, float]]:
        """Item number, share of the item in order and share of its answer, for each item that a text with these word numbers holds."""
        telling = np.flatnonzero(own >= 0)
        if not len(telling):
            return []
        steps = -(-len(own) // self.step)
        mass = np.append(0.0, np.cumsum(np.bincount(telling // self.step, self.weights[own[telling]] ** 2, steps)))
        stretches, covered = [], np.zeros(steps + 1, np.int64)
        for size, items, least in self.sizes:
            starts = np.arange(max(steps - size, 0) + 1)
            ends = np.minimum(starts + size, steps)
            rich = mass[ends] - mass[starts] >= least
            if rich.any():
                stretches.append((size, items, starts[rich], ends[rich]))
                covered[starts[rich]] += 1
                covered[:] -= np.bincount(ends[rich], minlength=steps + 1)
        if not stretches:
            return []
        # Vectors are summed up only over steps that some rich stretch covers.
        telling = telling[np.cumsum(covered)[telling // self.step] > 0]
        filled, first = np.unique(telling // self.step, return_index=True)
        sums = np.zeros((len(filled) + 1, self.latent.shape[1]))
        np.cumsum(np.add.reduceat(self.latent.take(own[telling], axis=0), first, axis=0), axis=0, out=sums[1:], dtype=float)
        found = []
        for size, items, starts, ends in stretches:
            vectors = (sums[np.searchsorted(filled, ends)] - sums[np.searchsorted(filled, starts)]).astype(np.float32)
            cosines = vectors @ self.vectors[items].T / np.minimum(np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9, self.norms[items])
            for i in np.flatnonzero((cosines >= NEAR).any(axis=0)):
                near = np.flatnonzero(cosines[:, i] >= NEAR)
                for start in starts[near[np.argsort(-cosines[near, i], kind="stable")]]:
                    shares = self.compared(items[i], own, start * self.step, (start + size) * self.step)
                    if shares:
                        found.append((int(items[i]), *shares))
                        break
        return found

    def compared(self, item: int, own: np.ndarray, start: int, end: int) -> tuple[float, float] | None:
        """The shares of an item and of its answer that stand in order around a stretch of words, if they make a leak."""
        length = self.in_order[item][0]
        around = own[max(start - length, 0) : end + length]
        if length < REWORDED_FROM:
            same = len(around) >= length and (np.lib.stride_tricks.sliding_window_view(around, length) == self.texts[item]).all(axis=1).any()
            return (1.0, 1.0) if same else None
        share = shared_in_order(*self.in_order[item], around)
        if share < PARTLY_IN_ORDER:
            return None
        answer = shared_in_order(*self.answers[item], around) if self.answers[item][0] >= ANSWER_WORDS else 0.0
        return (share, answer) if share >= IN_ORDER or answer >= ANSWER else None


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, in_order, answer`` and the ``text_hash`` of the document, for each item that a document holds."""
    spark = docs.sparkSession
    schema = "doc_id long, text_hash long, item_id long, in_order double, answer double"
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    long_enough = F.col("text").rlike(f"(?:[^ \\t-\\r]++[ \\t-\\r]++){{{LEAST_WORDS - 1}}}[^ \\t-\\r]")
    items = staged(benchmark.select("item_id", "text").where(long_enough).withColumn("block", F.monotonically_increasing_id()), "benchmark")
    order = items.select("block").orderBy("block")
    found, last = spark.createDataFrame([], schema), -1
    while rows := order.where(F.col("block") > last).limit(BLOCK).collect():
        part = items.where(F.col("block").between(last + 1, rows[-1].block))
        last = rows[-1].block
        local = part.orderBy("block").toPandas()
        words = np.unique(np.concatenate([word_hashes(t) for t in local["text"]]))
        numbered = staged(word_numbers(texts, words), "word-numbers")
        counts, n = document_counts(numbered, len(words))
        weights = np.log((n + 1) / (counts + 1)) + LEAST_WEIGHT
        block = Items(local["item_id"].astype(object).tolist(), local["text"].tolist(), words, weights, latent_words(part, words, weights, min(RANK, len(local))))
        found = found.union(search(numbered, block, schema))
    return found


def search(texts: DataFrame, block: Items, schema: str) -> DataFrame:
    """The leaks of one block of items in all documents, which are given by their word numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, numbers in zip(batch["doc_id"].astype(object), batch["text_hash"], batch["numbers"]):
                rows += [(doc_id, text_hash, shared.value.ids[item], *shares) for item, *shares in shared.value.leaks(np.frombuffer(numbers, np.int32))]
            out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "item_id", "in_order", "answer"])
            yield out.astype({"doc_id": "Int64", "text_hash": "int64", "item_id": "Int64", "in_order": float, "answer": float})

    return texts.mapInPandas(searched, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaks = staged(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id"), F.col("text_hash").alias("leaking_hash")).distinct(), "leaks")
    keyed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("leaking_id")) & (F.xxhash64("doc.text") == F.col("leaking_hash"))
    return lookup_join(keyed, leaks, same, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a row of ``documents`` and a benchmark item that it holds."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("text_hash")
