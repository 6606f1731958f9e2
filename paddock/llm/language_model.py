"""Perplexity under a class-based n-gram language model.

Words are assigned to classes by exchange: each frequent word moves to the class in which the
likelihood of the class bigrams is highest, until no word moves. The probability of a word is
then that of its class after the previous word's class, times that of the word within its
class. The most frequent words are clustered so; every other word but the rarest then joins the
class that its neighbours make likeliest. The rarest words share a class of their own, in which
words never seen have the share that words seen once have in the corpus.

Words are counted over the whole corpus and stay a distributed table with their classes. Every
task holds the most frequent ones, and a bitmap that tells which of the others may have a class of
their own; only those are looked up by joins. The number of classes grows with the vocabulary.

Null and empty texts consist of one end token. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table, staged, word_hashes

#: Words whose counts every task holds, so that only rarer words are looked up by a join.
KNOWN_WORDS = 1_000_000
#: Most frequent words, which exchange clustering assigns to classes.
CLUSTERED_WORDS = 1_000
#: Least number of classes.
CLASSES = 40
#: Words with this count or more have a class by their neighbours.
PLACED_FROM = 5
SWEEPS = 12
#: First bits of a word's hash by which the bitmap of words with a class knows it; it takes 8 MB at any vocabulary.
BITMAP_BITS = 26
#: Bits in one row of the bitmap while it is put together.
ROW_BITS = 1 << 15
#: Stands for the end token among the hashes of words.
END = np.uint64(1)
ADDED = 0.1


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words, and the end token."""
    return np.append(word_hashes(text), END)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and count ``n`` over all rows of ``text``; counted within batches before the shuffle."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words, n = np.unique(np.concatenate([tokens(t) for t in batch["text"]]), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def arrays(rows: DataFrame) -> dict[str, np.ndarray]:
    """The columns of ``rows``, fetched as Arrow batches: a million row objects would take hundreds of megabytes."""
    table = rows.toArrow()
    return {c: table[c].to_numpy() for c in table.column_names}


class WordBitmap:
    """Words by the first bits of their hashes. It misses none of them, and may take other words for them."""

    def __init__(self, words: DataFrame):
        bit = F.shiftrightunsigned("word", 64 - BITMAP_BITS)
        rows = words.select((bit / ROW_BITS).cast("int").alias("row"), (bit % ROW_BITS).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
        table = np.zeros((max((1 << BITMAP_BITS) // ROW_BITS, 1), ROW_BITS // 8), np.uint8)
        for r in rows.collect():
            table[r.row] = np.frombuffer(r.bits, np.uint8)
        self.bits = table.ravel()

    def may_hold(self, words: np.ndarray) -> np.ndarray:
        bit = words >> np.uint64(64 - BITMAP_BITS)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


class Known:
    """Sorted hashes of the most frequent words, with their counts and places in the order of frequency."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts, self.places = words[order], counts[order], order

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's index here, and whether it is here at all."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def bigram_counts(texts: DataFrame, known: Known, size: int) -> np.ndarray:
    """How often each of the ``size`` most frequent words follows another; the last row and column stand for all other words.

    A text begins after an end token. The sums are at most ``(size + 1)`` squared numbers.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = np.concatenate([np.array([END]), *[tokens(t) for t in batch["text"]]])
                at, found = shared.value.find(words)
                ids = np.minimum(np.where(found, shared.value.places[at], size), size)
                pairs, n = np.unique(ids[:-1] * (size + 1) + ids[1:], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    sums = arrays(texts.select("text").mapInPandas(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    matrix = np.zeros((size + 1) ** 2)
    matrix[sums["pair"]] = sums["n"]
    return matrix.reshape(size + 1, size + 1)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word by the exchange algorithm; the last word, which stands for all rare ones, keeps the last class.

    Moving a word changes one row and one column of the class bigrams. Their likelihood is the
    sum of ``n log n`` over class pairs, less twice that over classes.
    """
    size = len(pairs) - 1
    of = np.append(np.arange(size) % classes, classes)
    member = np.eye(classes + 1)[of]
    table = member.T @ pairs @ member
    log = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1e-9)), 0.0)
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            c = of[w]
            after[c] -= own
            before[c] -= own
            table[c, :] -= after
            table[:, c] -= before
            table[c, c] -= own
            rows, columns = table.sum(1), table.sum(0)
            gain = (log(table + after) - log(table)).sum(1) + (log(table + before[:, None]) - log(table)).sum(0)
            diagonal = np.diag(table)
            gain += log(diagonal + after + before + own) - log(diagonal + after) - log(diagonal + before) + log(diagonal)
            gain -= log(rows + after.sum() + own) - log(rows) + log(columns + before.sum() + own) - log(columns)
            best = int(np.argmax(gain[:classes]))
            if gain[best] <= gain[c] + 1e-9:
                best = c
            table[best, :] += after
            table[:, best] += before
            table[best, best] += own
            if best != c:
                member[w, c], member[w, best], of[w] = 0, 1, best
                moved += 1
        if not moved:
            break
    return of


def class_number(vocabulary: int) -> int:
    """How many classes a vocabulary has: its cube root, so that their bigrams grow with the text but slower than it."""
    return max(CLASSES, round(vocabulary ** (1 / 3)))


def placed_words(texts: DataFrame, core: Known, often: WordBitmap, kinds: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, kind`` for each word outside the core with a count of ``PLACED_FROM`` or more: the class in which it is likeliest.

    What counts is how often the word follows and precedes each class of core words. ``table``
    holds the bigrams of these classes, the last of which stands for all words outside the core.
    ``often`` holds the words with this count, so that few others are shuffled.
    """
    size, classes = len(kinds) - 1, len(table)
    shared = texts.sparkSession.sparkContext.broadcast((core, often, kinds))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, frequent, of = shared.value
        for batch in batches:
            if len(batch):
                words = np.concatenate([np.array([END]), *[tokens(t) for t in batch["text"]]])
                at, found = known.find(words)
                near = np.full(len(words), of[size])
                near[found] = of[known.places[at[found]]]
                # End tokens stand first and last, so every other word has one before and after it.
                i = np.flatnonzero(~found[1:-1] & frequent.may_hold(words[1:-1])) + 1
                others, number = np.unique(words[i], return_inverse=True)
                slots, n = np.unique(np.concatenate([number * 2 * classes + near[i - 1], number * 2 * classes + classes + near[i + 1]]), return_counts=True)
                yield pd.DataFrame({"word": others[slots // (2 * classes)].view(np.int64), "slot": slots % (2 * classes), "n": n})

    steps, onward = np.log(table / table.sum(1, keepdims=True)), np.log(table.T / table.sum(1))
    gains = np.concatenate([steps - np.log(table.sum(0)), onward])[:, : classes - 1]

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [int(np.argmax(np.asarray(n) @ gains[np.asarray(slots)])) for slots, n in zip(batch["slots"], batch["ns"])]
            yield pd.DataFrame({"word": batch["word"], "kind": np.array(best, np.int32)})

    sums = texts.select("text").mapInPandas(counted, "word long, slot int, n long").groupBy("word", "slot").agg(F.sum("n").alias("n"))
    near = sums.groupBy("word").agg(F.sum("n").alias("both"), F.collect_list(F.struct("slot", "n")).alias("near")).where(F.col("both") >= 2 * PLACED_FROM)
    return near.select("word", F.col("near.slot").alias("slots"), F.col("near.n").alias("ns")).mapInPandas(chosen, "word long, kind int")


class Classes(Known):
    """The most frequent words with their classes, and what is known of the classes of all others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, kinds: np.ndarray, often: WordBitmap, rare_kind: int):
        super().__init__(words, counts)
        self.kinds, self.often, self.rare_kind = kinds[self.places], often, rare_kind
        # Only needed to sort the classes; every task would hold it.
        del self.places

    def of(self, words: np.ndarray) -> np.ndarray:
        """The class of each word, -1 for those that have to be looked up."""
        at, found = self.find(words)
        kinds = np.where(self.often.may_hold(words), -1, self.rare_kind)
        kinds[found] = self.kinds[at[found]]
        return kinds


def open_pairs(words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Which bigrams have a word whose class has to be looked up, and these: ``first, second`` and the known classes ``k, m``.

    A known word beside one that isn't is given by the other's hash, which spreads the lookups.
    """
    k, m = kinds[:-1], kinds[1:]
    is_open = (k < 0) | (m < 0)
    first, second, k, m = words[:-1].view(np.int64)[is_open], words[1:].view(np.int64)[is_open], k[is_open], m[is_open]
    return is_open, {"first": np.where(k >= 0, second, first), "second": np.where(m >= 0, first, second), "k": k, "m": m}


class ClassModel:
    """Word counts of a corpus, the classes of its words and their bigrams."""

    def __init__(self, texts: DataFrame):
        counts = staged(word_counts(texts), "word-counts")
        total = counts.agg(F.sum("n"), F.count("*"), F.coalesce(F.sum((F.col("n") == 1).cast("long")), F.lit(0))).first()
        self.tokens, self.vocabulary, self.once = total[0] or 0, total[1], total[2]
        top = counts.orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
        core = Known(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64))
        pairs = bigram_counts(texts, core, len(top))
        self.rare_kind = class_number(self.vocabulary)
        kinds = exchange(pairs, self.rare_kind)
        member = np.eye(self.rare_kind + 1)[kinds]
        often = WordBitmap(counts.where(F.col("n") >= PLACED_FROM))
        placed = placed_words(texts, core, often, kinds, member.T @ pairs @ member + 0.5)
        clustered = texts.sparkSession.createDataFrame(list(zip(top["word"].tolist(), kinds[:-1].tolist())), "word long, kind int")
        self.words = staged(counts.join(placed.union(clustered), "word", "left").select("word", "n", F.coalesce("kind", F.lit(self.rare_kind)).alias("kind")), "word-classes")
        most = arrays(self.words.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS))
        self.known = Classes(most["word"].view(np.uint64), most["n"], most["kind"], often, self.rare_kind)
        del most
        sizes = np.zeros(self.rare_kind + 1)
        for r in self.words.groupBy("kind").agg(F.sum("n").alias("n")).collect():
            sizes[r.kind] = r.n
        # Words never seen have the share of the rare class that words seen once have in the corpus.
        sizes[self.rare_kind] += max(self.once, 1)
        self.sizes = np.log10(np.maximum(sizes, 1))
        table = np.full((self.rare_kind + 1, self.rare_kind + 1), 0.5)
        for r in self.class_pairs(texts).groupBy("k", "m").agg(F.sum("n").alias("n")).collect():
            table[r.k, r.m] += r.n
        self.steps = np.log10(table / table.sum(1, keepdims=True))

    def looked_up(self, pairs: DataFrame) -> DataFrame:
        """Bigrams with the classes of all their words; those of words never seen are the rare one."""
        kind = lambda own, found: F.when(F.col(own) >= 0, F.col(own)).otherwise(F.coalesce(found, F.lit(self.rare_kind))).cast("int").alias(own)
        unknown = pairs.where("k < 0 or m < 0")
        for word, own in (("first", "k"), ("second", "m")):
            table = self.words.select(F.col("word").alias(word), F.col("kind").alias("found"))
            rest = [c for c in pairs.columns if c != own]
            unknown = unknown.join(table, word, "left").select(*rest, kind(own, F.col("found")))
        return pairs.where("k >= 0 and m >= 0").unionByName(unknown)

    def class_pairs(self, texts: DataFrame) -> DataFrame:
        """How often classes ``k, m`` follow each other in the texts, in parts."""
        shared, width = texts.sparkSession.sparkContext.broadcast(self.known), self.rare_kind + 1

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    words = np.concatenate([np.array([END]), *[tokens(t) for t in batch["text"]]])
                    kinds = shared.value.of(words)
                    is_open, pairs = open_pairs(words, kinds)
                    yield pd.DataFrame(pairs).assign(n=1)
                    n = np.bincount((kinds[:-1] * width + kinds[1:])[~is_open])
                    both = np.flatnonzero(n)
                    yield pd.DataFrame({"first": both, "second": both, "k": both // width, "m": both % width, "n": n[both]})

        return self.looked_up(staged(texts.select("text").mapInPandas(counted, "first long, second long, k int, m int, n long"), "class-pairs"))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``doc_id, text``."""
        shared = docs.sparkSession.sparkContext.broadcast((self.known, self.steps, self.sizes))
        floor = self.tokens + ADDED * (self.vocabulary + 1)

        def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, steps, sizes = shared.value
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                    words = tokens(text)
                    at, found = known.find(words)
                    counts = known.counts[at[found]] if found.any() else np.zeros(0)
                    kinds = known.of(np.append(END, words))
                    is_open, pairs = open_pairs(np.append(END, words), kinds)
                    score = steps[kinds[:-1][~is_open], kinds[1:][~is_open]].sum()
                    score += (np.log10(counts) - sizes[known.kinds[at[found]]]).sum() if found.any() else 0.0
                    others, times = np.unique(words[~found], return_counts=True)
                    base = np.log10((counts + ADDED) / floor).sum()
                    rows.append((doc_id, len(words), int(found.sum()), base, score, others.view(np.int64), times, *pairs.values()))
                out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "found", "base", "partial", "others", "times", "first", "second", "k", "m"])
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out

        schema = "doc_id long, n_tokens long, found long, base double, partial double, others array<long>, times array<long>, first array<long>, second array<long>, k array<int>, m array<int>"
        numbered = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(measured, schema).withColumn("row", F.monotonically_increasing_id())
        parts = staged(numbered, "text-scores")
        others = parts.select("row", F.explode(F.arrays_zip("others", "times")).alias("o")).select("row", F.col("o.others").alias("word"), F.col("o.times").alias("times"))
        n = F.coalesce("n", F.lit(0))
        size = F.get(F.lit(self.sizes.tolist()), F.coalesce("kind", F.lit(self.rare_kind)))
        found = others.join(self.words, "word", "left").select(
            "row", F.when(n > 0, F.col("times")).otherwise(0).alias("more"), (F.col("times") * F.log10((n + ADDED) / floor)).alias("more_base"),
            (F.col("times") * (F.log10(F.when(n > 0, n).otherwise(max(self.once, 1))) - size)).alias("more_score"),
        )
        pairs = parts.select("row", F.explode(F.arrays_zip("first", "second", "k", "m")).alias("p")).select("row", "p.*")
        steps = docs.sparkSession.createDataFrame([(k, m, float(x)) for (k, m), x in np.ndenumerate(self.steps)], "k int, m int, step double")
        moves = self.looked_up(pairs).join(F.broadcast(steps), ["k", "m"]).select("row", F.lit(0).alias("more"), F.lit(0.0).alias("more_base"), F.col("step").alias("more_score"))
        looked_up = found.union(moves).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "more_base", "more_score")])
        plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
        return parts.select("row", "doc_id", "n_tokens", "found", "base", "partial").join(looked_up, "row", "left").select(
            "doc_id", "n_tokens", plus("found", "more").alias("n_known"), plus("base", "more_base").alias("base_score"), plus("partial", "more_score").alias("score")
        )


def held_out(doc_id: Column) -> Column:
    """True for the tenth of ids that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every row of ``documents``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = ClassModel(docs.where(~held_out(F.col("doc_id"))))
    return model.score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
