"""Groups of spelling variants: words that differ by one letter, each pointing to a far more frequent form.

Two words one letter apart agree in the first half of the shorter one's letters, or in as many last letters as the
other half has. Words are therefore dealt out by these halves, and each share of the vocabulary gets an index of
bitsets: for every place and letter, the words that have that letter there. One pass over the letters of a word then advances all words of the index
together. It keeps the words that have agreed so far, and those with one letter replaced, added or left out, whose
places are shifted from then on.

Words are runs of letters, with A-Z in lower case. Null and empty texts have none. Repeated rows count as often as
they stand in the table. Among equally frequent forms the first in code-point order is taken.
"""

from __future__ import annotations

import string
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged

LETTERS = "a-zÀ-ÿ"
SHORTEST = 6  # code points of a word
RAREST = 5  # occurrences of a word
MORE = 5  # so many times as frequent is the form that a variant points to
#: Words of one index, more or less. Words that share a half and are more than this are searched index by index.
INDEXED = 4096
SHARE = ["least", "half", "letters"]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word of enough letters occurs in all texts, where that is often enough."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= RAREST)


class Index:
    """Bitsets over a list of words, held as integers: bit ``i`` stands for word ``i``."""

    def __init__(self, words: list[str]):
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.long: dict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            self.long[len(word)] |= 1 << i
            for place, letter in enumerate(word):
                self.at[place, letter] |= 1 << i
        self.all = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """The words that become ``word`` by replacing, removing or adding exactly one letter."""
        at = self.at.get
        same, replaced, longer, shorter = self.all, 0, 0, 0
        for place, letter in enumerate(word):
            here = at((place, letter), 0)
            shorter = shorter & at((place - 1, letter), 0) | same
            longer = (longer | same) & at((place + 1, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
        size = len(word)
        return replaced & self.long.get(size, 0) | (longer | same) & self.long.get(size + 1, 0) | shorter & self.long.get(size - 1, 0)


def bits(number: int) -> list[int]:
    """The places of the bits that are set."""
    found = []
    while number:
        low = number & -number
        found.append(low.bit_length() - 1)
        number ^= low
    return found


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each searched word how many near words the rows hold, and the most frequent one.

    Only words under the same half count. Pairs that agree in both halves are left to the first one.
    """
    words = rows[rows["indexed"]]
    index = Index(words["word"].tolist())
    words = list(words[["word", "n", *SHARE]].itertuples(index=False, name=None))
    found = []
    for word, _, *share in rows.loc[rows["searched"], ["word", "n", *SHARE]].itertuples(index=False, name=None):
        least, half, _ = share
        near = [
            (-n, other)
            for other, n, *own in map(words.__getitem__, bits(index.near(word)))
            if own == share and min(len(other), len(word)) == least and (half > 0 or other[:-half] != word[:-half])
        ]
        if near:
            found.append((word, len(near), *min(near)))
    return pd.DataFrame(found, columns=["word", "n_near", "rank", "form"])


def shares(words: DataFrame) -> DataFrame:
    """Each word under every half that it may share with a near one.

    ``least`` is the length of the shorter word of a pair, so a word stands under its own length and under one less.
    ``half`` is the number of first letters shared, or minus that number where the last letters are.
    """
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("least"))
    first = F.floor(F.col("least") / 2).cast("int")
    rest = F.col("least") - first
    halves = F.array(
        F.struct(first.alias("half"), F.substring("word", F.lit(1), first).alias("letters")),
        F.struct((-first).alias("half"), F.substring("word", -rest, rest).alias("letters")),
    )
    return rows.select("word", "n", "least", F.inline(halves))


def in_indexes(dealt: DataFrame) -> DataFrame:
    """Rows of :func:`shares` with the index ``cell`` where they are ``indexed``, ``searched`` or both.

    Small shares are put together in indexes of about equal size. The words of a large one are split in parts; each part
    is an index of its own for each part that is searched in it.
    """
    cells = dealt.count() // INDEXED + 1
    parts = F.ceil(F.count("*") / INDEXED).cast("int")
    sizes = dealt.groupBy(*SHARE).agg(F.count("*").alias("size"), parts.alias("parts")).where("size > 1")
    rows = dealt.join(sizes, SHARE).withColumns({"share": F.xxhash64(*SHARE), "part": F.pmod(F.xxhash64("word"), "parts")})
    small = rows.where("parts = 1").select(dealt.columns + [F.pmod("share", F.lit(cells)).alias("cell"), F.lit(0).cast("long").alias("index"), F.lit(0).cast("long").alias("search"), F.lit(True).alias("indexed"), F.lit(True).alias("searched")])
    other = rows.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    as_index = other.select(*dealt.columns, F.col("share").alias("cell"), F.col("part").alias("index"), F.col("other").alias("search"), F.lit(True).alias("indexed"), (F.col("part") == F.col("other")).alias("searched"))
    as_search = other.where("part != other").select(*dealt.columns, F.col("share").alias("cell"), F.col("other").alias("index"), F.col("part").alias("search"), F.lit(False).alias("indexed"), F.lit(True).alias("searched"))
    return small.unionByName(as_index).unionByName(as_search)


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms (word, form)``: where following the forms ends. Each round doubles the steps taken."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(reached.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def variants(words: DataFrame) -> DataFrame:
    """``words (word, n)`` with unique words, as ``word, n, n_near, form, form_n, root``.

    The form is the most frequent near word, if it is far more frequent than the word itself. The root is where
    following the forms ends, which is the word itself if it has none.
    """
    words = staged(words, "spelling-words")
    cells = in_indexes(staged(shares(words), "spelling-shares"))
    found = cells.groupBy("cell", "index", "search").applyInPandas(near_words, "word string, n_near long, rank long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))
    far = -F.col("best.rank") >= MORE * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far, F.col("best.form")).alias("form"), F.when(far, -F.col("best.rank")).alias("form_n")
    )
    judged = staged(judged, "spelling-forms")
    return judged.join(roots(judged.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
