"""Byte-pair encoding of texts under a published vocabulary, and decoding of their ids.

A word is a row of symbols, and each pair of neighbours that the vocabulary can merge has a rank. A segment
tree over the pairs keeps the least rank, and among equal ranks the leftmost pair, at its root. Each merge takes
the root's pair and changes at most three leaves, so a word of n symbols costs n log n steps however long it is.

Normalising and splitting into words follow the vocabulary's own file. Ids are held as little-endian unsigned
32-bit integers in one binary value (``numpy.frombuffer(ids, "<u4")``). A null text has no ids, as an empty one.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.common import read_table

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 500_000
NONE = 1 << 62


class MergeTree:
    """The least pair of a row of symbols by ``(rank, place)``, kept at the root of a binary tree over all pairs."""

    def __init__(self, ranks: list[int | None]):
        self.size = 1 << max(len(ranks) - 1, 0).bit_length()
        self.nodes = [NONE] * (2 * self.size)
        for place, rank in enumerate(ranks):
            if rank is not None:
                self.nodes[self.size + place] = rank * self.size + place
        nodes = self.nodes
        for i in range(self.size - 1, 0, -1):
            left, right = nodes[2 * i], nodes[2 * i + 1]
            nodes[i] = left if left < right else right

    def first(self) -> int | None:
        """The place of the leftmost pair of the least rank; None when no pair can merge."""
        return None if self.nodes[1] == NONE else self.nodes[1] % self.size

    def put(self, place: int, rank: int | None) -> None:
        nodes, i = self.nodes, self.size + place
        nodes[i] = least = NONE if rank is None else rank * self.size + place
        while i > 1:
            beside = nodes[i ^ 1]
            if beside < least:
                least = beside
            i >>= 1
            if nodes[i] == least:
                break
            nodes[i] = least


def merged(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The symbols after all merges; ``merges`` maps a pair to its rank and to the symbol that it becomes."""
    none = (None, None)
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    tree = MergeTree([merges.get(pair, none)[0] for pair in zip(symbols, symbols[1:])])
    while (left := tree.first()) is not None:
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        symbols[right] = None
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            tree.put(right, None)
            tree.put(left, merges.get((symbols[left], symbols[following]), none)[0])
        else:
            tree.put(left, None)
            if right < end - 1:
                tree.put(right, None)
        if before[left] >= 0:
            tree.put(before[left], merges.get((symbols[before[left]], symbols[left]), none)[0])
    return [s for s in symbols if s is not None]


class Remembered(dict):
    """What ``find`` makes of a key; short keys are looked up once they were seen."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(key) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Ids of texts, as bytes, by the rules and merges of a vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        self.symbols, self.suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.merges = {(self.symbols[a], self.symbols[b]): (rank, self.symbols[a + b]) for rank, (a, b) in enumerate(pairs)}
        rules = Tokenizer.from_str(vocabulary)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.marks = marks(vocabulary)
        self.marked = re.compile("(" + "|".join(re.escape(m) for m in sorted(self.marks, key=len, reverse=True)) + ")")
        self.words, self.parts = Remembered(self.word), Remembered(self.part)

    def word(self, word: str) -> bytes:
        """Ids of one word, given in the vocabulary's own letters for bytes."""
        letters = [*word[:-1], word[-1] + self.suffix]
        ids = merged([self.symbols[letter] for letter in letters], self.merges)
        return struct.pack(f"<{len(ids)}I", *ids)

    def part(self, part: str) -> bytes:
        """Ids of a text part. Marks are taken as they stand, before anything is normalised."""
        ids = []
        for piece in self.marked.split(part) if "|" in part else (part,):
            if piece in self.marks:
                ids.append(struct.pack("<I", self.marks[piece]))
            elif piece:
                ids += [self.words[word] for word, _ in self.split(self.normalize(piece))]
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """No token spans white space, so the parts between blanks and line ends are encoded on their own."""
        return b"".join(map(self.parts.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


def marks(vocabulary: str) -> dict[str, int]:
    """The ids of the marks that stand for themselves in a text."""
    return {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder in a worker process, which keeps its known words from task to task."""
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def names(vocabulary: str) -> dict[int, bytes]:
    """The token of each id."""
    known = json.loads(vocabulary)["model"]["vocab"] | marks(vocabulary)
    return {i: name.encode() for name, i in known.items()}


def decode(ids: bytes, tokens: dict[int, bytes]) -> str:
    """The text that ids stand for: their tokens with a blank between each two."""
    return b" ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode()


def coded(text: Column, vocabulary: str) -> Column:
    """For each text a struct of its ``ids`` and of the text ``decoded`` from them, made in one pass."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, tokens = encoder(shared.value), names(shared.value)
        for batch in batches:
            ids = [words.encode(t) for t in batch]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series([decode(i, tokens) for i in ids], dtype=object)})

    return both(text)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every row of ``documents``, with digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, root, "documents").select("doc_id", coded(F.col("text"), vocabulary).alias("coded")).select("doc_id", "coded.*")
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
