"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only counts are planned: how many pieces there are of each length. Best fit over that
histogram says which lengths share a sequence and how often, and the pieces then take the
planned places by their rank among the pieces of their length. The plan is as small for a
billion documents as for a thousand.

Null and empty texts are documents of one end token. Repeated rows are packed once each.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import read_table, staged

SEQUENCE = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Marks that stand for themselves in a text, with their ids.
MARKS = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000


class NotApart(Exception):
    """A blank stands beside other white space: there, a text can't be cut into parts that are encoded on their own."""


class Encoder(dict):
    """Token ids, as little-endian 32-bit bytes, of text parts; parts seen before are looked up."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=MARKS)

    def __missing__(self, part: str) -> bytes:
        if part[-1:].isspace() or part[:2].isspace() or part[1:2].isspace():
            raise NotApart
        ids = np.array(self.encoding.encode(part, allowed_special="all"), "<u4").tobytes()
        if len(part) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text. A word with the blank before it is encoded on its own, as no token spans two."""
        first, *rest = text.split(" ")
        try:
            return self[first] + b"".join([self[f" {part}"] for part in rest])
        except NotApart:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()


def cut(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Pieces of at most a sequence's tokens: ``doc_id, piece, start, length, ids_crc32``.

    Of a longer document the first piece takes what full pieces leave over.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(ranks.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = (encoder.ids(text) if text else b"") + end
                n = len(ids) // 4
                starts = [0, *range(n % SEQUENCE or SEQUENCE, n, SEQUENCE)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Places for the pieces of each length: ``(length, first rank, count, first sequence, offset)``.

    From the longest length down, pieces go where the least room stays. Sequences that are
    filled alike are handled together as one run, so the work depends on the lengths only.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, count)
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            room = next((r for r in range(length, size) if open_runs[r]), size)
            if room == size:
                fits = size // length
                count = -(-left // fits) if left < fits else left // fits
                run = (sequences, count)
                sequences += count
            else:
                run = open_runs[room].pop()
            first, count = run
            taken = min(left, count)
            places.append((length, rank, taken, first, size - room))
            if taken < count:
                open_runs[room].append((first + taken, count - taken))
            if room > length:
                open_runs[room - length].append((first, taken))
            left, rank = left - taken, rank + taken
    return places


def pack(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    numbered = cut(docs, vocabulary).withColumn("row", F.monotonically_increasing_id())
    pieces = staged(numbered, "document-pieces")
    # Ranks within a length, without sorting any length as a whole: counts by block of rows, then ranks within blocks.
    block = F.shiftright("row", 12)
    counts = pieces.groupBy("length", block.alias("block")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    ranked = pieces.withColumn("block", block).withColumn("within", within).join(starts, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within"))

    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(plan(histogram), "length long, first long, count long, sequence long, offset long")
    by_length = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "count", "sequence", "offset"))).alias("places"))
    place = F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["first"] + p["count"]))[0]
    return (
        ranked.join(F.broadcast(by_length), "length")  # a row for each length up to a sequence's
        .withColumn("place", place)
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("place.sequence") + F.col("rank") - F.col("place.first")).alias("sequence_id"), "place.offset")
    )


def read_vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every row of ``documents``."""
    return pack(read_table(spark, root, "documents"), read_vocabulary())
