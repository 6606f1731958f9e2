"""Helpers shared by the corpus operators: staged tables, checked broadcasts and word hashing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path

#: A lookup table of at most this many rows is sent to every executor; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the corpus tables below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to the session's shared scratch folder and read back.

    Everything derived from the result starts from the written files, so lost executors cost
    no recomputation of what came before, and generated row ids stay as they were written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup_join(rows: DataFrame, table: DataFrame, on: list[str] | Column, how: str = "left") -> DataFrame:
    """Joins ``rows`` to a narrow ``table``, which is broadcast only if its counted rows are few.

    ``table`` should already be staged, as it is counted first.
    """
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    return rows.join(table, on, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, where ``value`` is evaluated once for each row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, as far as a text has needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(2 * len(cls.up), n, 1 << 16)
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            cls.up = np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, BASE)))
            cls.down = np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, inverse)))
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space, with A-Z in lower case; none for a null text.

    All words of a text are hashed at once: a running sum of its bytes, each times a power of
    ``BASE``, gives the polynomial hash of any stretch as a difference.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    word = np.concatenate([[False], ~SPACES[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LOWER[raw] + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])
