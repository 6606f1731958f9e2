"""Deduplication operators.

All of them shuffle once on the key and keep the work distributed: no group
is ever collected, and a hot key only costs one larger sort run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def any_null(names: Sequence[str]) -> Column:
    """True when any of the named columns is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def tie_break(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """A total order over the remaining columns, used to make picks deterministic."""
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in set(exclude)]


def unmatchable(df: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> Column:
    """NULL for rows with a whole key; for others their values, so that as a further key it keeps differing rows apart."""
    return F.when(any_null(keys), F.struct(*[c for c in df.columns if c not in set(ignore)]))


def one_per_key_per_batch(
    df: DataFrame, keys: Sequence[str], batch_col: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Collapse one batch's rows the way a keyed upsert consumes them.

    Rows equal in every column but ``ignore`` (load-time stamps) count once.
    For a non-NULL key with several differing rows, one deterministic row
    survives. Rows with a NULL key part never match anything, so all their
    distinct rows stay.
    """
    return latest_per_key(df, [*keys, batch_col], batch_col, ignore, match_on=keys)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    batch_col: str,
    ignore: Sequence[str] = (),
    match_on: Sequence[str] | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """State of a keyed table after replaying all batches in ``df`` in ascending order.

    For each non-NULL key: the row of the latest batch that delivered it (one
    deterministic row when that batch holds differing rows). Rows with a NULL
    key part (of ``match_on``, by default all of ``keys``) are never matched,
    so every batch's distinct such rows stay. This is the set-based equivalent
    of applying :func:`paddock.operators.upsert.upsert_all` batch by batch.

    The source is read once and shuffled once. ``together`` names some of the
    keys to shuffle by, so that later steps on them need no shuffle of their own.
    """
    order = [F.col(batch_col).desc(), *tie_break(df, exclude=[*keys, batch_col, *ignore])]
    rows = df.withColumn("_apart", unmatchable(df, match_on or keys, ignore))
    if together:
        rows = rows.repartition(*_cols(together))
    return first_per_key(rows, [*keys, "_apart"], order).drop("_apart")


def unambiguous(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop keys that have two differing rows (identical repeats count once)."""
    distinct = df.dropDuplicates()
    w = Window.partitionBy(*_cols(keys))
    return distinct.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")
