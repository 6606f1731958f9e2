"""Ranking and standings.

``rank_within`` computes SQL ``RANK()`` (shared ranks, gaps after ties,
NULLs last) without putting a whole partition into one sorted window: it
counts rows per distinct score tuple, ranks the (much smaller) set of distinct
tuples, and joins the rank back. A season with millions of entrants then
costs a partial aggregate, a small window and one join instead of one task
sorting the whole season.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_desc: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: RANK() within ``partition_by`` by ``order_desc`` columns, descending, NULLs last."""
    keys = [*partition_by, *order_desc]
    tuples = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).desc_nulls_last() for c in order_desc])
    ahead = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ranks = tuples.select(*keys, (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias(rank_col))
    left = df.alias("_l")
    right = ranks.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in keys])
    return left.join(right, cond, "left").select(
        *[F.col(f"_l.{c}").alias(c) for c in df.columns], F.col(f"_r.{rank_col}")
    )


def standings(
    df: DataFrame,
    season_col: str,
    entrant_cols: Sequence[str],
    points_col: str = "points",
    position_col: str = "position",
    total_name: str = "total_points",
    wins_name: str = "wins",
    rank_name: str = "rank",
) -> DataFrame:
    """Points, wins and rank per (season, entrant).

    The total is the DOUBLE sum of points (NULL when all are NULL); wins count
    rows with position 1 (0 if none); rank orders by total then wins, both
    descending, shared ranks skipping, NULL totals last. NULL group values form
    their own group.
    """
    totals = df.groupBy(season_col, *entrant_cols).agg(
        F.sum(F.col(points_col).cast("double")).alias(total_name),
        F.count(F.when(F.col(position_col) == 1, True)).alias(wins_name),
    )
    return rank_within(totals, [season_col], [total_name, wins_name], rank_name)
