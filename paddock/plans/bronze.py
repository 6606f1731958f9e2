"""Raw layer: typed, audit-stamped copies of what each landing batch delivered.

Snapshot feeds (circuits, constructors, drivers, races) are replaced by every
batch that delivers them. Fact feeds (results, lap_times, pit_stops,
qualifying) keep every delivered row; their tables are partitioned by
``ingestion_date`` so that reloading a batch replaces exactly its rows and
batch-scoped readers prune to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.feeds import APPEND, BATCH_COL, FEEDS, LOAD_BATCH, LOAD_TS, SNAPSHOT
from paddock.sources.raw import FeedTables


def load_time(now: str | None = None) -> Column:
    """The load-time stamp: a given literal (for reproducible runs) or the current time."""
    return F.lit(now).cast("timestamp") if now else F.current_timestamp()


def stamp(rows: DataFrame, batch: str | Column | None = None, now: str | None = None) -> DataFrame:
    """Append ``ingestion_timestamp`` and ``ingestion_date`` (the batch id, as text)."""
    b = F.col(BATCH_COL) if batch is None else (F.lit(batch) if isinstance(batch, str) else batch)
    return rows.withColumns({LOAD_TS: load_time(now), LOAD_BATCH: b.cast("string")})


def to_bronze(name: str, rows: DataFrame, now: str | None = None) -> DataFrame:
    """Typed feed rows (with ``batch_date``) -> raw-layer rows: drops applied, stamped."""
    spec = FEEDS[name]
    stamped = stamp(rows, now=now)
    return stamped.select(*spec.bronze_columns)


def latest_snapshot_date(feeds: FeedTables, name: str, through: str | None) -> str | None:
    """The latest batch date <= ``through`` that delivered rows of a snapshot feed."""
    return feeds.through(name, through).agg(F.max(BATCH_COL)).first()[0]


def bronze_state(feeds: FeedTables, name: str, through: str | None = None, now: str | None = None) -> DataFrame:
    """The raw table of ``name`` as it stands after loading every batch up to ``through``.

    Snapshot feeds hold the rows of their latest delivering batch; fact feeds
    hold every row delivered so far. Set-based: one scan, no per-batch loop.
    """
    spec = FEEDS[name]
    if spec.mode == SNAPSHOT:
        latest = latest_snapshot_date(feeds, name, through)
        rows = feeds.feed(name).where(F.col(BATCH_COL) == F.lit(latest)) if latest else feeds.feed(name).limit(0)
    else:
        rows = feeds.through(name, through)
    return to_bronze(name, rows, now)


def bronze_batch(feeds: FeedTables, name: str, batch: str, now: str | None = None) -> DataFrame:
    """The raw-layer rows one landing batch contributes to ``name``."""
    return to_bronze(name, feeds.batch(name, batch), now)


def is_append(name: str) -> bool:
    return FEEDS[name].mode == APPEND
