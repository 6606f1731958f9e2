"""Conformed inputs shared by the analytics and reports, as they stand after a batch.

All are set-based states computed straight from the raw feeds (see
:mod:`paddock.plans.silver`), so analytics never depend on a warehouse having
been loaded first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.dedup import any_null
from paddock.plans.silver import fact_state, one_result_per_driver_race, snapshot_state, unique_races
from paddock.sources.feeds import FEEDS
from paddock.sources.raw import FeedTables


def laps(feeds: FeedTables, through: str | None = None) -> DataFrame:
    """Conformed lap times, rows with a NULL key part dropped; the laps of a car in a race lie together."""
    return fact_state(feeds, "lap_times", through, together=["race_id", "driver_id"]).where(~any_null(FEEDS["lap_times"].keys))


def stops(feeds: FeedTables, through: str | None = None) -> DataFrame:
    """Conformed pit stops, rows with a NULL key part dropped."""
    return fact_state(feeds, "pit_stops", through).where(~any_null(FEEDS["pit_stops"].keys))


def results(feeds: FeedTables, through: str | None = None) -> DataFrame:
    """One conformed result per driver and race (best finish)."""
    return one_result_per_driver_race(fact_state(feeds, "results", through))


def qualifying(feeds: FeedTables, through: str | None = None) -> DataFrame:
    return fact_state(feeds, "qualifying", through)


def races(feeds: FeedTables, through: str | None = None) -> DataFrame:
    """Current calendar, race ids with two differing rows left out."""
    return unique_races(snapshot_state(feeds, "races", through))


def circuits(feeds: FeedTables, through: str | None = None) -> DataFrame:
    """Current circuits, ids with two differing rows left out."""
    from paddock.operators.dedup import unambiguous

    rows = snapshot_state(feeds, "circuits", through).drop("ingestion_timestamp")
    return unambiguous(rows.where(F.col("circuit_id").isNotNull()), ["circuit_id"])
