"""Conformed layer: snake-case names, derived columns, deduplicated snapshots and keyed facts.

Snapshot dimensions are the distinct rows of the current raw snapshot. Facts
are keyed tables where the latest delivery of each key wins; they are kept
current by a partition-scoped upsert per batch, and can be rebuilt in one
set-based pass from the raw layer (:func:`fact_state`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import combine_date_time, full_name
from paddock.operators.dedup import latest_per_key, one_per_key_per_batch, unambiguous
from paddock.plans.bronze import bronze_state
from paddock.sources.feeds import FEEDS, LOAD_BATCH, LOAD_TS, SNAPSHOT
from paddock.sources.raw import FeedTables

AUDIT = [LOAD_TS, LOAD_BATCH]

#: Column order of each conformed table.
SILVER_COLUMNS: dict[str, list[str]] = {
    "circuits": ["circuit_id", "circuit_ref", "name", "race_country", "location", "latitude", "longitude", "alt", *AUDIT],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality", *AUDIT],
    "drivers": ["code", "dob", "driver_id", "driver_ref", "name", "nationality", "number", *AUDIT],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "date", "time", "race_timestamp", *AUDIT],
    "results": [
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
        "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
        "fastest_lap_speed", *AUDIT,
    ],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds", *AUDIT],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", *AUDIT],
    "qualifying": [
        "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2", "q3", *AUDIT,
    ],
}


def conform(name: str, bronze: DataFrame) -> DataFrame:
    """Raw-layer rows -> conformed rows (renames and derived columns; no dedup)."""
    spec = FEEDS[name]
    df = bronze.withColumnsRenamed(spec.silver_renames)
    if name == "drivers":
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
    if name == "races":
        df = df.withColumn("race_timestamp", combine_date_time("date", "time"))
    return df.select(*SILVER_COLUMNS[name])


def snapshot_state(feeds: FeedTables, name: str, through: str | None = None, now: str | None = None) -> DataFrame:
    """A conformed snapshot dimension after ``through``: one row per distinct delivered row."""
    assert FEEDS[name].mode == SNAPSHOT
    return conform(name, bronze_state(feeds, name, through, now)).dropDuplicates()


def fact_state(
    feeds: FeedTables, name: str, through: str | None = None, now: str | None = None, together: Sequence[str] = ()
) -> DataFrame:
    """A conformed keyed fact after replaying all batches up to ``through``, in one pass.

    ``together`` names key columns whose rows should end up in one partition, for later steps on them.
    """
    spec = FEEDS[name]
    rows = conform(name, bronze_state(feeds, name, through, now))
    return latest_per_key(rows, spec.keys, LOAD_BATCH, ignore=[LOAD_TS], together=together)


def fact_batch_source(name: str, conformed_batch: DataFrame) -> DataFrame:
    """What one batch upserts into a conformed fact: one row per non-NULL key."""
    return one_per_key_per_batch(conformed_batch, FEEDS[name].keys, LOAD_BATCH, ignore=[LOAD_TS])


def silver_state(feeds: FeedTables, name: str, through: str | None = None, now: str | None = None) -> DataFrame:
    if FEEDS[name].mode == SNAPSHOT:
        return snapshot_state(feeds, name, through, now)
    return fact_state(feeds, name, through, now)


def unique_races(races: DataFrame) -> DataFrame:
    """Conformed races with an id, minus ids that have two differing rows (ambiguous calendar entries)."""
    return unambiguous(races.drop(LOAD_TS).where(F.col("race_id").isNotNull()), ["race_id"])


def one_result_per_driver_race(results: DataFrame) -> DataFrame:
    """One conformed result per (driver_id, race_id): best finish, then lowest result id.

    Rows with NULL driver or race are dropped. The best finish is the lowest
    ``position_order`` (NULL last); ties go to the lowest ``result_id``.
    """
    from paddock.operators.dedup import first_per_key, tie_break

    rows = results.where(F.col("driver_id").isNotNull() & F.col("race_id").isNotNull())
    order = [F.col("position_order").asc_nulls_last(), F.col("result_id").asc_nulls_last()]
    order += tie_break(rows, exclude=["driver_id", "race_id", "position_order", "result_id"])
    return first_per_key(rows, ["driver_id", "race_id"], order)
