"""Declared shape of the eight landing feeds.

A feed is described once, as data: its declared schema, the text format it
lands in, what the raw load drops, how the conformed layer renames it, and
the natural key of its conformed table. Every bronze and silver job is one
generic function driven by these specs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Column that names the dated landing folder a row arrived in.
BATCH_COL = "batch_date"
#: Audit columns stamped by every raw load.
LOAD_TS = "ingestion_timestamp"
LOAD_BATCH = "ingestion_date"

SNAPSHOT = "snapshot"  # each delivering batch replaces the table
APPEND = "append"  # each batch is added; a reloaded batch replaces its rows


@dataclass(frozen=True)
class FeedSpec:
    name: str
    schema: T.StructType  # declared landing schema, in file column order
    landing_format: str  # csv_header | csv_split | jsonl | json_array | json_array_split
    mode: str  # SNAPSHOT or APPEND
    bronze_drops: tuple[str, ...] = ()
    extra_renames: dict[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()  # conformed natural key (snake-case names)
    partition_by: tuple[str, ...] = ()  # conformed table layout
    raw_keys: tuple[str, ...] = ()  # natural key in feed names

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in self.schema)

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def bronze_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.bronze_drops] + [LOAD_TS, LOAD_BATCH]

    def silver_name(self, column: str) -> str:
        return self.extra_renames.get(column, snake(column))

    @property
    def silver_renames(self) -> dict[str, str]:
        out = {}
        for c in self.bronze_columns:
            new = self.silver_name(c)
            if new != c:
                out[c] = new
        return out


def declared(**fields: T.DataType | str) -> T.StructType:
    """A landing schema: fields in file column order, each with its type or the name of it."""
    schema = T.StructType()
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


def snake(name: str) -> str:
    """camelCase -> snake_case (``fastestLapSpeed`` -> ``fastest_lap_speed``)."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


FEEDS: dict[str, FeedSpec] = {
    "circuits": FeedSpec(
        "circuits",
        declared(
            circuitId="long", circuitRef="string", name="string", location="string", country="string", lat="double",
            lng="double", alt="integer", url="string",
        ),
        "csv_header",
        SNAPSHOT,
        bronze_drops=("url",),
        extra_renames={"country": "race_country", "lat": "latitude", "lng": "longitude"},
        raw_keys=("circuitId",),
    ),
    "constructors": FeedSpec(
        "constructors",
        declared(
            constructorId="long", constructorRef="string", name="string", nationality="string", url="string",
        ),
        "jsonl",
        SNAPSHOT,
        bronze_drops=("url",),
        raw_keys=("constructorId",),
    ),
    "drivers": FeedSpec(
        "drivers",
        declared(
            code="string", dob="date", driverId="long", driverRef="string",
            name=declared(forename="string", surname="string"), nationality="string", number="string", url="string",
        ),
        "jsonl",
        SNAPSHOT,
        bronze_drops=("url",),
        raw_keys=("driverId",),
    ),
    "races": FeedSpec(
        "races",
        declared(
            raceId="long", year="integer", round="integer", circuitId="long", name="string", date="date",
            time="string", url="string",
        ),
        "csv_header",
        SNAPSHOT,
        bronze_drops=("url",),
        extra_renames={"year": "race_year"},
        raw_keys=("raceId",),
    ),
    "results": FeedSpec(
        "results",
        declared(
            resultId="long", raceId="long", driverId="long", constructorId="long", number="integer", grid="integer",
            position="integer", positionText="string", positionOrder="integer", points="float", laps="integer",
            time="string", milliseconds="integer", fastestLap="integer", rank="integer", fastestLapTime="string",
            fastestLapSpeed="float", statusId="string",
        ),
        "jsonl",
        APPEND,
        bronze_drops=("statusId",),
        keys=("result_id", "race_id"),
        partition_by=("race_id",),
        raw_keys=("resultId", "raceId"),
    ),
    "lap_times": FeedSpec(
        "lap_times",
        declared(
            raceId="long", driverId="long", lap="integer", position="integer", time="string", milliseconds="integer",
        ),
        "csv_split",
        APPEND,
        keys=("race_id", "driver_id", "lap"),
        partition_by=("race_id",),
        raw_keys=("raceId", "driverId", "lap"),
    ),
    "pit_stops": FeedSpec(
        "pit_stops",
        declared(
            raceId="long", driverId="long", stop="integer", lap="integer", time="string", duration="string",
            milliseconds="integer",
        ),
        "json_array",
        APPEND,
        keys=("race_id", "driver_id", "stop"),
        partition_by=("race_id",),
        raw_keys=("raceId", "driverId", "stop"),
    ),
    "qualifying": FeedSpec(
        "qualifying",
        declared(
            qualifyId="long", raceId="long", driverId="long", constructorId="long", number="integer",
            position="integer", q1="string", q2="string", q3="string",
        ),
        "json_array_split",
        APPEND,
        keys=("qualify_id", "race_id"),
        partition_by=("race_id",),
        raw_keys=("qualifyId", "raceId"),
    ),
}

SNAPSHOT_FEEDS = ("circuits", "constructors", "drivers", "races")
FACT_FEEDS = ("results", "lap_times", "pit_stops", "qualifying")
#: Load order of the raw and conformed layers.
FEED_ORDER = SNAPSHOT_FEEDS + FACT_FEEDS
