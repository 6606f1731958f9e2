"""Race analytics over the conformed facts.

Every function takes conformed DataFrames (see :mod:`paddock.plans.inputs`)
and returns a DataFrame; they are compositions of aggregates, windows and
joins. Per-car work is partitioned by (race, driver), never by race alone, so
the endurance race with a very large field does not land in one task;
per-race or per-lap extremes use partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, stop_duration_ms
from paddock.operators.ranking import rank_within

CAR = ["race_id", "driver_id"]

#: Default alternative points scale: finishing position -> points.
DEFAULT_RESCORE_SCALE = {1: 10, 2: 8, 3: 6, 4: 5, 5: 4, 6: 3, 7: 2, 8: 1}


# ---------------------------------------------------------------------------
# Laps
# ---------------------------------------------------------------------------


def driver_race_lap_stats(laps: DataFrame) -> DataFrame:
    """Per car and race: laps, timed laps, best lap time and its lap, mean and total lap time."""
    ms = F.col("milliseconds")
    best = F.min(F.when(ms.isNotNull(), F.struct(ms.alias("ms"), F.col("lap").alias("lap"))))
    return laps.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count(ms).alias("timed_laps"),
        best.alias("_best"),
        F.avg(ms).alias("mean_lap_ms"),
        F.sum(ms).cast("bigint").alias("total_ms"),
    ).select(
        *CAR, "laps", "timed_laps", F.col("_best.ms").alias("best_lap_ms"), F.col("_best.lap").alias("best_lap"),
        "mean_lap_ms", "total_ms",
    )


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """The fastest timed lap of each race; ties to the lowest driver, then lowest lap."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id").agg(
        F.min(F.struct("milliseconds", "driver_id", "lap", "time")).alias("b")
    )
    return best.select("race_id", "b.driver_id", "b.lap", "b.milliseconds", "b.time")


def lap_time_consistency(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Spread of each car's lap times, leaving out lap 1 and laps with a pit stop."""
    stop_laps = stops.where(F.col("lap").isNotNull()).select(*CAR, "lap").distinct()
    used = laps.where((F.col("lap") >= 2) & F.col("milliseconds").isNotNull()).join(
        stop_laps, [*CAR, "lap"], "left_anti"
    )
    out = used.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps_used"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )
    return out.where(F.col("laps_used") >= 2)


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost on track, from consecutive laps that both carry a position."""
    w = Window.partitionBy(*CAR).orderBy("lap")
    prev = laps.select(
        *CAR, "lap", "position",
        F.lag("lap").over(w).alias("_pl"), F.lag("position").over(w).alias("_pp"),
    )
    valid = (F.col("_pl") == F.col("lap") - 1) & F.col("position").isNotNull() & F.col("_pp").isNotNull()
    delta = F.col("_pp") - F.col("position")
    return prev.groupBy(*CAR).agg(
        F.count(F.when(valid, True)).alias("pairs"),
        F.coalesce(F.sum(F.when(valid, F.greatest(delta, F.lit(0)))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(valid, F.greatest(-delta, F.lit(0)))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps each car spent in the lead, and the first of them."""
    return laps.where(F.col("position") == 1).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")
    )


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Elapsed time after every lap (defined while laps 1..L are all timed) and the gap to the leader."""
    w = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), 1).otherwise(0)
    run = laps.select(
        *CAR, "lap",
        F.sum(F.when(F.col("lap") >= 1, F.col("milliseconds").cast("bigint"))).over(w).alias("elapsed_ms"),
        F.sum(counted).over(w).alias("_timed"),
    ).where((F.col("lap") >= 1) & (F.col("_timed") == F.col("lap"))).drop("_timed")
    # The per-lap minimum is a partial aggregate, so a lap of a huge field stays cheap.
    lead = run.groupBy("race_id", "lap").agg(F.min("elapsed_ms").alias("_lead"))
    return run.join(lead, ["race_id", "lap"]).select(
        *CAR, "lap", "elapsed_ms", (F.col("elapsed_ms") - F.col("_lead")).alias("gap_ms")
    )


def stint_summary(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each car's race at its pit-stop laps into stints: bounds, lap count, mean lap time.

    Laps and distinct stop laps are merged into one ordered sequence per car;
    a running count of earlier stop laps numbers the stint of every lap, and
    the neighbouring stop laps give the stint bounds.
    """
    stop_laps = stops.where(F.col("lap").isNotNull()).select(*CAR, "lap").distinct()
    events = laps.select(*CAR, "lap", "milliseconds", F.lit(0).alias("_kind")).unionByName(
        stop_laps.select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_kind"))
    )
    order = Window.partitionBy(*CAR).orderBy("lap", "_kind")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    is_stop = F.col("_kind") == 1
    seq = events.select(
        *CAR, "lap", "milliseconds", "_kind",
        F.count(F.when(is_stop, True)).over(before).alias("_stops_before"),
        F.max(F.when(is_stop, F.col("lap"))).over(before).alias("_prev_stop"),
        F.min(F.when(is_stop, F.col("lap"))).over(after).alias("_next_stop"),
        F.max(F.when(~is_stop, F.col("lap"))).over(Window.partitionBy(*CAR)).alias("_max_lap"),
    ).where((F.col("_kind") == 0) & (F.col("lap") >= 1))
    stint = (F.col("_stops_before") + 1).cast("int")
    first_lap = F.coalesce(F.col("_prev_stop") + 1, F.lit(1))
    last_lap = F.least(F.coalesce(F.col("_next_stop"), F.col("_max_lap")), F.col("_max_lap"))
    return seq.groupBy(*CAR, stint.alias("stint")).agg(
        F.min(first_lap).cast("int").alias("first_lap"),
        F.max(last_lap).cast("int").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_lap_ms"),
    )


# ---------------------------------------------------------------------------
# Pit stops and qualifying
# ---------------------------------------------------------------------------


def with_stop_ms(stops: DataFrame) -> DataFrame:
    return stops.withColumn("_ms", stop_duration_ms("milliseconds", "duration"))


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per car and race: stops, timed stops, total, shortest and longest stop time."""
    s = with_stop_ms(stops)
    return s.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("_ms").alias("timed_stops"),
        F.sum("_ms").cast("bigint").alias("total_ms"),
        F.min("_ms").alias("shortest_ms"),
        F.max("_ms").alias("longest_ms"),
    )


def constructor_pit_performance(stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Stops, mean and exact median stop time per team and season."""
    s = with_stop_ms(stops).where(F.col("_ms").isNotNull())
    teams = results.where(F.col("constructor_id").isNotNull()).select(*CAR, "constructor_id")
    joined = s.join(teams, CAR).join(races.select("race_id", "race_year"), "race_id")
    return joined.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("_ms").alias("mean_ms"),
        F.percentile(F.col("_ms"), F.lit(0.5)).alias("median_ms"),
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in ms and each car's best; unreadable or missing times are NULL."""
    q = qualifying.where(F.col("qualify_id").isNotNull() & F.col("race_id").isNotNull())
    q = q.select(
        "qualify_id", "race_id", "driver_id", "position",
        lap_time_ms("q1").alias("q1_ms"), lap_time_ms("q2").alias("q2_ms"), lap_time_ms("q3").alias("q3_ms"),
    )
    return q.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))


# ---------------------------------------------------------------------------
# Results
# ---------------------------------------------------------------------------


def positions_gained(results: DataFrame) -> DataFrame:
    r = results.where((F.col("grid") > 0) & F.col("position").isNotNull())
    return r.select(*CAR, "grid", "position", (F.col("grid") - F.col("position")).alias("positions_gained"))


def grid_vs_finish_season(results: DataFrame, races: DataFrame) -> DataFrame:
    r = results.join(races.select("race_id", "race_year"), "race_id")
    return r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid"))).alias("avg_grid"),
        F.count("position").alias("classified"),
        F.avg("position").alias("avg_finish"),
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    r = results.where(F.col("constructor_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    out = r.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position").isNull(), True)).alias("retirements"),
    )
    return out.withColumn("retirement_rate", F.col("retirements") / F.col("entries"))


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever timed at each circuit; ties to the lowest race, driver, then lap."""
    timed = laps.where(F.col("milliseconds").isNotNull()).join(
        races.where(F.col("circuit_id").isNotNull()).select("race_id", "circuit_id", "race_year"), "race_id"
    )
    best = timed.groupBy("circuit_id").agg(
        F.min(F.struct("milliseconds", "race_id", "driver_id", "lap", "race_year")).alias("b")
    )
    return best.select("circuit_id", "b.race_id", "b.race_year", "b.driver_id", "b.lap", "b.milliseconds")


def driver_career_summary(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    pos = F.col("position")
    career = results.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(pos == 1, True)).alias("wins"),
        F.count(F.when(pos.between(1, 3), True)).alias("podiums"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.min(pos).alias("best_finish"),
    )
    poles = qualifying.where((F.col("position") == 1) & F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("poles")
    )
    return career.join(poles, "driver_id", "left").select(
        "driver_id", "starts", "wins", "podiums", "points", "best_finish",
        F.coalesce(F.col("poles"), F.lit(0)).cast("bigint").alias("poles"),
    )


def season_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), F.col("race_country").alias("country"))
    return races.join(c, "circuit_id", "left").select(
        "race_id", "race_year", "round", F.col("date").alias("race_date"), F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("start_time"), "circuit_name", "country",
    )


def race_time_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    per_car = laps.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps_found"), F.sum(F.col("milliseconds").cast("bigint")).alias("_sum")
    )
    r = results.where(F.col("milliseconds").isNotNull()).select(
        *CAR, F.col("milliseconds").alias("result_ms"), F.col("laps").alias("result_laps")
    )
    j = r.join(per_car, CAR, "left").select(
        *CAR, "result_ms", "result_laps",
        F.coalesce(F.col("laps_found"), F.lit(0)).cast("bigint").alias("laps_found"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("lap_sum_ms"),
    )
    diff = F.col("result_ms").cast("bigint") - F.col("lap_sum_ms")
    return j.withColumn("diff_ms", diff).withColumn(
        "consistent", F.coalesce((F.col("laps_found") == F.col("result_laps")) & (F.col("diff_ms") == 0), F.lit(False))
    )


def points_rescore(results: DataFrame, races: DataFrame, scale: Mapping[int, float] | None = None) -> DataFrame:
    """Season totals and ranks under another points scale (position -> points; others score 0)."""
    scale = DEFAULT_RESCORE_SCALE if scale is None else scale
    table = F.create_map(*[x for k, v in sorted(scale.items()) for x in (F.lit(int(k)), F.lit(float(v)))])
    pts = F.coalesce(F.element_at(table, F.col("position")), F.lit(0.0)) if scale else F.lit(0.0)
    r = results.join(races.select("race_id", "race_year"), "race_id").withColumn("_p", pts)
    totals = r.groupBy("race_year", "driver_id").agg(F.sum("_p").cast("double").alias("rescored_points"))
    return rank_within(totals, ["race_year"], ["rescored_points"])


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each pair of teammates finished ahead of the other.

    Teammates meet through an equi-join on (race, team); a team fields a
    handful of cars per race, so the pairs per race stay few.
    """
    r = results.where(F.col("constructor_id").isNotNull()).join(races.select("race_id", "race_year"), "race_id")
    a = r.select("race_id", "race_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                 F.col("position_order").alias("_pa"))
    b = r.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                 F.col("position_order").alias("_pb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    a_ahead = (F.col("_pa").isNotNull() & (F.col("_pb").isNull() | (F.col("_pa") < F.col("_pb"))))
    b_ahead = (F.col("_pb").isNotNull() & (F.col("_pa").isNull() | (F.col("_pb") < F.col("_pa"))))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(a_ahead, True)).alias("a_ahead"),
        F.count(F.when(b_ahead, True)).alias("b_ahead"),
    )


# ---------------------------------------------------------------------------
# Championship over time
# ---------------------------------------------------------------------------


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's running season total after every race entered, in (date, race) order."""
    r = results.join(races.where(F.col("date").isNotNull()).select("race_id", "race_year", F.col("date").alias("race_date")), "race_id")
    r = r.withColumn("_p", F.coalesce(F.col("points").cast("double"), F.lit(0.0)))
    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return r.select(
        "race_year", "driver_id", "race_id", "race_date",
        F.coalesce(F.col("points"), F.lit(0.0)).cast("float").alias("points"),
        F.sum("_p").over(w).alias("cumulative_points"),
    )


def _totals_after_each_date(progression: DataFrame) -> DataFrame:
    """(season, race date, driver) -> the driver's standing total after that date.

    Each driver's total is carried forward from their latest row to every
    later race date of the season (the season's dates are few, bounded by the
    calendar, and shipped as a broadcast array).
    """
    dates = progression.groupBy("race_year").agg(F.array_sort(F.collect_set("race_date")).alias("_dates"))
    w = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id")
    last_of_day = progression.withColumn("_rn", F.row_number().over(
        Window.partitionBy("race_year", "driver_id", "race_date").orderBy(F.col("race_id").desc())
    )).where(F.col("_rn") == 1)
    nxt = last_of_day.withColumn("_next", F.lead("race_date").over(w))
    return nxt.join(F.broadcast(dates), "race_year").select(
        "race_year", "driver_id", "cumulative_points",
        F.explode(F.filter("_dates", lambda d: (d >= F.col("race_date")) & (
            F.col("_next").isNull() | (d < F.col("_next"))))).alias("race_date"),
    )


def championship_leader_by_round(progression: DataFrame) -> DataFrame:
    """Championship leader and margin after every race date of each season.

    Leader and runner-up come from partial aggregates per (season, date) over
    the carried-forward totals, never from one sorted partition of the whole
    season.
    """
    spans = _totals_after_each_date(progression)
    lead = spans.groupBy("race_year", "race_date").agg(
        F.max(F.struct(F.col("cumulative_points"), (-F.col("driver_id")).alias("neg_id"))).alias("_l"),
    ).select("race_year", "race_date", F.col("_l.cumulative_points").alias("leader_points"),
             (-F.col("_l.neg_id")).alias("leader_id"))
    second = spans.join(F.broadcast(lead), ["race_year", "race_date"]).where(
        F.col("driver_id") != F.col("leader_id")
    ).groupBy("race_year", "race_date").agg(F.max("cumulative_points").alias("_second"))
    return lead.join(second, ["race_year", "race_date"], "left").select(
        "race_year", "race_date", F.col("leader_id").cast("bigint"), "leader_points",
        (F.col("leader_points") - F.col("_second")).alias("margin"),
    )


def season_points_gap(progression: DataFrame) -> DataFrame:
    """Every driver's standing after every race date of the season: total so far, championship
    position (shared on equal points) and points behind the leader -- a long table for charts.

    Totals are carried forward to dates a driver did not race; the leader's
    total is a partial max per (season, date), joined back by broadcast (one
    row per calendar date); positions come from counts of distinct totals, not
    from a sort of every row.
    """
    spans = _totals_after_each_date(progression)
    lead = spans.groupBy("race_year", "race_date").agg(F.max("cumulative_points").alias("_lead"))
    ranked = rank_within(spans, ["race_year", "race_date"], ["cumulative_points"], "standing")
    return ranked.join(F.broadcast(lead), ["race_year", "race_date"]).select(
        "race_year", "race_date", "driver_id", "cumulative_points", "standing",
        (F.col("_lead") - F.col("cumulative_points")).alias("gap_to_leader"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, over the raw feeds registered as views by
# feed name). Each states what the matching function above returns and is
# used to test it.
# ---------------------------------------------------------------------------

#: Conformed lap times after the latest batch (latest delivery per key; NULL key parts dropped).
LAP_STATE_SQL = """
lap_state AS (
  SELECT race_id, driver_id, lap, position, time, milliseconds FROM (
    SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds,
           row_number() OVER (PARTITION BY raceId, driverId, lap
                              ORDER BY batch_date DESC, position ASC NULLS FIRST,
                                       time ASC NULLS FIRST, milliseconds ASC NULLS FIRST) AS rn
    FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE rn = 1)"""

#: Conformed pit stops after the latest batch, NULL key parts dropped.
STOP_STATE_SQL = """
stop_state AS (
  SELECT race_id, driver_id, stop, lap, time, duration, milliseconds FROM (
    SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds,
           row_number() OVER (PARTITION BY raceId, driverId, stop
                              ORDER BY batch_date DESC, lap ASC NULLS FIRST, time ASC NULLS FIRST,
                                       duration ASC NULLS FIRST, milliseconds ASC NULLS FIRST) AS rn
    FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
  WHERE rn = 1)"""

#: One result per driver and race after the latest batch.
RESULT_STATE_SQL = """
result_rows AS (
  SELECT * FROM (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
           number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
           time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
           fastestLapSpeed AS fastest_lap_speed, batch_date,
           row_number() OVER (PARTITION BY resultId, raceId ORDER BY batch_date DESC,
             driverId ASC NULLS FIRST, constructorId ASC NULLS FIRST, number ASC NULLS FIRST,
             grid ASC NULLS FIRST, position ASC NULLS FIRST, positionText ASC NULLS FIRST,
             positionOrder ASC NULLS FIRST, points ASC NULLS FIRST, laps ASC NULLS FIRST, time ASC NULLS FIRST,
             milliseconds ASC NULLS FIRST, fastestLap ASC NULLS FIRST, rank ASC NULLS FIRST,
             fastestLapTime ASC NULLS FIRST, fastestLapSpeed ASC NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * EXCLUDE (statusId) FROM results) WHERE resultId IS NOT NULL AND raceId IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder,
         points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, batch_date, 1
  FROM results WHERE resultId IS NULL OR raceId IS NULL),
result_state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY position_order ASC NULLS LAST,
      result_id ASC NULLS LAST, constructor_id ASC NULLS FIRST, number ASC NULLS FIRST, grid ASC NULLS FIRST,
      position ASC NULLS FIRST, position_text ASC NULLS FIRST, points ASC NULLS FIRST, laps ASC NULLS FIRST,
      time ASC NULLS FIRST, milliseconds ASC NULLS FIRST, fastest_lap ASC NULLS FIRST, rank ASC NULLS FIRST,
      fastest_lap_time ASC NULLS FIRST, fastest_lap_speed ASC NULLS FIRST, batch_date ASC NULLS FIRST) AS rn2
    FROM result_rows WHERE driver_id IS NOT NULL AND race_id IS NOT NULL)
  WHERE rn2 = 1)"""

#: Current calendar: rows of the latest races snapshot, ids with two differing rows left out.
RACE_STATE_SQL = """
race_snapshot AS (
  SELECT DISTINCT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time
  FROM races WHERE batch_date = (SELECT max(batch_date) FROM races)),
race_state AS (
  SELECT * FROM race_snapshot WHERE race_id IN (
    SELECT race_id FROM race_snapshot GROUP BY race_id HAVING count(*) = 1))"""

FASTEST_LAP_PER_RACE_SQL = f"""
WITH {LAP_STATE_SQL}
SELECT race_id, b.driver_id, b.lap, b.milliseconds, b.time FROM (
  SELECT race_id, arg_min({{'driver_id': driver_id, 'lap': lap, 'milliseconds': milliseconds, 'time': time}},
                          (milliseconds, driver_id, lap)) AS b
  FROM lap_state WHERE milliseconds IS NOT NULL GROUP BY race_id)"""

DRIVER_RACE_LAP_STATS_SQL = f"""
WITH {LAP_STATE_SQL}
SELECT race_id, driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_lap_ms,
       CAST(arg_min(lap, (milliseconds, lap)) FILTER (WHERE milliseconds IS NOT NULL) AS INTEGER) AS best_lap,
       avg(milliseconds) AS mean_lap_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM lap_state GROUP BY race_id, driver_id"""

LAPS_LED_SQL = f"""
WITH {LAP_STATE_SQL}
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_lap_led
FROM lap_state WHERE position = 1 GROUP BY race_id, driver_id"""

LAP_TIME_CONSISTENCY_SQL = f"""
WITH {LAP_STATE_SQL}, {STOP_STATE_SQL}
SELECT race_id, driver_id, count(*) AS laps_used, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM lap_state l
WHERE lap >= 2 AND milliseconds IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stop_state s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap = l.lap)
GROUP BY race_id, driver_id HAVING count(*) >= 2"""

POSITIONS_GAINED_SQL = f"""
WITH {RESULT_STATE_SQL}
SELECT race_id, driver_id, grid, position, grid - position AS positions_gained
FROM result_state WHERE grid > 0 AND position IS NOT NULL"""

GRID_VS_FINISH_SEASON_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL}
SELECT race_year, driver_id, count(*) AS starts, avg(grid) FILTER (WHERE grid > 0) AS avg_grid,
       count(position) AS classified, avg(position) AS avg_finish
FROM result_state JOIN race_state USING (race_id) GROUP BY race_year, driver_id"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL}
SELECT race_year, constructor_id, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS retirements,
       (count(*) FILTER (WHERE position IS NULL)) / count(*) AS retirement_rate
FROM result_state JOIN race_state USING (race_id) WHERE constructor_id IS NOT NULL
GROUP BY race_year, constructor_id"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {LAP_STATE_SQL}, {RACE_STATE_SQL}
SELECT circuit_id, b.race_id, b.race_year, b.driver_id, b.lap, b.milliseconds FROM (
  SELECT circuit_id, arg_min({{'race_id': race_id, 'race_year': race_year, 'driver_id': driver_id, 'lap': lap,
                               'milliseconds': milliseconds}}, (milliseconds, race_id, driver_id, lap)) AS b
  FROM lap_state JOIN race_state USING (race_id)
  WHERE milliseconds IS NOT NULL AND circuit_id IS NOT NULL GROUP BY circuit_id)"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH {RESULT_STATE_SQL},
quali AS (
  SELECT DISTINCT driverId AS driver_id, raceId AS race_id FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY batch_date DESC,
        driverId ASC NULLS FIRST, constructorId ASC NULLS FIRST, number ASC NULLS FIRST, position ASC NULLS FIRST,
        q1 ASC NULLS FIRST, q2 ASC NULLS FIRST, q3 ASC NULLS FIRST) AS rn
      FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL) WHERE rn = 1
    UNION ALL SELECT DISTINCT *, 1 FROM qualifying WHERE qualifyId IS NULL OR raceId IS NULL)
  WHERE position = 1 AND driverId IS NOT NULL)
SELECT r.driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       coalesce(sum(CAST(points AS DOUBLE)), 0) AS points, min(position) AS best_finish,
       coalesce((SELECT count(*) FROM quali q WHERE q.driver_id = r.driver_id), 0) AS poles
FROM result_state r GROUP BY r.driver_id"""

PIT_STOP_SUMMARY_SQL = f"""
WITH {STOP_STATE_SQL},
timed AS (
  SELECT race_id, driver_id, coalesce(CAST(milliseconds AS BIGINT), CASE
    WHEN regexp_full_match(trim(duration), '\\d+(\\.\\d+)?')
      THEN CAST(round(CAST(trim(duration) AS DECIMAL(24,6)) * 1000) AS BIGINT)
    WHEN regexp_full_match(trim(duration), '\\d+:\\d{{1,2}}(\\.\\d+)?')
      THEN CAST(round((CAST(split_part(trim(duration), ':', 1) AS DECIMAL(24,6)) * 60
                       + CAST(split_part(trim(duration), ':', 2) AS DECIMAL(24,6))) * 1000) AS BIGINT)
    END) AS ms
  FROM stop_state)
SELECT race_id, driver_id, count(*) AS stops, count(ms) AS timed_stops, CAST(sum(ms) AS BIGINT) AS total_ms,
       min(ms) AS shortest_ms, max(ms) AS longest_ms
FROM timed GROUP BY race_id, driver_id"""

ONE_RESULT_PER_DRIVER_RACE_SQL = f"""
WITH {RESULT_STATE_SQL}
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order,
       points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed,
       batch_date AS ingestion_date
FROM result_state"""

LAP_POSITION_CHANGES_SQL = f"""
WITH {LAP_STATE_SQL},
p AS (
  SELECT race_id, driver_id, lap, position,
         lag(lap) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS pl,
         lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS pp
  FROM lap_state)
SELECT race_id, driver_id,
       count(*) FILTER (WHERE pl = lap - 1 AND position IS NOT NULL AND pp IS NOT NULL) AS pairs,
       CAST(coalesce(sum(greatest(pp - position, 0))
            FILTER (WHERE pl = lap - 1 AND position IS NOT NULL AND pp IS NOT NULL), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(greatest(position - pp, 0))
            FILTER (WHERE pl = lap - 1 AND position IS NOT NULL AND pp IS NOT NULL), 0) AS BIGINT) AS places_lost
FROM p GROUP BY race_id, driver_id"""

GAP_TO_LEADER_SQL = f"""
WITH {LAP_STATE_SQL},
e AS (
  SELECT race_id, driver_id, lap,
         sum(CASE WHEN lap >= 1 THEN CAST(milliseconds AS BIGINT) END) OVER w AS elapsed_ms,
         sum(CASE WHEN lap >= 1 AND milliseconds IS NOT NULL THEN 1 ELSE 0 END) OVER w AS timed
  FROM lap_state
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT * FROM e WHERE lap >= 1 AND timed = lap)
SELECT race_id, driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM d"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL},
r AS (SELECT * FROM result_state JOIN race_state USING (race_id) WHERE constructor_id IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.position_order IS NOT NULL
                        AND (b.position_order IS NULL OR a.position_order < b.position_order)) AS a_ahead,
       count(*) FILTER (WHERE b.position_order IS NOT NULL
                        AND (a.position_order IS NULL OR b.position_order < a.position_order)) AS b_ahead
FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id"""

#: 'm:ss.sss' text (blanks trimmed) in ms, else NULL; used for the three session times.
_SESSION_MS = """CASE WHEN regexp_full_match(trim({c}), '\\d+:\\d{{2}}\\.\\d{{3}}')
  THEN CAST(CAST(split_part(trim({c}), ':', 1) AS BIGINT) * 60000
            + CAST(substr(split_part(trim({c}), ':', 2), 1, 2) AS BIGINT) * 1000
            + CAST(substr(split_part(trim({c}), ':', 2), 4, 3) AS BIGINT) AS INTEGER) END"""

QUALIFYING_BEST_TIMES_SQL = f"""
WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY batch_date DESC,
      driverId ASC NULLS FIRST, constructorId ASC NULLS FIRST, number ASC NULLS FIRST, position ASC NULLS FIRST,
      q1 ASC NULLS FIRST, q2 ASC NULLS FIRST, q3 ASC NULLS FIRST) AS rn
    FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL) WHERE rn = 1),
t AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position,
         {_SESSION_MS.format(c="q1")} AS q1_ms, {_SESSION_MS.format(c="q2")} AS q2_ms,
         {_SESSION_MS.format(c="q3")} AS q3_ms
  FROM q)
SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM t"""

RACE_TIME_RECONCILIATION_SQL = f"""
WITH {RESULT_STATE_SQL}, {LAP_STATE_SQL},
per_car AS (SELECT race_id, driver_id, count(*) AS n, sum(CAST(milliseconds AS BIGINT)) AS s
            FROM lap_state GROUP BY race_id, driver_id)
SELECT r.race_id, r.driver_id, r.milliseconds AS result_ms, r.laps AS result_laps,
       CAST(coalesce(p.n, 0) AS BIGINT) AS laps_found, CAST(coalesce(p.s, 0) AS BIGINT) AS lap_sum_ms,
       CAST(r.milliseconds - coalesce(p.s, 0) AS BIGINT) AS diff_ms,
       coalesce(coalesce(p.n, 0) = r.laps AND r.milliseconds - coalesce(p.s, 0) = 0, false) AS consistent
FROM result_state r LEFT JOIN per_car p USING (race_id, driver_id)
WHERE r.milliseconds IS NOT NULL"""

SEASON_CALENDAR_SQL = f"""
WITH {RACE_STATE_SQL},
circuit_snapshot AS (
  SELECT DISTINCT circuitId AS circuit_id, circuitRef, name, location, country, lat, lng, alt
  FROM circuits WHERE batch_date = (SELECT max(batch_date) FROM circuits)),
circuit_state AS (
  SELECT * FROM circuit_snapshot WHERE circuit_id IN (
    SELECT circuit_id FROM circuit_snapshot GROUP BY circuit_id HAVING count(*) = 1))
SELECT r.race_id, r.race_year, r.round, r.date AS race_date, r.name AS race_name,
       try_strptime(strftime(r.date, '%Y-%m-%d') || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS start_time,
       c.name AS circuit_name, c.country
FROM race_state r LEFT JOIN circuit_state c ON r.circuit_id = c.circuit_id"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL}
SELECT race_year, driver_id, race_id, date AS race_date, CAST(coalesce(points, 0) AS FLOAT) AS points,
       sum(coalesce(CAST(points AS DOUBLE), 0)) OVER (PARTITION BY race_year, driver_id ORDER BY date, race_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM result_state JOIN race_state USING (race_id) WHERE date IS NOT NULL"""

POINTS_RESCORE_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL},
t AS (
  SELECT race_year, driver_id,
         CAST(sum(CASE position WHEN 1 THEN 10 WHEN 2 THEN 8 WHEN 3 THEN 6 WHEN 4 THEN 5 WHEN 5 THEN 4
                                WHEN 6 THEN 3 WHEN 7 THEN 2 WHEN 8 THEN 1 ELSE 0 END) AS DOUBLE) AS rescored_points
  FROM result_state JOIN race_state USING (race_id) GROUP BY race_year, driver_id)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY rescored_points DESC) AS INTEGER) AS rank FROM t"""

CONSTRUCTOR_PIT_PERFORMANCE_SQL = f"""
WITH {STOP_STATE_SQL}, {RESULT_STATE_SQL}, {RACE_STATE_SQL},
timed AS (
  SELECT race_id, driver_id, coalesce(CAST(milliseconds AS BIGINT), CASE
    WHEN regexp_full_match(trim(duration), '\\d+(\\.\\d+)?')
      THEN CAST(round(CAST(trim(duration) AS DECIMAL(24,6)) * 1000) AS BIGINT)
    WHEN regexp_full_match(trim(duration), '\\d+:\\d{{1,2}}(\\.\\d+)?')
      THEN CAST(round((CAST(split_part(trim(duration), ':', 1) AS DECIMAL(24,6)) * 60
                       + CAST(split_part(trim(duration), ':', 2) AS DECIMAL(24,6))) * 1000) AS BIGINT)
    END) AS ms
  FROM stop_state)
SELECT race_year, constructor_id, count(*) AS stops, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS median_ms
FROM timed JOIN result_state USING (race_id, driver_id) JOIN race_state USING (race_id)
WHERE ms IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY race_year, constructor_id"""

STINT_SUMMARY_SQL = f"""
WITH {LAP_STATE_SQL}, {STOP_STATE_SQL},
s AS (SELECT DISTINCT race_id, driver_id, lap FROM stop_state WHERE lap IS NOT NULL),
mx AS (SELECT race_id, driver_id, max(lap) AS mx FROM lap_state GROUP BY race_id, driver_id),
l AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         (SELECT count(*) FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) + 1
           AS stint,
         (SELECT max(s.lap) FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap)
           AS prev_stop,
         (SELECT min(s.lap) FROM s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap >= l.lap)
           AS next_stop
  FROM lap_state l WHERE l.lap >= 1)
SELECT race_id, driver_id, CAST(stint AS INTEGER) AS stint, CAST(coalesce(prev_stop + 1, 1) AS INTEGER) AS first_lap,
       CAST(least(coalesce(next_stop, mx), mx) AS INTEGER) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_lap_ms
FROM l JOIN mx USING (race_id, driver_id)
GROUP BY race_id, driver_id, stint, coalesce(prev_stop + 1, 1), least(coalesce(next_stop, mx), mx)"""

CHAMPIONSHIP_LEADER_BY_ROUND_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL},
prog AS (
  SELECT race_year, driver_id, race_id, date AS race_date,
         sum(coalesce(CAST(points AS DOUBLE), 0)) OVER (PARTITION BY race_year, driver_id ORDER BY date, race_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
  FROM result_state JOIN race_state USING (race_id) WHERE date IS NOT NULL),
dates AS (SELECT DISTINCT race_year, race_date FROM prog),
cur AS (
  SELECT d.race_year, d.race_date, p.driver_id,
         arg_max(p.cumulative_points, (p.race_date, p.race_id)) AS total
  FROM dates d JOIN prog p ON p.race_year = d.race_year AND p.race_date <= d.race_date
  GROUP BY d.race_year, d.race_date, p.driver_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY race_year, race_date ORDER BY total DESC, driver_id ASC) AS rn FROM cur)
SELECT a.race_year, a.race_date, a.driver_id AS leader_id, a.total AS leader_points, a.total - b.total AS margin
FROM ranked a LEFT JOIN ranked b ON a.race_year = b.race_year AND a.race_date = b.race_date AND b.rn = 2
WHERE a.rn = 1"""

SEASON_POINTS_GAP_SQL = f"""
WITH {RESULT_STATE_SQL}, {RACE_STATE_SQL},
prog AS (
  SELECT race_year, driver_id, race_id, date AS race_date,
         sum(coalesce(CAST(points AS DOUBLE), 0)) OVER (PARTITION BY race_year, driver_id ORDER BY date, race_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
  FROM result_state JOIN race_state USING (race_id) WHERE date IS NOT NULL),
dates AS (SELECT DISTINCT race_year, race_date FROM prog),
cur AS (
  SELECT d.race_year, d.race_date, p.driver_id,
         arg_max(p.cumulative_points, (p.race_date, p.race_id)) AS total
  FROM dates d JOIN prog p ON p.race_year = d.race_year AND p.race_date <= d.race_date
  GROUP BY d.race_year, d.race_date, p.driver_id)
SELECT race_year, race_date, driver_id, total AS cumulative_points,
       CAST(rank() OVER (PARTITION BY race_year, race_date ORDER BY total DESC) AS INTEGER) AS standing,
       max(total) OVER (PARTITION BY race_year, race_date) - total AS gap_to_leader
FROM cur"""
