"""Published marts: race results, batch-scope and season-scope standings, rescored results.

Each mart has a per-batch core (what one batch publishes) shared by two
drivers:

* the incremental job in :mod:`paddock.plans.warehouse`, which upserts one
  batch into a persisted table, and
* the set-based state functions here, which compute the table as it stands
  after a whole sequence of batches in one distributed pass. Dimensions are
  joined *as of* each fact batch through a small batch-date mapping, so no
  driver-side loop over batches is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.dedup import first_per_key, tie_break, unmatchable
from paddock.operators.ranking import standings
from paddock.plans.bronze import load_time, to_bronze
from paddock.plans.silver import conform, fact_batch_source
from paddock.sources.feeds import BATCH_COL, LOAD_BATCH, LOAD_TS, SNAPSHOT_FEEDS
from paddock.sources.raw import FeedTables

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_date", "location", "driver_name", "driver_number", "driver_nationality",
    "grid", "position", "fastest_lap", "points", "team", "race_time", LOAD_TS, LOAD_BATCH,
]
DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
CONSTRUCTOR_STANDINGS_COLUMNS = ["rank", "race_year", "team", "wins", "points"]
CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "updated_date", "created_date",
]

RACE_RESULTS_KEYS = ("driver_name", "race_id")
DRIVER_STANDINGS_KEYS = ("driver_name", "race_year")
CONSTRUCTOR_STANDINGS_KEYS = ("team", "race_year")
CALCULATED_KEYS = ("driver_id", "race_id")

SNAP = "_snap"


# ---------------------------------------------------------------------------
# Dimensions as of a batch
# ---------------------------------------------------------------------------


def snapshot_mapping(feeds: FeedTables, fact_batches: DataFrame, through: str | None) -> DataFrame:
    """For every fact batch date ``b``: the snapshot date of each dimension feed in force at ``b``.

    Columns ``b`` and ``snap_<feed>``. Batch dates are bounded by the calendar
    (at most one per day), so the date lists are collected, the as-of lookup
    is done on them, and the small mapping table is broadcast to the facts.
    """
    import bisect

    facts = sorted(r[0] for r in fact_batches.select(LOAD_BATCH).distinct().collect() if r[0] is not None)
    snaps = {
        name: sorted(r[0] for r in feeds.through(name, through).select(BATCH_COL).distinct().collect())
        for name in SNAPSHOT_FEEDS
    }
    rows = []
    for b in facts:
        row = [b]
        for name in SNAPSHOT_FEEDS:
            i = bisect.bisect_right(snaps[name], b)
            row.append(snaps[name][i - 1] if i else None)
        rows.append(tuple(row))
    schema = "b STRING, " + ", ".join(f"snap_{n} STRING" for n in SNAPSHOT_FEEDS)
    return fact_batches.sparkSession.createDataFrame(rows, schema)


def dimension_snapshots(feeds: FeedTables, name: str, through: str | None, now: str | None = None) -> DataFrame:
    """Every conformed snapshot of a dimension up to ``through``, tagged with its snapshot date."""
    rows = conform(name, to_bronze(name, feeds.through(name, through), now))
    return rows.dropDuplicates().withColumn(SNAP, F.col(LOAD_BATCH))


# ---------------------------------------------------------------------------
# Race results
# ---------------------------------------------------------------------------


def publish_race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    now: str | None = None,
) -> DataFrame:
    """One wide row per (batch, driver, race): results joined to race, circuit, driver and team.

    ``results`` carries ``snap_<feed>`` columns naming the dimension snapshot to
    join; dimensions carry ``_snap``. Inner joins: a NULL or unknown id drops
    the row. One row per (ingestion_date, driver_id, race_id) survives: lowest
    position_order, then lowest result_id.
    """
    r = results.alias("r")
    ra = races.alias("ra")
    ci = circuits.alias("ci")
    dr = drivers.alias("dr")
    co = constructors.alias("co")
    joined = (
        r.join(ra, (F.col("r.race_id") == F.col("ra.race_id")) & (F.col("r.snap_races") == F.col(f"ra.{SNAP}")))
        .join(ci, (F.col("ra.circuit_id") == F.col("ci.circuit_id")) & (F.col("r.snap_circuits") == F.col(f"ci.{SNAP}")))
        .join(dr, (F.col("r.driver_id") == F.col("dr.driver_id")) & (F.col("r.snap_drivers") == F.col(f"dr.{SNAP}")))
        .join(
            co,
            (F.col("r.constructor_id") == F.col("co.constructor_id"))
            & (F.col("r.snap_constructors") == F.col(f"co.{SNAP}")),
        )
    )
    wide = joined.select(
        F.col("r.race_id").alias("race_id"),
        F.col("ra.race_year").alias("race_year"),
        F.col("ra.race_timestamp").alias("race_date"),
        F.col("ci.location").alias("location"),
        F.col("dr.name").alias("driver_name"),
        F.col("dr.number").alias("driver_number"),
        F.col("dr.nationality").alias("driver_nationality"),
        F.col("r.grid").alias("grid"),
        F.col("r.position").alias("position"),
        F.col("r.fastest_lap").alias("fastest_lap"),
        F.col("r.points").alias("points"),
        F.col("co.name").alias("team"),
        F.col("r.time").alias("race_time"),
        load_time(now).alias(LOAD_TS),
        F.col(f"r.{LOAD_BATCH}").alias(LOAD_BATCH),
        F.col("r.driver_id").alias("_driver_id"),
        F.col("r.position_order").alias("_position_order"),
        F.col("r.result_id").alias("_result_id"),
    )
    order = [F.col("_position_order").asc_nulls_last(), F.col("_result_id").asc_nulls_last()]
    order += tie_break(wide, exclude=[LOAD_BATCH, "_driver_id", "race_id", "_position_order", "_result_id", LOAD_TS])
    best = first_per_key(wide, [LOAD_BATCH, "_driver_id", "race_id"], order)
    return best.select(*RACE_RESULTS_COLUMNS)


def latest_batch_rows(df: DataFrame, keys: tuple[str, ...], batch_col: str = LOAD_BATCH) -> DataFrame:
    """Set-based replay of batch-by-batch key upserts: per non-NULL key keep the rows of its
    latest batch; rows with a NULL key part never match, so all stay."""
    w = Window.partitionBy(*keys, "_apart")
    last = df.withColumn("_apart", unmatchable(df, keys)).withColumn("_last", F.max(batch_col).over(w))
    return last.where(F.col(batch_col) == F.col("_last")).drop("_apart", "_last")


def _results_with_snapshots(feeds: FeedTables, through: str | None, now: str | None) -> DataFrame:
    rows = conform("results", to_bronze("results", feeds.through("results", through), now))
    per_batch = fact_batch_source("results", rows)
    # The mapping needs only the delivered batch dates: a pruned scan of the raw feed.
    delivered = feeds.through("results", through).select(F.col(BATCH_COL).alias(LOAD_BATCH))
    mapping = snapshot_mapping(feeds, delivered, through)
    return per_batch.join(F.broadcast(mapping), per_batch[LOAD_BATCH] == mapping["b"]).drop("b")


def race_results_batches(feeds: FeedTables, through: str | None = None, now: str | None = None) -> DataFrame:
    """What every batch up to ``through`` publishes to race results (before cross-batch upsert)."""
    res = _results_with_snapshots(feeds, through, now)
    dims = {n: dimension_snapshots(feeds, n, through, now) for n in SNAPSHOT_FEEDS}
    return publish_race_results(res, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now)


def race_results_state(feeds: FeedTables, through: str | None = None, now: str | None = None) -> DataFrame:
    """gold race results after loading every batch up to ``through``, upserted on (driver_name, race_id)."""
    return latest_batch_rows(race_results_batches(feeds, through, now), RACE_RESULTS_KEYS)


# ---------------------------------------------------------------------------
# Standings
# ---------------------------------------------------------------------------


def _standings_by_batch(rows: DataFrame, entrant: list[str], total_name: str) -> DataFrame:
    """Standings computed separately for each batch's rows (season = (batch, race_year))."""
    from paddock.operators.ranking import rank_within

    totals = rows.groupBy(LOAD_BATCH, "race_year", *entrant).agg(
        F.sum(F.col("points").cast("double")).alias(total_name),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return rank_within(totals, [LOAD_BATCH, "race_year"], [total_name, "wins"])


def driver_standings_batch_scope(race_results_batches_df: DataFrame) -> DataFrame:
    """Batch-scope driver standings after all batches: each (driver_name, season) keeps the row
    computed from the latest batch that raced it (the published mart's semantics)."""
    per_batch = _standings_by_batch(race_results_batches_df, ["driver_name", "driver_nationality"], "total_points")
    return latest_batch_rows(per_batch, DRIVER_STANDINGS_KEYS).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings_batch_scope(race_results_batches_df: DataFrame) -> DataFrame:
    per_batch = _standings_by_batch(race_results_batches_df, ["team"], "points")
    return latest_batch_rows(per_batch, CONSTRUCTOR_STANDINGS_KEYS).select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def driver_standings_season(race_results: DataFrame) -> DataFrame:
    """Season-scope driver standings: every race of the season in ``race_results`` counts."""
    return standings(race_results, "race_year", ["driver_name", "driver_nationality"]).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings_season(race_results: DataFrame) -> DataFrame:
    return standings(race_results, "race_year", ["team"], total_name="points").select(*CONSTRUCTOR_STANDINGS_COLUMNS)


# ---------------------------------------------------------------------------
# Rescored top-ten results
# ---------------------------------------------------------------------------


def rescore_top_ten(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """One row per (batch, driver, race) among positions 1..10, with ``calculated_points = 11 - position``.

    Inputs follow :func:`publish_race_results` (``snap_<feed>`` / ``_snap``).
    Circuits are not needed, so a race at an unknown circuit still counts.
    """
    r = results.alias("r")
    ra = races.alias("ra")
    dr = drivers.alias("dr")
    co = constructors.alias("co")
    joined = (
        r.join(dr, (F.col("r.driver_id") == F.col("dr.driver_id")) & (F.col("r.snap_drivers") == F.col(f"dr.{SNAP}")))
        .join(
            co,
            (F.col("r.constructor_id") == F.col("co.constructor_id"))
            & (F.col("r.snap_constructors") == F.col(f"co.{SNAP}")),
        )
        .join(ra, (F.col("r.race_id") == F.col("ra.race_id")) & (F.col("r.snap_races") == F.col(f"ra.{SNAP}")))
        .where(F.col("r.position").between(1, 10))
    )
    wide = joined.select(
        F.col("ra.race_year").alias("race_year"),
        F.col("co.name").alias("team_name"),
        F.col("dr.driver_id").alias("driver_id"),
        F.col("dr.name").alias("driver_name"),
        F.col("ra.race_id").alias("race_id"),
        F.col("r.position").alias("position"),
        F.col("r.points").alias("points"),
        position_score(F.col("r.position")).cast("int").alias("calculated_points"),
        F.col(f"r.{LOAD_BATCH}").alias(LOAD_BATCH),
        F.col("r.position_order").alias("_position_order"),
        F.col("r.result_id").alias("_result_id"),
    )
    order = [F.col("_position_order").asc_nulls_last(), F.col("_result_id").asc_nulls_last()]
    order += tie_break(wide, exclude=[LOAD_BATCH, "driver_id", "race_id", "_position_order", "_result_id"])
    return first_per_key(wide, [LOAD_BATCH, "driver_id", "race_id"], order).drop("_position_order", "_result_id")


def calculated_batches(feeds: FeedTables, through: str | None = None, now: str | None = None) -> DataFrame:
    res = _results_with_snapshots(feeds, through, now)
    dims = {n: dimension_snapshots(feeds, n, through, now) for n in ("races", "drivers", "constructors")}
    return rescore_top_ten(res, dims["races"], dims["drivers"], dims["constructors"])


def calculated_state(
    feeds: FeedTables, through: str | None = None, now: str | None = None, first_run: str | None = None
) -> DataFrame:
    """The rescored mart after merging every batch up to ``through`` in order.

    A key's first batch fixes race_year, team_name, driver_name and
    created_date; its latest batch sets position, points and calculated_points.
    updated_date is set by the table's first run and by every later match; a
    key first inserted by a later run has NULL updated_date until matched.
    ``first_run`` is the batch that created the table (default: the first
    landing batch).
    """
    batches = calculated_batches(feeds, through, now)
    if first_run is None:
        first_run = feeds.batch_dates().where(
            F.lit(True) if through is None else F.col(BATCH_COL) <= F.lit(through)
        ).agg(F.min(BATCH_COL)).first()[0]
    merged = batches.groupBy(*CALCULATED_KEYS).agg(
        F.min(F.struct(LOAD_BATCH, "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct(LOAD_BATCH, "position", "points", "calculated_points")).alias("last"),
    )
    began, ended = F.col(f"first.{LOAD_BATCH}"), F.col(f"last.{LOAD_BATCH}")
    ts = load_time(now)
    updated = F.when((ended > began) | (began == F.lit(first_run)), ts)
    return merged.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id", "last.position", "last.points",
        "last.calculated_points", updated.cast("timestamp").alias("updated_date"), ts.alias("created_date"),
    )
