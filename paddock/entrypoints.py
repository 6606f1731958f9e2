"""Runnable jobs, one function per published query, each taking ``(spark, root)``.

``root`` is a folder holding one Parquet dataset per landing feed
(``circuits.parquet`` ... ``qualifying.parquet``), every row tagged with its
``batch_date``. Unless a job says otherwise it reports the state after the
latest landing batch. Jobs that maintain warehouse tables write them into a
fresh warehouse under the session's checkpoint folder and return what they
wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import create_table, write_files
from paddock.plans import gold as G
from paddock.plans import warehouse as W
from paddock.plans.bronze import to_bronze
from paddock.plans import upkeep as U
from paddock.plans.silver import SILVER_COLUMNS, conform, silver_state
from paddock.plans.strategy import undercut_report as undercuts
from paddock.session import scratch_path
from paddock.sources.feeds import FEEDS
from paddock.sources.raw import FeedTables


def _feeds(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, root)


def _fresh_warehouse(spark: SparkSession, label: str) -> W.Warehouse:
    """A warehouse with its own folder and its own database names, so that no other run's tables are touched."""
    path = scratch_path(spark, label)
    run = path.rsplit("-", 1)[-1]
    return W.Warehouse(spark, path, f"bronze_{run}", f"silver_{run}", f"gold_{run}")


def _read_back(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a written table's files with its catalog schema (partition values keep their types)."""
    return spark.read.schema(spark.table(table).schema).parquet(path)


def _materialise(spark: SparkSession, feeds: FeedTables, layer: str, name: str) -> DataFrame:
    """Write one table's state after the latest batch into a fresh warehouse and read it back."""
    wh = _fresh_warehouse(spark, f"{layer}-{name}")
    wh.create_layers()
    W.write_states(wh, feeds, tables=[(layer, name)])
    return _read_back(spark, wh.table(layer, name), wh.path(layer, name))


def _table_job(layer: str, name: str, columns: list[str]):
    def job(spark: SparkSession, root: str) -> DataFrame:
        feeds = _feeds(spark, root)
        return _materialise(spark, feeds, layer, name).select(*columns)

    job.__name__ = f"{layer}_{name}"
    job.__doc__ = f"The {layer} table ``{name}`` after loading every landing batch in order."
    return job


bronze_circuits = _table_job("bronze", "circuits", FEEDS["circuits"].bronze_columns)
bronze_constructors = _table_job("bronze", "constructors", FEEDS["constructors"].bronze_columns)
bronze_drivers = _table_job("bronze", "drivers", FEEDS["drivers"].bronze_columns)
bronze_races = _table_job("bronze", "races", FEEDS["races"].bronze_columns)
bronze_results = _table_job("bronze", "results", FEEDS["results"].bronze_columns)
bronze_lap_times = _table_job("bronze", "lap_times", FEEDS["lap_times"].bronze_columns)
bronze_pit_stops = _table_job("bronze", "pit_stops", FEEDS["pit_stops"].bronze_columns)
bronze_qualifying = _table_job("bronze", "qualifying", FEEDS["qualifying"].bronze_columns)

silver_circuits = _table_job("silver", "circuits", SILVER_COLUMNS["circuits"])
silver_constructors = _table_job("silver", "constructors", SILVER_COLUMNS["constructors"])
silver_drivers = _table_job("silver", "drivers", SILVER_COLUMNS["drivers"])
silver_races = _table_job("silver", "races", SILVER_COLUMNS["races"])
silver_results = _table_job("silver", "results", SILVER_COLUMNS["results"])
silver_lap_times = _table_job("silver", "lap_times", SILVER_COLUMNS["lap_times"])
silver_pit_stops = _table_job("silver", "pit_stops", SILVER_COLUMNS["pit_stops"])
silver_qualifying = _table_job("silver", "qualifying", SILVER_COLUMNS["qualifying"])

gold_race_results = _table_job("gold", "race_results", G.RACE_RESULTS_COLUMNS)
gold_driver_standings = _table_job("gold", "drivers_standings", G.DRIVER_STANDINGS_COLUMNS)
gold_constructor_standings = _table_job("gold", "constructor_standings", G.CONSTRUCTOR_STANDINGS_COLUMNS)
gold_calculated_race_results = _table_job("gold", "calculated_race_results", G.CALCULATED_COLUMNS)


def driver_standings_season(spark: SparkSession, root: str) -> DataFrame:
    """Season-scope driver standings over every published race result, written partitioned by season."""
    feeds = _feeds(spark, root)
    rr = G.race_results_state(feeds)
    out = G.driver_standings_season(rr)
    wh = _fresh_warehouse(spark, "season-standings")
    wh.create_layers()
    create_table(out, wh.table("gold", "drivers_standings_season"), ["race_year"], wh.path("gold", "drivers_standings_season"))
    return _read_back(spark, wh.table("gold", "drivers_standings_season"),
                      wh.path("gold", "drivers_standings_season")).select(*G.DRIVER_STANDINGS_COLUMNS)


def constructor_standings_season(spark: SparkSession, root: str) -> DataFrame:
    """Season-scope team standings over every published race result, written partitioned by season."""
    feeds = _feeds(spark, root)
    rr = G.race_results_state(feeds)
    out = G.constructor_standings_season(rr)
    wh = _fresh_warehouse(spark, "season-standings")
    wh.create_layers()
    name = "constructor_standings_season"
    create_table(out, wh.table("gold", name), ["race_year"], wh.path("gold", name))
    return _read_back(spark, wh.table("gold", name), wh.path("gold", name)).select(*G.CONSTRUCTOR_STANDINGS_COLUMNS)


def standings_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The published driver standings for reporting, newest season first (NULL seasons last)."""
    return gold_driver_standings(spark, root).orderBy(F.col("race_year").desc_nulls_last())


def export_marts_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the published race results as plain Parquet files (no catalog entry) and read them back."""
    feeds = _feeds(spark, root)
    rr = G.race_results_state(feeds).select(*G.RACE_RESULTS_COLUMNS)
    folder = scratch_path(spark, "export-race-results")
    write_files(rr, folder)
    return spark.read.parquet(folder)




# ---------------------------------------------------------------------------
# Race analytics over the conformed state after the latest batch
# ---------------------------------------------------------------------------

from paddock.plans import analytics as A
from paddock.plans import inputs as I


def driver_race_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and race: laps timed, best, mean and total lap time, and the lap of the best."""
    return A.driver_race_lap_stats(I.laps(_feeds(spark, root)))


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """The fastest timed lap of every race, with who set it and on which lap."""
    return A.fastest_lap_per_race(I.laps(_feeds(spark, root)))


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Spread of each driver's race pace, leaving out the opening lap and pit-stop laps."""
    f = _feeds(spark, root)
    return A.lap_time_consistency(I.laps(f), I.stops(f))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and lost on track per driver and race, from the lap-by-lap running order."""
    return A.lap_position_changes(I.laps(_feeds(spark, root)))


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    """Number of laps each driver led in each race."""
    return A.laps_led(I.laps(_feeds(spark, root)))


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed race time after every lap and the gap to the fastest elapsed time at that lap."""
    return A.gap_to_leader(I.laps(_feeds(spark, root)))


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stints between pit stops: bounds, laps and mean lap time."""
    f = _feeds(spark, root)
    return A.stint_summary(I.laps(f), I.stops(f))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and race: number of stops and total, shortest and longest stop time."""
    return A.pit_stop_summary(I.stops(_feeds(spark, root)))


def constructor_pit_performance(spark: SparkSession, root: str) -> DataFrame:
    """Pit crew performance per team and season: stops, median and mean stop time."""
    f = _feeds(spark, root)
    return A.constructor_pit_performance(I.stops(f), I.results(f), I.races(f))


def qualifying_best_times(spark: SparkSession, root: str) -> DataFrame:
    """The three qualifying session times in milliseconds and each car's best."""
    return A.qualifying_best_times(I.qualifying(_feeds(spark, root)))


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    """Places won or lost between grid and finish, per classified finisher."""
    return A.positions_gained(I.results(_feeds(spark, root)))


def grid_vs_finish_season(spark: SparkSession, root: str) -> DataFrame:
    """Per driver and season: starts, average grid, average finish and classified finishes."""
    f = _feeds(spark, root)
    return A.grid_vs_finish_season(I.results(f), I.races(f))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season: entries, retirements and retirement rate."""
    f = _feeds(spark, root)
    return A.constructor_reliability(I.results(f), I.races(f))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap ever timed at each circuit, with race, driver and lap."""
    f = _feeds(spark, root)
    return A.circuit_lap_records(I.laps(f), I.races(f))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per driver: starts, wins, podiums, points, poles and best finish."""
    f = _feeds(spark, root)
    return A.driver_career_summary(I.results(f), I.qualifying(f))


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The race calendar with circuit names and countries."""
    f = _feeds(spark, root)
    return A.season_calendar(I.races(f), I.circuits(f))


def race_time_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each classified result's race time checked against its lap times and lap count."""
    f = _feeds(spark, root)
    return A.race_time_reconciliation(I.results(f), I.laps(f))


def points_rescore(spark: SparkSession, root: str, scale=None) -> DataFrame:
    """Season driver totals and ranks under another points scale (default 10-8-6-5-4-3-2-1)."""
    f = _feeds(spark, root)
    return A.points_rescore(I.results(f), I.races(f), scale)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team, how often each pair of teammates finished ahead of the other."""
    f = _feeds(spark, root)
    return A.teammate_head_to_head(I.results(f), I.races(f))


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's running season points total after every race entered."""
    f = _feeds(spark, root)
    return A.championship_progression(I.results(f), I.races(f))


def championship_leader_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Who led each season's championship after every race date, and by how much."""
    f = _feeds(spark, root)
    return A.championship_leader_by_round(A.championship_progression(I.results(f), I.races(f)))


def season_points_gap(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's total, position and gap to the leader after every race date of each season."""
    f = _feeds(spark, root)
    return A.season_points_gap(A.championship_progression(I.results(f), I.races(f)))


# ---------------------------------------------------------------------------
# Data-quality reports and dimension history
# ---------------------------------------------------------------------------

from paddock.plans import changes as C
from paddock.plans import reports as R


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value profile of every raw feed column: NULLs, textual markers, blank padding."""
    return R.null_profile(_feeds(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and batch: rows delivered, exact repeats and repeated natural keys."""
    return R.duplicate_delivery_report(_feeds(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Race data delivered after the race weekend, and how late."""
    return R.late_arrival_report(_feeds(spark, root))


def orphan_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact and calendar rows whose ids name no known race, driver, team or circuit."""
    return R.orphan_fact_report(_feeds(spark, root))


def dimension_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute change between consecutive snapshots of circuits, teams and drivers."""
    return R.dimension_change_report(_feeds(spark, root))


def _history_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        hist = R.dimension_history(_feeds(spark, root), name)
        wh = _fresh_warehouse(spark, f"{name}-history")
        wh.create_layers()
        table = f"{name}_history"
        create_table(hist, wh.table("silver", table), path=wh.path("silver", table))
        return _read_back(spark, wh.table("silver", table), wh.path("silver", table))

    job.__name__ = f"{name}_history"
    job.__doc__ = f"Type-2 history of {name}, rebuilt from the raw snapshots and written as silver.{name}_history."
    return job


circuits_history = _history_job("circuits")
constructors_history = _history_job("constructors")
drivers_history = _history_job("drivers")


def constructor_history_scd_merge(spark: SparkSession, root: str, batch: str | None = None, merged: int = 2) -> DataFrame:
    """Merge the latest snapshots of teams, circuits and drivers into their stored histories; returns that of teams.

    The stored histories hold all snapshots before the last ``merged`` ones up to ``batch``.
    """
    feeds = _feeds(spark, root)
    wh = _fresh_warehouse(spark, "merged-history")
    wh.create_layers()
    for name in ("constructors", "circuits", "drivers"):
        table, path = wh.table("silver", f"{name}_history"), wh.path("silver", f"{name}_history")
        dates = sorted(r[0] for r in feeds.through(name, batch).select("batch_date").distinct().collect())
        if dates[:-merged]:
            stored = R.dimension_history(W._only_batches(feeds, dates[:-merged]), name).drop("is_current")
            create_table(stored, table, ["valid_to"], path)
        for date in dates[-merged:]:
            C.merge_snapshot(spark, conform(name, to_bronze(name, feeds.batch(name, date))), name, date, table, path)
    return C.history(spark, "constructors", wh.table("silver", "constructors_history"))


def results_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What each batch changed in the conformed results: new rows, and corrected rows with old and new values."""
    return C.results_change_feed(_feeds(spark, root))


def results_feed_validation(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Quarantine the latest batch's results rows with missing or unknown keys, with a reason.

    Passing rows are loaded into bronze.results; failing rows go to
    bronze.results_quarantine. Returns the quarantined rows.
    """
    feeds = _feeds(spark, root)
    batch = batch or feeds.last_batch()
    good, bad = R.results_feed_validation(feeds, batch)
    wh = _fresh_warehouse(spark, "results-validation")
    wh.create_layers()
    create_table(to_bronze("results", good), wh.table("bronze", "results"), ["ingestion_date"], wh.path("bronze", "results"))
    create_table(bad, wh.table("bronze", "results_quarantine"), path=wh.path("bronze", "results_quarantine"))
    return _read_back(spark, wh.table("bronze", "results_quarantine"), wh.path("bronze", "results_quarantine"))


# ---------------------------------------------------------------------------
# Warehouse operations
# ---------------------------------------------------------------------------


def _warehouse_through(spark: SparkSession, feeds: FeedTables, label: str, through: str | None) -> W.Warehouse:
    """A fresh warehouse holding the loads of every batch up to ``through`` (set-based backfill)."""
    wh = _fresh_warehouse(spark, label)
    wh.create_layers()
    if through is not None:
        W.backfill(wh, feeds, through)
    return wh


def load_batch(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Load the latest (or given) landing batch through all twenty tables, on top of a
    warehouse that holds every earlier batch; returns per-table row counts."""
    feeds = _feeds(spark, root)
    batches = feeds.batch_list()
    batch = batch or batches[-1]
    earlier = [b for b in batches if b < batch]
    wh = _warehouse_through(spark, feeds, "load-batch", earlier[-1] if earlier else None)
    W.load_batch(wh, feeds, batch)
    return wh.row_counts()


def backfill_missed_batch(spark: SparkSession, root: str, batch: str | None = None, missed: str | None = None) -> DataFrame:
    """Load a batch that was skipped while all others up to ``batch`` were loaded; returns the published race results.

    ``missed`` defaults to the latest earlier batch that brought a calendar, so that later batches depend on it.
    """
    from paddock.plans.missed import load_missed_batch

    feeds = _feeds(spark, root)
    batch = batch or feeds.last_batch()
    missed = missed or feeds.feed("races").where(F.col("batch_date") < F.lit(batch)).agg(F.max("batch_date")).first()[0]
    others = [b for b in feeds.batch_list() if b <= batch and b != missed]
    wh = _fresh_warehouse(spark, "missed-batch")
    W.rebuild_warehouse(wh, feeds, others)
    load_missed_batch(wh, feeds, missed)
    return wh.read("gold", "race_results").select(*G.RACE_RESULTS_COLUMNS)


def replay_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest batch a second time; tables stay as after the first load (bar load times)."""
    feeds = _feeds(spark, root)
    batches = feeds.batch_list()
    wh = _warehouse_through(spark, feeds, "replay", batches[-2] if len(batches) > 1 else None)
    W.load_batch(wh, feeds, batches[-1])
    W.load_batch(wh, feeds, batches[-1])
    return wh.row_counts()


def rebuild_warehouse(spark: SparkSession, root: str, batches: list[str] | None = None) -> DataFrame:
    """Drop and recreate the three layers, then load the batches (default: all) in order."""
    feeds = _feeds(spark, root)
    wh = _fresh_warehouse(spark, "rebuild")
    return W.rebuild_warehouse(wh, feeds, batches)


def table_state_as_of_batch(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The conformed results table as it stood after an earlier batch, rebuilt from the raw layer.

    The warehouse holds every batch; ``as_of`` defaults to the middle landing
    batch. Only raw partitions of batches up to ``as_of`` are read.
    """
    from paddock.operators.dedup import latest_per_key
    feeds = _feeds(spark, root)
    batches = feeds.batch_list()
    as_of = as_of or batches[len(batches) // 2]
    wh = _fresh_warehouse(spark, "as-of")
    wh.create_layers()
    W.backfill(wh, feeds, batches[-1], tables=[("bronze", "results"), ("silver", "results")])
    raw = wh.read("bronze", "results").where(F.col("ingestion_date") <= F.lit(as_of))
    return latest_per_key(conform("results", raw), FEEDS["results"].keys, "ingestion_date",
                          ignore=["ingestion_timestamp"]).select(*SILVER_COLUMNS["results"])


def compact_fact_partitions(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Compact the race-partitioned conformed lap table built by incremental loads; returns its rows."""
    from paddock.operators.compaction import compact_table

    feeds = _feeds(spark, root)
    batches = feeds.batch_list()
    batch = batch or batches[-1]
    earlier = [b for b in batches if b < batch]
    wh = _fresh_warehouse(spark, "compact")
    wh.create_layers()
    if earlier:
        W.write_states(wh, feeds, earlier[-1], tables=[("bronze", "lap_times"), ("silver", "lap_times")])
    W.load_bronze(wh, feeds, "lap_times", batch)
    W.load_silver(wh, "lap_times", batch)
    table = wh.table("silver", "lap_times")
    compact_table(spark, table, ["race_id"], f"{wh.path('silver', 'lap_times')}-compacted")
    return spark.table(table).select(*SILVER_COLUMNS["lap_times"])


def read_landing_files(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Write one batch of every feed as native landing files, read them back typed, as JSON rows."""
    from paddock.sources.landing import landing_round_trip

    feeds = _feeds(spark, root)
    batch = batch or feeds.last_batch()
    folder = scratch_path(spark, "landing")
    out = landing_round_trip(spark, feeds, batch, folder)
    # Materialise so the result does not depend on the scratch files staying put.
    return out.checkpoint(eager=True)


def undercut_report(spark: SparkSession, root: str) -> DataFrame:
    """Undercut attempts: stops just before the rival directly ahead, and whether they worked."""
    f = _feeds(spark, root)
    return undercuts(I.laps(f), I.stops(f))


def missing_race_data_report(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """What is still missing of the races held so far: whole races, and cars that one table knows and another lacks."""
    feeds = _feeds(spark, root)
    batch = batch or feeds.last_batch()
    return U.missing_race_data(*[silver_state(feeds, name, batch) for name in ("races", "results", "lap_times", "qualifying")], batch)


def repair_calculated_results(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Bring the published rescored results in line with corrected results and current names; returns the changes."""
    wh = _fresh_warehouse(spark, "repair")
    tables = [("silver", name) for name in ("results", "races", "drivers", "constructors")] + [("gold", "calculated_race_results")]
    W.write_states(wh, _feeds(spark, root), batch, tables=tables)
    return U.repair_calculated(wh)


def points_dashboard(spark: SparkSession, root: str, warehouse: W.Warehouse | None = None) -> DataFrame:
    """Entries, wins and points by season, team and driver with subtotals, from race results published earlier.

    An existing ``warehouse`` is opened and read as it is; without one, race results are published to a fresh one first.
    """
    if warehouse is None:
        warehouse = _fresh_warehouse(spark, "dashboard")
        W.write_states(warehouse, _feeds(spark, root), tables=[("gold", "race_results")])
    return U.points_dashboard(warehouse.read("gold", "race_results"))


#: Default dashboard query: each season's top five drivers from the published standings.
DEFAULT_MART_SQL = """
SELECT race_year, driver_name, driver_nationality, total_points, wins, rank
FROM {gold}.drivers_standings
WHERE rank <= 5
"""


def query_marts(spark: SparkSession, root: str, sql: str = DEFAULT_MART_SQL, warehouse: W.Warehouse | None = None) -> DataFrame:
    """Ad-hoc SQL over published marts, in which ``{bronze}``, ``{silver}`` and ``{gold}`` stand for the layers' databases.

    An existing ``warehouse`` is queried as it is; without one, a fresh one is loaded with every batch.
    """
    if warehouse is None:
        warehouse = _fresh_warehouse(spark, "marts")
        W.rebuild_warehouse(warehouse, _feeds(spark, root))
    for layer in ("bronze", "silver", "gold"):
        sql = sql.replace(f"{{{layer}}}", warehouse.db(layer))
    return spark.sql(sql)


# ---------------------------------------------------------------------------
# Streaming jobs (run until every delivered file is consumed)
# ---------------------------------------------------------------------------

from paddock.streaming import feeds as S


def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base = scratch_path(spark, label)
    return f"{base}/table", f"{base}/_checkpoint"


def _live_table(spark: SparkSession, layer: str, name: str) -> str:
    """A table name in a database of this run's own."""
    database = f"{layer}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    return f"{database}.{name}"


def stream_lap_times_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Continuously upsert lap-time deliveries into the conformed, race-partitioned lap table."""
    path, ckpt = _stream_paths(spark, "stream-laps")
    table = _live_table(spark, "silver", "lap_times_live")
    S.run_to_end(S.upsert_stream(spark, "lap_times", f"{root}/lap_times.parquet", table, path, ckpt))
    return _read_back(spark, table, path).select(*SILVER_COLUMNS["lap_times"])


def stream_results_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Continuously upsert result deliveries (late rows and corrections included) into the conformed table."""
    path, ckpt = _stream_paths(spark, "stream-results")
    table = _live_table(spark, "silver", "results_live")
    S.run_to_end(S.upsert_stream(spark, "results", f"{root}/results.parquet", table, path, ckpt))
    return _read_back(spark, table, path).select(*SILVER_COLUMNS["results"])


def stream_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Live running order: each car's latest lap, position and time per race."""
    path, ckpt = _stream_paths(spark, "stream-positions")
    table = _live_table(spark, "gold", "latest_positions_live")
    S.run_to_end(S.latest_positions_stream(spark, f"{root}/lap_times.parquet", table, path, ckpt))
    return _read_back(spark, table, path).select("race_id", "driver_id", "last_lap", "position", "milliseconds")


def stream_fastest_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for every lap that set a new fastest lap of its race, refreshed as laps stream in."""
    base = scratch_path(spark, "stream-records")
    state, records = _live_table(spark, "silver", "lap_times_records_state"), _live_table(spark, "gold", "fastest_lap_records_live")

    def compute(laps: DataFrame) -> DataFrame:
        from paddock.operators.dedup import any_null

        return S.fastest_lap_records(laps.where(~any_null(["race_id", "driver_id", "lap"])))

    hook = S.refresh_by_race(records, f"{base}/records", state, compute)
    S.run_to_end(S.upsert_stream(spark, "lap_times", f"{root}/lap_times.parquet", state, f"{base}/state", f"{base}/_checkpoint",
                                 after_batch=hook))
    return spark.table(records).select(
        "race_id", "lap", "driver_id", "milliseconds", "previous_best_ms")


def live_standings_of(results_state: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings from conformed results: races, points, wins and rank per driver."""
    from paddock.operators.ranking import rank_within
    from paddock.plans.silver import one_result_per_driver_race

    r = one_result_per_driver_race(results_state).join(races.select("race_id", "race_year"), "race_id")
    totals = r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.count(F.when(F.col("position") == 1, True)).alias("wins"),
    )
    return rank_within(totals, ["race_year"], ["points", "wins"])


def stream_live_standings(spark: SparkSession, root: str) -> DataFrame:
    """Live season standings; corrections and late results revise the seasons they touch."""
    base = scratch_path(spark, "stream-standings")
    state, standings = _live_table(spark, "silver", "results_standings_state"), _live_table(spark, "gold", "live_standings")
    races = I.races(_feeds(spark, root)).checkpoint(eager=True)
    hook = S.refresh_seasons(standings, f"{base}/standings", state, races,
                             lambda rows: live_standings_of(rows, races))
    S.run_to_end(S.upsert_stream(spark, "results", f"{root}/results.parquet", state, f"{base}/state", f"{base}/_checkpoint",
                                 after_batch=hook))
    return spark.table(standings).select(
        "race_year", "driver_id", "races", "points", "wins", "rank")


# ---------------------------------------------------------------------------
# Approximate aggregates
# ---------------------------------------------------------------------------

from paddock.plans import sketches as K


def approx_distinct_drivers_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct drivers who set a lap at each circuit."""
    f = _feeds(spark, root)
    return K.approx_distinct_drivers_per_circuit(I.laps(f), I.races(f))


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per circuit over all seasons."""
    f = _feeds(spark, root)
    return K.approx_lap_time_quantiles(I.laps(f), I.races(f))


def approx_frequent_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Finishing statuses that make up at least one percent of delivered result rows."""
    return K.approx_frequent_statuses(_feeds(spark, root).feed("results"))


# ---------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------

from paddock.plans import ratings as T


def elo_driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Multi-player Elo rating of every driver, updated race by race in calendar order."""
    f = _feeds(spark, root)
    return T.elo_ratings(spark, T.race_field(I.results(f), I.races(f)), scratch_path(spark, "elo"))


def driver_strength_pairwise(spark: SparkSession, root: str) -> DataFrame:
    """Per-season Bradley-Terry strength from who finished directly ahead of whom."""
    f = _feeds(spark, root)
    return T.pairwise_strengths(T.adjacent_comparisons(I.results(f), I.races(f)), scratch_path(spark, "pairs"))


def driver_car_effects(spark: SparkSession, root: str) -> DataFrame:
    """How much of the field each driver, and each team in a season, beats once the other is accounted for."""
    f = _feeds(spark, root)
    return T.car_effects(I.results(f), I.races(f), scratch_path(spark, "car-effects"))


def head_to_head_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per-season random-walk score over the graph of drivers beaten by the car directly ahead."""
    f = _feeds(spark, root)
    return T.head_to_head_scores(T.adjacent_comparisons(I.results(f), I.races(f)), scratch_path(spark, "walk"))


# ---------------------------------------------------------------------------
# Learned models
# ---------------------------------------------------------------------------

from paddock.plans import models as M


def _features(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root)
    return M.race_features(I.results(f), I.qualifying(f), I.races(f)).checkpoint(eager=True)


def predict_finish_position(spark: SparkSession, root: str) -> DataFrame:
    """Finishing order of the final season's races, learned from grid, qualifying and earlier form."""
    return M.predict_finish_order(_features(spark, root))


def predict_retirement(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a car is not classified, for the second half of the final season."""
    return M.predict_retirement(_features(spark, root))


def lap_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Laps whose time is anomalous for the driver, the circuit and the race conditions."""
    f = _feeds(spark, root)
    races = I.races(f)
    return M.lap_time_anomalies(I.laps(f), I.stops(f), races)


def one_result_per_driver_race(spark: SparkSession, root: str) -> DataFrame:
    """One conformed result per driver and race after the latest batch: the best finish."""
    return I.results(_feeds(spark, root)).select(*SILVER_COLUMNS["results"])
