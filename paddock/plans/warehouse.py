"""The three-layer warehouse and its batch loads.

A :class:`Warehouse` is a root folder plus three catalog databases (``bronze``,
``silver``, ``gold`` by default). All twenty tables are Parquet tables at
fixed paths under the root, so they can be re-registered or read as files.

Two ways fill it, with identical results:

* :func:`load_batch` takes one landing batch through all twenty table jobs in
  layer order, each an incremental write (snapshot overwrite, batch-partition
  replace, or partition-scoped upsert). Every committed table load is recorded
  in a load log, which makes :func:`resume_load` possible after a crash.
* :func:`backfill` writes every table's state after a given batch in one
  set-based pass per table, instead of replaying hundreds of batches from a
  driver-side loop. It is how :func:`rebuild_warehouse` recreates a warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sinks import (
    append_note, create_table, ensure_database, give_up_table, is_table, overwrite_table, read_if_written, replace_partition_rows,
)
from paddock.operators.upsert import touched_partitions, upsert_all, upsert_columns, upsert_table
from paddock.plans import gold as G
from paddock.plans.bronze import bronze_batch, bronze_state, is_append, load_time
from paddock.plans.silver import conform, fact_batch_source, silver_state
from paddock.sources.feeds import FACT_FEEDS, FEED_ORDER, FEEDS, LOAD_BATCH, LOAD_TS, SNAPSHOT_FEEDS
from paddock.sources.raw import FeedTables

GOLD_TABLES = ("race_results", "drivers_standings", "constructor_standings", "calculated_race_results")
#: (layer, table) in load order: eight raw, eight conformed, four published.
ALL_TABLES = (
    [("bronze", n) for n in FEED_ORDER] + [("silver", n) for n in FEED_ORDER] + [("gold", n) for n in GOLD_TABLES]
)
LOG_SCHEMA = "batch STRING, layer STRING, table_name STRING, committed_at TIMESTAMP"
#: Logged in place of a layer when a rebuild starts; earlier entries no longer count.
REBUILD = "rebuild"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def db(self, layer: str) -> str:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[layer]

    def table(self, layer: str, name: str) -> str:
        return f"{self.db(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_load_log"

    def create_layers(self) -> None:
        """Create the three layer databases if absent, with the tables that earlier sessions left on disk."""
        for layer in ("bronze", "silver", "gold"):
            ensure_database(self.spark, self.db(layer), f"{self.root}/{layer}")
        for layer, name in ALL_TABLES:
            is_table(self.spark, self.table(layer, name), self.path(layer, name))

    def drop_layers(self) -> None:
        """Drop the layer databases and their table entries; files are replaced by the next load."""
        for layer in ("bronze", "silver", "gold"):
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.db(layer)} CASCADE")
        for layer, name in ALL_TABLES:
            give_up_table(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def row_counts(self) -> DataFrame:
        """One row per table: (layer, table_name, row_count); 0 for a table never created.

        All counts run as one job (a union of per-table partial counts).
        """
        schema = "layer STRING, table_name STRING, row_count BIGINT"
        counts = [
            self.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            for layer, name in ALL_TABLES if self.exists(layer, name)
        ]
        missing = [(layer, name, 0) for layer, name in ALL_TABLES if not self.exists(layer, name)]
        out = self.spark.createDataFrame(missing, schema)
        for c in counts:
            out = out.unionByName(c)
        order = {t: i for i, t in enumerate(ALL_TABLES)}
        rows = sorted(((r["layer"], r["table_name"], r["row_count"]) for r in out.collect()),
                      key=lambda r: order[(r[0], r[1])])
        return self.spark.createDataFrame(rows, schema)

    # -- load log ---------------------------------------------------------
    def committed(self) -> DataFrame:
        """Table loads logged since the latest rebuild; none if nothing was ever logged."""
        log = read_if_written(self.spark, self.log_path, LOG_SCHEMA)
        started = log.where(F.col("layer") == REBUILD).agg(F.max("committed_at")).first()[0]
        loads = log.where(F.col("layer") != REBUILD)
        return loads if started is None else loads.where(F.col("committed_at") > F.lit(started))

    def record(self, batch: str, layer: str, name: str) -> None:
        """Mark one table load of one batch as committed (one small appended file)."""
        append_note(self.spark, self.log_path, batch=batch, layer=layer, table_name=name, committed_at=F.current_timestamp())


# ---------------------------------------------------------------------------
# Incremental table jobs (one batch)
# ---------------------------------------------------------------------------


def _empty(spark: SparkSession, like: DataFrame) -> DataFrame:
    return spark.createDataFrame([], like.schema)


def load_bronze(wh: Warehouse, feeds: FeedTables, name: str, batch: str, now: str | None = None) -> None:
    """Raw load of one feed for one batch: snapshot overwrite, or batch-partition replace for facts."""
    rows = bronze_batch(feeds, name, batch, now)
    table, path = wh.table("bronze", name), wh.path("bronze", name)
    if is_append(name):
        replace_partition_rows(rows, table, [LOAD_BATCH], path=path, evolve=(name == "lap_times"))
    elif rows.limit(1).count() > 0:
        overwrite_table(rows, table, path=path)
    elif not wh.exists("bronze", name):
        create_table(_empty(wh.spark, rows), table, path=path)


def load_silver(wh: Warehouse, name: str, batch: str) -> None:
    """Conform one feed: snapshots are rewritten from raw; facts upsert the batch's rows."""
    spec = FEEDS[name]
    table, path = wh.table("silver", name), wh.path("silver", name)
    bronze = wh.read("bronze", name)
    if name in SNAPSHOT_FEEDS:
        overwrite_table(conform(name, bronze).dropDuplicates(), table, path=path)
        return
    src = fact_batch_source(name, conform(name, bronze.where(F.col(LOAD_BATCH) == F.lit(batch))))
    upsert_table(
        wh.spark, src, table, spec.keys, spec.partition_by, path=path,
        merge=lambda t, s: upsert_all(t, s, spec.keys, LOAD_BATCH, batch),
    )


def _current(df: DataFrame) -> DataFrame:
    return df.withColumn(G.SNAP, F.lit("current"))


def _batch_races(wh: Warehouse, batch: str) -> DataFrame:
    """The races of which a batch delivered results, from the batch's own partition of the raw layer."""
    return wh.read("bronze", "results").where(F.col(LOAD_BATCH) == F.lit(batch)).select(F.col("raceId").alias("race_id"))


def _of_batch(wh: Warehouse, layer: str, name: str, batch: str) -> DataFrame:
    """A batch's rows of a table partitioned by race; only partitions of the batch's races are read."""
    return touched_partitions(wh.read(layer, name), _batch_races(wh, batch), ["race_id"]).where(F.col(LOAD_BATCH) == F.lit(batch))


def _results_current(wh: Warehouse, batch: str) -> DataFrame:
    res = _of_batch(wh, "silver", "results", batch)
    return res.withColumns({f"snap_{n}": F.lit("current") for n in SNAPSHOT_FEEDS})


def load_race_results(wh: Warehouse, batch: str, now: str | None = None) -> None:
    dims = {n: _current(wh.read("silver", n)) for n in SNAPSHOT_FEEDS}
    src = G.publish_race_results(
        _results_current(wh, batch), dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], now
    )
    upsert_table(
        wh.spark, src, wh.table("gold", "race_results"), G.RACE_RESULTS_KEYS, ["race_id"],
        path=wh.path("gold", "race_results"),
        merge=lambda t, s: upsert_all(t, s, G.RACE_RESULTS_KEYS, LOAD_BATCH, batch),
    )


def _standings_job(wh: Warehouse, batch: str, name: str, entrant: list[str], total: str, keys, columns, now):
    rr = _of_batch(wh, "gold", "race_results", batch)
    src = G._standings_by_batch(rr, entrant, total).withColumn(LOAD_TS, load_time(now))
    src = src.select(*columns, LOAD_TS, LOAD_BATCH)
    upsert_table(
        wh.spark, src, wh.table("gold", name), keys, ["race_year"], path=wh.path("gold", name),
        merge=lambda t, s: upsert_all(t, s, keys, LOAD_BATCH, batch),
    )


def load_driver_standings(wh: Warehouse, batch: str, now: str | None = None) -> None:
    _standings_job(wh, batch, "drivers_standings", ["driver_name", "driver_nationality"], "total_points",
                   G.DRIVER_STANDINGS_KEYS, G.DRIVER_STANDINGS_COLUMNS, now)


def load_constructor_standings(wh: Warehouse, batch: str, now: str | None = None) -> None:
    _standings_job(wh, batch, "constructor_standings", ["team"], "points",
                   G.CONSTRUCTOR_STANDINGS_KEYS, G.CONSTRUCTOR_STANDINGS_COLUMNS, now)


def load_calculated(wh: Warehouse, batch: str, now: str | None = None) -> None:
    """Rescored top ten: create on first load; afterwards update only position, points,
    calculated_points and updated_date on a match, and insert new keys with NULL updated_date."""
    dims = {n: _current(wh.read("silver", n)) for n in ("races", "drivers", "constructors")}
    src = G.rescore_top_ten(_results_current(wh, batch), dims["races"], dims["drivers"], dims["constructors"])
    ts = load_time(now)
    table = wh.table("gold", "calculated_race_results")
    if not wh.exists("gold", "calculated_race_results"):
        first = src.select(*G.CALCULATED_COLUMNS[:-2], ts.alias("updated_date"), ts.alias("created_date"))
        create_table(first, table, ["race_id"], wh.path("gold", "calculated_race_results"))
        return
    update = {"position": F.col("s.position"), "points": F.col("s.points"),
              "calculated_points": F.col("s.calculated_points"), "updated_date": ts}
    insert = {c: F.col(f"s.{c}") for c in G.CALCULATED_COLUMNS[:-2]}
    insert["created_date"] = ts
    upsert_table(
        wh.spark, src.drop(LOAD_BATCH), table, G.CALCULATED_KEYS, ["race_id"],
        merge=lambda t, s: upsert_columns(t, s, G.CALCULATED_KEYS, update, insert),
    )


def _run_table(wh: Warehouse, feeds: FeedTables, batch: str, layer: str, name: str, now: str | None) -> None:
    if layer == "bronze":
        load_bronze(wh, feeds, name, batch, now)
    elif layer == "silver":
        load_silver(wh, name, batch)
    else:
        {
            "race_results": load_race_results,
            "drivers_standings": load_driver_standings,
            "constructor_standings": load_constructor_standings,
            "calculated_race_results": load_calculated,
        }[name](wh, batch, now)


def load_batch(wh: Warehouse, feeds: FeedTables, batch: str, now: str | None = None, skip=frozenset()) -> None:
    """Take one landing batch through all twenty tables in layer order, logging each commit.

    ``skip`` lists (layer, table) loads already committed for this batch.
    """
    wh.create_layers()
    for layer, name in ALL_TABLES:
        if (layer, name) in skip:
            continue
        _run_table(wh, feeds, batch, layer, name, now)
        wh.record(batch, layer, name)


def resume_load(wh: Warehouse, feeds: FeedTables, batches: list[str], now: str | None = None) -> None:
    """Finish an interrupted run over ``batches``: redo every table load not logged as committed.

    Each table job is idempotent for its batch (snapshot overwrite, batch
    partition replace, keyed upsert that also replaces its own batch's
    unmatchable rows), so redoing a load whose write landed but whose log entry
    did not is safe.
    """
    done = {(r["batch"], r["layer"], r["table_name"]) for r in wh.committed().where(
        F.col("batch").isin(batches)).collect()}
    for b in sorted(batches):
        skip = frozenset((layer, name) for (bb, layer, name) in done if bb == b)
        if len(skip) < len(ALL_TABLES):
            load_batch(wh, feeds, b, now, skip)


# ---------------------------------------------------------------------------
# Set-based backfill
# ---------------------------------------------------------------------------


def table_state(feeds: FeedTables, layer: str, name: str, through: str | None, now: str | None = None) -> DataFrame:
    """The contents of one warehouse table after loading every batch up to ``through``."""
    if layer == "bronze":
        return bronze_state(feeds, name, through, now)
    if layer == "silver":
        return silver_state(feeds, name, through, now)
    if name == "race_results":
        return G.race_results_state(feeds, through, now)
    if name == "drivers_standings":
        return G.driver_standings_batch_scope(G.race_results_batches(feeds, through, now)).withColumns(
            {LOAD_TS: load_time(now)}
        )
    if name == "constructor_standings":
        return G.constructor_standings_batch_scope(G.race_results_batches(feeds, through, now)).withColumns(
            {LOAD_TS: load_time(now)}
        )
    return G.calculated_state(feeds, through, now)


def _layout(layer: str, name: str) -> list[str]:
    if layer == "bronze":
        return [LOAD_BATCH] if name in FACT_FEEDS else []
    if layer == "silver":
        return list(FEEDS[name].partition_by)
    return {"race_results": ["race_id"], "drivers_standings": ["race_year"],
            "constructor_standings": ["race_year"], "calculated_race_results": ["race_id"]}[name]


def _with_standing_batch(batches: DataFrame, name: str, now: str | None) -> DataFrame:
    """Standings rows carry the batch that last wrote them (needed for idempotent reloads).

    ``batches`` is what every batch published to race results.
    """
    entrant, total, keys, cols = (
        (["driver_name", "driver_nationality"], "total_points", G.DRIVER_STANDINGS_KEYS, G.DRIVER_STANDINGS_COLUMNS)
        if name == "drivers_standings"
        else (["team"], "points", G.CONSTRUCTOR_STANDINGS_KEYS, G.CONSTRUCTOR_STANDINGS_COLUMNS)
    )
    per_batch = G._standings_by_batch(batches, entrant, total)
    return G.latest_batch_rows(per_batch, keys).select(*cols, load_time(now).alias(LOAD_TS), LOAD_BATCH)


_FROM_PUBLISHED = (("gold", "race_results"), ("gold", "drivers_standings"), ("gold", "constructor_standings"))


def write_states(
    wh: Warehouse, feeds: FeedTables, through: str | None = None, now: str | None = None, tables=ALL_TABLES
) -> None:
    """Write every table's state after ``through`` (default: the latest batch), one set-based job per table."""
    wh.create_layers()
    published = None
    shared = [t for t in tables if t in _FROM_PUBLISHED]
    for layer, name in tables:
        if (layer, name) in _FROM_PUBLISHED:
            if published is None:
                published = G.race_results_batches(feeds, through, now)
                if len(shared) > 1:
                    # Race results and both standings derive from the same per-batch rows:
                    # compute them once, on the session's (shared) checkpoint storage.
                    published = published.checkpoint(eager=True)
            if name == "race_results":
                df = G.latest_batch_rows(published, G.RACE_RESULTS_KEYS)
            else:
                df = _with_standing_batch(published, name, now)
        else:
            df = table_state(feeds, layer, name, through, now)
        create_table(df, wh.table(layer, name), _layout(layer, name), wh.path(layer, name))


def backfill(wh: Warehouse, feeds: FeedTables, through: str, now: str | None = None, tables=ALL_TABLES) -> None:
    """Write every table's state after ``through`` and log the batches it covers as committed,
    so incremental loads can continue from there."""
    write_states(wh, feeds, through, now, tables)
    covered = [b for b in feeds.batch_list() if b <= through]
    rows = [(b, layer, name) for b in covered for layer, name in tables]
    if rows:
        (wh.spark.createDataFrame(rows, "batch STRING, layer STRING, table_name STRING")
         .withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(wh.log_path))


def rebuild_warehouse(
    wh: Warehouse, feeds: FeedTables, batches: list[str] | None = None, now: str | None = None, incremental=False
) -> DataFrame:
    """Drop and recreate the layers, then load ``batches`` (default: all) in ascending order.

    By default the batches are applied set-based in one pass per table, which
    equals loading them one by one; ``incremental=True`` replays
    :func:`load_batch` per batch instead.
    """
    batches = sorted(batches) if batches is not None else feeds.batch_list()
    wh.drop_layers()
    wh.create_layers()
    wh.record("", REBUILD, "")
    if not batches:
        return wh.row_counts()
    if incremental:
        for b in batches:
            load_batch(wh, feeds, b, now)
    else:
        selected = _only_batches(feeds, batches)
        backfill(wh, selected, batches[-1], now)
    return wh.row_counts()


class _SelectedBatches(FeedTables):
    """Feed tables restricted to a chosen set of landing batches."""

    def __init__(self, base: FeedTables, batches: list[str]):
        super().__init__(base.spark, base.root)
        self._base = base
        self._batches = batches

    def feed(self, name: str) -> DataFrame:
        return self._base.feed(name).where(F.col("batch_date").isin(self._batches))


def _only_batches(feeds: FeedTables, batches: list[str]) -> FeedTables:
    return _SelectedBatches(feeds, batches)

