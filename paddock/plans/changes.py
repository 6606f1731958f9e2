"""What each landing batch changed: a change feed of the conformed results, and dimension histories kept by merging.

Both compare a delivery with the one before it, key by key, so that downstream tables can be kept current without
reading any table whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.dedup import any_null, unambiguous
from paddock.operators.sinks import create_table, is_table
from paddock.operators.upsert import checkpointed, empty_partitions, finish_pending, overwrite_partitions
from paddock.plans.bronze import to_bronze
from paddock.plans.reports import HISTORY_ATTRIBUTES, HISTORY_ID
from paddock.plans.silver import SILVER_COLUMNS, conform
from paddock.sources.feeds import BATCH_COL, FEEDS, LOAD_BATCH, LOAD_TS
from paddock.sources.raw import FeedTables

RESULT_COLUMNS = [c for c in SILVER_COLUMNS["results"] if c not in (LOAD_TS, LOAD_BATCH)]


def results_change_feed(feeds: FeedTables) -> DataFrame:
    """New results, and corrected ones with their old and new values, by the batch that brought them.

    A key for which some batch holds two differing rows has no telling state and is left out. Rows that lack a part
    of their key match nothing: each batch's distinct ones are new. One shuffle by key serves all steps.
    """
    keys = list(FEEDS["results"].keys)
    rows = conform("results", to_bronze("results", feeds.feed("results"))).select(*RESULT_COLUMNS, F.col(LOAD_BATCH).alias(BATCH_COL))
    # Rows without a whole key are dealt by all their values instead, as they may be many.
    apart = F.when(any_null(keys), F.xxhash64(*rows.columns))
    rows = rows.withColumn("apart", apart).repartition(*keys, "apart").dropDuplicates()
    key = Window.partitionBy(*keys, "apart")
    in_order = key.orderBy(BATCH_COL)
    values = F.struct(*RESULT_COLUMNS)
    compared = rows.select(
        BATCH_COL, *keys, "apart", values.alias("new"), F.lag(values).over(in_order).alias("old"),
        (F.lag(BATCH_COL).over(in_order) == F.col(BATCH_COL)).alias("twice"),
    )
    whole = F.col("apart").isNull()
    telling = compared.withColumn("unclear", F.max("twice").over(key)).where(~whole | ~F.coalesce("unclear", F.lit(False)))
    insert = F.array(F.struct(F.lit("insert").alias("change"), F.col("new").alias("row")))
    update = F.array(
        F.struct(F.lit("update_before").alias("change"), F.col("old").alias("row")),
        F.struct(F.lit("update_after").alias("change"), F.col("new").alias("row")),
    )
    changes = F.when(~whole | F.col("old").isNull(), insert).when(~F.col("old").eqNullSafe(F.col("new")), update)
    return telling.select(BATCH_COL, F.inline(changes)).select(BATCH_COL, "change", "row.*")


RESULTS_CHANGE_FEED_SQL = """
WITH delivered AS (
  SELECT DISTINCT batch_date, resultId AS result_id, raceId AS race_id, struct_pack(
    result_id := resultId, race_id := raceId, driver_id := driverId, constructor_id := constructorId, number := number,
    grid := grid, position := position, position_text := positionText, position_order := positionOrder, points := points,
    laps := laps, time := time, milliseconds := milliseconds, fastest_lap := fastestLap, rank := rank,
    fastest_lap_time := fastestLapTime, fastest_lap_speed := fastestLapSpeed) AS new
  FROM results),
unclear AS (
  SELECT result_id, race_id FROM delivered GROUP BY result_id, race_id, batch_date HAVING count(*) > 1),
keyed AS (
  SELECT batch_date, new, lag(new) OVER (PARTITION BY result_id, race_id ORDER BY batch_date) AS old
  FROM delivered d ANTI JOIN unclear u ON d.result_id = u.result_id AND d.race_id = u.race_id
  WHERE result_id IS NOT NULL AND race_id IS NOT NULL),
feed AS (
  SELECT batch_date, 'insert' AS change, new AS r FROM keyed WHERE old IS NULL
  UNION ALL SELECT batch_date, 'insert', new FROM delivered WHERE result_id IS NULL OR race_id IS NULL
  UNION ALL SELECT batch_date, 'update_before', old FROM keyed WHERE old IS NOT NULL AND old IS DISTINCT FROM new
  UNION ALL SELECT batch_date, 'update_after', new FROM keyed WHERE old IS NOT NULL AND old IS DISTINCT FROM new)
SELECT batch_date, change, unnest(r) FROM feed"""


def merge_snapshot(spark: SparkSession, snapshot: DataFrame, name: str, batch: str, table: str, path: str) -> None:
    """Bring the type-2 history of a dimension up to date with its conformed ``snapshot`` of ``batch``.

    A version closes when its id is absent or different, and opens when an id appears or changes. The history is laid
    out by ``valid_to``, so a merge reads the open versions alone, writes those that it closes into a partition of their
    own, and never touches a closed one. Merging the latest snapshot again changes nothing.

    Repeated rows count once. Null ids are ignored, and so are ids with two differing versions in the snapshot.
    """
    key, attributes = HISTORY_ID[name], HISTORY_ATTRIBUTES[name]
    columns = [key, *attributes]
    shown = unambiguous(snapshot.where(F.col(key).isNotNull()).select(*columns), [key])
    if not is_table(spark, table, path):
        opened = shown.withColumns({"valid_from": F.lit(batch), "valid_to": F.lit(None).cast("string")})
        create_table(opened, table, ["valid_to"], path)
        return
    finish_pending(spark, table)
    current = spark.table(table).where("valid_to is null")
    pairs = current.alias("old").join(shown.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")

    def version(side: str, start: Column, end: str | None) -> Column:
        values = [F.col(f"{side}.{c}").alias(c) for c in columns]
        return F.array(F.struct(*values, start.alias("valid_from"), F.lit(end).cast("string").alias("valid_to")))

    kept = version("old", F.col("old.valid_from"), None)
    closed = version("old", F.col("old.valid_from"), batch)
    opened = version("new", F.lit(batch), None)
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    gone, fresh = F.col(f"new.{key}").isNull(), F.col(f"old.{key}").isNull()
    merged = checkpointed(pairs.select(F.inline(F.when(same, kept).when(gone, closed).when(fresh, opened).otherwise(F.concat(closed, opened)))))
    overwrite_partitions(spark, merged, table)
    if merged.where("valid_to is null").isEmpty():
        empty_partitions(spark, table, current.select("valid_to").limit(1))


def history(spark: SparkSession, name: str, table: str) -> DataFrame:
    """A merged history with all its versions."""
    columns = [HISTORY_ID[name], *HISTORY_ATTRIBUTES[name], "valid_from", "valid_to"]
    return spark.table(table).select(*columns, F.col("valid_to").isNull().alias("is_current"))
