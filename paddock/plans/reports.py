"""Data-quality reports over the raw feeds and the dimension history (type-2) builders.

Reports read the raw deliveries directly (every batch, every row) so they can
describe exactly what arrived: missing values, repeats, late deliveries,
dangling ids and attribute changes between snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.dedup import any_null
from paddock.sources.feeds import BATCH_COL, FEED_ORDER, FEEDS, FACT_FEEDS
from paddock.sources.raw import FeedTables

MISSING_MARKER = "\\N"  # the feeds' textual "missing" marker: backslash followed by N


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Missing values
# ---------------------------------------------------------------------------


def null_profile(feeds: FeedTables) -> DataFrame:
    """Per raw feed column: rows, NULLs, textual missing markers and blank-padded text.

    One aggregation pass per feed computes every column's counters; the wide
    result row is unpivoted with ``stack``.
    """
    frames = []
    for name in FEED_ORDER:
        df = feeds.feed(name)
        fields = [f for f in df.schema.fields]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count(F.when(c.isNull(), True)).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                marker = (c == F.lit(MISSING_MARKER)) | (F.trim(c) == F.lit(""))
                aggs.append(F.count(F.when(marker, True)).alias(f"m{i}"))
                aggs.append(F.count(F.when(c != F.trim(c), True)).alias(f"b{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"m{i}"))
                aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', n{i}, m{i}, b{i}" for i, f in enumerate(fields))
        frames.append(wide.selectExpr(
            f"'{name}' AS table_name", "_rows AS row_count",
            f"stack({len(fields)}, {stack}) AS (column_name, null_count, marker_count, blank_padded)",
        ))
    return _union(frames).select(
        "table_name", "column_name", "row_count",
        F.col("null_count").cast("bigint"), F.col("marker_count").cast("bigint"), F.col("blank_padded").cast("bigint"),
    )


# ---------------------------------------------------------------------------
# Repeats and late deliveries
# ---------------------------------------------------------------------------


def duplicate_delivery_report(feeds: FeedTables) -> DataFrame:
    """Per feed and batch: rows, exact repeats, key repeats, NULL-key rows and redelivered keys."""
    frames = []
    for name in FEED_ORDER:
        spec = FEEDS[name]
        df = feeds.feed(name)
        keys = list(spec.raw_keys)
        per_batch = df.groupBy(BATCH_COL).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(any_null(keys), True)).alias("null_key_rows"),
        )
        distinct_rows = df.distinct().groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("_distinct_rows"))
        keyed = df.where(~any_null(keys)).select(BATCH_COL, *keys).distinct()
        distinct_keys = keyed.groupBy(BATCH_COL).agg(F.count(F.lit(1)).alias("_distinct_keys"))
        first_seen = keyed.groupBy(*keys).agg(F.min(BATCH_COL).alias("_first"))
        redelivered = keyed.join(first_seen, keys).where(F.col(BATCH_COL) > F.col("_first")).groupBy(
            BATCH_COL
        ).agg(F.count(F.lit(1)).alias("redelivered_keys"))
        out = (
            per_batch.join(distinct_rows, BATCH_COL, "left")
            .join(distinct_keys, BATCH_COL, "left")
            .join(redelivered, BATCH_COL, "left")
        )
        frames.append(out.select(
            F.lit(name).alias("table_name"), BATCH_COL, "row_count",
            (F.col("row_count") - F.col("_distinct_rows")).alias("exact_repeats"),
            (F.col("row_count") - F.coalesce(F.col("_distinct_keys"), F.lit(0)) - F.col("null_key_rows")).alias(
                "key_repeats"
            ),
            "null_key_rows",
            F.coalesce(F.col("redelivered_keys"), F.lit(0)).cast("bigint").alias("redelivered_keys"),
        ))
    return _union(frames)


def late_arrival_report(feeds: FeedTables) -> DataFrame:
    """Race data delivered in a batch after the race date, per feed, race and batch."""
    races = feeds.feed("races").select("raceId", "date", BATCH_COL)
    w = Window.partitionBy("raceId")
    latest = races.withColumn("_last", F.max(BATCH_COL).over(w)).where(F.col(BATCH_COL) == F.col("_last"))
    # A race date counts only when the latest snapshot holding the race agrees on one date.
    dates = latest.where(F.col("raceId").isNotNull()).groupBy("raceId").agg(
        F.min("date").alias("race_date"), F.max("date").alias("_max_date")
    ).where(F.col("race_date").isNotNull() & (F.col("race_date") == F.col("_max_date"))).drop("_max_date")
    frames = []
    for name in FACT_FEEDS:
        rows = feeds.feed(name).where(F.col("raceId").isNotNull()).groupBy("raceId", BATCH_COL).agg(
            F.count(F.lit(1)).alias("late_rows")
        )
        frames.append(rows.join(dates, "raceId").where(F.to_date(BATCH_COL) > F.col("race_date")).select(
            F.lit(name).alias("table_name"), F.col("raceId").alias("race_id"), BATCH_COL, "race_date", "late_rows",
            F.datediff(F.to_date(BATCH_COL), F.col("race_date")).alias("days_late"),
        ))
    return _union(frames)


# ---------------------------------------------------------------------------
# Referential integrity
# ---------------------------------------------------------------------------

#: (fact feed, id column, referenced feed, referenced id column)
ORPHAN_CHECKS = [
    ("results", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
]


def orphan_fact_report(feeds: FeedTables) -> DataFrame:
    """Rows whose id names nothing any delivery of the referenced feed knows, per checked pair."""
    frames = []
    for table, col, ref, ref_col in ORPHAN_CHECKS:
        known = feeds.feed(ref).where(F.col(ref_col).isNotNull()).select(
            F.col(ref_col).alias("_id"), F.lit(True).alias("_known")
        ).distinct()
        ids = feeds.feed(table).groupBy(F.col(col).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        flagged = ids.join(known, "_id", "left")
        orphan = F.col("_id").isNotNull() & F.col("_known").isNull()
        frames.append(flagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, True)).alias("orphan_ids"),
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                 "orphan_rows", "orphan_ids", "null_rows"))
    return _union(frames)


def results_feed_validation(feeds: FeedTables, batch: str) -> tuple[DataFrame, DataFrame]:
    """Split one batch's results rows into (passing, failing-with-reason), first broken rule wins.

    Rules, in order: NULL result or race id; race unknown to the latest races
    snapshot <= batch; driver unknown to the latest drivers snapshot; team
    NULL or unknown to the latest constructors snapshot.
    """
    from paddock.plans.bronze import latest_snapshot_date

    rows = feeds.batch("results", batch)

    def known(feed: str, col: str) -> DataFrame:
        snap = latest_snapshot_date(feeds, feed, batch)
        ids = feeds.feed(feed).where(F.col(BATCH_COL) == F.lit(snap)) if snap else feeds.feed(feed).limit(0)
        return ids.where(F.col(col).isNotNull()).select(F.col(col).alias(f"_k_{col}"), F.lit(True).alias(f"_ok_{col}")).distinct()

    checked = rows
    for feed, col in (("races", "raceId"), ("drivers", "driverId"), ("constructors", "constructorId")):
        k = known(feed, col)
        checked = checked.join(k, checked[col] == k[f"_k_{col}"], "left").drop(f"_k_{col}")
    reason = (
        F.when(F.col("resultId").isNull() | F.col("raceId").isNull(), "null_key")
        .when(F.col("_ok_raceId").isNull(), "unknown_race")
        .when(F.col("_ok_driverId").isNull(), "unknown_driver")
        .when(F.col("_ok_constructorId").isNull(), "unknown_constructor")
    )
    tagged = checked.withColumn("reason", reason).drop("_ok_raceId", "_ok_driverId", "_ok_constructorId")
    cols = [*FEEDS["results"].columns, BATCH_COL]
    return (tagged.where(F.col("reason").isNull()).select(*cols),
            tagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))


# ---------------------------------------------------------------------------
# Dimension history
# ---------------------------------------------------------------------------

#: Attribute tuple of each dimension, in conformed names, for the type-2 history.
HISTORY_ATTRIBUTES = {
    "circuits": ["circuit_ref", "name", "location", "race_country", "latitude", "longitude", "alt"],
    "constructors": ["constructor_ref", "name", "nationality"],
    "drivers": ["code", "dob", "driver_ref", "name", "nationality", "number"],
}
HISTORY_ID = {"circuits": "circuit_id", "constructors": "constructor_id", "drivers": "driver_id"}


def _snapshot_versions(rows: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """(id, snapshot, attrs, seq): unambiguous versions per snapshot, snapshots numbered in date order."""
    distinct = rows.select(id_col, BATCH_COL, *attrs).where(F.col(id_col).isNotNull()).distinct()
    w = Window.partitionBy(id_col, BATCH_COL)
    single = distinct.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")
    # Snapshot dates of a feed are few (bounded by the calendar): number them in one small window.
    seq = rows.select(BATCH_COL).distinct().withColumn("_seq", F.row_number().over(Window.orderBy(BATCH_COL)))
    return single.join(F.broadcast(seq), BATCH_COL), seq


def type2_history(rows: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """One row per version of each id with the snapshot range that showed it.

    A version starts when an id reappears after an absent snapshot or its
    attribute tuple (NULL-safe, exact) differs from the previous snapshot's.
    ``valid_to`` is the next snapshot where the id is absent or different.
    """
    versions, seq = _snapshot_versions(rows, id_col, attrs)
    w = Window.partitionBy(id_col).orderBy("_seq")
    same = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.lag(a).over(w)) for a in attrs])
    starts = versions.withColumn(
        "_start", F.when((F.lag("_seq").over(w) == F.col("_seq") - 1) & same, 0).otherwise(1)
    ).withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = starts.groupBy(id_col, "_version").agg(
        F.min(F.struct("_seq", *attrs, BATCH_COL)).alias("_first"), F.max("_seq").alias("_last_seq")
    )
    nxt = seq.select((F.col("_seq") - 1).alias("_last_seq"), F.col(BATCH_COL).alias("valid_to"))
    out = spans.join(F.broadcast(nxt), "_last_seq", "left")
    return out.select(
        id_col, *[F.col(f"_first.{a}").alias(a) for a in attrs],
        F.col(f"_first.{BATCH_COL}").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dimension_history(feeds: FeedTables, name: str) -> DataFrame:
    """Type-2 history of a dimension feed, in conformed names."""
    from paddock.plans.silver import conform

    raw = feeds.feed(name)
    stamped = raw.withColumns({"ingestion_timestamp": F.current_timestamp(), "ingestion_date": F.col(BATCH_COL)})
    conformed = conform(name, stamped.select(*FEEDS[name].bronze_columns)).withColumnRenamed("ingestion_date", BATCH_COL)
    return type2_history(conformed, HISTORY_ID[name], HISTORY_ATTRIBUTES[name])


#: Raw attributes compared between consecutive snapshots (url and batch id are not attributes).
CHANGE_ATTRIBUTES = {
    "circuits": ("circuitId", ["circuitRef", "name", "location", "country", "lat", "lng", "alt"]),
    "constructors": ("constructorId", ["constructorRef", "name", "nationality"]),
    "drivers": ("driverId", ["code", "dob", "driverRef", "forename", "surname", "nationality", "number"]),
}


def dimension_change_report(feeds: FeedTables) -> DataFrame:
    """Every attribute change of an id between a snapshot and the feed's previous snapshot."""
    frames = []
    for name, (id_col, attrs) in CHANGE_ATTRIBUTES.items():
        raw = feeds.feed(name)
        if name == "drivers":
            raw = raw.withColumns({"forename": F.col("name.forename"), "surname": F.col("name.surname")})
        text = raw.select(id_col, BATCH_COL, *[F.col(a).cast("string").alias(a) for a in attrs])
        versions, _ = _snapshot_versions(text, id_col, attrs)
        prev = versions.select(
            id_col, (F.col("_seq") + 1).alias("_seq"), *[F.col(a).alias(f"_old_{a}") for a in attrs]
        )
        pairs = versions.join(prev, [id_col, "_seq"])
        cells = F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(f"_old_{a}").alias("old_value"), F.col(a).alias("new_value"))
            for a in attrs
        ])
        changes = pairs.select(F.col(id_col).alias("id"), BATCH_COL, F.explode(cells).alias("c")).where(
            ~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))
        )
        frames.append(changes.select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint"), BATCH_COL,
            "c.attribute", "c.old_value", "c.new_value",
        ))
    return _union(frames)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, raw feeds registered as views by name)
# ---------------------------------------------------------------------------

ORPHAN_FACT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       CAST(coalesce(sum(CASE WHEN f.{c} IS NOT NULL AND k.id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS orphan_rows,
       count(DISTINCT CASE WHEN f.{c} IS NOT NULL AND k.id IS NULL THEN f.{c} END) AS orphan_ids,
       CAST(coalesce(sum(CASE WHEN f.{c} IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_rows
FROM {t} f LEFT JOIN (SELECT DISTINCT {rc} AS id FROM {r} WHERE {rc} IS NOT NULL) k ON f.{c} = k.id"""
    for t, c, r, rc in ORPHAN_CHECKS
)

LATE_ARRIVAL_REPORT_SQL = """
WITH lr AS (SELECT raceId, date, batch_date, max(batch_date) OVER (PARTITION BY raceId) AS mb FROM races),
dates AS (
  SELECT raceId, min(date) AS race_date FROM lr WHERE batch_date = mb AND raceId IS NOT NULL GROUP BY raceId
  HAVING min(date) IS NOT NULL AND min(date) = max(date)),
facts AS (
  SELECT 'results' AS t, raceId, batch_date FROM results
  UNION ALL SELECT 'lap_times', raceId, batch_date FROM lap_times
  UNION ALL SELECT 'pit_stops', raceId, batch_date FROM pit_stops
  UNION ALL SELECT 'qualifying', raceId, batch_date FROM qualifying)
SELECT t AS table_name, raceId AS race_id, batch_date, race_date, count(*) AS late_rows,
       CAST(date_diff('day', race_date, CAST(batch_date AS DATE)) AS INTEGER) AS days_late
FROM facts JOIN dates USING (raceId)
WHERE CAST(batch_date AS DATE) > race_date
GROUP BY t, raceId, batch_date, race_date"""


def _null_key(keys) -> str:
    return " OR ".join(f"{k} IS NULL" for k in keys)


DUPLICATE_DELIVERY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, b.batch_date, b.row_count, b.row_count - d.n AS exact_repeats,
       b.row_count - coalesce(k.n, 0) - b.null_key_rows AS key_repeats, b.null_key_rows,
       coalesce(rd.n, 0) AS redelivered_keys
FROM (SELECT batch_date, count(*) AS row_count, count(*) FILTER (WHERE {_null_key(FEEDS[name].raw_keys)}) AS null_key_rows
      FROM {name} GROUP BY batch_date) b
JOIN (SELECT batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM {name}) GROUP BY batch_date) d USING (batch_date)
LEFT JOIN (SELECT batch_date, count(*) AS n FROM (
             SELECT DISTINCT batch_date, {", ".join(FEEDS[name].raw_keys)} FROM {name}
             WHERE NOT ({_null_key(FEEDS[name].raw_keys)})) GROUP BY batch_date) k USING (batch_date)
LEFT JOIN (SELECT x.batch_date, count(*) AS n FROM (
             SELECT DISTINCT batch_date, {", ".join(FEEDS[name].raw_keys)} FROM {name}
             WHERE NOT ({_null_key(FEEDS[name].raw_keys)})) x
           JOIN (SELECT {", ".join(FEEDS[name].raw_keys)}, min(batch_date) AS first_seen FROM {name}
                 WHERE NOT ({_null_key(FEEDS[name].raw_keys)}) GROUP BY ALL) f
             USING ({", ".join(FEEDS[name].raw_keys)})
           WHERE x.batch_date > f.first_seen GROUP BY x.batch_date) rd USING (batch_date)"""
    for name in FEED_ORDER
)


def _history_sql(feed: str) -> str:
    """Type-2 history of one dimension feed (DuckDB), in conformed names."""
    raw_id, raw_attrs = CHANGE_ATTRIBUTES[feed]
    out_id = HISTORY_ID[feed]
    out_attrs = HISTORY_ATTRIBUTES[feed]
    if feed == "drivers":
        select = ("code, dob, driverRef AS driver_ref, name.forename || ' ' || name.surname AS name, "
                  "nationality, number")
    elif feed == "circuits":
        select = ("circuitRef AS circuit_ref, name, location, country AS race_country, lat AS latitude, "
                  "lng AS longitude, alt")
    else:
        select = "constructorRef AS constructor_ref, name, nationality"
    same = " AND ".join(f"(lag({a}) OVER w IS NOT DISTINCT FROM {a})" for a in out_attrs)
    cols = ", ".join(f"g.{a}" for a in out_attrs)
    return f"""
WITH seq AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS s FROM (SELECT DISTINCT batch_date FROM {feed})),
v AS (SELECT DISTINCT {raw_id} AS id, batch_date, {select} FROM {feed} WHERE {raw_id} IS NOT NULL),
single AS (
  SELECT v.*, seq.s FROM v
  JOIN (SELECT id, batch_date FROM v GROUP BY id, batch_date HAVING count(*) = 1) u USING (id, batch_date)
  JOIN seq USING (batch_date)),
marked AS (
  SELECT *, CASE WHEN lag(s) OVER w = s - 1 AND {same} THEN 0 ELSE 1 END AS start
  FROM single WINDOW w AS (PARTITION BY id ORDER BY s)),
grp AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY s ROWS UNBOUNDED PRECEDING) AS g FROM marked),
spans AS (SELECT id, g, min(s) AS first_s, max(s) AS last_s FROM grp GROUP BY id, g)
SELECT sp.id AS {out_id}, {cols}, g.batch_date AS valid_from, nx.batch_date AS valid_to,
       nx.batch_date IS NULL AS is_current
FROM spans sp JOIN grp g ON g.id = sp.id AND g.s = sp.first_s
LEFT JOIN seq nx ON nx.s = sp.last_s + 1"""


CIRCUITS_HISTORY_SQL = _history_sql("circuits")
CONSTRUCTORS_HISTORY_SQL = _history_sql("constructors")
DRIVERS_HISTORY_SQL = _history_sql("drivers")
