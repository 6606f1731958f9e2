"""Keyed merges ("upserts") on plain Parquet tables.

``upsert_all`` and ``upsert_columns`` are pure DataFrame functions with the
semantics of a MERGE that updates matched rows and inserts unmatched ones:

* keys compare with ``=``, so a NULL key part never matches and such a source
  row is inserted on every run;
* target rows whose key is absent from the source stay untouched;
* nothing is deleted.

``upsert_table`` persists a merge into a catalog table. Because the table is
partitioned by a column that is part of the key, a row can never change
partition, so only the partitions the source touches are read, merged and
rewritten (dynamic partition overwrite); the rest of the table is not touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedup import any_null
from paddock.operators.sinks import append_note, create_table, is_table, laid_out, read_if_written, spread_writes, table_location


def upsert_all(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    batch_col: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Matched target rows are replaced by the source rows; unmatched source rows are added.

    The source should carry one row per non-NULL key (see
    :func:`paddock.operators.dedup.one_per_key_per_batch`); several source rows
    for one key all replace it. With ``batch_col`` and ``batch``, target rows of
    that same batch whose key has a NULL part are replaced too, so reloading a
    batch never adds its unmatchable rows a second time.
    """
    source_keys = source.where(~any_null(keys)).select(*keys).distinct()
    kept = target.join(source_keys, list(keys), "left_anti")
    if batch_col is not None and batch is not None:
        kept = kept.where(~(any_null(keys) & (F.col(batch_col) == F.lit(batch))))
    return kept.unionByName(source.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
) -> DataFrame:
    """Merge with separate column maps for updates and inserts.

    ``update`` and ``insert`` map target columns to expressions over the source
    columns (referenced as ``F.col("s.<name>")``). On a match, listed columns take
    their update expression and the others keep the target value. An unmatched
    source row takes the insert expressions; unlisted columns are NULL.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._in_t").isNotNull() & F.col("s._in_s").isNotNull()
    only_s = F.col("t._in_t").isNull()
    out = []
    for c in target.columns:
        tv = F.col(f"t.{c}")
        uv = update.get(c, tv)
        iv = insert.get(c, F.lit(None))
        out.append(F.when(matched, uv).when(only_s, iv).otherwise(tv).cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def touched_partitions(target: DataFrame, source: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restrict ``target`` to the partitions the source touches, pruned before the scan.

    Their values go through the driver, which holds the table's list of partitions anyway.
    With several partition columns, each is restricted to the values it has in the source.
    """
    values = source.select(*partition_by).distinct().collect()
    for name in partition_by:
        some = {row[name] for row in values}
        known = F.col(name).isin(sorted(some - {None}))
        target = target.where(known | F.col(name).isNull() if None in some else known)
    return target


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder, cutting its lineage.

    Needed before overwriting partitions the plan itself reads from.
    """
    return df.checkpoint(eager=True)


def _log_stage(spark: SparkSession, location: str, stage: str, applied: bool) -> None:
    append_note(spark, f"{location}_stages/log", stage=stage, applied=applied)


def _pending(spark: SparkSession, location: str) -> list[str]:
    """Stages that were written but not wholly applied."""
    log = read_if_written(spark, f"{location}_stages/log", "stage STRING, applied BOOLEAN")
    return [row["stage"] for row in log.groupBy("stage").agg(F.max("applied").alias("applied")).where("not applied").collect()]


def drop_pending(spark: SparkSession, location: str) -> None:
    """Never apply what is still staged for the table at ``location``, as all its rows were replaced."""
    for stage in _pending(spark, location):
        _log_stage(spark, location, stage, True)


def finish_pending(spark: SparkSession, table: str) -> None:
    """Apply what an interrupted overwrite had staged for ``table``.

    Spark removes a partition before the new one moves in, so a crash between the two
    loses the partition's rows from the table, but not from the stage.
    """
    location = table_location(spark, table)
    for stage in _pending(spark, location):
        _insert_partitions(spark, spark.read.schema(spark.table(table).schema).parquet(stage), table)
        _log_stage(spark, location, stage, True)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df``, which may be derived from the table itself.

    A table without partitions is replaced whole.

    The rows are first staged beside the table and the stage is logged, so that
    :func:`finish_pending` can complete an overwrite that was cut short.
    """
    location = table_location(spark, table)
    stage = f"{location}_stages/{uuid.uuid4().hex}"
    df.select(*spark.table(table).columns).write.parquet(stage)
    _log_stage(spark, location, stage, False)
    _insert_partitions(spark, spark.read.schema(spark.table(table).schema).parquet(stage), table)
    _log_stage(spark, location, stage, True)


def empty_partitions(spark: SparkSession, table: str, values: DataFrame) -> None:
    """Remove all rows of the partitions that ``values``, one column, names.

    The files go too, which dropping a partition of an external table would leave for the next session to find.
    """
    column = values.columns[0]
    rest = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spark.table(table).schema if f.name != column)
    present = spark.table(table).select(F.col(column).alias("_present")).distinct()
    held = values.distinct().join(present, F.col(column).eqNullSafe(F.col("_present")), "left_semi")
    for row in held.collect():
        value = "NULL" if row[0] is None else repr(row[0])
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = {value}) SELECT {rest} WHERE false")


def _insert_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Dynamic partition overwrite of ``table`` with ``df``."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    parts = [c for c in spark.table(table).columns if c in _partition_columns(spark, table)]
    try:
        with spread_writes(spark):
            laid_out(df.select(*spark.table(table).columns), parts).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, old)


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def upsert_table(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    path: str | None = None,
    merge=None,
) -> None:
    """Create ``table`` from ``source`` on first load; merge into it afterwards.

    ``merge(target, source) -> DataFrame`` defaults to :func:`upsert_all`.
    With ``partition_by`` a subset of ``keys``, only touched partitions are
    read and rewritten; otherwise the whole table is rewritten.
    """
    merge = merge or (lambda t, s: upsert_all(t, s, keys))
    if not is_table(spark, table, path):
        create_table(source, table, partition_by=partition_by, path=path)
        return
    finish_pending(spark, table)
    target = spark.table(table)
    if partition_by and set(partition_by) <= set(keys):
        source = checkpointed(source)
        target = touched_partitions(target, source, partition_by)
    overwrite_partitions(spark, merge(target, source), table)
