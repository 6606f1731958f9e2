"""Table and file sinks.

Tables are Parquet catalog tables. A table given a ``path`` is external: its
files live at that path and survive ``DROP TABLE``; otherwise it is managed
under its database's location.

Beside an external table's folder stands a description of it. A session whose
catalog does not know the table (one kept in memory is empty in every new
process) attaches it from there, so that loads go on with what is on disk.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def laid_out(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows to their table partitions before a partitioned write.

    The REBALANCE hint sends each table partition to one task (so it gets few
    files) and lets adaptive execution split an oversized one (a race holding a
    tenth of all laps) over several tasks, instead of every task writing a
    small file into every partition. Use inside :func:`spread_writes`.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@contextmanager
def spread_writes(spark: SparkSession):
    """Keep a partitioned write's shuffle at full width.

    Adaptive execution would merge small shuffle partitions into one task,
    which then creates every partition folder of the table by itself; with
    thousands of partitions that serial file creation dominates. Skewed
    partitions are still split.
    """
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] = (), path: str | None = None):
    w = laid_out(df, partition_by).write.format("parquet").mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    return w


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog table."""
    return spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"].rstrip("/")


DESCRIPTION = "location STRING, schema STRING, partition_by ARRAY<STRING>"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a Parquet folder, none if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_note(spark: SparkSession, path: str, **values) -> None:
    """Add one small file with one row to a Parquet folder: notes of what was done."""
    spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in values.items()]).write.mode("append").parquet(path)


def describe_table(spark: SparkSession, path: str, location: str | None, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Note beside ``path`` where the table's files are now, None if it is given up, and how they are laid out."""
    names = F.array(*[F.lit(c) for c in partition_by]).cast("array<string>")
    append_note(
        spark, f"{path}_table", location=F.lit(location).cast("string"), schema=schema.json(), partition_by=names, noted=F.current_timestamp()
    )


def description(spark: SparkSession, path: str):
    """The latest note on the table whose files are, or were, at ``path``; None if there is none or it is given up."""
    notes = read_if_written(spark, f"{path}_table", f"{DESCRIPTION}, noted TIMESTAMP")
    note = notes.orderBy(F.desc("noted")).first()
    return note if note is None or note["location"] in (None, path) else description(spark, note["location"])


def is_table(spark: SparkSession, table: str, path: str | None = None) -> bool:
    """Whether ``table`` exists. One that only its files at ``path`` know of is attached to the catalog first."""
    if spark.catalog.tableExists(table):
        return True
    note = description(spark, path) if path else None
    if note is None or note["location"] is None:
        return False
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromJson(json.loads(note["schema"])))
    parts = ", ".join(f"`{c}`" for c in note["partition_by"])
    layout = f"PARTITIONED BY ({parts}) " if parts else ""
    spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet {layout}LOCATION '{note['location']}'")
    if parts:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return True


def give_up_table(spark: SparkSession, path: str) -> None:
    """Later sessions no longer attach the table at ``path``; its files stay until a new table replaces them."""
    note = description(spark, path)
    if note is not None and note["location"] is not None:
        describe_table(spark, path, None, T.StructType([]), [])


def create_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = (), path: str | None = None
) -> None:
    """Create (or replace) ``table`` with the rows of ``df``."""
    from paddock.operators.upsert import drop_pending

    spark = df.sparkSession
    known = spark.table(table).schema if spark.catalog.tableExists(table) else None
    with spread_writes(spark):
        _writer(df, "overwrite", partition_by, path).saveAsTable(table)
    if path:
        drop_pending(spark, path)
        if spark.table(table).schema != known:
            describe_table(spark, path, path, spark.table(table).schema, partition_by)


def overwrite_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = (), path: str | None = None
) -> None:
    """Replace a table with a full snapshot (creating it if needed)."""
    create_table(df, table, partition_by, path)


def add_missing_columns(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Evolve ``table`` additively: columns of ``df`` it lacks are added (old rows read NULL)."""
    existing = {f.name.lower() for f in spark.table(table).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in existing]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        location = table_location(spark, table)
        if (note := description(spark, location)) is not None:
            describe_table(spark, location, location, spark.table(table).schema, note["partition_by"])


def replace_partition_rows(
    df: DataFrame, table: str, partition_by: Sequence[str], path: str | None = None, evolve: bool = False
) -> None:
    """Write ``df`` so that the partitions it holds are replaced, others kept.

    Used for raw fact loads partitioned by batch id: loading a batch twice
    replaces its rows instead of adding them again.
    """
    from paddock.operators.upsert import finish_pending, overwrite_partitions

    spark = df.sparkSession
    if not is_table(spark, table, path):
        create_table(df, table, partition_by, path)
        return
    finish_pending(spark, table)
    if evolve:
        add_missing_columns(spark, df, table)
    target_cols = spark.table(table).columns
    if evolve:
        have = set(df.columns)
        df = df.select(*[F.col(c) if c in have else F.lit(None).alias(c) for c in target_cols])
    overwrite_partitions(spark, df, table)


def write_files(
    df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", **options
) -> None:
    """Write files with no catalog entry (Parquet, overwrite by default)."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer database if absent, optionally at a chosen location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
