"""Sinks: schema-evolving appends, batch-partition replacement, file exports without a catalog entry."""

from pyspark.sql import functions as F
from paddock.operators.sinks import ensure_database, replace_partition_rows, write_files


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_evolving_append_reads_old_rows_as_null(spark, scratch):
    ensure_database(spark, "sink_tests")
    table = "sink_tests.laps_evolving"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    first = spark.createDataFrame([(1, 90000, "b1")], "lap INT, milliseconds INT, ingestion_date STRING")
    replace_partition_rows(first, table, ["ingestion_date"], path=f"{scratch}/laps", evolve=True)
    second = spark.createDataFrame([(2, 91000, "pit", "b2")], "lap INT, milliseconds INT, note STRING, ingestion_date STRING")
    replace_partition_rows(second, table, ["ingestion_date"], path=f"{scratch}/laps", evolve=True)
    got = {r["lap"]: r["note"] for r in spark.table(table).collect()}
    assert got == {1: None, 2: "pit"}


def test_reloading_a_batch_replaces_its_rows(spark, scratch):
    ensure_database(spark, "sink_tests")
    table = "sink_tests.raw_batches"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    b1 = spark.createDataFrame([(1, "b1"), (2, "b1")], "x INT, ingestion_date STRING")
    b2 = spark.createDataFrame([(3, "b2")], "x INT, ingestion_date STRING")
    for df in (b1, b2, b2, b1):
        replace_partition_rows(df, table, ["ingestion_date"], path=f"{scratch}/raw")
    assert sorted(r["x"] for r in spark.table(table).collect()) == [1, 2, 3]


def test_file_export_registers_nothing(spark, scratch):
    before = {t.name for t in spark.catalog.listTables()}
    df = spark.range(5).withColumn("y", F.col("id") * 2)
    write_files(df, f"{scratch}/export")
    write_files(df.limit(2), f"{scratch}/export")
    assert spark.read.parquet(f"{scratch}/export").count() == 2
    assert {t.name for t in spark.catalog.listTables()} == before
