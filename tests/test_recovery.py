"""Interrupted overwrites, separate warehouses and rebuilds."""

import pytest

from paddock import entrypoints as jobs
from paddock.operators import upsert
from paddock.operators.sinks import create_table
from paddock.plans.warehouse import Warehouse


def test_an_overwrite_cut_short_loses_no_rows(spark, scratch, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS recovery")
    rows = lambda v, ids: spark.createDataFrame([(i, v, i % 2) for i in ids], "id long, v string, part int")
    create_table(rows("old", range(10)), "recovery.laps", ["part"], f"{scratch}/laps")

    def lose_partition(session, df, table):
        session.sql(f"ALTER TABLE {table} DROP PARTITION (part = 1)")
        raise RuntimeError("executor lost")

    with monkeypatch.context() as broken:
        broken.setattr(upsert, "_insert_partitions", lose_partition)
        with pytest.raises(RuntimeError):
            upsert.upsert_table(spark, rows("new", [1, 3]), "recovery.laps", ["id", "part"], ["part"])
    upsert.upsert_table(spark, rows("new", [1, 3]), "recovery.laps", ["id", "part"], ["part"])
    assert {(r.id, r.v) for r in spark.table("recovery.laps").collect()} == {(i, "new" if i in (1, 3) else "old") for i in range(10)}


def test_a_rebuild_forgets_earlier_loads(spark, scratch):
    warehouse = Warehouse(spark, scratch, "b_forget", "s_forget", "g_forget")
    assert warehouse.committed().count() == 0
    warehouse.record("2020-01-01", "silver", "results")
    assert warehouse.committed().count() == 1
    warehouse.record("", "rebuild", "")
    warehouse.record("2020-01-02", "silver", "results")
    assert [r.batch for r in warehouse.committed().collect()] == ["2020-01-02"]


def test_fresh_warehouses_share_no_database(spark):
    a, b = jobs._fresh_warehouse(spark, "one"), jobs._fresh_warehouse(spark, "two")
    assert not {a.bronze, a.silver, a.gold} & {b.bronze, b.silver, b.gold, "bronze", "silver", "gold"}


def test_marts_of_an_existing_warehouse_are_queried_as_they_are(spark, scratch):
    warehouse = Warehouse(spark, scratch, "b_marts", "s_marts", "g_marts")
    warehouse.create_layers()
    create_table(spark.createDataFrame([(1, "a")], "rank int, driver_name string"), "g_marts.mine", [], f"{scratch}/mine")
    assert [tuple(r) for r in jobs.query_marts(spark, "unused", "SELECT * FROM {gold}.mine", warehouse).collect()] == [(1, "a")]
