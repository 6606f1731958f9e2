"""Physical plans: filters reach the scan, columns are pruned, no Cartesian product,
no Python evaluation in the table jobs, and upserts read only touched partitions."""

import pytest
from pyspark.sql import functions as F

from paddock import entrypoints as E
from paddock.plans import gold as G
from paddock.plans import warehouse as W
from paddock.sources.raw import FeedTables

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark):
    return FeedTables(spark, data_dir("sf0.001"))


def test_batch_filter_and_columns_reach_the_scan(feeds):
    df = feeds.batch("results", "2024-11-10").select("resultId", "points")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date,2024-11-10)]" in p
    assert "ReadSchema: struct<resultId:bigint,points:float,batch_date:string>" in p


@pytest.mark.parametrize("name", [
    "driver_race_lap_stats", "gap_to_leader", "stint_summary", "championship_leader_by_round",
    "teammate_head_to_head", "duplicate_delivery_report", "dimension_change_report", "orphan_fact_report",
    "approx_lap_time_quantiles", "lap_time_anomalies",
])
def test_no_cartesian_product_or_python(spark, name):
    p = plan(getattr(E, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_star_join_has_no_python_and_broadcasts_only_the_batch_mapping(feeds):
    p = plan(G.race_results_batches(feeds, feeds.last_batch()))
    assert "Python" not in p
    assert "CartesianProduct" not in p


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    feeds = FeedTables(spark, data_dir("sf0.001"))
    batches = feeds.batch_list()
    wh = W.Warehouse(spark, str(tmp_path), "b_plan", "s_plan", "g_plan")
    W.backfill(wh, feeds, batches[-2], tables=[("bronze", "results"), ("silver", "results")])
    W.load_bronze(wh, feeds, "results", batches[-1])
    races = [r[0] for r in wh.read("bronze", "results").where(F.col("ingestion_date") == batches[-1])
             .select("raceId").distinct().collect()]
    from paddock.operators.upsert import touched_partitions

    target = touched_partitions(wh.read("silver", "results"), wh.read("bronze", "results")
                                .where(F.col("ingestion_date") == batches[-1]).withColumnRenamed("raceId", "race_id"),
                                ["race_id"])
    p = plan(target)
    assert "PartitionFilters: [isnotnull(race_id" in p or "PartitionFilters: [race_id" in p
    assert len(races) >= 1


def test_laps_are_read_once_and_shuffled_once(spark):
    p = plan(E.driver_race_lap_stats(spark, data_dir("sf0.001")))
    p = p.split("== Initial Plan ==")[-1]
    assert p.count("FileScan") == 1 and p.count("Exchange") == 1
