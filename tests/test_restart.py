"""A warehouse goes on from its files when a new session, whose catalog is empty, loads into it."""

from paddock.operators import upsert
from paddock.plans import warehouse as W
from paddock.sources.raw import FeedTables

from .conftest import data_dir
from .test_warehouse import table_rows


def forget_catalog(wh):
    """What a new process knows of the layers: nothing, while all files stay."""
    for layer, name in W.ALL_TABLES:
        wh.spark.sql(f"DROP TABLE {wh.table(layer, name)}")


def test_loads_continue_after_a_restart(spark, tmp_path):
    feeds = FeedTables(spark, data_dir("odd"))
    first, second = feeds.batch_list()[:2]
    wh = W.Warehouse(spark, str(tmp_path), "b_kept", "s_kept", "g_kept")
    W.load_batch(wh, feeds, first)
    forget_catalog(wh)
    W.load_batch(wh, feeds, second)
    for table in [("bronze", "circuits"), ("bronze", "lap_times"), ("silver", "drivers"), ("silver", "results"), ("gold", "race_results")]:
        assert table_rows(wh.read(*table)) == table_rows(W.table_state(feeds, *table, second)), table


def test_a_rebuild_after_a_restart_takes_nothing_over(spark, tmp_path):
    feeds = FeedTables(spark, data_dir("odd"))
    first, second = feeds.batch_list()[:2]
    wh = W.Warehouse(spark, str(tmp_path), "b_again", "s_again", "g_again")
    W.load_batch(wh, feeds, first)
    laps = wh.path("silver", "lap_times")
    upsert._log_stage(spark, laps, f"{laps}_stages/left-by-a-crash", False)
    forget_catalog(wh)
    W.rebuild_warehouse(wh, feeds, [second], incremental=True)
    assert {r[0] for r in wh.read("bronze", "results").select("ingestion_date").distinct().collect()} <= {second}
    upsert.finish_pending(spark, wh.table("silver", "lap_times"))  # the stage named above is never read
