"""Incremental batch loads and the set-based backfill build the same twenty tables."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import warehouse as W
from paddock.sources.raw import FeedTables

from .compare import rows
from .conftest import data_dir

LOAD_TIME_COLUMNS = ("ingestion_timestamp", "created_date")


def table_rows(df):
    if "updated_date" in df.columns:
        df = df.withColumn("updated_date", F.col("updated_date").isNotNull())
    df = df.drop(*LOAD_TIME_COLUMNS)
    cols = sorted(df.columns)
    return rows(df.select(*cols).toPandas(), cols)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, tmp_path_factory):
    feeds = FeedTables(spark, data_dir(request.param))
    batches = feeds.batch_list()[:6]
    inc = W.Warehouse(spark, str(tmp_path_factory.mktemp("inc")), "b_inc", "s_inc", "g_inc")
    bulk = W.Warehouse(spark, str(tmp_path_factory.mktemp("bulk")), "b_bulk", "s_bulk", "g_bulk")
    W.rebuild_warehouse(inc, feeds, batches, incremental=True)
    W.rebuild_warehouse(bulk, feeds, batches)
    return inc, bulk, feeds, batches


@pytest.mark.parametrize("layer,name", W.ALL_TABLES)
def test_incremental_equals_backfill(built, layer, name):
    inc, bulk, _, _ = built
    assert inc.exists(layer, name) and bulk.exists(layer, name)
    assert table_rows(inc.read(layer, name)) == table_rows(bulk.read(layer, name))


def test_replay_changes_nothing_but_load_times(built):
    inc, _, feeds, batches = built
    before = {t: table_rows(inc.read(*t)) for t in W.ALL_TABLES}
    W.load_batch(inc, feeds, batches[-1])
    for t in W.ALL_TABLES:
        after = table_rows(inc.read(*t))
        if t == ("gold", "calculated_race_results"):
            # a replay re-stamps updated_date on every re-matched row
            def strip(rs):
                return [r[:-1] for r in rs]

            assert strip(after) == strip(before[t])
        else:
            assert after == before[t], t


def test_row_counts_cover_all_tables(built):
    inc, _, _, _ = built
    counts = inc.row_counts().collect()
    assert len(counts) == 20
    assert {r["layer"] for r in counts} == {"bronze", "silver", "gold"}
