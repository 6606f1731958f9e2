"""Approximate aggregates stay within their error bounds against exact answers."""

import numpy as np

from paddock import entrypoints as E
from paddock.plans import inputs as I
from paddock.sources.raw import FeedTables

from .conftest import data_dir


def _laps_at_circuits(spark, folder):
    feeds = FeedTables(spark, folder)
    races = I.races(feeds).where("circuit_id IS NOT NULL").select("race_id", "circuit_id")
    return I.laps(feeds).join(races, "race_id").toPandas()


def test_distinct_drivers_within_bounds(spark):
    folder = data_dir("sf0.01")
    laps = _laps_at_circuits(spark, folder)
    got = E.approx_distinct_drivers_per_circuit(spark, folder).toPandas().set_index("circuit_id").drivers
    exact = laps.groupby("circuit_id").driver_id.nunique()
    assert set(got.index) == set(exact.index)
    for c, n in exact.items():
        assert got[c] == n if n < 100 else abs(got[c] - n) <= 0.05 * n


def test_quantiles_are_values_with_bounded_rank_error(spark):
    folder = data_dir("sf0.01")
    laps = _laps_at_circuits(spark, folder)
    q = E.approx_lap_time_quantiles(spark, folder).toPandas().set_index("circuit_id")
    for c, g in laps[laps.milliseconds.notna()].groupby("circuit_id"):
        v = np.sort(g.milliseconds.to_numpy())
        assert q.loc[c, "laps"] == len(v)
        for col, p in (("p10_ms", 0.1), ("p50_ms", 0.5), ("p90_ms", 0.9)):
            x = q.loc[c, col]
            assert x in set(v)
            assert (v <= x).mean() >= p - 0.01 and (v < x).mean() <= p + 0.01


def test_frequent_statuses(spark):
    folder = data_dir("odd")
    got = E.approx_frequent_statuses(spark, folder).toPandas().set_index("status_id").approx_count
    raw = FeedTables(spark, folder).feed("results").toPandas()
    n = len(raw)
    counts = raw.statusId.value_counts()
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got.index)
