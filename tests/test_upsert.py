"""Keyed merges against a dictionary model, on small rows with NULL keys and repeats."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.dedup import latest_per_key, one_per_key_per_batch
from paddock.operators.upsert import upsert_all, upsert_columns

SCHEMA = "k int, v int, b string"


def model_replay(batches):
    """Dictionary model of replaying keyed upserts batch by batch."""
    state, loose = {}, set()
    for b in sorted(batches):
        rows = batches[b]
        keyed = {}
        for k, v in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
            if k is None:
                loose.add((k, v, b))
            elif k not in keyed:  # the smallest value of a repeated key wins within a batch
                keyed[k] = v
        for k, v in keyed.items():
            state[k] = (k, v, b)
    return sorted(list(state.values()) + list(loose), key=str)


keys = st.one_of(st.none(), st.integers(0, 4))
rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=6)
batches = st.dictionaries(st.sampled_from(["2021-01-01", "2021-01-08", "2021-01-15"]), rows, max_size=3)


@settings(max_examples=15, deadline=None)
@given(batches)
def test_latest_per_key_equals_replay(spark, data):
    flat = [(k, v, b) for b, rs in data.items() for k, v in rs]
    df = spark.createDataFrame(flat, SCHEMA)
    got = sorted([tuple(r) for r in latest_per_key(df, ["k"], "b").collect()], key=str)
    assert got == model_replay(data)


@settings(max_examples=15, deadline=None)
@given(batches)
def test_batchwise_upsert_equals_set_based_state(spark, data):
    state = spark.createDataFrame([], SCHEMA)
    for b in sorted(data):
        src = one_per_key_per_batch(spark.createDataFrame([(k, v, b) for k, v in data[b]], SCHEMA), ["k"], "b")
        state = upsert_all(state, src, ["k"], "b", b)
    got = sorted([tuple(r) for r in state.collect()], key=str)
    assert got == model_replay(data)


def test_null_key_never_matches_and_reload_is_idempotent(spark):
    target = spark.createDataFrame([(None, 1, "b1"), (1, 1, "b1")], SCHEMA)
    src = spark.createDataFrame([(None, 2, "b2"), (1, 5, "b2")], SCHEMA)
    once = upsert_all(target, src, ["k"], "b", "b2")
    twice = upsert_all(once, src, ["k"], "b", "b2")
    expect = [(None, 1, "b1"), (None, 2, "b2"), (1, 5, "b2")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expect, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expect, key=str)


def test_selective_merge_keeps_unlisted_columns(spark):
    target = spark.createDataFrame([(1, "old", 10, "c1")], "k int, name string, pts int, created string")
    source = spark.createDataFrame([(1, "new", 20), (2, "fresh", 5)], "k int, name string, pts int")
    merged = upsert_columns(
        target, source, ["k"],
        update={"pts": F.col("s.pts")},
        insert={"k": F.col("s.k"), "name": F.col("s.name"), "pts": F.col("s.pts"), "created": F.lit("c2")},
    )
    assert sorted(map(tuple, merged.collect())) == [(1, "old", 20, "c1"), (2, "fresh", 5, "c2")]
