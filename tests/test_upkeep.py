"""Repairs of published rows, dashboards, and dimension histories kept by merging, on rows made up for the tests."""
from paddock.plans.changes import history, merge_snapshot


def test_merged_snapshots_open_and_close_versions(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS merged")
    snapshots = {
        "d1": [(1, "a", "One", "X"), (2, "b", "Two", None), (2, "b", "Two", None), (None, "n", "No", "X")],
        "d2": [(1, "a", "One ", "X"), (2, "b", "Two", None), (3, "c", "Three", "X"), (4, "d", "Four", "X"), (4, "d", "Vier", "X")],
        "d3": [(3, "c", "Three", "X"), (4, "d", "Four", "X")],
        "d4": [(1, "a", "One", "X"), (3, "c", "Three", "X"), (4, "d", "Four", "X")],
        "d5": [(None, "n", "No", "X")],
    }

    def merged(date):
        rows = spark.createDataFrame(snapshots[date], "constructor_id long, constructor_ref string, name string, nationality string")
        merge_snapshot(spark, rows, "constructors", date, "merged.teams", f"{scratch}/teams")
        return {(r.constructor_id, r.name, r.valid_from, r.valid_to, r.is_current) for r in history(spark, "constructors", "merged.teams").collect()}

    for date in ("d1", "d2", "d3", "d4"):
        found = merged(date)
    closed = {(1, "One", "d1", "d2", False), (1, "One ", "d2", "d3", False), (2, "Two", "d1", "d3", False)}
    opened = {(3, "Three", "d2"), (4, "Four", "d3"), (1, "One", "d4")}
    assert found == closed | {(*v, None, True) for v in opened} == merged("d4")
    assert merged("d5") == closed | {(*v, "d5", False) for v in opened}
