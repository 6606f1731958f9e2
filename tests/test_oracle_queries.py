"""Each analytics query with expected-result SQL matches DuckDB on the sample feeds."""

import pytest

from paddock import entrypoints as E
from paddock.oracles import oracle_sql, oracle_sql_except_load_time

from .compare import assert_same, duckdb_result
from .conftest import data_dir


@pytest.mark.parametrize("name", sorted(oracle_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(E, name)(spark, folder)
    expected = duckdb_result(oracle_sql()[name], folder)
    assert_same(got, expected)


@pytest.mark.parametrize("name", sorted(oracle_sql_except_load_time()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql_except_load_time(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(E, name)(spark, folder).drop("ingestion_timestamp")
    expected = duckdb_result(oracle_sql_except_load_time()[name], folder)
    assert_same(got, expected)
