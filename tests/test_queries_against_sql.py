"""Check that each query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from fareline.plans.catalog import QUERY_MODULES, discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# A refresh trains four models, which requires non-empty input.
NON_TRAINING_QUERIES = [name for name in SQL_STATEMENTS if name != "full_refresh_run"]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_city_dataset(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", NON_TRAINING_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, SQL_STATEMENTS[name])


def test_every_sql_statement_has_a_matching_query():
    constants = {
        name
        for module in QUERY_MODULES
        for name in vars(module)
        if name.endswith("_SQL") and name[0] != "_"
    }
    assert constants == {f"{name.upper()}_SQL" for name in SQL_STATEMENTS}
