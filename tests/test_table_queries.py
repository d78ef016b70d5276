"""Tests that each table query returns the same result as its equivalent SQL."""

import pytest

from lakedock.queries import get_table_queries
from tests.support import assert_matches_sql, load_equivalent_sql, session_settings

QUERIES = get_table_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
)

# Use a time zone with daylight saving time, and force shuffle joins since small test tables would be broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.session.timeZone": "Europe/Paris",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def check(spark, name, tables):
    assert_matches_sql(
        QUERIES[name](spark, tables), load_equivalent_sql(QUERIES[name]), tables
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    check(spark, name, sample_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        check(spark, name, awkward)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    check(spark, name, empty_tables)
