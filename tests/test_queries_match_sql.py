"""Test that queries return the same rows as their reference SQL, where available."""

import pytest

from starledger.queries import plain_sql
from starledger.queries.index import get_all_queries
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, settings, run_reference_sql

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name in plain_sql.names()
}


@pytest.mark.parametrize("name", ["clean_reviews", "validation_rule_rates"])
def test_result_is_independent_of_session_time_zone(spark, small_folder, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_same_rows(
            QUERIES[name](spark, small_folder), run_reference_sql(small_folder, name)
        )


@pytest.fixture(scope="module")
def awkward_folder(small_folder, tmp_path_factory):
    return write_edge_case_tables(small_folder, tmp_path_factory.mktemp("awkward"))
