"""Tests that each query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest
from shelfsync.plans import named_queries
from shelfsync.plans.sql import has_statement
from shelfsync.plans.syncs import load_audit
from tests.support import SMALL_RANGE_CONF, assert_matches_sql, submit_checks, settings

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if has_statement(name)
}


def make_sql_check(spark, input_dir):
    return lambda name: assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, input_dir), input_dir, name
    )


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_dir):
    return submit_checks(request, make_sql_check(spark, data_dir))


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with settings(spark, SMALL_RANGE_CONF):
        return submit_checks(request, make_sql_check(spark, awkward_dir))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_load_audit(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    audit_df = load_audit(spark, input_dir)
    assert audit_df.filter("load_id is null").isEmpty()
    assert_matches_sql(audit_df.drop("load_id"), input_dir, "run_audit")
