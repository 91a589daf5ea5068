"""Compare queries that have exact results with brute-force implementations on the edge-case dataset."""

import pytest

from tests.brute_force import audit as expected_audit
from tests.brute_force import carts as expected_carts
from tests.brute_force import changes as expected_changes
from tests.brute_force import dimensions as expected_dimensions
from tests.brute_force import logs as expected_logs
from tests.brute_force import monitoring as expected_monitoring
from tests.helpers import assert_same_rows
from wakeline.queries import audit, carts, changes, dimensions, logs, monitoring
from wakeline.queries.catalog import all_queries, discover_queries

MODULES = {
    audit: expected_audit,
    carts: expected_carts,
    changes: expected_changes,
    dimensions: expected_dimensions,
    logs: expected_logs,
    monitoring: expected_monitoring,
}
# These queries lack an exact result or a fixed schema. Other modules check their error bounds, accuracy or round trips.
TESTED_ELSEWHERE = {
    "approx_capture_lag",
    "approx_changed_rows",
    "approx_dim_profile",
    "cart_order_model",
    "change_publish_job",
    "change_volume_forecast",
    "external_store_delivery",
    "log_error_templates",
    "schema_change_apply",
    "schema_migration_replay",
    "topic_publish",
}
EXACT_QUERY_CASES = [
    pytest.param(query, getattr(reference_module, name), id=name)
    for module, reference_module in MODULES.items()
    for name, query in discover_queries(module).items()
    if name not in TESTED_ELSEWHERE
]


def test_all_queries_are_covered():
    assert {
        case.id for case in EXACT_QUERY_CASES
    } | TESTED_ELSEWHERE == all_queries().keys()


@pytest.mark.side_by_side
@pytest.mark.parametrize("query, brute_force", EXACT_QUERY_CASES)
def test_query_matches_brute_force(spark, odd, query, brute_force):
    expected = list(brute_force(odd))
    assert expected, "the odd tables should give every query something to find"
    assert_same_rows(query(spark, odd.folder), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", all_queries().values())
def test_query_returns_no_rows_for_empty_tables(spark, empty, query):
    assert query(spark, empty.folder).isEmpty()
