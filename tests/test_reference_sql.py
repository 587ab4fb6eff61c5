"""Every query with reference SQL returns what the SQL returns (DuckDB)."""

import pytest

import oracle
from usage_segments.plans import features, reports, search, segments
from usage_segments.plans.sql import available

QUERIES = {
    name: getattr(module, name)
    for module in (features, reports, segments, search,)
    for name in available()
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name):
    oracle.compare(QUERIES[name](spark, data_dir), name, data_dir, digits=7)


@pytest.mark.parametrize("name", ["overview_stats", "cluster_packages"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    oracle.compare(QUERIES[name](spark, odd), name, odd, digits=7)
