"""Every job with expected-result SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from tallyhouse import jobs
from tallyhouse.operators.quality import LoadRejected
from tallyhouse.plans.loads import StagingMissing
from tallyhouse.plans.sql import expected_result_queries
from tests.compare import diff, duckdb_rows

QUERIES = expected_result_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, mid_dir, name):
    check(spark, mid_dir, name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_rows_match_expected_sql(spark, odd_dir, name):
    check(spark, odd_dir, name)


def check(spark, folder, name):
    cols, expected = duckdb_rows(folder, QUERIES[name])
    try:
        df = getattr(jobs, name)(spark, folder)
    except (LoadRejected, StagingMissing):
        # A rejected load publishes nothing (and leaves no staging to reuse):
        # the expected result has no rows.
        assert expected == []
        return
    assert df.columns == cols
    problems = diff(df.collect(), expected)
    assert not problems, problems
