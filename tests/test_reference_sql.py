"""Every job that has reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.reference_sql import reference_queries
from tests.compare import assert_same_bag

REFERENCE = reference_queries()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same_bag(job(spark, sf001), sf001, REFERENCE[name])
