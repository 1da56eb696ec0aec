"""Every output with reference SQL equals an independent DuckDB implementation."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from wellspark import jobs
from wellspark.plans import reference_sql

# Outputs that write files; their reference SQL is checked in the run tests.
NOT_EXACT = {"run_all_outputs", "csv_export"}
NAMES = [n for n in reference_sql.available() if n not in NOT_EXACT]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, f"{name}_job")(spark, sf001).toPandas()
    want = duck(sf001).sql(reference_sql.reference_sql(name)).df()
    assert_same_rows(got, want)
