"""Every query with DuckDB SQL returns what DuckDB returns on the same tables."""

from __future__ import annotations

import pytest

from showreel.plans import catalogs, jobs, text
from tests.oracle import assert_same


JOB_CASES = [
    (catalogs.catalog_a_renamed, catalogs.CATALOG_A_RENAMED_SQL),
    (catalogs.catalog_a_tagged, catalogs.CATALOG_A_TAGGED_SQL),
    (catalogs.catalog_a_with_top, catalogs.CATALOG_A_WITH_TOP_SQL),
    (jobs.extract_top_a, jobs.EXTRACT_TOP_A_SQL),
    (jobs.extract_top_b, jobs.EXTRACT_TOP_B_SQL),
    (jobs.top_shows_staged_run, jobs.TOP_SHOWS_STAGED_RUN_SQL),
    (jobs.csv_report_round_trip, jobs.CSV_REPORT_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("query, sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_jobs_match_duckdb_sql(request, spark, query, sql, which):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)
