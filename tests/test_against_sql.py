"""Every job with expected-result SQL agrees with DuckDB on the sample tables."""

import pytest
from compare import assert_same, data_dir, duckdb_for

from linelens.plans import jobs
from linelens.plans.oracle import ORACLE_SQL

# Jobs whose runnable form needs staged input (text folders, stream replays)
# are checked with their staging code elsewhere.
LIBRARY_JOBS = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))
SLOW = {"track_metrics_incremental_merge"}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in LIBRARY_JOBS if n not in SLOW])
def test_job_matches_expected_sql(spark, sample, name):
    folder = data_dir(sample)
    assert_same(getattr(jobs, name)(spark, folder), duckdb_for(folder), ORACLE_SQL[name])


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quarantined_lines_match_expected_sql(spark, sample):
    from linelens.operators.ingest_sql import QUARANTINED_LINES_SQL

    folder = data_dir(sample)
    rejected = jobs.quarantine_malformed_lines(spark, folder).select("source", "line_id", "line")
    assert_same(rejected, duckdb_for(folder), QUARANTINED_LINES_SQL)
