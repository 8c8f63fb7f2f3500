"""Physical plans: no Python evaluation, partial aggregation, pruned scans."""

import pytest
from compare import data_dir

from linelens.plans import jobs

CORE = [
    "word_count", "word_length_histogram", "average_salary", "max_temperature", "hot_cold_days",
    "patent_pair_count", "std_subscribers", "track_unique_listeners", "track_total_plays",
    "track_shares", "track_radio_plays", "track_skips",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_stay_in_the_jvm_and_combine_map_side(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan and "partial_" in plan


def test_scans_read_only_the_line_column(spark):
    df = jobs.std_subscribers(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_shuffle_once_except_distinct_listeners(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    expected = 2 if name == "track_unique_listeners" else 1
    assert plan.count("Exchange hashpartitioning") == expected, plan
