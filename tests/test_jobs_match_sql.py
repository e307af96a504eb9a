"""Tests that every job with reference SQL matches it on sample, edge-case and empty tables."""

import re
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, sample_data_dir

AREAS = (
    "daily",
    "deliveries",
    "bars",
    "series",
    "direction",
    "similarity",
    "scoring",
    "forecasts",
)
SIZE_DEPENDENT_AREAS = ("deliveries", "direction", "similarity")
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"
# A single-partition shuffle must have bounded input: one row per partition or per calendar date.
SINGLE_PARTITION_PATTERN = (
    r"Exchange SinglePartition.*\n(?:.*(?:Project|Filter).*\n)*(.*)"
)
BOUNDED_INPUT_PATTERN = r"Aggregate\(keys?=\[(date#\d+)?\]"


def find_jobs_with_sql(areas=AREAS):
    for area in areas:
        module_name = f"pricecast.plans.{area}"
        queries = vars(import_module(f"{module_name}_sql"))
        for name, job in vars(import_module(module_name)).items():
            if (
                name.upper() in queries
                and getattr(job, "__module__", "") == module_name
            ):
                yield pytest.param(job, queries[name.upper()], id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
class TestStatedJob:
    def test_sample_tables(self, spark, plans, job, sql):
        data_dir = sample_data_dir("sf0.001")
        assert_matches_sql(job(spark, data_dir), data_dir, sql)
        for plan in plans:
            assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan), plan
            for shuffle_input in re.findall(SINGLE_PARTITION_PATTERN, plan):
                assert re.search(BOUNDED_INPUT_PATTERN, shuffle_input), plan

    def test_edge_case_tables(self, spark, odd_data, job, sql):
        assert_matches_sql(job(spark, odd_data), odd_data, sql)

    def test_empty_tables(self, spark, no_data, job, sql):
        assert_matches_sql(job(spark, no_data), no_data, sql)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql(SIZE_DEPENDENT_AREAS)))
def test_job_matches_sql_with_skewed_groups(spark, odd_data, tiny_limits, job, sql):
    assert_matches_sql(job(spark, odd_data), odd_data, sql)
