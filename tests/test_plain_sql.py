"""Tests that each job matches its reference SQL on typical, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from quilltally.catalog import JOBS, get_reference_sql
from quilltally.sources.scratch import materialise
from tests.awkward import awkward_tables
from tests.support import assert_matches_sql, write_source

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Cartesian products, nested loop joins and Python UDFs, except the UDF run once per distinct name
SLOW_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython(?! \[caseless_names)"
)


def assert_no_slow_operators(df):
    assert not SLOW_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan on every Parquet write, since writes trigger most of the work."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args):
        assert_no_slow_operators(writer._df)
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def scenario(request, spark, cluster_like_spark, test_data, tmp_path_factory):
    if request.param == "ordinary":
        return spark, test_data / "sf0.01"
    if request.param == "awkward":
        return cluster_like_spark, write_source(
            tmp_path_factory.mktemp("odd"), **awkward_tables()
        )
    return spark, write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes(request, scenario, checked_writes):
    """Yield a future per selected job, keyed by name. Jobs run concurrently to use all cores."""

    def run_job(name):
        result_df = JOBS[name](*scenario)
        assert_no_slow_operators(result_df)
        return result_df.toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_its_sql(name, scenario, outcomes):
    assert_matches_sql(outcomes[name].result(), JOBS[name], source=scenario[1])


def test_slow_operators_are_detected_on_write(spark, checked_writes):
    df = spark.range(3)
    for slow_df in (df.crossJoin(df.toDF("other")), df.select(udf(str)("id"))):
        with pytest.raises(AssertionError):
            materialise(slow_df)
