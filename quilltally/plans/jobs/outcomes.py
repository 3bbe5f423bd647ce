"""Job volume and outcomes by implementation, type and client platform."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import (
    aliased_columns,
    value_if,
    total,
    map_values,
)
from quilltally.functions.jobs import (
    JOB_TYPE_CONDITIONS,
    DURATION_MS,
    HAS_ENGINE,
    IS_FAILED,
    IS_FINISHED,
)
from quilltally.functions.times import trunc_to_month
from quilltally.operators.clients import with_platform
from quilltally.sources.tables import Source, read_table, read_tables

_FINISHED_MS = total(value_if(IS_FINISHED, DURATION_MS))

# Maps each grouping ID of the (month, job_impl) cube to its level name
_GROUPING_LEVELS = {0: "month_impl", 1: "month", 2: "impl", 3: "all"}


def build_outcome_cube(jobs: DataFrame) -> DataFrame:
    """Aggregate job volume, failures and runtime by month and implementation, with all subtotals."""
    return (
        jobs.selectExpr("*", f"{trunc_to_month('started')} AS month")
        .cube("month", "job_impl")
        .agg(
            *aliased_columns(
                level=map_values("grouping_id()", _GROUPING_LEVELS),
                n_jobs="count(*)",
                n_finished=f"count_if({IS_FINISHED})",
                n_failed=f"count_if({IS_FAILED})",
                n_owners="count(DISTINCT userid)",
                finished_ms=_FINISHED_MS,
            )
        )
        .selectExpr(
            "level",
            "* EXCEPT (level)",
            "try_divide(n_failed, n_finished + n_failed) AS failure_rate",
        )
    )


def summarise_job_codes(jobs: DataFrame) -> DataFrame:
    """Summarise jobs by type, module and implementation, flagging those the report counts or times."""
    return jobs.groupBy("type", "module_name", "job_impl").agg(
        *aliased_columns(
            counted=f"coalesce({' OR '.join(JOB_TYPE_CONDITIONS.values())}, false)",
            timed=f"coalesce({HAS_ENGINE}, false)",
            n_jobs="count(*)",
            finished_ms=_FINISHED_MS,
            first_started="min(started)",
            last_started="max(started)",
        )
    )


def compute_usage_by_platform(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count jobs, failures, sessions and owners per month and platform, with monthly job share."""
    return (
        with_platform(jobs.filter("started IS NOT NULL"), sessions)
        .groupBy(*aliased_columns(month=trunc_to_month("started")), "platform")
        .agg(
            *aliased_columns(
                n_jobs="count(*)",
                n_failed=f"count_if({IS_FAILED})",
                n_sessions="count(DISTINCT session_history_id)",
                n_owners="count(DISTINCT userid)",
            )
        )
        .selectExpr("*", "n_jobs / sum(n_jobs) OVER (PARTITION BY month) AS job_share")
    )


def job_outcome_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise job volume, outcomes and runtime by month and implementation."""
    return build_outcome_cube(read_table(spark, source, "jobs"))


def job_kind_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Audit job types missing from the report's code lists, such as new engines and typos."""
    return summarise_job_codes(read_table(spark, source, "jobs"))


def client_platform_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's jobs by originating client platform."""
    return compute_usage_by_platform(
        *read_tables(spark, source, "jobs", "session_history")
    )
