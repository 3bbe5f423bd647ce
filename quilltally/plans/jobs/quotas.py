"""Check each user's compute time against a monthly quota."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns, all_not_null
from quilltally.functions.jobs import DURATION_MS, IS_TIMED
from quilltally.functions.times import HOUR_MS, trunc_to_month
from quilltally.operators.ordered import with_window_measures, sum_after, sum_before
from quilltally.sources.tables import Source, read_table


def find_quota_breaches(jobs: DataFrame, quota_ms: int) -> DataFrame:
    """Return the first job to exceed the quota for each month and user.

    Each row includes the number of later jobs and the month's total excess time. Finished engine
    jobs are accumulated in start order, each with its full duration.
    """
    runs = jobs.filter(
        f"{IS_TIMED} AND endtime > starttime AND {all_not_null('userid', 'started')}"
    )
    usage = with_window_measures(
        runs.select(
            *aliased_columns(
                month=trunc_to_month("started"),
                user_name="userid",
                duration_ms=DURATION_MS,
            ),
            "started",
            "jobid",
        ),
        ["month", "user_name"],
        ["started", "jobid"],
        earlier_ms=sum_before("duration_ms"),
        later_ms=sum_after("duration_ms"),
        later_jobs=sum_after("1"),
    )
    crosses_quota = (
        f"earlier_ms <= {quota_ms:d} AND earlier_ms + duration_ms > {quota_ms:d}"
    )
    return usage.filter(crosses_quota).selectExpr(
        "month",
        "user_name",
        "jobid",
        "started",
        "later_jobs",
        f"earlier_ms + duration_ms + later_ms - {quota_ms:d} AS excess_ms",
    )


def quota_breaches(
    spark: SparkSession, source: Source, quota_hours: int = 24
) -> DataFrame:
    """Report which users would exceed a monthly compute quota, at which job, and by how much."""
    return find_quota_breaches(read_table(spark, source, "jobs"), quota_hours * HOUR_MS)
