"""Operators for the job change feed, where a job's highest ``change_id`` is its current version."""

from pyspark.sql import DataFrame

from quilltally.functions.expressions import aliased_columns


def get_latest_job_versions(changes: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest change for each job, regardless of arrival order.

    ``extra_aggs`` are additional aggregates over all of a job's changes. Using an aggregation
    instead of a window supports streaming and allows partial aggregation before the shuffle.
    """
    fields = ", ".join(name for name in changes.columns if name != "jobid")
    return (
        changes.groupBy("jobid")
        .agg(
            *aliased_columns(
                newest=f"max_by(struct({fields}), change_id)", **extra_aggs
            )
        )
        .select("jobid", "newest.*", *extra_aggs)
    )
